"""Operators that prepare text corpora for language-model training.

Each module holds one operator over a table of documents (or vectors):
token counts, packing, near-duplicate groups, quality rules, personal data,
source mixing, repeated word passages, repeated byte strings, exact vector
search, class-based language-model scores, secrets, fill-in-middle texts and
draws that resemble a target.  ``jobs`` applies them to the
landed tables of one folder.  Nothing else in the library imports this package.
"""
