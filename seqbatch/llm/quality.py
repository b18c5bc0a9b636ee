"""Quality rules: a table of thresholds compiled into one projection.

``measures`` describes a text by counts of words, symbols, repeated lines and
repeated passages; ``RULES`` states which ratios a clean text keeps to.
Everything is built-in column arithmetic on one row, so a filter needs no
shuffle and no Python.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqbatch.llm.common import let

#: Frequent words of English, German, French and Spanish.
STOP_WORDS = """
the of and to in is it that for was with this are be as by a on
der die das und ist ein eine für von mit zu den im nicht auch auf als sich dem
le la les de des et un une est que qui dans pour en du au par pas sur
el los las y en por con para una es se del al lo como más su
""".split()

#: Name, measure, measure it is divided by (None: none), least and most allowed value.
RULES = [
    ("words", "n_words", None, 50, None),
    ("word_length", "word_chars", "n_words", 2.0, 12.0),
    ("symbols", "n_symbols", "n_words", None, 0.2),
    ("stop_words", "n_stop_words", "n_words", 0.03, None),
    ("exclamations", "n_exclamations", "n_words", None, 0.3),
    ("repeated_lines", "n_dup_lines", "n_lines", None, 0.4),
    ("repeated_words", "n_repeat_words", "n_words", None, 0.5),
]


def repeated_words(words: Column) -> Column:
    """How many words lie inside three-word windows that occur twice or more.

    Window hashes that carry their position in the low bits are sorted, equal
    neighbours are compared word by word, and the covered words are counted from
    the positions.
    """
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.size(words)))) - 1

    def starts(keys: Column, mask: Column) -> Column:
        place = lambda key: key.bitwiseAND(mask).cast("int")
        window = lambda key: F.slice(words, place(key) + 1, 3)
        same = lambda a, b: (a.bitwiseOR(mask) == b.bitwiseOR(mask)) & (window(a) == window(b))
        beside = lambda key, i, n: F.coalesce(same(key, F.get(keys, i + n)), F.lit(False))
        return F.sort_array(F.transform(F.filter(keys, lambda key, i: beside(key, i, -1) | beside(key, i, 1)), place))

    def keys(mask: Column) -> Column:
        return F.sort_array(F.transform(
            F.sequence(F.lit(0), F.size(words) - 3),
            lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
            .bitwiseAND(F.bitwise_not(mask)).bitwiseOR(i.cast("long"))))

    covered = F.aggregate(
        let(mask, lambda m: let(keys(m), lambda k: starts(k, m))),
        F.struct(F.lit(0).alias("n"), F.lit(-3).alias("last")),
        lambda acc, at: F.struct((acc["n"] + F.least(F.lit(3), at - acc["last"])).alias("n"), at.alias("last")),
        lambda acc: acc["n"])
    return F.when(F.size(words) < 3, 0).otherwise(covered)


def measures(text: Column) -> Column:
    """A struct of counts that describe a text; a null text has no words.

    Intermediate arrays are bound inside the expression, so that a filter on a
    count computes them once.
    """
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = lambda w, lines: {
        "n_words": F.size(w),
        "word_chars": F.aggregate(w, F.lit(0).cast("long"), lambda n, word: n + F.length(word)),
        "n_symbols": F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": repeated_words(w),
        "n_lines": F.size(lines),
        "n_stop_words": F.size(F.filter(w, lambda word: F.lower(word).isin(STOP_WORDS))),
        "n_exclamations": F.length(F.regexp_replace(text, r"[^!]+", "")),
    }
    return let(F.struct(words.alias("words"), lines.alias("lines")), lambda found: F.struct(
        *(value.cast("long").alias(name) for name, value in counts(found["words"], found["lines"]).items())))


def keeps(rule: tuple, found: Column) -> Column:
    """Whether the measures satisfy one rule; a ratio of nothing passes."""
    _, measure, per, least, most = rule
    value = found[measure] if per is None else F.try_divide(found[measure], found[per])
    checks = [value >= least] if least is not None else []
    checks += [value <= most] if most is not None else []
    return F.coalesce(reduce(Column.__and__, checks), F.lit(True))


def judge(docs: DataFrame, rules: list[tuple] = RULES, text_column: str = "text") -> DataFrame:
    """``docs`` with ``measures``, ``failed`` (names of the broken rules) and ``kept``.

    The rule table becomes one expression over the measures.  Columns of
    ``docs`` stay as they are, repeated rows too; a column named like a result
    is replaced.  A null or empty text has no words and breaks the length rule.
    """
    failed = lambda found: F.array_compact(F.array(*(F.when(~keeps(rule, found), rule[0]) for rule in rules)))
    verdict = let(measures(F.col(text_column)), lambda m: let(
        failed(m), lambda f: F.struct(m.alias("measures"), f.alias("failed"), (F.size(f) == 0).alias("kept"))))
    others = [c for c in docs.columns if c not in ("measures", "failed", "kept")]
    return docs.select(*(docs[c] for c in others), verdict.alias("_verdict")).select(
        *(F.col(f"`{c}`") for c in others), "_verdict.measures", "_verdict.failed", "_verdict.kept")
