"""Exact token counts at every prefix of a text.

Tokens of a byte-pair encoding obey a local rule: a sequence of tokens is the
encoding of its text exactly if every two neighbours stay apart when they are
encoded together.  So the encoding of a prefix is the encoding of a shorter
prefix plus one token, and a table filled from left to right holds the token
count of every prefix of a word.  Words never share tokens, so the counts of a
text are running sums over its words, whose tables are kept between texts.

The counts answer truncation and budget questions (``within_budget``) without
encoding anything again.
"""

from __future__ import annotations

import json
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqbatch.llm.common import slices

#: Words whose tables a worker keeps before it starts afresh.
KEPT_WORDS = 400_000

#: What the letters of a vocabulary entry may be: a token inside a word, or one that ends it.
INNER, FINAL = 1, 2
#: The rank of a merge that does not exist.
NEVER = 1 << 30


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(rest)}


class Table(dict):
    """Values that ``make`` gives for their keys, made once and kept up to a number of keys."""

    def __init__(self, make):
        self.make = make

    def __missing__(self, key):
        if len(self) >= KEPT_WORDS:
            self.clear()
        value = self[key] = self.make(key)
        return value


class PrefixCounter:
    """Token counts of all prefixes under a word-level byte-pair vocabulary file.

    The file's normaliser composes characters (NFC) and lower-cases them, and
    its words end with a mark of their own.  Prefixes are those of the composed
    text; white space adds no token.  Special strings inside a text count as
    one token, as the tokenizer library does by default; a prefix that ends
    inside one has its own count and that of the cut string.

    Counts are held as changes: one signed byte per code point.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.end = model["end_of_word_suffix"]
        self.kinds: dict[str, int] = {}
        for token in model["vocab"]:
            final = token.endswith(self.end) and token != self.end
            token = token.removesuffix(self.end) if final else token
            for n in range(1, len(token)):
                self.kinds.setdefault(token[:n], 0)
            self.kinds[token] = self.kinds.get(token, 0) | (FINAL if final else INNER)
        self.ranks = {tuple(pair): rank for rank, pair in enumerate(model["merges"])}
        self.words = regex.compile(split).findall
        special = [t["content"] for t in spec["added_tokens"]]
        self.special = set(special)
        self.specials = regex.compile("(" + "|".join(map(regex.escape, special)) + ")").split
        self.letters = byte_letters()
        self.token_edges = Table(self.edges)
        self.apart: defaultdict[str, dict[str, bool]] = defaultdict(dict)
        self.word_steps = Table(self.steps)
        self.chunk_steps = Table(lambda chunk: b"".join(map(self.word_steps.__getitem__, self.words(chunk))))

    def edges(self, token: str) -> tuple[list, list] | None:
        """The first and the last symbol of a token while it is put together, each
        with the rank of the merge that ends it; None if its letters encode otherwise."""
        end = self.end if token.endswith(self.end) and token != self.end else ""
        symbols = list(token.removesuffix(end))
        symbols[-1] += end
        firsts, lasts = [], []
        while len(symbols) > 1:
            found = [self.ranks.get(pair, NEVER) for pair in zip(symbols, symbols[1:])]
            rank = min(found)
            if rank == NEVER:
                return None
            at = found.index(rank)
            if at == 0:
                firsts.append((symbols[0], rank))
            if at == len(symbols) - 2:
                lasts.append((symbols[-1], rank))
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
        return [*firsts, (token, NEVER)], [*lasts, (token, NEVER)]

    def stay_apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring tokens are what their joint text encodes to.

        Merges go by rank, so the symbols at the border change in a known order;
        the tokens join if a merge across the border comes before the next change.
        """
        after = self.token_edges[right]
        if not left or not after:
            return bool(after)
        lasts, firsts = self.token_edges[left][1], after[0]
        i = j = 0
        while True:
            (last, last_ends), (first, first_ends) = lasts[i], firsts[j]
            across = self.ranks.get((last, first), NEVER)
            if across < last_ends and across <= first_ends:
                return False
            if last_ends == first_ends == NEVER:
                return True
            if last_ends <= first_ends:
                i += 1
            else:
                j += 1

    def counts(self, word: str) -> list[int]:
        """Token counts of the prefixes of one word, by code point."""
        if word.isascii() and word.isprintable():
            text, ends = word, range(1, len(word) + 1)
        else:
            coded = [letter.encode() for letter in word]
            text, ends = "".join(self.letters[b] for b in b"".join(coded)), accumulate(map(len, coded))
        size, end, kinds = len(text), self.end, self.kinds
        last, inner, whole = [""] + [None] * size, [0] * (size + 1), [0] * (size + 1)
        for start in range(size):
            before = last[start]
            fits = self.apart[before]
            for stop in range(start + 1, size + 1):
                token = text[start:stop]
                kind = kinds.get(token)
                if kind is None:
                    break
                if kind & INNER and last[stop] is None:
                    fit = fits.get(token)
                    if fit is None:
                        fit = fits[token] = self.stay_apart(before, token)
                    if fit:
                        last[stop], inner[stop] = token, inner[start] + 1
                if kind & FINAL and not whole[stop]:
                    token += end
                    fit = fits.get(token)
                    if fit is None:
                        fit = fits[token] = self.stay_apart(before, token)
                    if fit:
                        whole[stop] = inner[start] + 1
        return [whole[stop] for stop in ends]

    def steps(self, word: str) -> bytes:
        """How the token count changes at each code point of one word."""
        counts = self.counts(word)
        if len(word) == 3 and word[0] == "'" and word[1].isalpha():
            counts[1] = 2  # cut inside, the contraction is no longer one word
        return bytes((now - before) & 255 for before, now in zip([0, *counts], counts))

    def ordinary(self, text: str) -> bytes:
        """Changes for a text without special strings."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        if not any(mark in text for mark in "\x1c\x1d\x1e\x1f"):  # white space to str.split only
            found = b"\0".join(map(self.chunk_steps.__getitem__, text.split()))
            if len(found) == len(text):
                return found
        found, at = [], 0
        for word in self.words(text):
            begin = text.index(word, at)
            found += [bytes(begin - at), self.word_steps[word]]
            at = begin + len(word)
        return b"".join(found) + bytes(len(text) - at)

    def text(self, text: str) -> bytes:
        """How the token count changes at each code point of a whole text."""
        if not any(special in text for special in self.special):
            return self.ordinary(text)
        found = []
        for part in self.specials(text):
            steps = self.ordinary(part[:-1] if part in self.special else part)
            found.append(steps + bytes([(1 - total(steps)) & 255]) if part in self.special else steps)
        return b"".join(found)


def total(steps: bytes) -> int:
    """The token count after all of ``steps``."""
    return int(np.frombuffer(steps, np.int8).sum(dtype=np.int64))


@cache
def prefix_counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def prefix_token_counts(docs: DataFrame, vocabulary: str, id_column: str = "doc_id",
                        text_column: str = "text") -> DataFrame:
    """Per row: id, n_bytes (UTF-8), n_tokens, and prefix_steps.

    ``prefix_steps`` holds one signed byte per code point of the composed text,
    by which the token count changes there; its running sum is the exact token
    count of every prefix.  A null text counts as empty.  Repeated rows give
    repeated results; other columns of ``docs`` are not read.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = prefix_counter(vocabulary)
        for batch in slices(batches, 1):
            found = [counter.text(t or "") for t in batch.column(1).to_pylist()]
            yield pa.record_batch({
                id_column: batch.column(0),
                "n_bytes": pc.binary_length(batch.column(1)).fill_null(0).cast(pa.int64()),
                "n_tokens": pa.array(map(total, found), pa.int64()),
                "prefix_steps": pa.array(found, pa.binary()),
            })

    rows = docs.select(F.col(id_column), F.col(text_column).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(count, f"`{id_column}` {kind}, n_bytes long, n_tokens long, prefix_steps binary")


def within_budget(counted: DataFrame, budget: int, id_column: str = "doc_id") -> DataFrame:
    """Per row of ``prefix_token_counts``: the longest prefix of at most ``budget`` tokens, in code points."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            longest = []
            for steps in batch.column(1).to_pylist():
                fits = np.flatnonzero(np.cumsum(np.frombuffer(steps, np.int8), dtype=np.int64) <= budget)
                longest.append(int(fits[-1]) + 1 if len(fits) else 0)
            yield pa.record_batch({id_column: batch.column(0), "prefix_length": pa.array(longest, pa.int64())})

    rows = counted.select(id_column, "prefix_steps")
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{id_column}` {kind}, prefix_length long")
