"""Removal of word passages that an earlier document already has.

Fixed-block anchors find them.  Every document is cut into non-overlapping blocks
of words, which are indexed; every rolling window of a block's length probes the
index.  Whatever two documents share over ``LENGTH`` words holds a whole block of
one of them, so no shared passage is missed.  Hits are extended to all windows of
``LENGTH`` words around them, and these are compared exactly (by 64-bit hashes)
to find the first document that has each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqbatch.llm.common import saved, slices
from seqbatch.llm.occurrences import PACKED, answered, bucket_count, each, known, packed

#: Words of a repeated passage at least, and of a block: any passage holds a whole block.
LENGTH = 13
BLOCK = (LENGTH + 1) // 2


def hashed_words(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolled(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of every window of ``size`` words."""
    mixed = np.full(max(len(words) - size + 1, 0), size, np.uint64)
    for n in range(size if len(mixed) else 0):
        mixed = (mixed ^ words[n:n + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed


def distinct_windows(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different windows of one document, and which of them are one of its blocks.

    A passage that fills a document, such as a padded table, is so sent once.
    """
    found, place = np.unique(windows, return_inverse=True)
    marks = np.zeros(len(found), np.uint8)
    marks[place[::BLOCK]] = 1
    return found, marks


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def covering(starts: np.ndarray, size: int, length: int) -> np.ndarray:
    """Which of ``size`` places lie in windows of ``length`` from the places marked in ``starts``."""
    edges = np.zeros(size + 1, np.int64)
    at = np.flatnonzero(starts)
    np.add.at(edges, at, 1)
    np.add.at(edges, np.minimum(at + length, size), -1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeated_passages(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, n_words, n_removed, kept_sha256 and ``kept_text`` of changed documents.

    A word goes if a window of ``LENGTH`` words around it also starts in a
    document with a smaller id; windows are judged on the input.  Kept words are
    joined by one space.  A null or short text keeps all its words; repeated rows
    with one id are one document.  Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).filter("id is not null")
    buckets = bucket_count(texts, "text", 5.5)

    def send_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = [hashed_words((t or "").encode().split()) for t in batch.column(1).to_pylist()]
            sent = [distinct_windows(rolled(w, BLOCK)) for w in words]
            sizes = [len(windows) for windows, _ in sent]
            if sum(sizes):
                windows, marks = map(np.concatenate, zip(*sent))
                rows = packed(np.repeat(batch.column(0).to_numpy(), sizes), windows, marks, buckets)
                short = pa.array([np.frombuffer(h, "u8").astype("u4").tobytes() for h in rows.column("hashes").to_pylist()], pa.binary())
                yield rows.set_column(2, "hashes", short)

    def shared_blocks(docs: np.ndarray, groups: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return ((np.bincount(groups) > 1) & (np.bincount(groups, marks) > 0))[groups] if len(groups) else groups > 0

    hits = answered(texts.mapInArrow(send_blocks, PACKED), shared_blocks, buckets, "u4")

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            ids, kept, windows = [], [], []
            for key, text, reply in each([batch]):
                words = hashed_words(text.encode().split())
                hit = known(rolled(words, BLOCK).astype("u4"), reply, "u4")
                reach = np.cumsum(np.append(0, hit))
                whole = rolled(words, LENGTH)
                inside = reach[LENGTH - BLOCK + 1:][:len(whole)] > reach[:len(whole)]
                if inside.any():
                    ids.append(key)
                    kept.append(text)
                    windows.append(np.unique(whole[inside]).tobytes())
            yield pa.record_batch({"id": pa.array(ids, pa.int64()), "text": pa.array(kept, pa.string()), "windows": pa.array(windows, pa.binary())})

    suspects = saved(texts.join(hits, "id").mapInArrow(extend, "id long, text string, windows binary"), "suspects")

    def send_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            windows = [np.frombuffer(w, "u8") for w in batch.column(1).to_pylist()]
            hashes = np.concatenate(windows) if windows else np.array([], "u8")
            if len(hashes):
                yield packed(np.repeat(batch.column(0).to_numpy(), [len(w) for w in windows]), hashes, np.zeros(len(hashes), np.uint8), buckets)

    def later(docs: np.ndarray, groups: np.ndarray, marks: np.ndarray) -> np.ndarray:
        first = np.minimum.reduceat(docs, np.flatnonzero(np.append(True, groups[1:] != groups[:-1])))
        return docs > first[groups]

    repeated = answered(suspects.select("id", "windows").mapInArrow(send_windows, PACKED), later, buckets)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            rows = []
            for key, text, reply in each([batch]):
                words = text.encode().split()
                gone = covering(known(rolled(hashed_words(words), LENGTH), reply), len(words), LENGTH)
                left = [w for w, g in zip(words, gone.tolist()) if not g]
                rows.append((key, int(gone.sum()), digest(left), b" ".join(left).decode()))
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
                                  names=["id", "removed", "digest", "kept_text"])

    changed = suspects.select("id", "text").join(repeated, "id").mapInArrow(remove, "id long, removed long, digest string, kept_text string")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            words = [(t or "").encode().split() for t in batch.column(1).to_pylist()]
            yield pa.record_batch({"id": batch.column(0), "n_words": pa.array(map(len, words), pa.int64()), "whole": pa.array(map(digest, words), pa.string())})

    return (texts.mapInArrow(describe, "id long, n_words long, whole string").join(changed, "id", "left")
            .select(F.col("id").alias(id_column), "n_words", F.coalesce("removed", F.lit(0).cast("long")).alias("n_removed"),
                    F.coalesce("digest", "whole").alias("kept_sha256"), "kept_text"))
