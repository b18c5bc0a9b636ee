"""Where hashed strings of documents occur again, found by exchanging packed hashes.

A document may hold thousands of strings, so their hashes travel as packed
arrays instead of rows: every task sorts the hashes of some documents by bucket,
and one task per bucket, of bounded size, compares what all documents have sent.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Hashes of a bucket, about.
BUCKET = 3_000_000

PACKED = "bucket int, docs binary, hashes binary, marks binary"


def packed(docs: np.ndarray, hashes: np.ndarray, marks: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Rows of ``PACKED`` from documents' 64-bit hashes with a small number each."""
    bucket = (hashes >> np.uint64(40)).astype(np.int64) % buckets
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    found, starts = np.unique(bucket[order], return_index=True)
    parts = list(zip(starts, [*starts[1:], len(order)]))
    cut = lambda values: pa.array([values[order[a:b]].tobytes() for a, b in parts], pa.binary())
    return pa.record_batch({"bucket": pa.array(found, pa.int32()), "docs": cut(docs), "hashes": cut(hashes), "marks": cut(marks)})


def split(keys: np.ndarray) -> list[tuple[int, int]]:
    """Begin and end of every run of equal keys."""
    begins = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
    return list(zip(begins, [*begins[1:], len(keys)]))


def answered(sent: DataFrame, choose: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], parts: int,
             dtype: str = "u8") -> DataFrame:
    """Per document: id and ``hashes``, the packed hashes that ``choose`` selects.

    ``choose`` gets the documents, group numbers (equal hashes, equal number) and
    marks of one bucket and returns a mask.  The replies travel packed too, for
    ``parts`` sets of documents.
    """
    joined = lambda table, name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)

    def compare(table: pa.Table) -> pa.Table:
        docs, hashes, marks = joined(table, "docs", "i8"), joined(table, "hashes", dtype), joined(table, "marks", "u1")
        order = np.argsort(hashes, kind="stable")
        docs, hashes, marks = docs[order], hashes[order], marks[order]
        chosen = choose(docs, np.cumsum(np.append(False, hashes[1:] != hashes[:-1])), marks)
        docs, hashes = docs[chosen], hashes[chosen]
        part = docs % parts
        order = np.argsort(part, kind="stable")
        cuts = split(part[order])
        return pa.table({"part": pa.array([part[order[a]] for a, _ in cuts], pa.int32()),
                         "docs": pa.array([docs[order[a:b]].tobytes() for a, b in cuts], pa.binary()),
                         "hashes": pa.array([hashes[order[a:b]].tobytes() for a, b in cuts], pa.binary())})

    def by_document(table: pa.Table) -> pa.Table:
        docs, hashes = joined(table, "docs", "i8"), joined(table, "hashes", dtype)
        order = np.argsort(docs, kind="stable")
        cuts = split(docs[order])
        return pa.table({"id": pa.array([docs[order[a]] for a, _ in cuts], pa.int64()),
                         "hashes": pa.array([hashes[order[a:b]].tobytes() for a, b in cuts], pa.binary())})

    replies = sent.groupBy("bucket").applyInArrow(compare, "part int, docs binary, hashes binary")
    return replies.groupBy("part").applyInArrow(by_document, "id long, hashes binary")


def bucket_count(docs: DataFrame, text_column: str, bytes_per_hash: float) -> int:
    """Buckets for the hashes of all texts, one per so many bytes."""
    size = docs.agg(F.sum(F.octet_length(F.col(text_column)))).first()[0] or 0
    return int(size / bytes_per_hash / BUCKET) + 1


def known(hashes: np.ndarray, reply: bytes, dtype: str = "u8") -> np.ndarray:
    """Which hashes the reply to a document names."""
    return np.isin(hashes, np.frombuffer(reply, dtype))


def each(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of record batches as tuples."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))
