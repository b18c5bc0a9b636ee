"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqbatch.functions.shipping import ship_by_value
from seqbatch.session import work_path

#: White space that separates words: the space and the control characters 9 to 13.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def saved(frame: DataFrame, purpose: str) -> DataFrame:
    """Write ``frame`` to the cluster's shared folder and read it back.

    Cuts the lineage, so that later jobs neither recompute it nor depend on
    the executors that made it.
    """
    path = work_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once per row."""
    return F.transform(F.array(value), body)[0]


def slices(batches: Iterator[pa.RecordBatch], column: int, limit: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the strings of ``column`` hold about ``limit`` bytes per piece.

    A single longer row comes alone and whole.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
        start = held = 0
        for row, size in enumerate(sizes):
            if held and held + size > limit:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


ship_by_value(__name__)
