"""Running totals and row positions within a key, safe for heavy keys.

A plain ``Window.partitionBy(key).orderBy(..)`` sends every row of a key to
one task, so one upload or one read file holding a third of the data becomes
a single straggler.  These helpers cut each key into slices instead: each
(key, slice) computes its local running value with a window, a small table
of per-slice totals (one row per key and slice) gives the offset of every
slice, and a join adds it back.  The result is exact, and no task holds more
than one slice of a key.

The slice of a row must be the same wherever the rows are read, since local
values and slice totals are computed from two reads of the input.  The
caller therefore passes ``bucket``: a column computed from the row alone that
never decreases along ``order`` within a key (the minute of a timestamp, a
line number divided by a width).  Without a bucket, rows are range-partitioned
on (key, order) and the partition id is the slice; range bounds come from a
sample that can differ between two evaluations, so those sliced rows are
first written once as a reliable checkpoint in the shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seqbatch.session import checkpoint_root

_SLICE = "_slice"

# Rows per slice for numeric positions such as a line or read number.
NUMBER_BUCKET_WIDTH = 65_536


def number_bucket(col: str, width: int = NUMBER_BUCKET_WIDTH) -> Column:
    """Slice of a non-negative integer position: ``col`` div ``width``."""
    return F.floor(F.col(col) / F.lit(width)).cast("bigint")


def minute_bucket(col: str) -> Column:
    """Slice of a timestamp without time zone: its minute since the epoch."""
    micros = F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', CAST({col} AS TIMESTAMP_NTZ))")
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")


def _slices(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
            bucket: Column | None, partitions: int | None) -> DataFrame:
    if bucket is not None:
        return df.withColumn(_SLICE, bucket)
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *[F.col(k) for k in keys], *order)
    checkpoint_root(spark)
    return ranged.withColumn(_SLICE, F.spark_partition_id()).checkpoint(eager=True)


def _same_key(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    conds = [left[_SLICE] == right[_SLICE]] + [left[k].eqNullSafe(right[k]) for k in keys]
    return reduce(lambda a, b: a & b, conds)


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: Column,
                  out: str, bucket: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over the rows of the same key up to and
    including this row in ``order``.  ``order`` must be a total order within
    a key (end it with a unique column)."""
    sliced = _slices(df.withColumn("_v", value), keys, order, bucket, partitions)
    local_w = (Window.partitionBy(*keys, _SLICE).orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.withColumn("_local", F.sum("_v").over(local_w))
    totals = sliced.groupBy(*keys, _SLICE).agg(F.sum("_v").alias("_slice_total"))
    before_w = (Window.partitionBy(*keys).orderBy(_SLICE)
                .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(_SLICE, *[F.col(k).alias(f"_k_{k}") for k in keys],
                            F.coalesce(F.sum("_slice_total").over(before_w), F.lit(0)).alias("_offset"))
    offsets = offsets.withColumnsRenamed({f"_k_{k}": k for k in keys})
    joined = local.join(offsets, _same_key(local, offsets, keys), "left")
    return joined.select(
        *[local[c] for c in df.columns],
        (local["_local"] + F.coalesce(offsets["_offset"], F.lit(0))).alias(out),
    )


def row_position(df: DataFrame, keys: Sequence[str], order: Sequence[Column], out: str,
                 bucket: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1-based position of the row within its key in ``order``."""
    return running_total(df, keys, order, F.lit(1).cast("bigint"), out, bucket, partitions)


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[Column], value: str,
                   out: str, bucket: Column | None = None, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = ``value`` of the previous row of the same key in
    ``order`` (null for the first row); the first row of each slice takes the
    last value of the key in the slices before it.  ``value`` must not
    decrease along ``order`` (a timestamp ordered by time)."""
    sliced = _slices(df, keys, order, bucket, partitions)
    local_w = Window.partitionBy(*keys, _SLICE).orderBy(*order)
    local = sliced.withColumn("_lag", F.lag(value).over(local_w))
    last = sliced.groupBy(*keys, _SLICE).agg(F.max(value).alias("_slice_last"))
    before_w = (Window.partitionBy(*keys).orderBy(_SLICE)
                .rowsBetween(Window.unboundedPreceding, -1))
    carried = last.select(_SLICE, *[F.col(k).alias(f"_k_{k}") for k in keys],
                          F.max("_slice_last").over(before_w).alias("_carry"))
    carried = carried.withColumnsRenamed({f"_k_{k}": k for k in keys})
    joined = local.join(carried, _same_key(local, carried, keys), "left")
    return joined.select(*[local[c] for c in df.columns],
                         F.coalesce(local["_lag"], carried["_carry"]).alias(out))
