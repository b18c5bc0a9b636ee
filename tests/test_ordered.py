"""Sliced running totals, positions and previous values equal a plain
window over the whole key, also when one key holds most rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from seqbatch.operators.ordered import minute_bucket, number_bucket, previous_value, row_position, running_total


def _events(spark):
    base = dt.datetime(2024, 3, 1, 12, 0, 0)
    rows = []
    # One heavy key with many rows over many minutes, ties in ts broken by id.
    for i in range(3000):
        rows.append(("heavy", i, base + dt.timedelta(seconds=(i // 3) * 7), i % 5))
    for i in range(40):
        rows.append((f"light{i % 4}", 10_000 + i, base + dt.timedelta(minutes=i), 1))
    rows.append((None, 20_000, base, 2))
    return spark.createDataFrame(rows, "k string, id bigint, ts timestamp_ntz, v bigint")


def test_running_total_matches_window(spark):
    df = _events(spark)
    order = [F.col("ts"), F.col("id")]
    want = df.withColumn("want", F.sum("v").over(
        Window.partitionBy("k").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
    for bucket in (minute_bucket("ts"), None):
        got = running_total(df, ["k"], order, F.col("v"), "got", bucket=bucket, partitions=7)
        bad = got.join(want, "id").where(~F.col("got").eqNullSafe(F.col("want")))
        assert got.count() == df.count()
        assert bad.count() == 0


def test_row_position_by_number_bucket(spark):
    df = spark.range(0, 200_000).select(F.lit("f").alias("k"), (F.col("id") + 1).alias("record_no"))
    got = row_position(df, ["k"], [F.col("record_no")], "pos", bucket=number_bucket("record_no", 1000))
    assert got.where(F.col("pos") != F.col("record_no")).count() == 0


def test_previous_value_matches_lag(spark):
    df = _events(spark)
    order = [F.col("ts"), F.col("id")]
    want = df.withColumn("want", F.lag("ts").over(Window.partitionBy("k").orderBy(*order)))
    for bucket in (minute_bucket("ts"), None):
        got = previous_value(df, ["k"], order, "ts", "got", bucket=bucket, partitions=5)
        bad = got.join(want, "id").where(~F.col("got").eqNullSafe(F.col("want")))
        assert bad.count() == 0
