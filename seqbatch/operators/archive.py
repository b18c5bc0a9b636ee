"""Stored and sent bytes of read files, kept as numbered blocks, and their checksums."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqbatch.functions.shipping import ship_by_value


def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 and size per file, from blocks sorted by side, path and number.

    A file's blocks stream through one digest, so memory holds one batch whatever the file's size."""
    report = lambda file, size, digest: pa.record_batch([[value] for value in (*file, size, digest.hexdigest())], ["side", "path", "size", "sha256"])
    current, size, digest = None, 0, None
    for batch in batches:
        blocks = zip(batch["side"].to_pylist(), batch["path"].to_pylist(), batch["content"])
        for file, own in groupby(blocks, key=lambda block: block[:2]):
            if file != current:
                if digest:
                    yield report(current, size, digest)
                current, size, digest = file, 0, hashlib.sha256()
            for *_, content in own:
                data = content.as_buffer()
                digest.update(data)
                size += data.size
    if digest:
        yield report(current, size, digest)


def stored_against_sent(stored: DataFrame, sent: DataFrame) -> DataFrame:
    """Size and checksum of every file's stored and sent bytes, and whether they match.

    ``stored`` and ``sent`` hold (path, number, content); a repeated block counts once."""
    side = lambda blocks, name: blocks.dropDuplicates(["path", "number"]).select(F.lit(name).alias("side"), "path", "number", "content")
    tasks = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = (side(stored, "stored").unionByName(side(sent, "sent")).repartition(tasks, "side", "path")
              .sortWithinPartitions("side", "path", "number").select("side", "path", "content")
              .mapInArrow(digests, "side string, path string, size long, sha256 string"))
    of = lambda name, value: F.max(F.when(F.col("side") == name, F.col(value))).alias(f"{name}_{'bytes' if value == 'size' else value}")
    both = hashed.groupBy("path").agg(of("stored", "size"), of("stored", "sha256"), of("sent", "size"), of("sent", "sha256"))
    return both.withColumn("matches", F.coalesce(F.col("stored_sha256") == F.col("sent_sha256"), F.lit(False)))


ship_by_value(__name__)
