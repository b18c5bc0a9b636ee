"""FASTQ read operators over the line table (file_path, line_no, value).

A read is lines 4n+1 .. 4n+4 of its file.  Operators that need only one line
of each read (the header or the sequence) take that line straight from the
scan and check completeness against per-file line counts, so the large line
table is never shuffled for them.  Full records group the four lines of a
read; partial aggregation merges them inside each scan task first, so the
shuffle carries about one row per read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqbatch.functions.paths import is_fastq_name
from seqbatch.functions.shipping import ship_by_value

SLOT_HEADER, SLOT_SEQUENCE, SLOT_PLUS, SLOT_QUALITY = 0, 1, 2, 3
# Files with an incomplete last read that are sent to every task at most, a path and a number each.
CUT_FILES = 50_000


def _record_no():
    return F.floor((F.col("line_no") - 1) / 4).cast("bigint") + 1


def _slot():
    return ((F.col("line_no") - 1) % 4).cast("int")


def line_counts(fastq_lines: DataFrame) -> DataFrame:
    """Lines per file (partial counts per task, then one small shuffle)."""
    return fastq_lines.groupBy("file_path").agg(F.count("*").alias("lines"))


def line_stats(fastq_lines: DataFrame, read_files: DataFrame) -> DataFrame:
    """Per read file: lines, the four-lines-per-read rule and reads.
    Listed read files without lines count 0 lines; ``no_reads`` marks a
    listed non-empty file with no lines (unreadable)."""
    listed = read_files.where(is_fastq_name(F.col("name"))).select("path")
    paths = listed.unionByName(fastq_lines.select(F.col("file_path").alias("path"))).distinct()
    counts = line_counts(fastq_lines).withColumnRenamed("file_path", "path")
    lengths = read_files.select("path", "length")
    out = paths.join(counts, "path", "left").join(lengths, "path", "left")
    lines = F.coalesce(F.col("lines"), F.lit(0)).cast("bigint")
    multiple = (lines % 4) == 0
    return out.select(
        "path", "length", lines.alias("lines"), multiple.alias("multiple_of_4"),
        F.when(multiple, (lines / 4).cast("bigint")).alias("reads"),
        ((lines == 0) & F.coalesce(F.col("length") > 0, F.lit(False))).alias("no_reads"))


def complete_read_lines(fastq_lines: DataFrame, slot: int) -> DataFrame:
    """One chosen line of every complete read: (file_path, record_no, value).
    Only the last read of a file can lack lines, and few files have such a
    read.  These few are counted and sent to the scan, so the line table stays
    where it is; only if very many files are cut short is it joined by a shuffle."""
    lines = fastq_lines.where(_slot() == slot).select("file_path", _record_no().alias("record_no"), "value")
    cut = line_counts(fastq_lines).where(F.col("lines") % 4 != 0).select(
        "file_path", (F.floor(F.col("lines") / 4) + 1).cast("bigint").alias("record_no"))
    few = cut.limit(CUT_FILES + 1).count() <= CUT_FILES
    return lines.join(F.broadcast(cut) if few else cut, ["file_path", "record_no"], "left_anti")


def records(fastq_lines: DataFrame) -> DataFrame:
    """Group the four lines of every complete read into one row."""
    slot, rec = _slot(), _record_no()
    grouped = (fastq_lines.groupBy(F.col("file_path"), rec.alias("record_no"))
               .agg(F.max(F.when(slot == SLOT_HEADER, F.col("value"))).alias("header"),
                    F.max(F.when(slot == SLOT_SEQUENCE, F.col("value"))).alias("sequence"),
                    F.max(F.when(slot == SLOT_PLUS, F.col("value"))).alias("plus"),
                    F.max(F.when(slot == SLOT_QUALITY, F.col("value"))).alias("quality"),
                    F.count("*").alias("_n")))
    return grouped.where(F.col("_n") == 4).drop("_n")


def _strip_cr(c):
    return F.regexp_replace(c, r"\r\z", "")


def malformed(fastq_lines: DataFrame) -> DataFrame:
    """Reads breaking the record form (after removing one trailing CR), and
    files whose line count is not a multiple of four ('truncated')."""
    r = records(fastq_lines).select(
        "file_path", "record_no", _strip_cr(F.col("header")).alias("h"),
        _strip_cr(F.col("sequence")).alias("s"), _strip_cr(F.col("plus")).alias("p"),
        _strip_cr(F.col("quality")).alias("q"))
    problems = F.array(
        F.when(~F.col("h").startswith("@"), F.lit("header")),
        F.when(~F.col("p").startswith("+"), F.lit("plus")),
        F.when((F.length("s") == 0) | F.col("s").rlike("(?i)[^ACGTN]"), F.lit("bases")),
        F.when(F.length("q") != F.length("s"), F.lit("length")),
    )
    per_read = (r.select("file_path", "record_no", F.explode(F.array_compact(problems)).alias("problem")))
    truncated = (line_counts(fastq_lines).where(F.col("lines") % 4 != 0)
                 .select("file_path", F.lit(None).cast("bigint").alias("record_no"),
                         F.lit("truncated").alias("problem")))
    return per_read.unionByName(truncated)


def renamed_headers(fastq_lines: DataFrame) -> DataFrame:
    """Identifying headers replaced by '@' + read number; read n of each
    mate file gets the same header."""
    heads = complete_read_lines(fastq_lines, SLOT_HEADER)
    return heads.select("file_path", "record_no", F.col("value").alias("old_header"),
                        F.concat(F.lit("@"), F.col("record_no").cast("string")).alias("new_header"))


def _sha256_of_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Feed each file's lines, in order, into one SHA-256.  Rows arrive
    sorted by (file_path, line_no) and a file may span several Arrow
    batches, so memory stays at one batch whatever the file size; each run
    of one file inside a batch is hashed with a single update."""
    current, digest, size = None, None, 0
    for pdf in batches:
        done = []
        paths = pdf["file_path"]
        values = paths.to_numpy()
        starts = [0, *(np.flatnonzero(values[1:] != values[:-1]) + 1).tolist(), len(pdf)]
        for a, b in zip(starts[:-1], starts[1:]):
            if a == b:
                continue
            path = paths.iat[a]
            if path != current:
                if current is not None:
                    done.append((current, size, digest.hexdigest()))
                current, digest, size = path, hashlib.sha256(), 0
            data = ("\n".join(pdf["value"].iloc[a:b]) + "\n").encode("utf-8")
            digest.update(data)
            size += len(data)
        if done:
            yield pd.DataFrame(done, columns=["file_path", "n_bytes", "sha256"])
    if current is not None:
        yield pd.DataFrame([(current, size, digest.hexdigest())], columns=["file_path", "n_bytes", "sha256"])


def checksums(fastq_lines: DataFrame) -> DataFrame:
    """SHA-256 of each plain (not .gz) read file rebuilt from its lines."""
    return text_checksums(fastq_lines.where(~F.col("file_path").endswith(".gz")))


def text_checksums(fastq_lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """SHA-256 and size of the text of each read file, its lines each
    followed by '\\n'.  SHA-256 is sequential within a file, so each file is
    hashed by one task streaming its sorted lines; files are spread by hash
    over tasks."""
    spark = fastq_lines.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = fastq_lines.select("file_path", "line_no", "value").repartition(n, "file_path").sortWithinPartitions("file_path", "line_no")
    return ordered.mapInPandas(_sha256_of_files, "file_path string, n_bytes bigint, sha256 string")


ship_by_value(__name__)
