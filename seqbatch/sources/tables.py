"""Landed Parquet tables of one collection folder.

Each table lives at ``<folder>/<name>.parquet``.  Some tables can hold the
same logical row more than once (a manifest line loaded twice, an event
logged twice); the loaders here return every table as stored, and the
``distinct_*`` helpers drop such copies by the table's key, which is a cheap
hash aggregate on the key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "amplicon_schemes", "host_contigs", "manifest_rows", "fastq_lines", "read_files",
    "uploads", "chunk_events", "sample_mapping", "sample_status", "sample_listings",
    "download_requests",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``; Catalyst prunes columns and
    pushes filters into the scan."""
    return spark.read.parquet(table_path(folder, name))


def distinct_manifest_rows(manifest_rows: DataFrame) -> DataFrame:
    """One row per (manifest_path, row_no): a line loaded twice is one line."""
    return manifest_rows.dropDuplicates(["manifest_path", "row_no"])


class Tables:
    """Lazy access to the tables of one folder by attribute name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name not in TABLE_NAMES:
            raise AttributeError(name)
        return read_table(self.spark, self.folder, name)

    @property
    def manifest(self) -> DataFrame:
        """Manifest rows without repeated lines."""
        return distinct_manifest_rows(self.manifest_rows)
