"""The chunk event stream source."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file: file stream sources watch a folder
    or a glob, so this lets one landed table be replayed as a stream."""
    head, name = os.path.split(path.rstrip("/"))
    return f"{head}/{name[:-1]}[{name[-1]}]"


def read_event_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Chunk events as a stream from a landing folder of Parquet files (or
    one Parquet file).  The schema comes from the Parquet footers, never
    from inference over the data."""
    schema = spark.read.parquet(source).schema
    is_file = source.endswith(".parquet") and not os.path.isdir(source)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(single_file_glob(source) if is_file else source)
