"""Readers for the raw files of a submission: manifest and mapping CSVs,
FASTQ read files, and folder listings.

CSV files are read by header name: Spark's CSV reader maps a given schema to
columns by position, so the header line of every file is read first, files
are grouped by their header (few distinct headers), and each group is read
with a schema in its own column order, then all groups are unioned by name.
A column absent from a file's header stays null, while a blank field in a
present column becomes "" (the CSV reader itself turns blanks into null).

FASTQ lines are numbered without moving them: rows carry no line number, so
each file split gets its offset from a small table of per-split line counts,
and the position inside a split comes from the row's id within its task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from seqbatch.functions.shipping import ship_by_value

# Columns of a sample manifest, in file order; amplicon_scheme is optional.
MANIFEST_FIELDS = (
    "batch_name", "sample_name", "reads_1", "reads_2", "control", "collection_date", "country",
    "subdivision", "district", "specimen_organism", "host_organism", "instrument_platform", "amplicon_scheme",
)
# Columns of a local to remote sample mapping file.
MAPPING_FIELDS = ("batch_name", "sample_name", "remote_sample_name", "remote_batch_name", "remote_batch_id")


def _paths(paths: str | Iterable[str]) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def file_key(path: Column) -> Column:
    """A scan's file path as a plain path: percent-decoded ('+' kept) and
    without the 'file:' scheme, so it joins with listed paths."""
    decoded = F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "^file:(//)?", "")


def _headers(spark: SparkSession, paths: list[str]) -> tuple[DataFrame, list[str]]:
    """(file, header) per file, and the distinct header lines.  Only the
    distinct headers (few) reach the driver, never the file list."""
    lines = (spark.read.text(paths)
             .select(F.col("_metadata.file_path").alias("f"), F.monotonically_increasing_id().alias("i"), "value"))
    first = lines.groupBy("f").agg(F.min_by("value", "i").alias("header"))
    return first, [r["header"] for r in first.select("header").distinct().collect()]


def _split_header(header: str) -> list[str]:
    return [c.strip().strip('"') for c in header.lstrip("\ufeff").rstrip("\r").split(",")]


def read_csv_by_header(spark: SparkSession, paths: str | Iterable[str], fields: Iterable[str],
                       path_column: str, with_malformed: bool = False) -> DataFrame:
    """Rows of header CSV files as strings, matched to ``fields`` by header
    name, with ``path_column`` (the file) and ``row_no`` (1-based data line).
    Unknown columns are ignored.  A row with fewer fields than its header
    leaves the missing trailing fields null, as a dictionary reader does;
    ``with_malformed`` adds ``malformed``: the row's field count differs
    from the header's (fields counted by commas in such a row)."""
    fields = list(fields)
    paths = _paths(paths)
    file_headers, headers = _headers(spark, paths)
    parts = []
    for header in headers:
        names = _split_header(header or "")
        schema = StructType([StructField(f"_c{i}", StringType()) for i in range(len(names))]
                            + [StructField("_corrupt", StringType())])
        raw = (spark.read.schema(schema).option("header", True).option("multiLine", True)
               .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", "_corrupt").csv(paths)
               .select(F.col("_metadata.file_path").alias("f"), F.monotonically_increasing_id().alias("_i"), "*"))
        # Every file is read with each header's schema; a semi-join on the
        # file keeps the rows of the files that have this header.  Row ids
        # are taken in the scan, before the join, so they follow the file.
        mine = file_headers.where(F.col("header").eqNullSafe(F.lit(header))).select("f")
        raw = raw.join(mine, "f", "left_semi")
        corrupt = F.col("_corrupt")
        n_fields = F.when(corrupt.isNull(), F.lit(len(names))).otherwise(F.size(F.split(corrupt, ",", -1)))
        cols = [F.when(F.lit(names.index(f)) < n_fields, F.coalesce(F.col(f"_c{names.index(f)}"), F.lit("")))
                .alias(f) if f in names else F.lit(None).cast("string").alias(f) for f in fields]
        parts.append(raw.select(file_key(F.col("f")).alias(path_column), "_i", *cols,
                                corrupt.isNotNull().alias("malformed")))
    if not parts:
        schema = ", ".join([f"{path_column} string", "row_no int"] + [f"{f} string" for f in fields]
                           + (["malformed boolean"] if with_malformed else []))
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    # One manifest is one small unsplittable file (multi-line CSV), so a
    # window per file is one task per file.
    row_no = F.row_number().over(Window.partitionBy(path_column).orderBy("_i")).cast("int")
    return rows.select(path_column, row_no.alias("row_no"), *fields, *(["malformed"] if with_malformed else []))


def read_manifests(spark: SparkSession, paths: str | Iterable[str], with_malformed: bool = False) -> DataFrame:
    """Sample manifest rows in the shape of the ``manifest_rows`` table."""
    return read_csv_by_header(spark, paths, MANIFEST_FIELDS, "manifest_path", with_malformed)


def read_mapping(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Mapping file rows in the shape of the ``sample_mapping`` table."""
    return read_csv_by_header(spark, paths, MAPPING_FIELDS, "mapping_path")


def read_fastq_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Lines of plain or gzip FASTQ files as (file_path, line_no, value).

    A split is a byte range of one file (a gzip file is one split).  The
    line number of a row is the lines of the earlier splits of its file plus
    its position in its own split; rows of a split are contiguous in one
    task, so the position is the row id minus the split's smallest id."""
    lines = spark.read.text(_paths(paths)).select(
        file_key(F.col("_metadata.file_path")).alias("file_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_i"), "value")
    splits = lines.groupBy("file_path", "_block").agg(F.count("*").alias("_n"), F.min("_i").alias("_first"))
    before = Window.partitionBy("file_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_path", "_block", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per file split (input bytes / split size), so the table stays
    # small next to the lines and every task gets it whole: lines never move.
    numbered = lines.join(F.broadcast(offsets), ["file_path", "_block"])
    return numbered.select("file_path", (F.col("_offset") + F.col("_i") - F.col("_first") + 1).alias("line_no"),
                           "value")


LISTING_SCHEMA = "path string, name string, length bigint, modified_at timestamp_ntz"


def _list_folders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Every file below each folder, empty files included (file scans skip
    those), through the Arrow file system of the folder's URI."""
    from pyarrow import fs

    for pdf in batches:
        rows = []
        for folder in pdf["folder"]:
            filesystem, root = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder)
            for info in filesystem.get_file_info(fs.FileSelector(root, recursive=True, allow_not_found=True)):
                if info.type == fs.FileType.File:
                    rows.append((info.path, info.base_name, info.size,
                                 None if info.mtime is None else pd.Timestamp(info.mtime).tz_localize(None)))
        yield pd.DataFrame(rows, columns=["path", "name", "length", "modified_at"])


def list_files(spark: SparkSession, folders: str | Iterable[str], suffix: str | None = None) -> DataFrame:
    """Listing of all files below ``folders`` in the shape of the
    ``read_files`` table; one task per folder lists it, so many folders are
    listed in parallel.  ``suffix`` keeps names ending with it."""
    folders = _paths(folders)
    todo = spark.createDataFrame([(f,) for f in folders], "folder string").repartition(max(1, len(folders)))
    listed = todo.mapInPandas(_list_folders, LISTING_SCHEMA).dropDuplicates(["path"])
    return listed.where(F.col("name").endswith(suffix)) if suffix else listed



CHECKSUM_SCHEMA = "path string, n_bytes bigint, sha256 string"
# Bytes read per step while hashing a file, bounding task memory.
HASH_BLOCK = 1 << 20


def _hash_files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    import hashlib

    from pyarrow import fs

    for pdf in batches:
        rows = []
        for path in pdf["path"]:
            filesystem, name = fs.FileSystem.from_uri(path) if "://" in path else (fs.LocalFileSystem(), path)
            digest, size = hashlib.sha256(), 0
            with filesystem.open_input_stream(name, compression=None) as f:
                while block := f.read(HASH_BLOCK):
                    digest.update(block)
                    size += len(block)
            rows.append((path, size, digest.hexdigest()))
        yield pd.DataFrame(rows, columns=["path", "n_bytes", "sha256"])


def stored_checksums(paths: DataFrame, partitions: int | None = None) -> DataFrame:
    """SHA-256 of the stored bytes of each file in ``paths`` (a ``path``
    column), gzip files as stored.  Each file is streamed in 1 MiB blocks by
    one task, files are spread over tasks by hash of the path, so the work
    is parallel across files and memory stays at one block per task."""
    n = partitions or int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (paths.select("path").distinct().repartition(n, "path")
            .mapInPandas(_hash_files, CHECKSUM_SCHEMA))


SAMPLE_STATUS_JSON_SCHEMA = "sample_id string, fetched_at timestamp_ntz, status string, payload string"
LISTING_JSON_SCHEMA = ("listing_id bigint, sample_id string, kind string, fetched_at timestamp_ntz, "
                       "files array<struct<filename: string, run_id: bigint, sample_id: string>>")


def read_sample_status(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Landed JSON lines of fetched sample records (one object per fetch,
    the raw body kept as text in ``payload``), in the shape of the
    ``sample_status`` table.  The schema is fixed, never inferred."""
    return spark.read.schema(SAMPLE_STATUS_JSON_SCHEMA).json(_paths(paths))


def read_sample_listings(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Landed JSON lines of fetched file listings per sample, in the shape of
    the ``sample_listings`` table; a missing ``files`` array stays null."""
    return spark.read.schema(LISTING_JSON_SCHEMA).json(_paths(paths))


def listed_files(listings: DataFrame) -> DataFrame:
    """One row per listed file: (listing_id, sample_id, kind, fetched_at,
    filename, run_id); listings with a null or empty array give none."""
    return listings.select("listing_id", "sample_id", "kind", "fetched_at", F.explode("files").alias("f")).select(
        "listing_id", "sample_id", "kind", "fetched_at", F.col("f.filename").alias("filename"),
        F.col("f.run_id").alias("run_id"))


ship_by_value(__name__)
