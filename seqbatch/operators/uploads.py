"""Upload planning: chunk ranges per file, content types, session records,
mapping rows, and the matching of uploads back to manifest samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqbatch.functions.names import content_type
from seqbatch.functions.paths import base_name
from seqbatch.operators.ordered import minute_bucket, number_bucket, previous_value, row_position
from seqbatch.operators.samples import resolved_read_paths

# Default bytes per upload chunk.
CHUNK_SIZE = 10_000_000


def planned_count(size: Column, chunk: Column) -> Column:
    """ceil(size / chunk) in integer arithmetic; 0 for an empty file."""
    return F.when(size <= 0, F.lit(0)).otherwise(F.floor((size + chunk - 1) / chunk)).cast("int")


def chunk_plan(uploads: DataFrame) -> DataFrame:
    """One row per chunk: [start, end) byte range tiling [0, size_bytes).
    Generated by ``explode`` inside each task; no shuffle."""
    total = planned_count(F.col("size_bytes"), F.col("chunk_size"))
    with_total = uploads.select("upload_id", "size_bytes", "chunk_size", total.alias("total_chunks"))
    exploded = with_total.where(F.col("total_chunks") > 0).select(
        "upload_id", "size_bytes", "chunk_size", "total_chunks",
        F.explode(F.sequence(F.lit(0), F.col("total_chunks") - 1)).alias("chunk_index"))
    start = F.col("chunk_index").cast("bigint") * F.col("chunk_size")
    return exploded.select(
        "upload_id", F.col("chunk_index").cast("int"), start.alias("start"),
        F.least(start + F.col("chunk_size"), F.col("size_bytes")).alias("end"), "total_chunks")


def plan_mismatches(uploads: DataFrame, chunk_events: DataFrame) -> DataFrame:
    """Uploads with logged events that disagree with the plan (count, index
    range or chunk size); each logged row counts."""
    plan = uploads.select("upload_id", "size_bytes", "chunk_size",
                          planned_count(F.col("size_bytes"), F.col("chunk_size")).alias("planned_chunks"))
    ev = chunk_events.select("upload_id", "chunk_index", F.col("total_chunks").alias("logged_total"),
                             F.col("size_bytes").alias("logged_size"))
    joined = ev.join(plan, "upload_id")
    start = F.col("chunk_index").cast("bigint") * F.col("chunk_size")
    expected = F.least(start + F.col("chunk_size"), F.col("size_bytes")) - start
    bad = ((F.col("logged_total") != F.col("planned_chunks"))
           | (F.col("chunk_index") < 0) | (F.col("chunk_index") >= F.col("planned_chunks"))
           | (F.col("logged_size") != expected))
    return (joined.groupBy("upload_id", "planned_chunks")
            .agg(F.sum(F.when(bad, 1).otherwise(0)).cast("bigint").alias("bad_events"))
            .where(F.col("bad_events") > 0)
            .select("upload_id", F.col("planned_chunks").cast("int"), "bad_events"))


def content_types(uploads: DataFrame) -> DataFrame:
    return uploads.select("upload_id", content_type(F.col("file_path")).alias("content_type"))


def session_records(uploads: DataFrame) -> DataFrame:
    """Per remote batch: file names in start order, count and total bytes."""
    entry = F.struct("started_at", "upload_id", base_name(F.col("file_path")).alias("name"))
    return (uploads.groupBy("batch_id")
            .agg(F.count("*").alias("n_files"), F.sum("size_bytes").cast("bigint").alias("total_bytes"),
                 F.array_sort(F.collect_list(entry)).alias("_f"))
            .select("batch_id", "n_files", "total_bytes", F.col("_f.name").alias("files")))


def mapping_rows(uploads: DataFrame) -> DataFrame:
    """Local to remote name per (batch, sample): the name of the latest upload."""
    return (uploads.groupBy("batch_id", "sample_id")
            .agg(F.max_by("sample_name", F.struct("started_at", "upload_id")).alias("sample_name"),
                 F.count("*").alias("files")))


def positional_pairs(manifest: DataFrame, uploads: DataFrame) -> DataFrame:
    """n-th line of every manifest with the n-th upload below the manifest's
    folder (by start time); the shorter list decides the length.  Uploads meet
    folders by equality: each path is expanded into the folders above it, and
    those that hold a manifest stay."""
    within = lambda path: F.regexp_extract(path, r"(?s)^(.*/)[^/]*\z", 1)
    lines = manifest.select("manifest_path", "row_no").distinct()
    numbered = row_position(lines, ["manifest_path"], [F.col("row_no")], "n", bucket=number_bucket("row_no"))
    above = F.transform(F.sequence(F.lit(1), F.size(F.split("file_path", "/")) - 1),
                        lambda depth: F.concat(F.call_function("substring_index", F.col("file_path"), F.lit("/"), depth), F.lit("/")))
    files = (uploads.where(F.col("file_path").contains("/")).select("upload_id", "started_at", F.explode(above).alias("folder"))
             .join(lines.select(within(F.col("manifest_path")).alias("folder")).distinct(), "folder", "left_semi"))
    files = row_position(files, ["folder"], [F.col("started_at"), F.col("upload_id")], "n", bucket=minute_bucket("started_at"))
    return (numbered.withColumn("folder", within(F.col("manifest_path"))).join(files, ["folder", "n"])
            .select("manifest_path", "n", "row_no", "upload_id"))


def unsent_ranges(uploads: DataFrame, events: DataFrame) -> DataFrame:
    """Unbroken runs of chunks that were never accepted, with their byte range.

    Chunks before, between and after the accepted ones follow from the accepted
    numbers alone, so a large file that was never sent is one row, not one per chunk."""
    chunks = planned_count(F.col("size_bytes"), F.col("chunk_size"))
    planned = uploads.select("upload_id", "size_bytes", "chunk_size", chunks.alias("chunks")).where("chunks > 0")
    accepted = (events.where(F.col("status_code") < 400).select("upload_id", "chunk_index").distinct()
                .join(planned.select("upload_id", "chunks"), "upload_id").where("chunk_index >= 0 and chunk_index < chunks"))
    before = previous_value(accepted, ["upload_id"], [F.col("chunk_index")], "chunk_index", "before", bucket=number_bucket("chunk_index"))
    gaps = before.select("upload_id", (F.coalesce("before", F.lit(-1)) + 1).alias("first_chunk"), (F.col("chunk_index") - 1).alias("last_chunk"))
    last = accepted.groupBy("upload_id").agg(F.max("chunk_index").alias("last"))
    ends = planned.join(last, "upload_id", "left").select(
        "upload_id", (F.coalesce("last", F.lit(-1)) + 1).alias("first_chunk"), (F.col("chunks") - 1).alias("last_chunk"))
    start = F.col("first_chunk") * F.col("chunk_size")
    end = F.least((F.col("last_chunk") + 1) * F.col("chunk_size"), F.col("size_bytes"))
    return (gaps.unionByName(ends).where("first_chunk <= last_chunk").join(planned, "upload_id")
            .select("upload_id", F.col("first_chunk").cast("int"), F.col("last_chunk").cast("int"), start.alias("start"), end.alias("end")))


def spread_ids(uploads: DataFrame) -> DataFrame:
    """In batches with exactly two files per sample, file k (by start time)
    gets the sample at position ceil(k / 2) (samples by first start)."""
    files = row_position(uploads.select("upload_id", "batch_id", "started_at"), ["batch_id"],
                         [F.col("started_at"), F.col("upload_id")], "k", bucket=minute_bucket("started_at"))
    samples = uploads.groupBy("batch_id", "sample_id").agg(F.min("started_at").alias("first"))
    samples = row_position(samples, ["batch_id"], [F.col("first"), F.col("sample_id")], "pos",
                           bucket=minute_bucket("first"))
    sizes = uploads.groupBy("batch_id").agg(F.count("*").alias("n_files"),
                                            F.count_distinct("sample_id").alias("n_samples"))
    even = sizes.where(F.col("n_files") == 2 * F.col("n_samples")).select("batch_id")
    fk = files.join(even, "batch_id").withColumn("pos", F.ceil(F.col("k") / 2).cast("bigint"))
    return (fk.join(samples.select("batch_id", "pos", F.col("sample_id").alias("assigned_sample_id")),
                    ["batch_id", "pos"])
            .select("upload_id", "batch_id", "assigned_sample_id"))


def remote_match(uploads: DataFrame, manifest: DataFrame) -> DataFrame:
    """The manifest line of each upload: a line whose resolved reads_1 or
    reads_2 equals the upload path and whose sample name matches; the
    smallest (manifest_path, row_no) wins.  The OR-match is an equi-join on
    the exploded mate paths, not a nested loop."""
    names = manifest.select("manifest_path", "row_no", "sample_name")
    paths = resolved_read_paths(manifest).join(names, ["manifest_path", "row_no"]).select(
        "manifest_path", "row_no", F.col("resolved").alias("file_path"), "sample_name")
    matches = (uploads.select("upload_id", "file_path", "sample_name")
               .join(paths, ["file_path", "sample_name"])
               .groupBy("upload_id").agg(F.min(F.struct("manifest_path", "row_no")).alias("m")))
    out = uploads.select("upload_id").join(matches, "upload_id", "left")
    return out.select("upload_id", F.col("m.manifest_path").alias("manifest_path"),
                      F.col("m.row_no").cast("int").alias("row_no"), F.col("m").isNotNull().alias("matched"))
