"""Per-sample operators over manifest lines: read path resolution, the files
a sample uses, the upload file list, payload records and credits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqbatch.functions.names import (
    CREDITS_MYCOBACTERIA, CREDITS_OTHER, control_flag, default_batch_name, organism_or_default,
)
from seqbatch.functions.paths import base_name, is_blank, resolve_against
from seqbatch.operators.manifest_rules import read_paths
from seqbatch.operators.ordered import number_bucket, row_position


def resolved_read_paths(manifest: DataFrame) -> DataFrame:
    """Every non-blank read path as written and as an absolute path."""
    return (read_paths(manifest).where(~is_blank(F.col("written")))
            .select("manifest_path", "row_no", "mate", "written", "resolved"))


def active_files(manifest: DataFrame, unnamed: bool = False) -> DataFrame:
    """Files a line really uses: reads_1 always, reads_2 only for Illumina
    lines with a non-blank reads_2.  Keeps sample fields for later steps.
    A line without reads_1 gives a file without path if ``unnamed`` is set."""
    mates = F.explode(F.array(
        F.struct(F.lit(1).alias("mate"), F.col("reads_1").alias("written")),
        F.struct(F.lit(2).alias("mate"),
                 F.when((F.col("instrument_platform") == "illumina") & ~is_blank(F.col("reads_2")),
                        F.col("reads_2")).alias("written")),
    ))
    return (manifest.select("manifest_path", "row_no", "sample_name", "control", "specimen_organism",
                            "instrument_platform", mates.alias("m"))
            .where(F.col("m.written").isNotNull() | (F.lit(unnamed) & (F.col("m.mate") == 1)))
            .select("manifest_path", "row_no", "sample_name", "control", "specimen_organism",
                    "instrument_platform", F.col("m.mate").alias("mate"),
                    resolve_against(F.col("manifest_path"), F.col("m.written")).alias("path")))


def with_listing(files: DataFrame, read_files: DataFrame) -> DataFrame:
    """Attach existence and length from the file listing (left join on path)."""
    listing = read_files.select("path", "length", F.lit(True).alias("_listed"))
    return (files.join(listing, "path", "left")
            .withColumn("exists", F.coalesce(F.col("_listed"), F.lit(False))).drop("_listed"))


def files_to_upload(manifest: DataFrame, read_files: DataFrame) -> DataFrame:
    """The upload file list in manifest order: two files per Illumina
    sample, one per ONT sample; files missing on disk carry an error."""
    files = with_listing(active_files(manifest, unnamed=True), read_files)
    ranked = row_position(files, ["manifest_path"], [F.col("row_no"), F.col("mate")], "pos",
                          bucket=number_bucket("row_no"))
    return ranked.select(
        "manifest_path", F.col("pos").cast("int").alias("pos"), "sample_name",
        F.col("mate").cast("int").alias("mate"), "path", base_name(F.col("path")).alias("name"),
        F.col("length").alias("size_bytes"), F.upper("control").alias("control"),
        organism_or_default(F.col("specimen_organism")).alias("specimen_organism"),
        F.when(~F.col("exists"), F.lit("missing")).alias("error"))


def permission_records(manifest: DataFrame) -> DataFrame:
    """Per-sample record sent to check upload permission."""
    return manifest.select(
        "manifest_path", "row_no", "sample_name", control_flag(F.col("control")).alias("control"),
        "collection_date", "country", "subdivision", "district", "instrument_platform",
        organism_or_default(F.col("specimen_organism")).alias("specimen_organism"))


def batch_records(manifest: DataFrame) -> DataFrame:
    """Batch creation record of each manifest, taken from its first line."""
    first = (manifest.groupBy("manifest_path")
             .agg(F.min_by(F.struct("batch_name", "collection_date", "instrument_platform", "country",
                                    "amplicon_scheme"), F.col("row_no")).alias("f")))
    return first.select(
        "manifest_path",
        default_batch_name(F.col("f.batch_name"), F.col("f.collection_date")).alias("batch_name"),
        F.col("f.collection_date").alias("collection_date"),
        F.col("f.instrument_platform").alias("instrument_platform"),
        F.col("f.country").alias("country"), F.col("f.amplicon_scheme").alias("amplicon_scheme"))


def credits(manifest: DataFrame, balance: int = 1000) -> DataFrame:
    """Credits per batch (mycobacteria or default organism costs more) and
    whether the balance covers them."""
    org = F.col("specimen_organism")
    cost = F.when(org.isNull() | (org == "mycobacteria"), F.lit(CREDITS_MYCOBACTERIA)) \
        .otherwise(F.lit(CREDITS_OTHER))
    return (manifest.groupBy("manifest_path")
            .agg(F.count("*").alias("samples"), F.sum(cost).cast("bigint").alias("credits"))
            .withColumn("affordable", F.col("credits") <= F.lit(balance)))


def repeat_occurrences(manifest: DataFrame) -> DataFrame:
    """Every occurrence of a sample name after its first in a manifest.
    Positions are counted per (manifest, name) in slices of line numbers, so
    neither a manifest nor a much-repeated name is one task."""
    named = manifest.where(F.col("sample_name").isNotNull()).select("manifest_path", "row_no", "sample_name")
    ranked = row_position(named, ["manifest_path", "sample_name"], [F.col("row_no")], "_n",
                          bucket=number_bucket("row_no"))
    return ranked.where(F.col("_n") > 1).select("manifest_path", "row_no", "sample_name")
