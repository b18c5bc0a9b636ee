"""What a user reads about a manifest batch that cannot be uploaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqbatch.functions.paths import base_name
from seqbatch.operators.manifest_rules import first_failures, read_paths
from seqbatch.operators.reads import line_counts
from seqbatch.operators.samples import active_files


def repeats(manifest: DataFrame) -> DataFrame:
    """Per manifest and rule the names that come again after their first line, in line order."""
    names = manifest.where(F.col("sample_name").isNotNull()).select(
        "manifest_path", F.lit("dup_sample_name").alias("rule_id"), F.col("sample_name").alias("name"), "row_no")
    files = read_paths(manifest).where("written is not null and (mate = 1 or written <> '')").select(
        "manifest_path", F.concat(F.lit("dup_reads_"), "mate").alias("rule_id"), base_name(F.col("written")).alias("name"), "row_no")
    lines = names.unionByName(files).groupBy("manifest_path", "rule_id", "name").agg(F.array_sort(F.collect_set("row_no")).alias("rows"))
    again = lines.select("manifest_path", "rule_id", "name", F.explode(F.slice("rows", 2, F.greatest(F.size("rows") - 1, F.lit(0)))).alias("row_no"))
    return again.groupBy("manifest_path", "rule_id").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("row_no", "name"))).getField("name"), ", ").alias("repeats"))


def message() -> Column:
    """The message for a rule, from the failure's mate and detail, the sample's name and the repeated names."""
    mate, detail, sample = F.concat(F.lit("reads_"), "mate"), F.coalesce("detail", F.lit("")), F.coalesce("sample_name", F.lit(""))
    text = lambda *parts: F.concat(*(F.lit(p) if isinstance(p, str) else p for p in parts))
    messages = {
        "ont_reads_2": text("reads_2 must not be set to a file where instrument_platform is ont (", sample, ")"),
        "not_a_file": text(mate, " is not a valid file path: ", detail, ", does it exist?"),
        "empty_file": text(mate, " is empty in sample ", sample),
        "extension": text("Invalid file extension for ", base_name(detail), ": it must end with .fastq, .fq, .fastq.gz or .fq.gz"),
        "same_reads": text("reads_1 and reads_2 paths must be different in sample ", sample),
        "dup_sample_name": text("Found duplicate sample names: ", F.col("repeats")),
        "dup_reads_1": text("Found duplicate FASTQ filenames in reads_1: ", F.col("repeats")),
        "dup_reads_2": text("Found duplicate FASTQ filenames in reads_2: ", F.col("repeats")),
        "one_platform": F.lit("Samples within a batch must have the same instrument_platform"),
        "one_scheme": F.lit("Samples within a batch must have the same amplicon_scheme"),
        "no_scheme_for_myco": F.lit("amplicon_scheme must not and cannot be specified for mycobacteria"),
        "line_count": text("FASTQ file ", base_name(detail), " does not have a multiple of 4 lines"),
    }
    other = text(F.col("rule_id"), " is missing or not valid in sample ", sample, ": '", detail, "'")
    return reduce(lambda known, rule: F.when(F.col("rule_id") == rule, messages[rule]).otherwise(known), messages, other)


def batch_messages(manifest: DataFrame, read_files: DataFrame, fastq_lines: DataFrame) -> DataFrame:
    """One message per failing batch: its first broken rule, or else its first read file with a cut last read."""
    broken = first_failures(manifest, read_files)
    cut = line_counts(fastq_lines).where("lines % 4 <> 0").select(F.col("file_path").alias("path"))
    cut = (active_files(manifest).join(cut, "path").groupBy("manifest_path")
           .agg(F.min(F.struct("row_no", F.col("mate").cast("int").alias("mate"), F.col("path").alias("detail"))).alias("f"))
           .select("manifest_path", F.lit("line_count").alias("rule_id"), "f.*").join(broken, "manifest_path", "left_anti"))
    return (broken.unionByName(cut).join(manifest.select("manifest_path", "row_no", "sample_name"), ["manifest_path", "row_no"], "left")
            .join(repeats(manifest), ["manifest_path", "rule_id"], "left")
            .select("manifest_path", "rule_id", F.col("row_no").cast("int").alias("row_no"), message().alias("message")))


def lines_with_missing_fields(manifest: DataFrame) -> DataFrame:
    """Manifest lines that end early: fields that are null although the file's header has their column.

    A column is in a file's header if any of its lines has a value there, blank ones included."""
    columns = [c for c in manifest.columns if c not in ("manifest_path", "row_no")]
    header = manifest.groupBy("manifest_path").agg(F.array_compact(F.array(
        *(F.when(F.count(c) > 0, F.lit(c)) for c in columns))).alias("header"))
    given = F.array_compact(F.array(*(F.when(F.col(c).isNotNull(), F.lit(c)) for c in columns)))
    return (manifest.select("manifest_path", "row_no", given.alias("given")).join(header, "manifest_path")
            .select("manifest_path", "row_no", F.size("header").alias("header_fields"), F.size("given").alias("fields"),
                    F.array_except("header", "given").alias("missing")).where("fields < header_fields"))
