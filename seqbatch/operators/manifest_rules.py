"""Manifest validation rules.

Every row rule returns the failing manifest lines as
``(manifest_path, row_no, value)`` (plus ``mate`` for per-file rules) and
every batch rule the failing batches; a clean manifest gives no rows.  All
rules are column predicates or grouped aggregates over the manifest, so a
whole collection of manifests is checked in one pass.  Null is a value of
its own throughout: a column absent from a manifest file is null, a blank
field is ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqbatch.functions.names import CONTROLS, ORGANISMS, PLATFORMS
from seqbatch.functions.paths import FASTQ_NAME_PATTERN, base_name, is_blank, resolve_against

KEY = ["manifest_path", "row_no"]

# Order in which rules are checked: row rules per row, then batch rules.
ROW_RULE_ORDER = (
    "instrument_platform", "collection_date", "country", "specimen_organism", "sample_name",
    "control", "ont_reads_2",
)
FILE_RULE_ORDER = ("not_a_file", "empty_file", "extension")
LAST_ROW_RULE = "same_reads"
BATCH_RULE_ORDER = (
    "dup_sample_name", "dup_reads_1", "dup_reads_2", "one_platform", "one_scheme",
    "no_scheme_for_myco",
)


def _failing(manifest: DataFrame, broken: Column, value: Column | None) -> DataFrame:
    cols = [F.col("manifest_path"), F.col("row_no")]
    if value is not None:
        cols.append(value.alias("value"))
    return manifest.where(broken).select(*cols)


def bad_sample_name(manifest: DataFrame) -> DataFrame:
    """Sample name missing or empty; spaces-only and non-ASCII names pass."""
    return _failing(manifest, F.col("sample_name").isNull() | (F.length("sample_name") == 0), None)


def bad_control(manifest: DataFrame) -> DataFrame:
    """Control not exactly 'positive', 'negative' or ''; an absent column fails."""
    c = F.col("control")
    return _failing(manifest, c.isNull() | ~c.isin(*CONTROLS), c)


def bad_country(manifest: DataFrame) -> DataFrame:
    """Country not exactly three characters long (membership is not checked)."""
    c = F.col("country")
    return _failing(manifest, c.isNull() | (F.length(c) != 3), c)


def valid_date_text(text: Column) -> Column:
    """yyyy-MM-dd naming a real Gregorian date, with nothing around it."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.coalesce(
        text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
        & parsed.isNotNull()
        & (F.date_format(parsed, "yyyy-MM-dd") == text),
        F.lit(False),
    )


def bad_collection_date(manifest: DataFrame) -> DataFrame:
    c = F.col("collection_date")
    return _failing(manifest, ~valid_date_text(c), c)


def bad_instrument_platform(manifest: DataFrame) -> DataFrame:
    c = F.col("instrument_platform")
    return _failing(manifest, c.isNull() | ~c.isin(*PLATFORMS), c)


def bad_specimen_organism(manifest: DataFrame) -> DataFrame:
    """Organism given but not an accepted one; an absent column means the
    default organism and passes, a blank fails."""
    c = F.col("specimen_organism")
    return _failing(manifest, c.isNotNull() & ~c.isin(*ORGANISMS), c)


def read_paths(manifest: DataFrame) -> DataFrame:
    """Both read paths of each line as rows (manifest_path, row_no, mate,
    written, resolved) with the platform carried along."""
    mates = F.explode(F.array(
        F.struct(F.lit(1).alias("mate"), F.col("reads_1").alias("written")),
        F.struct(F.lit(2).alias("mate"), F.col("reads_2").alias("written")),
    ))
    return (manifest.select("manifest_path", "row_no", "instrument_platform", mates.alias("m"))
            .select("manifest_path", "row_no", "instrument_platform",
                    F.col("m.mate").alias("mate"), F.col("m.written").alias("written"))
            .withColumn("resolved", resolve_against(F.col("manifest_path"), F.col("written"))))


def bad_extension(manifest: DataFrame) -> DataFrame:
    """reads_1 always and a non-blank reads_2 must end with a FASTQ
    extension (case-sensitive); a null reads_1 fails with a null value."""
    paths = read_paths(manifest)
    checked = paths.where((F.col("mate") == 1) | ~is_blank(F.col("written")))
    broken = F.coalesce(~F.col("written").rlike(FASTQ_NAME_PATTERN), F.lit(True))
    return checked.where(broken).select("manifest_path", "row_no", "mate",
                                        F.col("written").alias("value"))


def same_reads(manifest: DataFrame) -> DataFrame:
    """Both mates name the same text."""
    r1, r2 = F.col("reads_1"), F.col("reads_2")
    return _failing(manifest, r1.isNotNull() & r2.isNotNull() & (r1 == r2), r1)


def _listed(paths: DataFrame, read_files: DataFrame, how: str) -> DataFrame:
    listing = read_files.select(F.col("path").alias("resolved"), F.col("length"))
    return paths.join(listing, "resolved", how)


def ont_with_reads_2(manifest: DataFrame, read_files: DataFrame) -> DataFrame:
    """An ONT line whose non-blank reads_2 resolves to an existing file."""
    paths = read_paths(manifest).where(
        (F.col("mate") == 2) & (F.col("instrument_platform") == "ont") & ~is_blank(F.col("written")))
    return (_listed(paths, read_files, "inner")
            .select("manifest_path", "row_no", F.col("resolved").alias("value")))


def needed_read_files(manifest: DataFrame) -> DataFrame:
    """Files a line needs to exist: reads_1 always, reads_2 of Illumina
    lines when the column is present (a blank resolves to the folder)."""
    return read_paths(manifest).where(
        (F.col("mate") == 1)
        | ((F.col("instrument_platform") == "illumina") & F.col("written").isNotNull()))


def missing_or_empty_files(manifest: DataFrame, read_files: DataFrame) -> DataFrame:
    """Needed files absent from the listing ('not_a_file') or of length 0
    ('empty_file')."""
    checked = _listed(needed_read_files(manifest), read_files, "left")
    rule = (F.when(F.col("length").isNull(), F.lit("not_a_file"))
            .when(F.col("length") == 0, F.lit("empty_file")))
    return (checked.withColumn("rule_id", rule).where(F.col("rule_id").isNotNull())
            .select("manifest_path", "row_no", "mate", F.col("resolved").alias("path"), "rule_id"))


def unknown_schemes(manifest: DataFrame, amplicon_schemes: DataFrame) -> DataFrame:
    """A given scheme that is not an allowed (listed, not retired) name.
    The scheme list is a fixed reference table, a few rows."""
    allowed = (amplicon_schemes.where(~F.col("retired") & F.col("scheme_name").isNotNull())
               .select(F.col("scheme_name").alias("amplicon_scheme")).distinct())
    given = manifest.where(~is_blank(F.col("amplicon_scheme")))
    return (given.join(F.broadcast(allowed), "amplicon_scheme", "left_anti")
            .select("manifest_path", "row_no", F.col("amplicon_scheme").alias("value")))


def allowed_schemes(amplicon_schemes: DataFrame) -> DataFrame:
    return (amplicon_schemes.where(F.col("scheme_name").isNotNull() & ~F.col("retired"))
            .select("scheme_name", "specimen_organism"))


def duplicate_sample_names(manifest: DataFrame) -> DataFrame:
    """Non-null names on two or more lines of one manifest."""
    return (manifest.where(F.col("sample_name").isNotNull())
            .groupBy("manifest_path", "sample_name")
            .agg(F.count_distinct("row_no").alias("occurrences"))
            .where(F.col("occurrences") > 1))


def duplicate_read_names(manifest: DataFrame) -> DataFrame:
    """Base names of mate 1 (or of non-blank mate 2) paths used on two or
    more lines of one manifest; mates are not compared with each other."""
    paths = read_paths(manifest).where(
        F.col("written").isNotNull() & ((F.col("mate") == 1) | (F.col("written") != "")))
    return (paths.withColumn("base_name", base_name(F.col("written")))
            .groupBy("manifest_path", "mate", "base_name")
            .agg(F.count_distinct("row_no").alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .withColumn("rule_id", F.concat(F.lit("dup_reads_"), F.col("mate").cast("string"))))


def platform_count(manifest: DataFrame) -> DataFrame:
    """Batches whose lines do not carry exactly one platform (null counts)."""
    p = F.col("instrument_platform")
    return (manifest.groupBy("manifest_path")
            .agg(F.count_distinct(F.struct(p)).alias("n_platforms"),
                 F.array_sort(F.collect_set(p)).alias("platforms"))
            .where(F.col("n_platforms") != 1))


def scheme_count(manifest: DataFrame) -> DataFrame:
    """Batches with two or more schemes; null and '' are distinct values."""
    return (manifest.groupBy("manifest_path")
            .agg(F.count_distinct(F.struct(F.col("amplicon_scheme"))).alias("n_schemes"))
            .where(F.col("n_schemes") >= 2))


def scheme_with_mycobacteria(manifest: DataFrame) -> DataFrame:
    """Batches giving a scheme (blank counts) while holding mycobacteria
    samples (a null organism is the default mycobacteria)."""
    org = F.col("specimen_organism")
    return (manifest.groupBy("manifest_path")
            .agg(F.bool_or(F.col("amplicon_scheme").isNotNull()).alias("has_scheme"),
                 F.bool_or(org.isNull() | (org == "mycobacteria")).alias("has_myco"))
            .where(F.col("has_scheme") & F.col("has_myco"))
            .select("manifest_path"))


def _field_checks() -> list[tuple[str, Column, Column | None]]:
    """(rule_id, broken, detail) of the per-line field rules in checking order."""
    c = F.col
    return [
        ("instrument_platform", c("instrument_platform").isNull() | ~c("instrument_platform").isin(*PLATFORMS),
         c("instrument_platform")),
        ("collection_date", ~valid_date_text(c("collection_date")), c("collection_date")),
        ("country", c("country").isNull() | (F.length("country") != 3), c("country")),
        ("specimen_organism", c("specimen_organism").isNotNull() & ~c("specimen_organism").isin(*ORGANISMS),
         c("specimen_organism")),
        ("sample_name", c("sample_name").isNull() | (F.length("sample_name") == 0), None),
        ("control", c("control").isNull() | ~c("control").isin(*CONTROLS), c("control")),
    ]


def row_failures(manifest: DataFrame, read_files: DataFrame) -> DataFrame:
    """All row and file rule failures as (manifest_path, row_no, mate,
    rule_id, detail, rule_rank); rule_rank orders them as they are checked
    (row by row; within a row fields, ONT mate, mate 1 files, mate 2 files,
    then equal mates).  Field rules are one projection over the manifest;
    file rules one join of the exploded read paths with the listing."""
    null_str = F.lit(None).cast("string")
    fields = [F.when(broken, F.struct(F.lit(rule).alias("rule_id"), (detail if detail is not None else null_str)
                                      .cast("string").alias("detail"), F.lit(i).alias("rule_rank")))
              for i, (rule, broken, detail) in enumerate(_field_checks())]
    same_rank = len(ROW_RULE_ORDER) + 2 * len(FILE_RULE_ORDER)
    r1, r2 = F.col("reads_1"), F.col("reads_2")
    fields.append(F.when(r1.isNotNull() & r2.isNotNull() & (r1 == r2),
                         F.struct(F.lit(LAST_ROW_RULE).alias("rule_id"), r1.alias("detail"),
                                  F.lit(same_rank).alias("rule_rank"))))
    per_line = (manifest.select("manifest_path", "row_no", F.explode(F.array_compact(F.array(*fields))).alias("f"))
                .select("manifest_path", "row_no", F.lit(None).cast("int").alias("mate"), "f.*"))

    listing = read_files.select(F.col("path").alias("resolved"), "length", F.lit(True).alias("_listed"))
    paths = read_paths(manifest).join(listing, "resolved", "left")
    mate, written, platform = F.col("mate"), F.col("written"), F.col("instrument_platform")
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    needed = (mate == 1) | ((platform == "illumina") & written.isNotNull())
    base = len(ROW_RULE_ORDER)
    file_rank = base + (mate - 1) * len(FILE_RULE_ORDER)
    path_checks = F.array(
        F.when((mate == 2) & (platform == "ont") & ~is_blank(written) & listed,
               F.struct(F.lit("ont_reads_2").alias("rule_id"), F.col("resolved").alias("detail"),
                        F.lit(ROW_RULE_ORDER.index("ont_reads_2")).alias("rule_rank"))),
        F.when(needed & ~listed, F.struct(F.lit("not_a_file").alias("rule_id"), F.col("resolved").alias("detail"),
                                          file_rank.alias("rule_rank"))),
        F.when(needed & listed & (F.col("length") == 0),
               F.struct(F.lit("empty_file").alias("rule_id"), F.col("resolved").alias("detail"),
                        (file_rank + 1).alias("rule_rank"))),
        F.when(((mate == 1) | ~is_blank(written))
               & F.coalesce(~written.rlike(FASTQ_NAME_PATTERN), F.lit(True)),
               F.struct(F.lit("extension").alias("rule_id"), written.alias("detail"),
                        (file_rank + 2).alias("rule_rank"))),
    )
    per_path = (paths.select("manifest_path", "row_no", "mate", F.explode(F.array_compact(path_checks)).alias("f"))
                .select("manifest_path", "row_no", F.col("mate").cast("int").alias("mate"), "f.*"))
    return per_line.unionByName(per_path).select(
        "manifest_path", "row_no", "mate", "rule_id", "detail", F.col("rule_rank").cast("int").alias("rule_rank"))


def batch_failures(manifest: DataFrame) -> DataFrame:
    """All batch rule failures as (manifest_path, row_no null, mate, rule_id,
    detail, rule_rank) with ranks after every row rule."""
    base = len(ROW_RULE_ORDER) + 2 * len(FILE_RULE_ORDER) + 1
    rank = {name: base + i for i, name in enumerate(BATCH_RULE_ORDER)}
    null_int = F.lit(None).cast("int")
    dups = duplicate_sample_names(manifest).select(
        "manifest_path", null_int.alias("mate"), F.lit("dup_sample_name").alias("rule_id"),
        F.col("sample_name").alias("detail"), F.lit(rank["dup_sample_name"]).alias("rule_rank"))
    reads = duplicate_read_names(manifest).select(
        "manifest_path", F.col("mate").cast("int"), "rule_id", F.col("base_name").alias("detail"),
        F.when(F.col("mate") == 1, F.lit(rank["dup_reads_1"])).otherwise(F.lit(rank["dup_reads_2"]))
        .alias("rule_rank"))
    platforms = platform_count(manifest).select(
        "manifest_path", null_int.alias("mate"), F.lit("one_platform").alias("rule_id"),
        F.array_join("platforms", ",").alias("detail"), F.lit(rank["one_platform"]).alias("rule_rank"))
    schemes = scheme_count(manifest).select(
        "manifest_path", null_int.alias("mate"), F.lit("one_scheme").alias("rule_id"),
        F.col("n_schemes").cast("string").alias("detail"), F.lit(rank["one_scheme"]).alias("rule_rank"))
    myco = scheme_with_mycobacteria(manifest).select(
        "manifest_path", null_int.alias("mate"), F.lit("no_scheme_for_myco").alias("rule_id"),
        F.lit(None).cast("string").alias("detail"), F.lit(rank["no_scheme_for_myco"]).alias("rule_rank"))
    out = _union([dups, reads, platforms, schemes, myco])
    return out.select("manifest_path", null_int.alias("row_no"), "mate", "rule_id", "detail",
                      F.col("rule_rank").cast("int").alias("rule_rank"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_failures(manifest: DataFrame, read_files: DataFrame) -> DataFrame:
    """The first broken rule of each batch in checking order, with its line,
    mate and detail: row rules by row_no and rank, batch rules only when no row
    fails."""
    cols = ["manifest_path", "row_no", "mate", "rule_id", "detail", "rule_rank"]
    failures = row_failures(manifest, read_files).select(*cols).unionByName(
        batch_failures(manifest).select(*cols))
    order = F.struct(F.col("row_no").isNull().alias("batch_level"), F.col("row_no"), F.col("rule_rank"))
    first = (failures.groupBy("manifest_path")
             .agg(F.min_by(F.struct("rule_id", "row_no", "mate", "detail"), order).alias("f")))
    return first.select("manifest_path", "f.*")


def first_error(manifest: DataFrame, read_files: DataFrame) -> DataFrame:
    """The first broken rule of each batch and the line it was found on."""
    return first_failures(manifest, read_files).select("manifest_path", "rule_id", F.col("row_no").cast("int").alias("row_no"))
