"""Manifest checks: row rules, batch rules, first error, payloads, credits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqbatch.operators import manifest_rules as R
from seqbatch.operators import samples as S
from seqbatch.operators.messages import batch_messages, lines_with_missing_fields
from seqbatch.sources.tables import Tables


def _row_rule(rule, spark: SparkSession, folder: str) -> DataFrame:
    return rule(Tables(spark, folder).manifest).select(
        "manifest_path", F.col("row_no").cast("int"), F.col("value").cast("string"))


def rule_sample_name(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose sample name is missing or empty."""
    return R.bad_sample_name(Tables(spark, folder).manifest).select("manifest_path", "row_no")


def rule_control(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose control is not 'positive', 'negative' or ''."""
    return _row_rule(R.bad_control, spark, folder)


def rule_country(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose country is not three characters long."""
    return _row_rule(R.bad_country, spark, folder)


def rule_collection_date(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose collection date is not a real yyyy-MM-dd date."""
    return _row_rule(R.bad_collection_date, spark, folder)


def rule_instrument_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose platform is not 'illumina' or 'ont'."""
    return _row_rule(R.bad_instrument_platform, spark, folder)


def rule_specimen_organism(spark: SparkSession, folder: str) -> DataFrame:
    """Lines naming an organism that is not accepted."""
    return _row_rule(R.bad_specimen_organism, spark, folder)


def rule_read_extension(spark: SparkSession, folder: str) -> DataFrame:
    """Read paths without an accepted FASTQ extension."""
    return R.bad_extension(Tables(spark, folder).manifest).select(
        "manifest_path", "row_no", F.col("mate").cast("int"), "value")


def rule_same_reads(spark: SparkSession, folder: str) -> DataFrame:
    """Lines naming one file as both mates."""
    return _row_rule(R.same_reads, spark, folder)


def rule_ont_reads_2(spark: SparkSession, folder: str) -> DataFrame:
    """ONT lines naming an existing second read file."""
    t = Tables(spark, folder)
    return R.ont_with_reads_2(t.manifest, t.read_files).select("manifest_path", "row_no", "value")


def rule_read_file_presence(spark: SparkSession, folder: str) -> DataFrame:
    """Needed read files that are missing or empty."""
    t = Tables(spark, folder)
    return R.missing_or_empty_files(t.manifest, t.read_files).select(
        "manifest_path", "row_no", F.col("mate").cast("int"), "path", "rule_id")


def unknown_amplicon_schemes(spark: SparkSession, folder: str) -> DataFrame:
    """Lines naming a scheme that is not allowed."""
    t = Tables(spark, folder)
    return R.unknown_schemes(t.manifest, t.amplicon_schemes)


def allowed_scheme_list(spark: SparkSession, folder: str) -> DataFrame:
    """Schemes a user may choose, per organism."""
    return R.allowed_schemes(Tables(spark, folder).amplicon_schemes)


def rule_duplicate_sample_names(spark: SparkSession, folder: str) -> DataFrame:
    """Sample names used on two or more lines of one manifest."""
    return R.duplicate_sample_names(Tables(spark, folder).manifest)


def rule_duplicate_read_names(spark: SparkSession, folder: str) -> DataFrame:
    """Read file base names used twice for the same mate in one manifest."""
    return R.duplicate_read_names(Tables(spark, folder).manifest).select(
        "manifest_path", F.col("mate").cast("int"), "base_name", "occurrences", "rule_id")


def rule_one_platform(spark: SparkSession, folder: str) -> DataFrame:
    """Manifests without exactly one platform."""
    return R.platform_count(Tables(spark, folder).manifest)


def rule_one_scheme(spark: SparkSession, folder: str) -> DataFrame:
    """Manifests mixing amplicon schemes."""
    return R.scheme_count(Tables(spark, folder).manifest)


def rule_scheme_for_mycobacteria(spark: SparkSession, folder: str) -> DataFrame:
    """Manifests giving a scheme while holding mycobacteria samples."""
    return R.scheme_with_mycobacteria(Tables(spark, folder).manifest)


def first_error_per_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The first broken rule of each manifest, for one-message reporting."""
    t = Tables(spark, folder)
    return R.first_error(t.manifest, t.read_files)


def batch_validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """One message per failing manifest, as the user is told."""
    t = Tables(spark, folder)
    return batch_messages(t.manifest, t.read_files, t.fastq_lines)


def malformed_manifest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest lines with fewer fields than their file's header, and the columns they lack."""
    return lines_with_missing_fields(Tables(spark, folder).manifest)


def duplicate_occurrences(spark: SparkSession, folder: str) -> DataFrame:
    """Each repeat of a sample name after its first in a manifest."""
    return S.repeat_occurrences(Tables(spark, folder).manifest)


def credits_required(spark: SparkSession, folder: str, balance: int = 1000) -> DataFrame:
    """Credits per manifest and whether the balance covers them."""
    return S.credits(Tables(spark, folder).manifest, balance)


def batch_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Batch creation record of each manifest from its first line."""
    return S.batch_records(Tables(spark, folder).manifest)


def permission_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Per-sample record for the upload permission check."""
    return S.permission_records(Tables(spark, folder).manifest)


def resolve_read_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Read paths as written and as absolute paths."""
    return S.resolved_read_paths(Tables(spark, folder).manifest).select(
        "manifest_path", "row_no", F.col("mate").cast("int"), "written", "resolved")


def active_read_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files each sample uses, with existence and size."""
    t = Tables(spark, folder)
    files = S.with_listing(S.active_files(t.manifest), t.read_files)
    return files.select("manifest_path", "row_no", F.col("mate").cast("int"), "path", "exists", "length")


def samples_to_files(spark: SparkSession, folder: str) -> DataFrame:
    """Upload file list in manifest order."""
    t = Tables(spark, folder)
    return S.files_to_upload(t.manifest, t.read_files)


# Reference SQL (DuckDB, tables as views) for the row and batch rules.
BAD_COUNTRY_ROWS_SQL = """
SELECT DISTINCT manifest_path, row_no, country AS value FROM manifest_rows
WHERE country IS NULL OR length(country) <> 3
"""

BAD_CONTROL_ROWS_SQL = """
SELECT DISTINCT manifest_path, row_no, control AS value FROM manifest_rows
WHERE control IS NULL OR control NOT IN ('positive', 'negative', '')
"""

BAD_PLATFORM_ROWS_SQL = """
SELECT DISTINCT manifest_path, row_no, instrument_platform AS value FROM manifest_rows
WHERE instrument_platform IS NULL OR instrument_platform NOT IN ('illumina', 'ont')
"""

BAD_ORGANISM_ROWS_SQL = """
SELECT DISTINCT manifest_path, row_no, specimen_organism AS value FROM manifest_rows
WHERE specimen_organism IS NOT NULL AND specimen_organism NOT IN ('mycobacteria', 'sars-cov-2')
"""

BAD_DATE_ROWS_SQL = """
SELECT DISTINCT manifest_path, row_no, collection_date AS value FROM manifest_rows
WHERE NOT coalesce(regexp_full_match(collection_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   AND strftime(try_strptime(collection_date, '%Y-%m-%d'), '%Y-%m-%d') = collection_date, false)
"""

EMPTY_SAMPLE_NAME_ROWS_SQL = """
SELECT DISTINCT manifest_path, row_no FROM manifest_rows
WHERE sample_name IS NULL OR length(sample_name) = 0
"""

SAME_READS_ROWS_SQL = """
SELECT DISTINCT manifest_path, row_no, reads_1 AS value FROM manifest_rows
WHERE reads_1 IS NOT NULL AND reads_2 IS NOT NULL AND reads_1 = reads_2
"""

DUPLICATE_SAMPLE_NAMES_SQL = """
SELECT manifest_path, sample_name, count(DISTINCT row_no) AS occurrences FROM manifest_rows
WHERE sample_name IS NOT NULL GROUP BY 1, 2 HAVING count(DISTINCT row_no) > 1
"""

MIXED_SCHEME_BATCHES_SQL = """
SELECT manifest_path, count(DISTINCT coalesce(amplicon_scheme, chr(0) || 'null')) AS n_schemes
FROM manifest_rows GROUP BY 1 HAVING count(DISTINCT coalesce(amplicon_scheme, chr(0) || 'null')) >= 2
"""

MIXED_PLATFORM_BATCHES_SQL = """
SELECT manifest_path,
       count(DISTINCT coalesce(instrument_platform, chr(0) || 'null')) AS n_platforms,
       list_sort(list_distinct(list(instrument_platform) FILTER (WHERE instrument_platform IS NOT NULL)))
           AS platforms
FROM manifest_rows GROUP BY 1
HAVING count(DISTINCT coalesce(instrument_platform, chr(0) || 'null')) <> 1
"""

SCHEME_WITH_MYCOBACTERIA_SQL = """
SELECT manifest_path FROM manifest_rows GROUP BY 1
HAVING bool_or(amplicon_scheme IS NOT NULL)
   AND bool_or(specimen_organism IS NULL OR specimen_organism = 'mycobacteria')
"""

UNKNOWN_SCHEME_ROWS_SQL = """
SELECT DISTINCT m.manifest_path, m.row_no, m.amplicon_scheme AS value FROM manifest_rows m
WHERE m.amplicon_scheme IS NOT NULL AND m.amplicon_scheme <> ''
  AND m.amplicon_scheme NOT IN (SELECT scheme_name FROM amplicon_schemes WHERE NOT retired)
"""

CREDITS_PER_BATCH_SQL = """
WITH d AS (SELECT DISTINCT manifest_path, row_no, specimen_organism FROM manifest_rows)
SELECT manifest_path, count(*) AS samples,
       sum(CASE WHEN specimen_organism IS NULL OR specimen_organism = 'mycobacteria' THEN 10 ELSE 1 END)::BIGINT
           AS credits,
       sum(CASE WHEN specimen_organism IS NULL OR specimen_organism = 'mycobacteria' THEN 10 ELSE 1 END) <= 1000
           AS affordable
FROM d GROUP BY 1
"""

REPEATED_NAME_OCCURRENCES_SQL = """
WITH d AS (SELECT DISTINCT manifest_path, row_no, sample_name FROM manifest_rows WHERE sample_name IS NOT NULL)
SELECT manifest_path, row_no, sample_name FROM (
  SELECT *, row_number() OVER (PARTITION BY manifest_path, sample_name ORDER BY row_no) AS n FROM d) WHERE n > 1
"""

ALLOWED_SCHEMES_SQL = """
SELECT scheme_name, specimen_organism FROM amplicon_schemes WHERE scheme_name IS NOT NULL AND NOT retired
"""

BAD_EXTENSION_ROWS_SQL = """
WITH m AS (SELECT DISTINCT manifest_path, row_no, reads_1, reads_2 FROM manifest_rows),
     p AS (SELECT manifest_path, row_no, 1 AS mate, reads_1 AS value FROM m
           UNION ALL
           SELECT manifest_path, row_no, 2, reads_2 FROM m WHERE reads_2 IS NOT NULL AND reads_2 <> '')
SELECT manifest_path, row_no, mate, value FROM p
WHERE value IS NULL OR NOT regexp_matches(value, '\\.(fastq|fq)(\\.gz)?$')
"""

DUPLICATE_READ_NAMES_SQL = """
WITH m AS (SELECT DISTINCT manifest_path, row_no, reads_1, reads_2 FROM manifest_rows),
     p AS (SELECT manifest_path, row_no, 1 AS mate, reads_1 AS path FROM m WHERE reads_1 IS NOT NULL
           UNION ALL
           SELECT manifest_path, row_no, 2, reads_2 FROM m WHERE reads_2 IS NOT NULL AND reads_2 <> '')
SELECT manifest_path, mate, regexp_extract(path, '[^/]*$') AS base_name, count(DISTINCT row_no) AS occurrences,
       'dup_reads_' || mate AS rule_id
FROM p GROUP BY 1, 2, 3 HAVING count(DISTINCT row_no) >= 2
"""

BATCH_RECORDS_SQL = """
WITH f AS (SELECT *, row_number() OVER (PARTITION BY manifest_path ORDER BY row_no) AS n FROM manifest_rows)
SELECT manifest_path,
       CASE WHEN batch_name IS NULL OR batch_name IN ('', ' ') THEN 'batch_' || collection_date ELSE batch_name END
           AS batch_name,
       collection_date, instrument_platform, country, amplicon_scheme
FROM f WHERE n = 1
"""

PERMISSION_RECORDS_SQL = """
SELECT DISTINCT manifest_path, row_no, sample_name,
       CASE control WHEN 'positive' THEN true WHEN 'negative' THEN false END AS control,
       collection_date, country, subdivision, district, instrument_platform,
       coalesce(specimen_organism, 'mycobacteria') AS specimen_organism
FROM manifest_rows
"""

# Read paths of every distinct manifest line, as written and resolved against
# the manifest folder with '.', '..' and empty parts collapsed.
READ_PATHS_CTE = """
m AS (SELECT DISTINCT * FROM manifest_rows),
w AS (SELECT manifest_path, row_no, 1 AS mate, reads_1 AS written, instrument_platform FROM m
      UNION ALL
      SELECT manifest_path, row_no, 2, reads_2, instrument_platform FROM m),
r AS (SELECT *, '/' || array_to_string(list_reduce(string_split(
          CASE WHEN starts_with(written, '/') THEN written
               ELSE regexp_extract(manifest_path, '^(.*)/[^/]*$', 1) || '/' || written END, '/'),
          lambda acc, x: CASE WHEN x IN ('', '.') THEN acc WHEN x = '..' THEN acc[:-2] ELSE list_append(acc, x) END,
          []::VARCHAR[]), '/') AS resolved
      FROM w WHERE written IS NOT NULL)"""

RESOLVED_PATHS_SQL = "WITH" + READ_PATHS_CTE + """
SELECT manifest_path, row_no, mate, written, resolved FROM r WHERE written <> ''
"""

ACTIVE_FILES_SQL = "WITH" + READ_PATHS_CTE + """
SELECT r.manifest_path, r.row_no, r.mate, r.resolved AS path, f.path IS NOT NULL AS exists, f.length
FROM r LEFT JOIN read_files f ON f.path = r.resolved
WHERE r.written <> '' AND (r.mate = 1 OR r.instrument_platform = 'illumina')
"""

ONT_SECOND_READS_SQL = "WITH" + READ_PATHS_CTE + """
SELECT r.manifest_path, r.row_no, r.resolved AS value
FROM r JOIN read_files f ON f.path = r.resolved
WHERE r.mate = 2 AND r.instrument_platform = 'ont' AND r.written <> ''
"""

MISSING_OR_EMPTY_FILES_SQL = "WITH" + READ_PATHS_CTE + """
SELECT r.manifest_path, r.row_no, r.mate, r.resolved AS path,
       CASE WHEN f.path IS NULL THEN 'not_a_file' ELSE 'empty_file' END AS rule_id
FROM r LEFT JOIN read_files f ON f.path = r.resolved
WHERE (r.mate = 1 OR r.instrument_platform = 'illumina') AND (f.path IS NULL OR f.length = 0)
UNION ALL
SELECT manifest_path, row_no, 1, NULL, 'not_a_file' FROM m WHERE reads_1 IS NULL
"""

FILES_TO_UPLOAD_SQL = "WITH" + READ_PATHS_CTE + """,
     u AS (SELECT r.*, row_number() OVER (PARTITION BY r.manifest_path ORDER BY r.row_no, r.mate) AS pos
           FROM r WHERE r.mate = 1 OR (r.instrument_platform = 'illumina' AND r.written <> ''))
SELECT u.manifest_path, u.pos::INTEGER AS pos, m.sample_name, u.mate::INTEGER AS mate, u.resolved AS path,
       regexp_extract(u.resolved, '[^/]*$') AS name, f.length AS size_bytes, upper(m.control) AS control,
       coalesce(m.specimen_organism, 'mycobacteria') AS specimen_organism,
       CASE WHEN f.path IS NULL THEN 'missing' END AS error
FROM u JOIN m USING (manifest_path, row_no) LEFT JOIN read_files f ON f.path = u.resolved
"""

# The first broken rule per batch, composed from the rule statements above in
# checking order: row rules by line, then batch rules when no line fails.
FIRST_ERRORS_SQL = f"""
WITH row_fails AS (
  SELECT manifest_path, row_no, 0 AS rank, 'instrument_platform' AS rule_id FROM ({BAD_PLATFORM_ROWS_SQL})
  UNION ALL SELECT manifest_path, row_no, 1, 'collection_date' FROM ({BAD_DATE_ROWS_SQL})
  UNION ALL SELECT manifest_path, row_no, 2, 'country' FROM ({BAD_COUNTRY_ROWS_SQL})
  UNION ALL SELECT manifest_path, row_no, 3, 'specimen_organism' FROM ({BAD_ORGANISM_ROWS_SQL})
  UNION ALL SELECT manifest_path, row_no, 4, 'sample_name' FROM ({EMPTY_SAMPLE_NAME_ROWS_SQL})
  UNION ALL SELECT manifest_path, row_no, 5, 'control' FROM ({BAD_CONTROL_ROWS_SQL})
  UNION ALL SELECT manifest_path, row_no, 6, 'ont_reads_2' FROM ({ONT_SECOND_READS_SQL})
  UNION ALL SELECT manifest_path, row_no, 7 + 3 * (mate - 1) + CASE rule_id WHEN 'not_a_file' THEN 0 ELSE 1 END,
                   rule_id FROM ({MISSING_OR_EMPTY_FILES_SQL})
  UNION ALL SELECT manifest_path, row_no, 9 + 3 * (mate - 1), 'extension' FROM ({BAD_EXTENSION_ROWS_SQL})
  UNION ALL SELECT manifest_path, row_no, 13, 'same_reads' FROM ({SAME_READS_ROWS_SQL})),
batch_fails AS (
  SELECT DISTINCT manifest_path, 0 AS rank, 'dup_sample_name' AS rule_id FROM ({DUPLICATE_SAMPLE_NAMES_SQL})
  UNION ALL SELECT DISTINCT manifest_path, mate, rule_id FROM ({DUPLICATE_READ_NAMES_SQL})
  UNION ALL SELECT manifest_path, 3, 'one_platform' FROM ({MIXED_PLATFORM_BATCHES_SQL})
  UNION ALL SELECT manifest_path, 4, 'one_scheme' FROM ({MIXED_SCHEME_BATCHES_SQL})
  UNION ALL SELECT manifest_path, 5, 'no_scheme_for_myco' FROM ({SCHEME_WITH_MYCOBACTERIA_SQL})),
row_first AS (
  SELECT manifest_path, arg_min(rule_id, (row_no, rank)) AS rule_id, min(row_no) AS row_no
  FROM row_fails GROUP BY 1)
SELECT manifest_path, rule_id, row_no::INTEGER AS row_no FROM row_first
UNION ALL
SELECT manifest_path, arg_min(rule_id, rank), NULL FROM batch_fails
WHERE manifest_path NOT IN (SELECT manifest_path FROM row_first) GROUP BY 1
"""
