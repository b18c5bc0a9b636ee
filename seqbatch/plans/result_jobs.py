"""Result jobs for download requests: ids, statuses, payloads, listings,
download and input plans, status lines and unmapped samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqbatch.functions.times import zoned_times
from seqbatch.operators import results as Z
from seqbatch.session import work_path
from seqbatch.sinks.writers import write_json, write_lines
from seqbatch.sources.tables import Tables


def parse_id_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Items of every sample id list, validated and normalised."""
    return Z.id_items(Tables(spark, folder).download_requests)


def request_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that cannot be served and why."""
    t = Tables(spark, folder)
    return Z.request_problems(t.download_requests, t.sample_mapping)


def mapping_last_wins(spark: SparkSession, folder: str) -> DataFrame:
    """Remote id to local name per mapping file, last row wins."""
    return Z.latest_mapping(Tables(spark, folder).sample_mapping).drop("row_no")


def latest_sample_status(spark: SparkSession, folder: str) -> DataFrame:
    """Most recent status of every fetched sample."""
    return zoned_times(Z.latest_status(Tables(spark, folder).sample_status))


def status_from_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed fields of every fetched payload."""
    return zoned_times(Z.payload_fields(Tables(spark, folder).sample_status))


def latest_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """Files of each sample's latest run."""
    return Z.latest_listing_files(Tables(spark, folder).sample_listings)


def distinct_requested_names(spark: SparkSession, folder: str) -> DataFrame:
    """Wanted file names over all requests."""
    return Z.requested_name_counts(Tables(spark, folder).download_requests)


def unmapped_remote_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Fetched samples no mapping names, and mapped samples never fetched."""
    t = Tables(spark, folder)
    return Z.unmapped(t.sample_status, t.sample_mapping)


def _statuses(t: Tables) -> DataFrame:
    samples = Z.requested_samples(t.download_requests, t.sample_mapping)
    latest = Z.latest_status(t.sample_status).select("sample_id", "status")
    return samples.join(latest, "sample_id", "left")


def query_sample_status(spark: SparkSession, folder: str) -> DataFrame:
    """Current status of every requested sample."""
    return _statuses(Tables(spark, folder)).select("request_id", "name", "sample_id", "status")


def status_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One 'name \\t status' line per requested sample, written as text."""
    rows = _statuses(Tables(spark, folder)).select(
        "request_id", "sample_id",
        F.concat(F.col("name"), F.lit(" \t"), F.coalesce(F.col("status"), F.lit("None"))).alias("line"))
    out = out or work_path(spark, "status-lines")
    rows.write.mode("errorifexists").parquet(f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    write_lines(written, "line", f"{out}/text")
    return written


def query_sample_metadata(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Raw latest record of every requested sample, keyed by name; also
    written as one JSON object per request."""
    t = Tables(spark, folder)
    samples = Z.requested_samples(t.download_requests, t.sample_mapping)
    best = (samples.groupBy("request_id", "name")
            .agg(F.max_by("sample_id", F.coalesce("map_row", F.lit(-1))).alias("sample_id")))
    rows = best.join(Z.latest_payload(t.sample_status), "sample_id", "left").select(
        "request_id", "name", "sample_id", "payload")
    out = out or work_path(spark, "metadata")
    rows.write.mode("errorifexists").parquet(f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    # A request names the samples of one id list or one mapping file (one
    # upload batch), so one request's object is small.
    per_request = written.groupBy("request_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "payload"))).alias("samples"))
    write_json(per_request, f"{out}/json")
    return written


def _plan_inputs(t: Tables):
    return (t.download_requests, Z.requested_samples(t.download_requests, t.sample_mapping),
            Z.latest_listing_files(t.sample_listings))


def samples_without_results(spark: SparkSession, folder: str) -> DataFrame:
    """Requested samples that have no result files, whatever names were asked for."""
    t = Tables(spark, folder)
    return Z.without_results(Z.requested_samples(t.download_requests, t.sample_mapping), t.sample_listings)


def download_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Files to fetch for each request, with target names."""
    return Z.download_files(*_plan_inputs(Tables(spark, folder)))


def skipped_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Requested (sample, name) pairs with no file in the latest run."""
    return Z.skipped(*_plan_inputs(Tables(spark, folder)))


def input_file_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Input files to fetch and their colliding target names."""
    return Z.input_targets(*_plan_inputs(Tables(spark, folder)))


ID_ITEMS_SQL = """
WITH i AS (SELECT DISTINCT request_id, unnest(string_split(regexp_replace(sample_ids, '^,+|,+$', '', 'g'), ','))
           AS item FROM download_requests WHERE sample_ids IS NOT NULL),
     d AS (SELECT *, replace(regexp_replace(regexp_replace(item, '^(?i)urn:uuid:', ''), '^\\{(.*)\\}$', '\\1'),
                     '-', '') AS digits FROM i)
SELECT request_id, item, coalesce(regexp_full_match(digits, '[0-9a-fA-F]{32}'), false) AS valid,
       CASE WHEN regexp_full_match(digits, '[0-9a-fA-F]{32}') THEN
         lower(substr(digits, 1, 8) || '-' || substr(digits, 9, 4) || '-' || substr(digits, 13, 4) || '-' ||
               substr(digits, 17, 4) || '-' || substr(digits, 21, 12)) END AS normalised
FROM d
"""

LATEST_STATUS_SQL = """
WITH r AS (SELECT sample_id, fetched_at, status,
                  row_number() OVER (PARTITION BY sample_id ORDER BY fetched_at DESC, status IS NOT NULL DESC) AS n
           FROM sample_status),
     c AS (SELECT sample_id, count(DISTINCT fetched_at) AS fetches FROM sample_status GROUP BY 1)
SELECT r.sample_id, r.fetched_at, r.status, c.fetches FROM r JOIN c USING (sample_id) WHERE r.n = 1
"""

LATEST_RUN_FILES_SQL = """
WITH r AS (SELECT sample_id, kind, files,
                  row_number() OVER (PARTITION BY sample_id, kind ORDER BY fetched_at DESC, listing_id DESC) AS n
           FROM sample_listings),
     l AS (SELECT sample_id, kind, files FROM r WHERE n = 1),
     f AS (SELECT sample_id, kind, unnest(files, recursive := true) FROM l),
     m AS (SELECT sample_id, kind, max(run_id) AS top FROM f GROUP BY 1, 2)
SELECT DISTINCT f.sample_id, f.kind, f.filename, f.run_id FROM f JOIN m USING (sample_id, kind) WHERE f.run_id = m.top
"""

MAPPING_LAST_WINS_SQL = """
SELECT mapping_path, remote_sample_name, arg_max(sample_name, row_no) AS sample_name,
       arg_max(batch_name, row_no) AS batch_name
FROM sample_mapping GROUP BY 1, 2
"""

UNMAPPED_SQL = """
SELECT DISTINCT sample_id, 'unmapped' AS side FROM sample_status
WHERE sample_id NOT IN (SELECT remote_sample_name FROM sample_mapping)
UNION ALL
SELECT DISTINCT remote_sample_name, 'unfetched' FROM sample_mapping
WHERE remote_sample_name NOT IN (SELECT sample_id FROM sample_status)
"""

REQUESTED_NAME_COUNTS_SQL = """
WITH w AS (SELECT DISTINCT request_id, unnest(string_split(filenames, ',')) AS name
           FROM download_requests WHERE filenames IS NOT NULL)
SELECT name, count(*) AS requests FROM w WHERE name <> '' GROUP BY 1
"""

REQUEST_ERRORS_SQL = """
WITH i AS (SELECT DISTINCT request_id, unnest(string_split(regexp_replace(sample_ids, '^,+|,+$', '', 'g'), ','))
           AS item FROM download_requests WHERE sample_ids IS NOT NULL),
     d AS (SELECT request_id, replace(regexp_replace(regexp_replace(item, '^(?i)urn:uuid:', ''),
                                                     '^\\{(.*)\\}$', '\\1'), '-', '') AS digits FROM i)
SELECT DISTINCT request_id, 'bad_id' AS error FROM d
WHERE NOT coalesce(regexp_full_match(digits, '[0-9a-fA-F]{32}'), false)
UNION ALL
SELECT request_id, 'no_input' FROM download_requests WHERE sample_ids IS NULL AND mapping_path IS NULL
UNION ALL
SELECT request_id, 'unknown_mapping' FROM download_requests
WHERE sample_ids IS NULL AND mapping_path IS NOT NULL
  AND mapping_path NOT IN (SELECT mapping_path FROM sample_mapping)
"""

REQUESTED_STATUS_SQL = """
WITH i AS (SELECT DISTINCT request_id, unnest(string_split(regexp_replace(sample_ids, '^,+|,+$', '', 'g'), ','))
           AS item FROM download_requests WHERE sample_ids IS NOT NULL),
     d AS (SELECT request_id, replace(regexp_replace(regexp_replace(item, '^(?i)urn:uuid:', ''),
                                                     '^\\{(.*)\\}$', '\\1'), '-', '') AS digits FROM i),
     v AS (SELECT request_id, digits, coalesce(regexp_full_match(digits, '[0-9a-fA-F]{32}'), false) AS valid FROM d),
     by_id AS (SELECT DISTINCT request_id,
                      lower(substr(digits, 1, 8) || '-' || substr(digits, 9, 4) || '-' || substr(digits, 13, 4) || '-' ||
                            substr(digits, 17, 4) || '-' || substr(digits, 21, 12)) AS sample_id
               FROM v WHERE request_id IN (SELECT request_id FROM v GROUP BY 1 HAVING bool_and(valid))),
     m AS (SELECT mapping_path, remote_sample_name, arg_max(sample_name, row_no) AS sample_name
           FROM sample_mapping GROUP BY 1, 2),
     q AS (SELECT request_id, sample_id AS name, sample_id FROM by_id
           UNION ALL
           SELECT r.request_id, m.sample_name, m.remote_sample_name FROM download_requests r
           JOIN m ON m.mapping_path = r.mapping_path WHERE r.sample_ids IS NULL),
     s AS (SELECT sample_id, status FROM (
             SELECT sample_id, status, row_number() OVER (PARTITION BY sample_id
                                                          ORDER BY fetched_at DESC, status IS NOT NULL DESC) AS n
             FROM sample_status) WHERE n = 1)
SELECT q.request_id, q.name, q.sample_id, s.status FROM q LEFT JOIN s USING (sample_id)
"""

STATUS_LINES_SQL = """
WITH i AS (SELECT DISTINCT request_id, unnest(string_split(regexp_replace(sample_ids, '^,+|,+$', '', 'g'), ','))
           AS item FROM download_requests WHERE sample_ids IS NOT NULL),
     d AS (SELECT request_id, replace(regexp_replace(regexp_replace(item, '^(?i)urn:uuid:', ''),
                                                     '^\\{(.*)\\}$', '\\1'), '-', '') AS digits FROM i),
     v AS (SELECT request_id, digits, coalesce(regexp_full_match(digits, '[0-9a-fA-F]{32}'), false) AS valid FROM d),
     by_id AS (SELECT DISTINCT request_id,
                      lower(substr(digits, 1, 8) || '-' || substr(digits, 9, 4) || '-' || substr(digits, 13, 4) || '-' ||
                            substr(digits, 17, 4) || '-' || substr(digits, 21, 12)) AS sample_id
               FROM v WHERE request_id IN (SELECT request_id FROM v GROUP BY 1 HAVING bool_and(valid))),
     m AS (SELECT mapping_path, remote_sample_name, arg_max(sample_name, row_no) AS sample_name
           FROM sample_mapping GROUP BY 1, 2),
     q AS (SELECT request_id, sample_id AS name, sample_id FROM by_id
           UNION ALL
           SELECT r.request_id, m.sample_name, m.remote_sample_name FROM download_requests r
           JOIN m ON m.mapping_path = r.mapping_path WHERE r.sample_ids IS NULL),
     s AS (SELECT sample_id, status FROM (
             SELECT sample_id, status, row_number() OVER (PARTITION BY sample_id
                                                          ORDER BY fetched_at DESC, status IS NOT NULL DESC) AS n
             FROM sample_status) WHERE n = 1)
SELECT q.request_id, q.sample_id, q.name || ' ' || chr(9) || coalesce(s.status, 'None') AS line
FROM q LEFT JOIN s USING (sample_id)
"""

DOWNLOAD_PLAN_SQL = """WITH i AS (SELECT DISTINCT request_id, unnest(string_split(regexp_replace(sample_ids, '^,+|,+$', '', 'g'), ','))
           AS item FROM download_requests WHERE sample_ids IS NOT NULL),
     d AS (SELECT request_id, replace(regexp_replace(regexp_replace(item, '^(?i)urn:uuid:', ''),
                                                     '^\\{(.*)\\}$', '\\1'), '-', '') AS digits FROM i),
     v AS (SELECT request_id, digits, coalesce(regexp_full_match(digits, '[0-9a-fA-F]{32}'), false) AS valid FROM d),
     by_id AS (SELECT DISTINCT request_id,
                      lower(substr(digits, 1, 8) || '-' || substr(digits, 9, 4) || '-' || substr(digits, 13, 4) || '-' ||
                            substr(digits, 17, 4) || '-' || substr(digits, 21, 12)) AS sample_id
               FROM v WHERE request_id IN (SELECT request_id FROM v GROUP BY 1 HAVING bool_and(valid))),
     m AS (SELECT mapping_path, remote_sample_name, arg_max(sample_name, row_no) AS sample_name
           FROM sample_mapping GROUP BY 1, 2),
     q AS (SELECT request_id, sample_id AS name, sample_id FROM by_id
           UNION ALL
           SELECT r.request_id, m.sample_name, m.remote_sample_name FROM download_requests r
           JOIN m ON m.mapping_path = r.mapping_path WHERE r.sample_ids IS NULL),
     lr AS (SELECT sample_id, kind, files,
                   row_number() OVER (PARTITION BY sample_id, kind ORDER BY fetched_at DESC, listing_id DESC) AS rn
            FROM sample_listings),
     lf AS (SELECT sample_id, kind, unnest(files, recursive := true) FROM lr WHERE rn = 1),
     lt AS (SELECT sample_id, kind, max(run_id) AS top FROM lf GROUP BY 1, 2),
     latest AS (SELECT DISTINCT lf.sample_id, lf.kind, lf.filename, lf.run_id FROM lf JOIN lt USING (sample_id, kind)
                WHERE lf.run_id = lt.top),
     w AS (SELECT DISTINCT request_id, unnest(string_split(filenames, ',')) AS wanted
           FROM download_requests WHERE filenames IS NOT NULL),
     wanted AS (SELECT * FROM w WHERE wanted <> ''),
     reqs AS (SELECT q.*, r.inputs, r.rename,
                     q.request_id IN (SELECT request_id FROM wanted) AS filtered
              FROM q JOIN download_requests r USING (request_id)),
     outs AS (SELECT reqs.request_id, reqs.sample_id, reqs.name, reqs.rename, l.filename, l.run_id
              FROM reqs JOIN latest l ON l.sample_id = reqs.sample_id AND l.kind = 'output'
              WHERE NOT reqs.filtered OR EXISTS (SELECT 1 FROM wanted x WHERE x.request_id = reqs.request_id
                                                 AND l.filename = reqs.sample_id || '_' || x.wanted)),
     ins AS (SELECT reqs.request_id, reqs.sample_id, reqs.name, reqs.rename, l.filename, l.run_id
             FROM reqs JOIN latest l ON l.sample_id = reqs.sample_id AND l.kind = 'input' WHERE reqs.inputs),
     b AS (SELECT DISTINCT * FROM (SELECT * FROM outs UNION ALL SELECT * FROM ins))
SELECT request_id, sample_id, filename, run_id,
       CASE WHEN rename THEN name || '.' || CASE WHEN strpos(filename, '_') > 0
                                                 THEN substr(filename, strpos(filename, '_') + 1) ELSE '' END
            ELSE regexp_replace(filename, '^([^_]*)_', '\\1.') END AS target
FROM b
"""

SKIPPED_REQUESTS_SQL = """WITH i AS (SELECT DISTINCT request_id, unnest(string_split(regexp_replace(sample_ids, '^,+|,+$', '', 'g'), ','))
           AS item FROM download_requests WHERE sample_ids IS NOT NULL),
     d AS (SELECT request_id, replace(regexp_replace(regexp_replace(item, '^(?i)urn:uuid:', ''),
                                                     '^\\{(.*)\\}$', '\\1'), '-', '') AS digits FROM i),
     v AS (SELECT request_id, digits, coalesce(regexp_full_match(digits, '[0-9a-fA-F]{32}'), false) AS valid FROM d),
     by_id AS (SELECT DISTINCT request_id,
                      lower(substr(digits, 1, 8) || '-' || substr(digits, 9, 4) || '-' || substr(digits, 13, 4) || '-' ||
                            substr(digits, 17, 4) || '-' || substr(digits, 21, 12)) AS sample_id
               FROM v WHERE request_id IN (SELECT request_id FROM v GROUP BY 1 HAVING bool_and(valid))),
     m AS (SELECT mapping_path, remote_sample_name, arg_max(sample_name, row_no) AS sample_name
           FROM sample_mapping GROUP BY 1, 2),
     q AS (SELECT request_id, sample_id AS name, sample_id FROM by_id
           UNION ALL
           SELECT r.request_id, m.sample_name, m.remote_sample_name FROM download_requests r
           JOIN m ON m.mapping_path = r.mapping_path WHERE r.sample_ids IS NULL),
     lr AS (SELECT sample_id, kind, files,
                   row_number() OVER (PARTITION BY sample_id, kind ORDER BY fetched_at DESC, listing_id DESC) AS rn
            FROM sample_listings),
     lf AS (SELECT sample_id, kind, unnest(files, recursive := true) FROM lr WHERE rn = 1),
     lt AS (SELECT sample_id, kind, max(run_id) AS top FROM lf GROUP BY 1, 2),
     latest AS (SELECT DISTINCT lf.sample_id, lf.kind, lf.filename, lf.run_id FROM lf JOIN lt USING (sample_id, kind)
                WHERE lf.run_id = lt.top),
     w AS (SELECT DISTINCT request_id, unnest(string_split(filenames, ',')) AS wanted
           FROM download_requests WHERE filenames IS NOT NULL),
     wanted AS (SELECT * FROM w WHERE wanted <> '')
SELECT DISTINCT q.request_id, q.sample_id, wanted.wanted
FROM q JOIN wanted USING (request_id)
WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.kind = 'output' AND l.sample_id = q.sample_id
                  AND l.filename = q.sample_id || '_' || wanted.wanted)
"""

INPUT_TARGETS_SQL = """WITH i AS (SELECT DISTINCT request_id, unnest(string_split(regexp_replace(sample_ids, '^,+|,+$', '', 'g'), ','))
           AS item FROM download_requests WHERE sample_ids IS NOT NULL),
     d AS (SELECT request_id, replace(regexp_replace(regexp_replace(item, '^(?i)urn:uuid:', ''),
                                                     '^\\{(.*)\\}$', '\\1'), '-', '') AS digits FROM i),
     v AS (SELECT request_id, digits, coalesce(regexp_full_match(digits, '[0-9a-fA-F]{32}'), false) AS valid FROM d),
     by_id AS (SELECT DISTINCT request_id,
                      lower(substr(digits, 1, 8) || '-' || substr(digits, 9, 4) || '-' || substr(digits, 13, 4) || '-' ||
                            substr(digits, 17, 4) || '-' || substr(digits, 21, 12)) AS sample_id
               FROM v WHERE request_id IN (SELECT request_id FROM v GROUP BY 1 HAVING bool_and(valid))),
     m AS (SELECT mapping_path, remote_sample_name, arg_max(sample_name, row_no) AS sample_name
           FROM sample_mapping GROUP BY 1, 2),
     q AS (SELECT request_id, sample_id AS name, sample_id FROM by_id
           UNION ALL
           SELECT r.request_id, m.sample_name, m.remote_sample_name FROM download_requests r
           JOIN m ON m.mapping_path = r.mapping_path WHERE r.sample_ids IS NULL),
     lr AS (SELECT sample_id, kind, files,
                   row_number() OVER (PARTITION BY sample_id, kind ORDER BY fetched_at DESC, listing_id DESC) AS rn
            FROM sample_listings),
     lf AS (SELECT sample_id, kind, unnest(files, recursive := true) FROM lr WHERE rn = 1),
     lt AS (SELECT sample_id, kind, max(run_id) AS top FROM lf GROUP BY 1, 2),
     latest AS (SELECT DISTINCT lf.sample_id, lf.kind, lf.filename, lf.run_id FROM lf JOIN lt USING (sample_id, kind)
                WHERE lf.run_id = lt.top),
     w AS (SELECT DISTINCT request_id, unnest(string_split(filenames, ',')) AS wanted
           FROM download_requests WHERE filenames IS NOT NULL),
     wanted AS (SELECT * FROM w WHERE wanted <> ''),
     t AS (SELECT q.request_id, q.sample_id, l.filename,
                  CASE WHEN r.rename THEN q.name || '.' || CASE WHEN strpos(l.filename, '.') > 0
                                          THEN substr(l.filename, strpos(l.filename, '.') + 1) ELSE '' END
                       ELSE l.filename END AS target
           FROM q JOIN download_requests r USING (request_id)
           JOIN latest l ON l.sample_id = q.sample_id AND l.kind = 'input' WHERE r.inputs)
SELECT request_id, sample_id, filename, target,
       count(*) OVER (PARTITION BY request_id, target) > 1 AS collision
FROM t
"""

LATEST_RECORDS_SQL = """
WITH i AS (SELECT DISTINCT request_id, unnest(string_split(regexp_replace(sample_ids, '^,+|,+$', '', 'g'), ','))
           AS item FROM download_requests WHERE sample_ids IS NOT NULL),
     d AS (SELECT request_id, replace(regexp_replace(regexp_replace(item, '^(?i)urn:uuid:', ''),
                                                     '^\\{(.*)\\}$', '\\1'), '-', '') AS digits FROM i),
     v AS (SELECT request_id, digits, coalesce(regexp_full_match(digits, '[0-9a-fA-F]{32}'), false) AS valid FROM d),
     by_id AS (SELECT DISTINCT request_id,
                      lower(substr(digits, 1, 8) || '-' || substr(digits, 9, 4) || '-' || substr(digits, 13, 4) || '-' ||
                            substr(digits, 17, 4) || '-' || substr(digits, 21, 12)) AS sample_id
               FROM v WHERE request_id IN (SELECT request_id FROM v GROUP BY 1 HAVING bool_and(valid))),
     m AS (SELECT mapping_path, remote_sample_name, max(row_no) AS row_no, arg_max(sample_name, row_no) AS sample_name
           FROM sample_mapping GROUP BY 1, 2),
     q AS (SELECT request_id, sample_id AS name, sample_id, -1 AS map_row FROM by_id
           UNION ALL
           SELECT r.request_id, m.sample_name, m.remote_sample_name, m.row_no FROM download_requests r
           JOIN m ON m.mapping_path = r.mapping_path WHERE r.sample_ids IS NULL),
     best AS (SELECT request_id, name, arg_max(sample_id, map_row) AS sample_id FROM q GROUP BY 1, 2),
     p AS (SELECT sample_id, payload FROM (
             SELECT sample_id, payload, row_number() OVER (PARTITION BY sample_id
                    ORDER BY fetched_at DESC, length(payload) DESC, payload::BLOB) AS n
             FROM sample_status) WHERE n = 1)
SELECT best.request_id, best.name, best.sample_id, p.payload FROM best LEFT JOIN p USING (sample_id)
"""

PAYLOAD_FIELDS_SQL = """
WITH d AS (SELECT DISTINCT sample_id, fetched_at, status, payload FROM sample_status),
     j AS (SELECT *, coalesce(json_valid(payload), false) AND json_type(CASE WHEN json_valid(payload)
                                                                           THEN payload END) = 'OBJECT' AS ok
           FROM d),
     o AS (SELECT sample_id, fetched_at, status, coalesce(ok, false) AS parsed,
                  CASE WHEN ok THEN payload END::JSON AS pj FROM j)
SELECT sample_id, fetched_at, parsed, pj ->> '$.status' AS json_status, pj ->> '$.specimen_organism' AS organism,
       CASE WHEN json_type(pj, '$.qc.reads') IN ('UBIGINT', 'BIGINT') THEN (pj ->> '$.qc.reads')::BIGINT END AS reads,
       pj ->> '$.batch_id' AS batch_id, (pj ->> '$.status') IS NOT DISTINCT FROM status AS agrees
FROM o
"""

NO_RESULTS_SQL = REQUESTED_STATUS_SQL.partition("     s AS (")[0] + """
     l AS (SELECT sample_id, files, row_number() OVER (PARTITION BY sample_id ORDER BY fetched_at DESC, listing_id DESC) AS n
           FROM sample_listings WHERE kind = 'output')
SELECT DISTINCT request_id, q.sample_id, name FROM q LEFT JOIN l ON l.sample_id = q.sample_id AND n = 1
WHERE coalesce(len(files), 0) = 0
"""
