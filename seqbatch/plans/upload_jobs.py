"""Upload jobs: chunk plans and their checks, file and batch status,
delivery, metrics, sessions, retries, session and mapping records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqbatch.functions.times import zoned_times
from seqbatch.operators import progress as P
from seqbatch.operators import uploads as U
from seqbatch.session import work_path
from seqbatch.sinks.writers import write_mapping
from seqbatch.sources.tables import Tables


def plan_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Byte ranges of every uploaded file."""
    return U.chunk_plan(Tables(spark, folder).uploads)


def chunk_plan_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Uploads whose logged chunks disagree with the plan."""
    t = Tables(spark, folder)
    return U.plan_mismatches(t.uploads, t.chunk_events)


def content_types(spark: SparkSession, folder: str) -> DataFrame:
    """Content type of each upload."""
    return U.content_types(Tables(spark, folder).uploads)


def session_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Upload session record of each remote batch."""
    return U.session_records(Tables(spark, folder).uploads)


def upload_mapping_rows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Local to remote name per (batch, sample), also written as mapping
    CSV files per remote batch.  Batch names come from the mappings known so
    far; a batch that none names goes by its id."""
    t = Tables(spark, folder)
    rows = U.mapping_rows(t.uploads)
    out = out or work_path(spark, "mapping")
    rows.write.mode("errorifexists").parquet(f"{out}/table")
    written = spark.read.parquet(f"{out}/table")
    names = t.sample_mapping.groupBy(F.col("remote_batch_id").alias("batch_id")).agg(
        F.min("batch_name").alias("local"), F.min("remote_batch_name").alias("remote"))
    write_mapping(written.join(names, "batch_id", "left").select(
        F.coalesce("local", "batch_id").alias("batch_name"), "sample_name",
        F.col("sample_id").alias("remote_sample_name"), F.coalesce("remote", "batch_id").alias("remote_batch_name"),
        F.col("batch_id").alias("remote_batch_id")), f"{out}/csv")
    return written.select("batch_id", "sample_id", "sample_name", "files")


def positional_zip(spark: SparkSession, folder: str) -> DataFrame:
    """n-th line of every manifest with the n-th upload below its folder."""
    t = Tables(spark, folder)
    return U.positional_pairs(t.manifest_rows, t.uploads)


def resume_upload_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Byte ranges still to be sent of every upload that is not complete."""
    t = Tables(spark, folder)
    return U.unsent_ranges(t.uploads, t.chunk_events)


def spread_sample_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Sample id of each file in batches with two files per sample."""
    return U.spread_ids(Tables(spark, folder).uploads)


def remote_sample_for_file(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest line of each upload by read path and sample name."""
    t = Tables(spark, folder)
    return U.remote_match(t.uploads, t.manifest)


def upload_file_status(spark: SparkSession, folder: str) -> DataFrame:
    """COMPLETE / FAILED / IN_PROGRESS per uploaded file."""
    t = Tables(spark, folder)
    return P.file_status(t.uploads, t.chunk_events).select("upload_id", "accepted", "total_chunks", "status")


def batch_upload_state(spark: SparkSession, folder: str) -> DataFrame:
    """One status per remote batch from its files."""
    t = Tables(spark, folder)
    return P.batch_state(P.file_status(t.uploads, t.chunk_events))


def delivery_outcome(spark: SparkSession, folder: str) -> DataFrame:
    """Outcome of every planned chunk."""
    t = Tables(spark, folder)
    return P.delivery(U.chunk_plan(t.uploads), t.chunk_events)


def upload_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Speed, remaining time and estimated completion per upload."""
    t = Tables(spark, folder)
    return zoned_times(P.metrics(t.uploads, t.chunk_events))


def chunk_progress_running(spark: SparkSession, folder: str) -> DataFrame:
    """Progress after each event, replayed in event order."""
    return P.running_progress(Tables(spark, folder).chunk_events)


def upload_sessions(spark: SparkSession, folder: str, gap_seconds: int = 3600) -> DataFrame:
    """Upload activity of each batch split at idle gaps."""
    return zoned_times(P.sessions(Tables(spark, folder).chunk_events, gap_seconds))


def retry_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Failed attempts, retries and repeated deliveries per upload."""
    return P.retries(Tables(spark, folder).chunk_events)


CHUNK_PLAN_SQL = """
WITH u AS (SELECT upload_id, size_bytes, chunk_size,
                  CASE WHEN size_bytes <= 0 THEN 0 ELSE (size_bytes + chunk_size - 1) // chunk_size END AS n
           FROM uploads)
SELECT upload_id, i::INTEGER AS chunk_index, i * chunk_size AS start,
       least(i * chunk_size + chunk_size, size_bytes) AS "end", n::INTEGER AS total_chunks
FROM u, range(n) t(i)
"""

FILE_STATUS_SQL = """
WITH c AS (SELECT upload_id, chunk_index, bool_or(status_code < 400) AS ok,
                  count(DISTINCT attempt) FILTER (WHERE status_code >= 400) AS fails
           FROM chunk_events GROUP BY 1, 2),
     a AS (SELECT upload_id, count(DISTINCT chunk_index) FILTER (WHERE ok) AS accepted,
                  bool_or(NOT ok AND fails >= 3) AS failed FROM c GROUP BY 1)
SELECT u.upload_id, coalesce(a.accepted, 0) AS accepted,
       CASE WHEN u.size_bytes <= 0 THEN 0 ELSE (u.size_bytes + u.chunk_size - 1) // u.chunk_size END AS total_chunks,
       CASE WHEN coalesce(a.accepted, 0) = CASE WHEN u.size_bytes <= 0 THEN 0
                 ELSE (u.size_bytes + u.chunk_size - 1) // u.chunk_size END THEN 'COMPLETE'
            WHEN coalesce(a.failed, false) THEN 'FAILED' ELSE 'IN_PROGRESS' END AS status
FROM uploads u LEFT JOIN a USING (upload_id)
"""

RUNNING_PROGRESS_SQL = """
WITH e AS (SELECT DISTINCT * FROM chunk_events),
     f AS (SELECT upload_id, chunk_index, arg_min(event_id, (ts, event_id)) AS event_id
           FROM e WHERE status_code < 400 GROUP BY 1, 2),
     g AS (SELECT e.*, CASE WHEN f.event_id IS NOT NULL THEN 1 ELSE 0 END AS first FROM e LEFT JOIN f USING (event_id))
SELECT event_id, upload_id,
       sum(first) OVER (PARTITION BY upload_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS received,
       100.0 * sum(first) OVER (PARTITION BY upload_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING)
           / total_chunks AS percentage
FROM g
"""

SESSIONS_SQL = """
WITH e AS (SELECT DISTINCT event_id, batch_id, upload_id, ts FROM chunk_events),
     l AS (SELECT *, lag(ts) OVER (PARTITION BY batch_id ORDER BY ts, event_id) AS prev FROM e),
     s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts >= prev + INTERVAL 1 HOUR THEN 1 ELSE 0 END)
                   OVER (PARTITION BY batch_id ORDER BY ts, event_id ROWS UNBOUNDED PRECEDING) AS sid FROM l)
SELECT batch_id, min(ts) AS start, max(ts) + INTERVAL 1 HOUR AS "end", count(DISTINCT event_id) AS events,
       count(DISTINCT upload_id) AS uploads
FROM s GROUP BY batch_id, sid
"""

RETRY_SUMMARY_SQL = """
WITH e AS (SELECT DISTINCT * FROM chunk_events),
     c AS (SELECT upload_id, chunk_index, count(DISTINCT attempt) AS att,
                  count(DISTINCT event_id) FILTER (WHERE status_code < 400) AS acc FROM e GROUP BY 1, 2)
SELECT upload_id, count(DISTINCT event_id) AS events,
       count(DISTINCT event_id) FILTER (WHERE status_code >= 400) AS failed,
       (SELECT count(*) FROM c WHERE c.upload_id = e.upload_id AND att > 1) AS retried_chunks,
       (SELECT count(*) FROM c WHERE c.upload_id = e.upload_id AND acc >= 2) AS redelivered,
       coalesce(list_sort(list_distinct(list(status_code) FILTER (WHERE status_code >= 400))), []) AS codes
FROM e GROUP BY upload_id
"""

CONTENT_TYPES_SQL = """
SELECT upload_id, CASE WHEN suffix(file_path, '.gz') THEN 'application/gzip' ELSE 'text/plain' END AS content_type
FROM uploads
"""

MAPPING_ROWS_SQL = """
SELECT batch_id, sample_id, arg_max(sample_name, (started_at, upload_id)) AS sample_name, count(*) AS files
FROM uploads GROUP BY 1, 2
"""

BATCH_STATES_SQL = """
WITH c AS (SELECT upload_id, chunk_index, bool_or(status_code < 400) AS ok,
                  count(DISTINCT attempt) FILTER (WHERE status_code >= 400) AS fails
           FROM chunk_events GROUP BY 1, 2),
     a AS (SELECT upload_id, count(*) FILTER (WHERE ok) AS accepted, bool_or(NOT ok AND fails >= 3) AS failed
           FROM c GROUP BY 1),
     f AS (SELECT u.batch_id,
                  CASE WHEN coalesce(a.accepted, 0) = CASE WHEN u.size_bytes <= 0 THEN 0
                            ELSE (u.size_bytes + u.chunk_size - 1) // u.chunk_size END THEN 'COMPLETE'
                       WHEN coalesce(a.failed, false) THEN 'FAILED' ELSE 'IN_PROGRESS' END AS status
           FROM uploads u LEFT JOIN a USING (upload_id))
SELECT batch_id, count(*) AS files, count(*) FILTER (WHERE status = 'COMPLETE') AS complete,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'IN_PROGRESS') AS in_progress,
       CASE WHEN count(*) FILTER (WHERE status = 'FAILED') > 0 THEN 'FAILED'
            WHEN count(*) FILTER (WHERE status = 'COMPLETE') = count(*) THEN 'COMPLETE'
            ELSE 'IN_PROGRESS' END AS status
FROM f GROUP BY 1
"""

DELIVERY_OUTCOMES_SQL = """
WITH c AS (SELECT upload_id, chunk_index, bool_or(status_code < 400) AS ok,
                  count(DISTINCT attempt) FILTER (WHERE status_code >= 400) AS fails,
                  count(DISTINCT attempt) AS attempts
           FROM chunk_events GROUP BY 1, 2),
     s AS (SELECT *, NOT ok AND fails >= 3 AS failed FROM c),
     ff AS (SELECT upload_id, min(chunk_index) AS first_failed FROM s WHERE failed GROUP BY 1),
     p AS (SELECT upload_id, unnest(range(0, CASE WHEN size_bytes <= 0 THEN 0
                  ELSE (size_bytes + chunk_size - 1) // chunk_size END)) AS chunk_index FROM uploads)
SELECT p.upload_id, p.chunk_index::INTEGER AS chunk_index, coalesce(s.attempts, 0) AS attempts,
       CASE WHEN coalesce(s.ok, false) THEN 'delivered' WHEN coalesce(s.failed, false) THEN 'failed'
            WHEN ff.first_failed < p.chunk_index THEN 'not_sent' ELSE 'pending' END AS outcome
FROM p LEFT JOIN s ON s.upload_id = p.upload_id AND s.chunk_index = p.chunk_index
       LEFT JOIN ff ON ff.upload_id = p.upload_id
"""

SESSION_RECORDS_SQL = """
SELECT batch_id, count(*) AS n_files, sum(size_bytes) AS total_bytes,
       list(regexp_extract(file_path, '[^/]*$') ORDER BY started_at, upload_id) AS files
FROM uploads GROUP BY 1
"""

PLAN_MISMATCHES_SQL = """
WITH p AS (SELECT upload_id, size_bytes, chunk_size,
                  CASE WHEN size_bytes <= 0 THEN 0 ELSE (size_bytes + chunk_size - 1) // chunk_size END AS n
           FROM uploads),
     e AS (SELECT e.upload_id, p.n,
                  e.total_chunks <> p.n OR e.chunk_index < 0 OR e.chunk_index >= p.n
                  OR e.size_bytes <> least(e.chunk_index * p.chunk_size + p.chunk_size, p.size_bytes)
                                     - e.chunk_index * p.chunk_size AS bad
           FROM chunk_events e JOIN p USING (upload_id))
SELECT upload_id, max(n)::INTEGER AS planned_chunks, count(*) FILTER (WHERE bad) AS bad_events
FROM e GROUP BY 1 HAVING count(*) FILTER (WHERE bad) > 0
"""

SPREAD_IDS_SQL = """
WITH f AS (SELECT upload_id, batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY started_at, upload_id) AS k
           FROM uploads),
     s AS (SELECT batch_id, sample_id,
                  row_number() OVER (PARTITION BY batch_id ORDER BY min(started_at), sample_id) AS pos
           FROM uploads GROUP BY 1, 2),
     even AS (SELECT batch_id FROM uploads GROUP BY 1 HAVING count(*) = 2 * count(DISTINCT sample_id))
SELECT f.upload_id, f.batch_id, s.sample_id AS assigned_sample_id
FROM f JOIN even USING (batch_id) JOIN s ON s.batch_id = f.batch_id AND s.pos = (f.k + 1) // 2
"""

POSITIONAL_PAIRS_SQL = """
WITH a AS (SELECT manifest_path, row_no, regexp_extract(manifest_path, '(?s)^(.*/)[^/]*$', 1) AS folder,
                  row_number() OVER (PARTITION BY manifest_path ORDER BY row_no) AS n
           FROM (SELECT DISTINCT manifest_path, row_no FROM manifest_rows)),
     b AS (SELECT d.folder, upload_id, row_number() OVER (PARTITION BY d.folder ORDER BY started_at, upload_id) AS n
           FROM (SELECT DISTINCT folder FROM a WHERE folder <> '') d JOIN uploads ON starts_with(file_path, d.folder))
SELECT manifest_path, n, row_no, upload_id FROM a JOIN b USING (folder, n)
"""

UNSENT_RANGES_SQL = "WITH p AS (" + CHUNK_PLAN_SQL.strip() + """),
     ok AS (SELECT DISTINCT upload_id, chunk_index FROM chunk_events WHERE status_code < 400),
     missing AS (SELECT *, chunk_index - row_number() OVER (PARTITION BY upload_id ORDER BY chunk_index) AS run FROM p ANTI JOIN ok USING (upload_id, chunk_index))
SELECT upload_id, min(chunk_index)::INTEGER AS first_chunk, max(chunk_index)::INTEGER AS last_chunk, min(start) AS start, max("end") AS "end"
FROM missing GROUP BY upload_id, run
"""
