"""Stream jobs: replay the landed chunk events as a stream and return the
result table the stream maintains."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from seqbatch.functions.times import zoned_times
from seqbatch.session import work_path
from seqbatch.sources.tables import table_path
from seqbatch.streaming import progress as SP
from seqbatch.streaming.sources import read_event_stream


def stream_upload_progress(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Per-upload progress kept up to date by an update-mode stream."""
    out = out or work_path(spark, "stream-progress")
    SP.run_upload_progress(spark, read_event_stream(spark, table_path(folder, "chunk_events")), out)
    return SP.upload_progress_table(spark, out)


def stream_accepted_chunks(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One row per accepted chunk, kept by an update-mode stream."""
    out = out or work_path(spark, "stream-accepted")
    SP.run_accepted_chunks(spark, read_event_stream(spark, table_path(folder, "chunk_events")), out)
    return zoned_times(SP.accepted_chunks_table(spark, out))


def stream_completions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """One completion record per finished upload, emitted exactly once."""
    out = out or work_path(spark, "stream-completions")
    SP.run_completions(spark, read_event_stream(spark, table_path(folder, "chunk_events")), out)
    return zoned_times(SP.completions_table(spark, out))


def stream_upload_metrics(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Bytes accepted, speed, remaining seconds and ETA per upload, kept up
    to date by a stream whose state holds each chunk's first acceptance."""
    out = out or work_path(spark, "stream-metrics")
    SP.run_upload_metrics(spark, read_event_stream(spark, table_path(folder, "chunk_events")),
                          spark.read.parquet(table_path(folder, "uploads")), out)
    return zoned_times(SP.upload_metrics_table(spark, out))


def late_event_drop(spark: SparkSession, folder: str, out: str | None = None, files_per_batch: int = 64,
                    lateness: str = "1 hour", window: str = "10 minutes") -> DataFrame:
    """Progress per upload and time window; events that arrive after the
    watermark has passed their window are dropped."""
    out = out or work_path(spark, "stream-late")
    SP.run_windowed_progress(spark, read_event_stream(spark, table_path(folder, "chunk_events"), files_per_batch), out,
                             lateness, window)
    return zoned_times(SP.windowed_progress_table(spark, out))


def stream_upload_sessions(spark: SparkSession, folder: str, out: str | None = None,
                           gap: timedelta = timedelta(hours=1), lateness: str = "1 hour") -> DataFrame:
    """Idle-gap sessions of each batch's upload activity, closed or still open,
    kept by a stream with a watermark; repeated events count once."""
    out = out or work_path(spark, "stream-sessions")
    SP.run_sessions(spark, read_event_stream(spark, table_path(folder, "chunk_events")), out, gap, lateness)
    return zoned_times(SP.sessions_table(spark, out))


# Reference SQL (DuckDB, tables as views) for the final progress table.
UPLOAD_PROGRESS_SQL = """
SELECT upload_id,
       count(DISTINCT chunk_index) FILTER (WHERE status_code < 400) AS chunks_received,
       max(total_chunks)::BIGINT AS chunks_total,
       100.0 * count(DISTINCT chunk_index) FILTER (WHERE status_code < 400) / max(total_chunks) AS percentage,
       count(DISTINCT chunk_index) FILTER (WHERE status_code < 400) = max(total_chunks) AS complete
FROM chunk_events GROUP BY 1
"""

ACCEPTED_CHUNKS_SQL = """
SELECT upload_id, chunk_index, min(ts) AS first_ts, arg_min(size_bytes, (ts, event_id)) AS size_bytes,
       count(DISTINCT event_id) AS deliveries
FROM chunk_events WHERE status_code < 400 GROUP BY 1, 2
"""

COMPLETIONS_SQL = """
WITH e AS (SELECT DISTINCT * FROM chunk_events),
     t AS (SELECT upload_id, max(total_chunks) AS total FROM e GROUP BY 1),
     f AS (SELECT upload_id, chunk_index, min(ts) AS ts, arg_min(event_id, (ts, event_id)) AS eid,
                  arg_min(batch_id, (ts, event_id)) AS batch_id
           FROM e WHERE status_code < 400 GROUP BY 1, 2),
     r AS (SELECT f.*, row_number() OVER (PARTITION BY upload_id ORDER BY ts, eid) AS n FROM f)
SELECT r.upload_id, r.batch_id, t.total::BIGINT AS chunks_total, r.ts AS completed_at
FROM r JOIN t USING (upload_id) WHERE t.total > 0 AND r.n = t.total
"""
