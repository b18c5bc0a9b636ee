"""Streaming upload progress.

Results are kept in a folder per query: ``updates/epoch=N`` holds the rows a
micro-batch changed, and the checkpoint folder holds source offsets and
operator state.  Output is only ever appended: a batch replayed after a
restart writes the same rows for its epoch again, and reading the latest
row per key over all epochs gives the current result table, each key once.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqbatch.functions.shipping import ship_by_value
from seqbatch.streaming.state import SESSION_ROW, UPLOAD_ROW, BatchSessions, UploadState

#: The state store that map state and timers need.
KEYED_STATE = {"spark.sql.streaming.stateStore.providerClass":
               "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"}
#: Timers on the clock are looked at with new events only; a run over the available events would never end otherwise.
WITH_EVENTS_ONLY = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

#: How long after its completion an upload's chunks stay in the state for corrections.
SETTLE_AFTER = timedelta(days=7)

#: The uploads are dealt into so many shares, each with one key of the state; a checkpoint holds for one number only.
UPLOAD_SHARES = 512

EPOCH_ZERO = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _micros(col: str):
    """Microseconds since the epoch of a timestamp without time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, {EPOCH_ZERO}, {col})")


def _from_micros(col: str):
    return F.expr(f"timestampadd(MICROSECOND, {col}, {EPOCH_ZERO})")


def _upsert_log(out: str):
    def write(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(f"{out}/updates/epoch={epoch}")
    return write


def latest_per_key(spark: SparkSession, out: str, keys: list[str], order: tuple[str, ...] = ("epoch",)) -> DataFrame:
    """Current table of an upsert log: the last row per key, by epoch unless told otherwise."""
    log = spark.read.parquet(f"{out}/updates")
    rest = [c for c in log.columns if c not in (*keys, "epoch")]
    return log.groupBy(*keys).agg(F.max_by(F.struct(*rest), F.struct(*order)).alias("_row")).select(*keys, "_row.*")


def _run(query_writer, out: str, available_now: bool = True):
    writer = query_writer.option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    q = writer.start()
    if available_now:
        q.awaitTermination()
    return q


@contextmanager
def _stream_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Streams started within take these settings; the session gets its own back."""
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.set(name, value) if value else spark.conf.unset(name)


def upload_updates(events: DataFrame, settle_after: timedelta) -> DataFrame:
    """The changed uploads of every micro-batch; see ``UploadState``.

    An event without chunk number or time accepts nothing.
    """
    accepted = F.coalesce((F.col("status_code") < 400) & F.col("chunk_index").isNotNull() & F.col("ts").isNotNull(), F.lit(False))
    number = lambda c: F.coalesce(F.col(c).cast("long"), F.lit(0)).alias(c)
    share = F.pmod(F.xxhash64("upload_id"), F.lit(UPLOAD_SHARES)).alias("share")
    slim = events.select(share, "upload_id", "batch_id", number("total_chunks"), number("chunk_index"), number("size_bytes"),
                         number("event_id"), F.coalesce(_micros("ts"), F.lit(0)).alias("ts_us"), accepted.alias("accepted"))
    return slim.groupBy("share").transformWithStateInPandas(
        UploadState(int(settle_after.total_seconds() * 1000)), UPLOAD_ROW, "update", "processingTime")


def _run_uploads(spark: SparkSession, rows: DataFrame, write, out: str, available_now: bool):
    with _stream_settings(spark, KEYED_STATE | WITH_EVENTS_ONLY):
        return _run(rows.writeStream.outputMode("update").foreachBatch(write), out, available_now)


def run_upload_progress(spark: SparkSession, events: DataFrame, out: str, available_now: bool = True,
                        settle_after: timedelta = SETTLE_AFTER):
    """Start the progress stream in update mode into the upsert log."""
    rows = upload_updates(events, settle_after).select("upload_id", "chunks_received", "chunks_total")
    return _run_uploads(spark, rows, _upsert_log(out), out, available_now)


def upload_progress_table(spark: SparkSession, out: str) -> DataFrame:
    cur = latest_per_key(spark, out, ["upload_id"])
    return cur.select("upload_id", "chunks_received", "chunks_total",
                      F.try_divide(F.lit(100.0) * F.col("chunks_received"), "chunks_total").alias("percentage"),
                      (F.col("chunks_received") == F.col("chunks_total")).alias("complete"))


def accepted_chunk_updates(events: DataFrame) -> DataFrame:
    """Per accepted chunk: first acceptance time, its size and the distinct
    deliveries (event ids); retries and repeated events fold into one row."""
    ok = events.where(F.col("status_code") < 400)
    order = F.struct("ts", "event_id")
    return ok.groupBy("upload_id", "chunk_index").agg(
        F.min("ts").alias("first_ts"), F.min_by("size_bytes", order).alias("size_bytes"),
        F.size(F.collect_set("event_id")).cast("bigint").alias("deliveries"))


def run_accepted_chunks(spark: SparkSession, events: DataFrame, out: str, available_now: bool = True):
    w = accepted_chunk_updates(events).writeStream.outputMode("update").foreachBatch(_upsert_log(out))
    return _run(w, out, available_now)


def accepted_chunks_table(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["upload_id", "chunk_index"]).select(
        "upload_id", "chunk_index", "first_ts", "size_bytes", "deliveries")


def run_completions(spark: SparkSession, events: DataFrame, out: str, available_now: bool = True,
                    settle_after: timedelta = SETTLE_AFTER):
    """Keep one completion per upload, also across restarts: when it was
    completed is part of the checkpointed state, and a replayed epoch only
    repeats identical rows of its own epoch, which the table read folds."""
    rows = upload_updates(events, settle_after).where("completion_moved").select("upload_id", "batch_id", "chunks_total", "completed_us")
    return _run_uploads(spark, rows, _upsert_log(out), out, available_now)


def completions_table(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["upload_id"]).where("completed_us IS NOT NULL").select(
        "upload_id", "batch_id", "chunks_total", _from_micros("completed_us").alias("completed_at"))


def _metrics_log(out: str, uploads: DataFrame):
    """Each micro-batch's changed uploads joined with the static upload
    table into speed, remaining seconds and ETA."""
    def write(batch: DataFrame, epoch: int) -> None:
        done = batch.select("upload_id", "bytes_done", _from_micros("last_us").alias("last_ts"))
        joined = done.join(uploads.select("upload_id", "size_bytes", "started_at"), "upload_id")
        elapsed = F.expr("timestampdiff(MICROSECOND, started_at, last_ts)") / F.lit(1e6)
        speed = F.when(elapsed > 0, F.col("bytes_done") / elapsed)
        remaining = F.try_divide(F.col("size_bytes") - F.col("bytes_done"), "speed")
        eta = F.col("last_ts") + F.make_dt_interval(secs=remaining.try_cast("decimal(18,6)"))
        (joined.withColumn("speed", speed)
         .select("upload_id", "bytes_done", "speed", remaining.alias("remaining_s"),
                 F.when(F.col("speed").isNotNull(), eta).alias("eta"))
         .write.mode("append").parquet(f"{out}/updates/epoch={epoch}"))
    return write


def run_upload_metrics(spark: SparkSession, events: DataFrame, uploads: DataFrame, out: str,
                       available_now: bool = True, settle_after: timedelta = SETTLE_AFTER):
    """Upload speed and ETA kept up to date from the event stream."""
    rows = upload_updates(events, settle_after).where("chunks_received > 0").select("upload_id", "bytes_done", "last_us")
    return _run_uploads(spark, rows, _metrics_log(out, uploads), out, available_now)


def upload_metrics_table(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["upload_id"]).select("upload_id", "bytes_done", "speed", "remaining_s", "eta")


def windowed_progress(events: DataFrame, lateness: str = "1 hour", window: str = "10 minutes") -> DataFrame:
    """Accepted chunks and events per upload and event-time window, with a
    watermark of ``lateness``: events arriving after the watermark passed
    their window are dropped.  State is evicted as the watermark advances, so
    it stays bounded."""
    ts = F.col("ts").cast("timestamp")
    timed = events.withColumn("event_time", ts).withWatermark("event_time", lateness)
    ok = F.col("status_code") < 400
    return (timed.groupBy("upload_id", F.window("event_time", window).alias("w"))
            .agg(F.size(F.collect_set(F.when(ok, F.col("chunk_index")))).cast("bigint").alias("chunks_accepted"),
                 F.size(F.collect_set("event_id")).cast("bigint").alias("events"))
            .select("upload_id", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
                    F.col("w.end").cast("timestamp_ntz").alias("window_end"), "chunks_accepted", "events"))


def run_windowed_progress(spark: SparkSession, events: DataFrame, out: str, lateness: str = "1 hour",
                          window: str = "10 minutes", available_now: bool = True):
    """Start the windowed stream; a window is written whenever it changes, so
    those that are still open when the input ends are in the table too."""
    w = (windowed_progress(events, lateness, window).writeStream.outputMode("update")
         .foreachBatch(_upsert_log(out)))
    return _run(w, out, available_now)


def windowed_progress_table(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(spark, out, ["upload_id", "window_start"]).select(
        "upload_id", "window_start", "window_end", "chunks_accepted", "events")


def session_updates(events: DataFrame, gap: timedelta, lateness: str = "1 hour") -> DataFrame:
    """Idle-gap upload sessions per batch from the event stream; see
    ``BatchSessions``.  An event repeated within the watermark counts once, and
    the state of a session is dropped when it closes."""
    timed = (events.select("batch_id", "upload_id", "event_id", _micros("ts").alias("ts_us"), F.col("ts").cast("timestamp").alias("event_time"))
             .withWatermark("event_time", lateness)
             .dropDuplicatesWithinWatermark(["event_id"]))
    return timed.groupBy("batch_id").transformWithStateInPandas(
        BatchSessions(int(gap.total_seconds() * 1_000_000)), SESSION_ROW, "append", "eventTime")


def run_sessions(spark: SparkSession, events: DataFrame, out: str, gap: timedelta = timedelta(hours=1),
                 lateness: str = "1 hour", available_now: bool = True):
    with _stream_settings(spark, KEYED_STATE):
        w = session_updates(events, gap, lateness).writeStream.outputMode("append").foreachBatch(_upsert_log(out))
        return _run(w, out, available_now)


def sessions_table(spark: SparkSession, out: str) -> DataFrame:
    """Every session, closed or still open."""
    return latest_per_key(spark, out, ["batch_id", "start_us"], ("epoch", "closed")).where("events > 0").select(
        "batch_id", _from_micros("start_us").alias("start"), _from_micros("end_us").alias("end"), "events", "uploads", "closed")


ship_by_value(__name__)
