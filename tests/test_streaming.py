"""Streaming jobs resumed from their checkpoint after a stop give the same
final tables as one pass over all events, with no duplicate output."""

from __future__ import annotations

from datetime import timedelta

import pandas as pd
from pyspark.sql import functions as F

from seqbatch.plans.stream_jobs import UPLOAD_PROGRESS_SQL, stream_upload_sessions
from seqbatch.plans.upload_jobs import upload_metrics, upload_sessions
from seqbatch.sources.tables import read_table
from seqbatch.streaming import progress as SP
from seqbatch.streaming.sources import read_event_stream
from seqbatch.streaming.state import UploadState
from tests import plain
from tests.frames import assert_same_rows, duck, rows_of


def _land_in_two_parts(spark, folder: str, landing: str) -> list:
    """Events split by arrival time into two Parquet folders."""
    events = read_table(spark, folder, "chunk_events")
    cut = events.agg(F.percentile_approx("received_at", 0.5)).first()[0]
    early = events.where(F.col("received_at") <= cut)
    late = events.where(F.col("received_at") > cut)
    return [(early, f"{landing}/part-0"), (late, f"{landing}/part-1")]


def _run_twice(spark, folder, scratch_dir, start):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/out"
    schema_source = f"{folder}/chunk_events.parquet"
    for df, path in _land_in_two_parts(spark, folder, landing):
        df.write.parquet(path)
        stream = spark.readStream.schema(spark.read.parquet(schema_source).schema).parquet(f"{landing}/*")
        start(spark, stream, out)
    return out


def test_progress_resumes_from_checkpoint(spark, odd, scratch_dir):
    out = _run_twice(spark, odd, scratch_dir, SP.run_upload_progress)
    got = SP.upload_progress_table(spark, out).toPandas()
    assert_same_rows(got, duck(odd, UPLOAD_PROGRESS_SQL))


def test_accepted_chunks_resume_from_checkpoint(spark, odd, scratch_dir):
    out = _run_twice(spark, odd, scratch_dir, SP.run_accepted_chunks)
    cols = ["upload_id", "chunk_index", "first_ts", "size_bytes", "deliveries"]
    assert rows_of(SP.accepted_chunks_table(spark, out).toPandas(), cols) == rows_of(
        pd.DataFrame(plain.accepted_chunk_rows(odd), columns=cols), cols)


def test_completions_once_across_restart(spark, small, scratch_dir):
    out = _run_twice(spark, small, scratch_dir, SP.run_completions)
    log = spark.read.parquet(f"{out}/updates")
    assert log.groupBy("upload_id").count().where("count > 1").count() == 0
    cols = ["upload_id", "batch_id", "chunks_total", "completed_at"]
    got = rows_of(SP.completions_table(spark, out).toPandas(), cols)
    assert got == rows_of(pd.DataFrame(plain.completion_rows(small), columns=cols), cols)


def test_completions_in_any_arrival_order(spark, scratch_dir):
    """Made-up events: one upload is complete earlier than first seen, another gets a larger total."""
    columns = "upload_id string, batch_id string, chunk_index int, total_chunks int, status_code int, event_id long, ts timestamp_ntz, size_bytes long"
    at = lambda second: pd.Timestamp(2022, 5, 1, 8, 0, second).to_pydatetime()
    arrivals = [
        [("late", "b", 0, 2, 200, 1, at(1)), ("late", "b", 1, 2, 200, 2, at(9)), ("grows", "b", 0, 1, 200, 3, at(2)),
         ("filled", "b", 0, 1, 200, 4, at(3))],
        [("late", "b", 1, 2, 200, 5, at(4)), ("grows", "b", 0, 2, 500, 6, at(5)), ("filled", "b", 1, 2, 200, 7, at(6))],
        [("late", "b", 0, 2, 200, 8, at(7)), ("late", "b", 1, 2, 500, 9, at(2))],
    ]
    for n, rows in enumerate(arrivals):
        spark.createDataFrame([(*row, 10) for row in rows], columns).coalesce(1).write.parquet(f"{scratch_dir}/landing/part-{n}")
        SP.run_completions(spark, spark.readStream.schema(columns).parquet(f"{scratch_dir}/landing/*"), f"{scratch_dir}/out")
    found = SP.completions_table(spark, f"{scratch_dir}/out").collect()
    assert {tuple(r) for r in found} == {("late", "b", 2, at(4)), ("filled", "b", 2, at(6))}


def test_stream_source_replays_one_file(spark, small):
    stream = read_event_stream(spark, f"{small}/chunk_events.parquet")
    assert stream.isStreaming


def test_streamed_sessions_are_the_batch_sessions(spark, odd):
    """Every event is in a session that is closed or still open."""
    streamed, batch = stream_upload_sessions(spark, odd), upload_sessions(spark, odd)
    cols = ["batch_id", "start", "end", "events", "uploads"]
    assert rows_of(streamed.toPandas(), cols) == rows_of(batch.toPandas(), cols)
    assert {r.closed for r in streamed.select("closed").distinct().collect()} == {True, False}


EVENTS = ("upload_id string, batch_id string, chunk_index int, total_chunks int, status_code int, event_id long, size_bytes long, "
          "ts timestamp_ntz")


def _at(minute: int):
    return (pd.Timestamp(2022, 5, 1, 8) + pd.Timedelta(minutes=minute)).to_pydatetime()


def _arrive(spark, scratch_dir, arrivals, start) -> str:
    """Run a stream again after each arrival of made-up (upload, chunk, total, event id, minute)."""
    for n, events in enumerate(arrivals):
        rows = [(upload, "b", chunk, total, 200, event, 10, _at(minute)) for upload, chunk, total, event, minute in events]
        spark.createDataFrame(rows, EVENTS).coalesce(1).write.parquet(f"{scratch_dir}/landing/part-{n}")
        start(spark, spark.readStream.schema(EVENTS).parquet(f"{scratch_dir}/landing/*"), f"{scratch_dir}/out")
    return f"{scratch_dir}/out"


def test_late_event_joins_open_sessions(spark, scratch_dir):
    out = _arrive(spark, scratch_dir, [
        [("u", 0, 9, 1, 0), ("v", 0, 9, 2, 70)],
        [("u", 1, 9, 3, 30), ("u", 1, 9, 3, 30)],
        [("w", 0, 9, 4, 400)],
        [("w", 0, 9, 5, 20)],
    ], lambda s, stream, o: SP.run_sessions(s, stream, o, lateness="2 hours"))
    found = {tuple(r) for r in SP.sessions_table(spark, out).collect()}
    assert found == {("b", _at(0), _at(130), 3, 2, True), ("b", _at(400), _at(460), 1, 1, False)}


def test_settled_upload_ignores_late_events(spark, scratch_dir):
    settled = lambda s, stream, o: SP.run_upload_progress(s, stream, o, settle_after=timedelta(0))
    out = _arrive(spark, scratch_dir, [
        [("done", 0, 2, 1, 0), ("done", 1, 2, 2, 1), ("open", 0, 2, 3, 1)],
        [("other", 0, 1, 4, 2)],
        [("done", 0, 2, 5, 3), ("done", 2, 3, 6, 3), ("open", 1, 2, 7, 3)],
    ], settled)
    found = {tuple(r) for r in SP.upload_progress_table(spark, out).collect()}
    assert found == {("done", 2, 2, 100.0, True), ("open", 2, 2, 100.0, True), ("other", 1, 1, 100.0, True)}


def test_windows_drop_late_events_and_show_open_ones(spark, scratch_dir):
    out = _arrive(spark, scratch_dir, [
        [("u", 0, 9, 1, 0)],
        [("u", 1, 9, 2, 1), ("u", 2, 9, 3, 200)],
        [("u", 3, 9, 4, 2), ("u", 4, 9, 5, 199)],
    ], SP.run_windowed_progress)
    found = {tuple(r) for r in SP.windowed_progress_table(spark, out).collect()}
    assert found == {("u", _at(0), _at(10), 2, 2), ("u", _at(200), _at(210), 1, 1), ("u", _at(190), _at(200), 1, 1)}


def test_metrics_resume_from_checkpoint(spark, small, scratch_dir):
    uploads = spark.read.parquet(f"{small}/uploads.parquet")
    out = _run_twice(spark, small, scratch_dir, lambda s, stream, o: SP.run_upload_metrics(s, stream, uploads, o))
    cols = ["upload_id", "bytes_done", "speed", "remaining_s", "eta"]
    got = SP.upload_metrics_table(spark, out).select(*cols)
    want = upload_metrics(spark, small).where("bytes_done IS NOT NULL").select(*cols)
    assert rows_of(got.toPandas(), cols) == rows_of(want.toPandas(), cols)


class HeldState:
    """State in memory that stands in for the state store and counts the calls."""

    def __init__(self):
        self.entries, self.calls = {}, 0

    def getValueState(self, name, schema):
        return HeldValue(self, name)

    def getMapState(self, name, *schemas):
        return HeldValue(self, name)

    def registerTimer(self, when):
        self.calls += 1


class HeldValue:
    def __init__(self, held, name):
        self.held, self.name = held, name

    def get(self, key=()):
        self.held.calls += 1
        return self.held.entries.get((self.name, key))

    def update(self, value, key=()):
        self.held.calls += 1
        self.held.entries[self.name, key] = value

    def values(self):
        self.held.calls += 1
        return iter([value for (name, _), value in self.held.entries.items() if name == self.name])

    getValue = get

    def updateValue(self, key, value):
        self.update(value, key)


class Now:
    def getCurrentProcessingTimeInMs(self):
        return 0


def _upload_after(arrivals: list[list[tuple]]) -> tuple[dict, int]:
    """The last row of an upload whose made-up (chunk, second, event) arrive in turn, and the calls to the state."""
    held, state = HeldState(), UploadState(1000)
    state.init(held)
    found = []
    for events in arrivals:
        frame = pd.DataFrame(events, columns=["chunk_index", "ts_us", "event_id"]).assign(
            upload_id="u", batch_id="b", total_chunks=3000, size_bytes=10, accepted=True)
        found += [row for rows in state.handleInputRows(("u",), iter([frame]), Now()) for row in rows.to_dict("records")]
    return found[-1], held.calls


def test_neighbouring_chunks_share_a_state_entry():
    row, calls = _upload_after([[(n, n, n) for n in range(3000)]])
    assert (row["chunks_received"], row["bytes_done"], row["completed_us"]) == (3000, 30000, 2999)
    assert calls < 50


def test_repeated_and_earlier_events_change_few_state_entries():
    """A second arrival repeats all chunks of one block and accepts one of them earlier."""
    first = [(n, n + 10, n) for n in range(2000)]
    row, calls = _upload_after([first])
    again, more = _upload_after([first, [*first[256:512], (300, 1, 9000)]])
    assert {**again, "completion_moved": True} == {**row, "last_us": 2009, "completion_moved": True}
    assert more - calls < 10


def test_completion_time_over_many_blocks_and_arrivals():
    row, calls = _upload_after([[(n, n, n) for n in range(1500)], [(n, 5000 - n, n) for n in range(1500, 3000)]])
    assert (row["chunks_received"], row["completed_us"], row["completion_moved"]) == (3000, 3500, True)
    assert calls < 60


def test_uploads_of_one_key_take_few_calls_to_the_state():
    """300 made-up uploads of five chunks each; a second arrival brings the last chunk of every one."""
    held, state = HeldState(), UploadState(1000)
    state.init(held)
    arrive = lambda chunks: pd.concat(state.handleInputRows((0,), iter([pd.DataFrame(
        [(f"u{upload}", "b", chunk, 10 * upload + chunk, chunk) for chunk in chunks for upload in range(300)],
        columns=["upload_id", "batch_id", "chunk_index", "ts_us", "event_id"]).assign(total_chunks=5, size_bytes=10, accepted=True)]), Now()))
    begun, calls = arrive(range(4)), held.calls
    assert set(begun["upload_id"]) == {f"u{upload}" for upload in range(300)}
    assert set(begun["chunks_received"]) == {4} and begun["completed_us"].isna().all()
    assert calls < 310
    complete = arrive([4])
    assert dict(zip(complete["upload_id"], complete["completed_us"])) == {f"u{upload}": 10 * upload + 4 for upload in range(300)}
    assert held.calls - calls < 610


def test_completions_of_uploads_that_share_a_key(spark, scratch_dir, monkeypatch):
    """All made-up uploads are in one share: one of 600 chunks, one that a late event completes earlier, and one whose total grows."""
    monkeypatch.setattr(SP, "UPLOAD_SHARES", 1)
    out = _arrive(spark, scratch_dir, [
        [("long", n, 600, n, n) for n in range(400)] + [("late", 0, 2, 1000, 1), ("late", 1, 2, 1001, 9), ("grows", 0, 1, 1002, 2)],
        [("long", n, 600, n, n) for n in range(300, 600)] + [("late", 1, 2, 1003, 4), ("grows", 1, 3, 1004, 5), ("new", 0, 1, 1005, 6)],
        [("long", 599, 600, 2000, 700), ("more", 0, 1, 2001, 7), ("more", 1, 1, 2002, 8)],
    ], SP.run_completions)
    found = {tuple(r) for r in SP.completions_table(spark, out).collect()}
    assert found == {("long", "b", 600, _at(599)), ("late", "b", 2, _at(4)), ("new", "b", 1, _at(6)), ("more", "b", 1, _at(7))}
