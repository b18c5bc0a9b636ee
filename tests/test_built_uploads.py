"""Upload and request jobs on small tables the test writes, with the odd
rows the landed tables lack: events that disagree with their plan, repeated
events, and download requests with bad ids, no input or unknown mappings.
Each job is compared with its SQL statement run by DuckDB on the same rows."""

from __future__ import annotations

import datetime as dt

import pytest

from seqbatch.plans import result_jobs as ZJ
from seqbatch.plans import stream_jobs as SJ
from seqbatch.plans import upload_jobs as UJ
from tests.frames import assert_same_rows, duck

T0 = dt.datetime(2024, 6, 1, 12, 0, 0)

# Made-up ids for the test.
U1, U2, U3 = "00000000-0000-0000-0000-0000000000a1", "00000000-0000-0000-0000-0000000000a2", \
    "00000000-0000-0000-0000-0000000000a3"
B1 = "00000000-0000-0000-0000-0000000000b1"
S1, S2 = "00000000-0000-0000-0000-0000000000c1", "00000000-0000-0000-0000-0000000000c2"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("uploads"))
    uploads = [(U1, B1, S1, "s1", "/d/s1_1.fastq.gz", 25, 10, T0),
               (U2, B1, S1, "s1", "/d/s1_2.fastq.gz", 20, 10, T0 + dt.timedelta(seconds=1)),
               (U3, B1, S2, "s2", "/d/s2_1.fastq", 0, 10, T0 + dt.timedelta(seconds=2))]
    spark.createDataFrame(uploads, "upload_id string, batch_id string, sample_id string, sample_name string, "
                                   "file_path string, size_bytes bigint, chunk_size bigint, "
                                   "started_at timestamp_ntz").write.parquet(f"{root}/uploads.parquet")
    ev = []

    def add(i, upload, chunk, total, size, attempt, code, sec):
        ev.append((i, upload, B1, chunk, total, size, attempt, code, T0 + dt.timedelta(seconds=sec),
                   T0 + dt.timedelta(seconds=sec + 1)))

    add(1, U1, 0, 3, 10, 1, 200, 5)
    add(2, U1, 1, 3, 10, 1, 500, 6)
    add(3, U1, 1, 3, 10, 2, 503, 7)
    add(4, U1, 1, 3, 10, 3, 408, 8)
    add(5, U1, 2, 4, 5, 1, 200, 9)       # logged total and size disagree with the plan
    add(5, U1, 2, 4, 5, 1, 200, 9)       # the same event logged twice
    add(6, U2, 0, 2, 10, 1, 200, 10)
    add(7, U2, 1, 2, 10, 1, 200, 11)
    add(8, U2, 1, 2, 10, 2, 200, 12)     # sent again after acceptance
    add(9, U2, 5, 2, 10, 1, 200, 13)     # index outside the plan
    spark.createDataFrame(ev, "event_id bigint, upload_id string, batch_id string, chunk_index int, "
                              "total_chunks int, size_bytes bigint, attempt int, status_code int, "
                              "ts timestamp_ntz, received_at timestamp_ntz").write.parquet(f"{root}/chunk_events.parquet")
    requests = [(1, T0, f"{S1},{S2.upper()}", None, None, False, False),
                (2, T0, f",{S1},not-an-id,", None, "a", False, False),
                (3, T0, None, None, None, False, False),
                (4, T0, None, "/m/missing.csv", "", True, True),
                (5, T0, None, "/m/mapping.csv", "x,,y", True, False)]
    spark.createDataFrame(requests, "request_id bigint, requested_at timestamp_ntz, sample_ids string, "
                                    "mapping_path string, filenames string, inputs boolean, rename boolean") \
        .write.parquet(f"{root}/download_requests.parquet")
    mapping = [("/m/mapping.csv", 1, "b", "s1", S1, "rb", B1), ("/m/mapping.csv", 2, "b", "s1again", S1, "rb", B1)]
    spark.createDataFrame(mapping, "mapping_path string, row_no int, batch_name string, sample_name string, "
                                   "remote_sample_name string, remote_batch_name string, remote_batch_id string") \
        .write.parquet(f"{root}/sample_mapping.parquet")
    # The latest fetch of S1 has no status and the latest listing of S1 has
    # no file list: both mean none, not an older value.
    status = [(S1, T0, "Queued", "{}"), (S1, T0 + dt.timedelta(hours=1), None, "{"),
              (S2, T0, None, "{}"), (S2, T0, "Complete", "{}")]
    spark.createDataFrame(status, "sample_id string, fetched_at timestamp_ntz, status string, payload string") \
        .write.parquet(f"{root}/sample_status.parquet")
    files = "array<struct<filename: string, run_id: bigint, sample_id: string>>"
    listings = [(1, S1, "output", T0, [(f"{S1}_x", 1, S1)]), (2, S1, "output", T0 + dt.timedelta(hours=1), None),
                (3, S2, "output", T0, [(f"{S2}_x", 1, S2), (f"{S2}_y", 2, S2), (f"{S2}_y", 2, S2)])]
    spark.createDataFrame(listings, f"listing_id bigint, sample_id string, kind string, fetched_at timestamp_ntz, "
                                    f"files {files}").write.parquet(f"{root}/sample_listings.parquet")
    return root


CASES = [
    (UJ.chunk_plan_mismatch, UJ.PLAN_MISMATCHES_SQL, 2),
    (UJ.upload_file_status, UJ.FILE_STATUS_SQL, 3),
    (UJ.batch_upload_state, UJ.BATCH_STATES_SQL, 1),
    (UJ.delivery_outcome, UJ.DELIVERY_OUTCOMES_SQL, 5),
    (UJ.retry_summary, UJ.RETRY_SUMMARY_SQL, 2),
    (UJ.session_payload, UJ.SESSION_RECORDS_SQL, 1),
    (UJ.plan_chunks, UJ.CHUNK_PLAN_SQL, 5),
    (SJ.stream_accepted_chunks, SJ.ACCEPTED_CHUNKS_SQL, 5),
    (SJ.stream_completions, SJ.COMPLETIONS_SQL, 1),
    (SJ.stream_upload_progress, SJ.UPLOAD_PROGRESS_SQL, 2),
    (ZJ.request_errors, ZJ.REQUEST_ERRORS_SQL, 3),
    (ZJ.parse_id_lists, ZJ.ID_ITEMS_SQL, 4),
    (ZJ.distinct_requested_names, ZJ.REQUESTED_NAME_COUNTS_SQL, 3),
    (ZJ.mapping_last_wins, ZJ.MAPPING_LAST_WINS_SQL, 1),
    (ZJ.latest_sample_status, ZJ.LATEST_STATUS_SQL, 2),
    (ZJ.latest_run_files, ZJ.LATEST_RUN_FILES_SQL, 1),
    (ZJ.query_sample_status, ZJ.REQUESTED_STATUS_SQL, 3),
    (ZJ.status_lines, ZJ.STATUS_LINES_SQL, 3),
]


@pytest.mark.parametrize("job,sql,rows", CASES, ids=[c[0].__name__ for c in CASES])
def test_built_rows_match_sql(spark, folder, job, sql, rows):
    got = job(spark, folder).toPandas()
    assert len(got) == rows
    assert_same_rows(got, duck(folder, sql))


def test_latest_null_values_win(spark, folder):
    status = {r["sample_id"]: r["status"] for r in ZJ.latest_sample_status(spark, folder).collect()}
    assert status == {S1: None, S2: "Complete"}
    files = [(r["sample_id"], r["filename"]) for r in ZJ.latest_run_files(spark, folder).collect()]
    assert files == [(S2, f"{S2}_y")]
