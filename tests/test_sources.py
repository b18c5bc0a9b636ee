"""Raw-file readers on small files written by the test: manifests with
different header orders, CRLF line ends, blank and absent columns; FASTQ
files split into many parts; a listing with an empty file."""

from __future__ import annotations

import gzip
import os

from pyspark.sql import functions as F
from seqbatch.sources.files import (list_files, listed_files, read_fastq_lines, read_manifests,
                                   read_mapping, read_sample_listings, read_sample_status, stored_checksums)


def _write(path: str, text: str, newline: str = "\n") -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text.replace("\n", newline))
    return path


def test_manifests_are_read_by_header_name(spark, scratch_dir):
    # Made-up manifests: same fields in two column orders, one with CRLF
    # ends, one without the amplicon_scheme and subdivision columns.
    a = _write(f"{scratch_dir}/b1/upload.csv",
               "batch_name,sample_name,reads_1,reads_2,control,collection_date,country,subdivision,district,"
               "specimen_organism,host_organism,instrument_platform,amplicon_scheme\n"
               "b1,s1,reads/s1_1.fastq,reads/s1_2.fastq,positive,2024-01-02,GBR,,dis,mycobacteria,homo sapiens,"
               "illumina,\n"
               ",s2,reads/s2_1.fastq,,,2024-01-03,GBR,sub,,,homo sapiens,illumina,\n", "\r\n")
    b = _write(f"{scratch_dir}/b2/upload.csv",
               "instrument_platform,sample_name,reads_1,country,collection_date,control,batch_name,reads_2,"
               "district,specimen_organism,host_organism\n"
               "ont,long one,r/x.fastq.gz,FRA,2024-02-30,negative,b2,,d,sars-cov-2,homo sapiens\n")
    rows = read_manifests(spark, [a, b]).orderBy("manifest_path", "row_no").collect()
    assert [r["manifest_path"] for r in rows] == [a, a, b]
    assert [r["row_no"] for r in rows] == [1, 2, 1]
    first, second, third = (r.asDict() for r in rows)
    assert first["subdivision"] == "" and first["amplicon_scheme"] == "" and first["control"] == "positive"
    assert second["batch_name"] == "" and second["reads_2"] == "" and second["specimen_organism"] == ""
    assert third["instrument_platform"] == "ont" and third["sample_name"] == "long one"
    assert third["amplicon_scheme"] is None and third["subdivision"] is None
    assert third["reads_2"] == "" and third["collection_date"] == "2024-02-30"


def test_mapping_rows(spark, scratch_dir):
    # Made-up ids for the test.
    path = _write(f"{scratch_dir}/map/mapping.csv",
                  "batch_name,sample_name,remote_sample_name,remote_batch_name,remote_batch_id\n"
                  "b,s1,11111111-2222-3333-4444-555555555555,rb,99999999-2222-3333-4444-555555555555\n"
                  "b,s2,21111111-2222-3333-4444-555555555555,rb,99999999-2222-3333-4444-555555555555\n")
    rows = read_mapping(spark, path).orderBy("row_no").collect()
    assert [(r["row_no"], r["sample_name"]) for r in rows] == [(1, "s1"), (2, "s2")]
    assert rows[0]["mapping_path"] == path


def _fastq_text(n: int, tag: str) -> str:
    return "".join(f"@{tag}{i} x\nACGT{'A' * (i % 50)}\n+\n{'I' * (4 + i % 50)}\n" for i in range(n))


def test_fastq_lines_numbered_across_splits(spark, scratch_dir):
    plain = _write(f"{scratch_dir}/reads/a b+1%.fastq", _fastq_text(3000, "a") + "@cut\nAC", "\n")
    zipped = f"{scratch_dir}/reads/z_1.fastq.gz"
    with gzip.open(zipped, "wt", encoding="utf-8", newline="") as f:
        f.write(_fastq_text(500, "z").replace("\n", "\r\n"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        lines = read_fastq_lines(spark, [plain, zipped]).toPandas()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    for path in (plain, zipped):
        mine = lines[lines.file_path == path].sort_values("line_no")
        opener = gzip.open if path.endswith(".gz") else open
        with opener(path, "rt", encoding="utf-8", newline="") as f:
            want = f.read().replace("\r\n", "\n").split("\n")
        want = want[:-1] if want[-1] == "" else want
        assert mine["line_no"].tolist() == list(range(1, len(want) + 1))
        assert mine["value"].tolist() == want


def test_listing_keeps_empty_files(spark, scratch_dir):
    _write(f"{scratch_dir}/list/a/r_1.fastq", "@r\nA\n+\nI\n")
    _write(f"{scratch_dir}/list/a/empty_1.fastq", "")
    _write(f"{scratch_dir}/list/b/notes.txt", "x")
    got = {r["name"]: r["length"] for r in list_files(spark, [f"{scratch_dir}/list/a", f"{scratch_dir}/list/b"]).collect()}
    assert got == {"r_1.fastq": 9, "empty_1.fastq": 0, "notes.txt": 1}
    only = list_files(spark, f"{scratch_dir}/list", suffix=".fastq").select(F.col("name")).collect()
    assert sorted(r["name"] for r in only) == ["empty_1.fastq", "r_1.fastq"]


def test_stored_checksums_of_plain_and_gzip_files(spark, scratch_dir):
    import hashlib

    plain_path = _write(f"{scratch_dir}/h/a.fastq", _fastq_text(2000, "h"))
    zipped = f"{scratch_dir}/h/b.fastq.gz"
    with gzip.open(zipped, "wt") as f:
        f.write(_fastq_text(100, "g"))
    empty = _write(f"{scratch_dir}/h/empty.fastq", "")
    paths = spark.createDataFrame([(plain_path,), (zipped,), (empty,), (plain_path,)], "path string")
    got = {r["path"]: (r["n_bytes"], r["sha256"]) for r in stored_checksums(paths).collect()}
    for p in (plain_path, zipped, empty):
        data = open(p, "rb").read()
        assert got[p] == (len(data), hashlib.sha256(data).hexdigest())


def test_landed_json_results(spark, scratch_dir):
    # Made-up fetched records and listings for the test.
    _write(f"{scratch_dir}/json/status.jsonl",
           '{"sample_id": "s1", "fetched_at": "2024-01-02T03:04:05", "status": "Complete", '
           '"payload": "{\\"status\\": \\"Complete\\"}"}\n'
           '{"sample_id": "s2", "fetched_at": "2024-01-02T03:04:06", "status": null, "payload": "{\\"trunc"}\n')
    status = read_sample_status(spark, f"{scratch_dir}/json/status.jsonl").orderBy("sample_id").collect()
    assert [(r["sample_id"], r["status"], r["payload"]) for r in status] == [
        ("s1", "Complete", '{"status": "Complete"}'), ("s2", None, '{"trunc')]
    _write(f"{scratch_dir}/json/listings.jsonl",
           '{"listing_id": 1, "sample_id": "s1", "kind": "output", "fetched_at": "2024-01-02T00:00:00", '
           '"files": [{"filename": "s1_a.json", "run_id": 2, "sample_id": "s1"}, '
           '{"filename": "s1_b.json", "run_id": 1, "sample_id": "s1"}]}\n'
           '{"listing_id": 2, "sample_id": "s2", "kind": "output", "fetched_at": "2024-01-02T00:00:00"}\n'
           '{"listing_id": 3, "sample_id": "s3", "kind": "input", "fetched_at": "2024-01-02T00:00:00", "files": []}\n')
    files = listed_files(read_sample_listings(spark, f"{scratch_dir}/json/listings.jsonl"))
    assert sorted((r["sample_id"], r["filename"], r["run_id"]) for r in files.collect()) == [
        ("s1", "s1_a.json", 2), ("s1", "s1_b.json", 1)]


def test_short_and_long_rows(spark, scratch_dir):
    # Made-up manifest with one short row and one long row.
    path = _write(f"{scratch_dir}/bad/upload.csv",
                  "batch_name,sample_name,reads_1,reads_2,control\n"
                  "b,s1,r1.fastq,,\n"
                  "b,s2,r2.fastq\n"
                  "b,s3,r3.fastq,,positive,extra\n")
    rows = read_manifests(spark, path, with_malformed=True).orderBy("row_no").collect()
    assert [(r["sample_name"], r["malformed"]) for r in rows] == [("s1", False), ("s2", True), ("s3", True)]
    assert rows[0]["reads_2"] == "" and rows[0]["control"] == ""
    assert rows[1]["reads_2"] is None and rows[1]["control"] is None
    assert rows[2]["control"] == "positive"
    assert "malformed" not in read_manifests(spark, path).columns
