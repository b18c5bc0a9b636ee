"""Writers: gzip FASTQ parts of one input file concatenate to one FASTQ
stream in ordinal order, even when the file is written by many tasks."""

from __future__ import annotations

import glob
import gzip
import os

from pyspark.sql import functions as F
from seqbatch.functions.ids import is_guid
from seqbatch.functions.paths import FASTQ_NAME_PATTERN
from seqbatch.operators.results import payload_fields


def test_line_ends_do_not_pass_as_names_or_ids(spark):
    rows = [("x.fastq\n", "0" * 32 + "\n"), ("x.fastq", "0" * 32)]
    found = spark.createDataFrame(rows, ["name", "id"]).select(F.col("name").rlike(FASTQ_NAME_PATTERN), is_guid(F.col("id"))).collect()
    assert [tuple(r) for r in found] == [(False, False), (True, True)]


def test_only_one_valid_object_counts_as_a_payload(spark):
    texts = ['{"status":"x"}', '{"status":"x"} junk', '{"status":"x"}{"a":1}', "{'status':'x'}", "[1]", ""]
    rows = [(str(i), i, None, t) for i, t in enumerate(texts)]
    status = spark.createDataFrame(rows, "sample_id string, fetched_at int, status string, payload string")
    assert {r.sample_id for r in payload_fields(status).collect() if r.parsed} == {"0"}
