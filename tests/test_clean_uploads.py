"""Cleaned uploads, quarantine and user messages against plain Python.

The manifest lines of the message tests are made up.
"""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest

from seqbatch.operators.messages import batch_messages, lines_with_missing_fields
from tests import plain


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


GOOD = {"batch_name": "b", "sample_name": "s{n}", "reads_1": "s{n}_1.fastq", "reads_2": "s{n}_2.fastq", "control": "", "collection_date": "2024-01-01",
        "country": "GBR", "specimen_organism": "mycobacteria", "instrument_platform": "illumina", "amplicon_scheme": None}


def manifest(spark, batches: dict[str, list[dict]]):
    """Lines that are valid but for the given changes; each batch has three."""
    rows = [(f"/d/{name}.csv", n, *((c.get(k, v) or "").format(n=n) if c.get(k, v) is not None else None for k, v in GOOD.items()))
            for name, changes in batches.items() for n, c in enumerate((changes + [{}, {}, {}])[:3], 1)]
    return spark.createDataFrame(rows, "manifest_path string, row_no int, " + ", ".join(f"{k} string" for k in GOOD))


def test_messages_name_what_is_wrong(spark):
    lines = manifest(spark, {
        "good": [], "country": [{}, {"country": "GB"}], "gone": [{"reads_2": "no_2.fastq"}], "empty": [{"reads_1": "empty_1.fastq"}],
        "ending": [{"reads_1": "notes.txt"}], "same": [{"reads_2": "s1_1.fastq"}], "twice": [{}, {"sample_name": "s1"}, {"sample_name": "s1"}],
        "files": [{}, {"reads_1": "s1_1.fastq"}, {"reads_1": "./s1_1.fastq"}], "ont": [{"instrument_platform": "ont"}],
        "platforms": [{}, {"instrument_platform": "ont", "reads_2": ""}], "schemes": [{"amplicon_scheme": "A"}],
        "scheme": [{"amplicon_scheme": "A"}] * 3, "cut": [{}, {"reads_2": "cut_2.fastq"}]})
    names = [*(f"s{n}_{m}.fastq" for n in (1, 2, 3) for m in (1, 2)), "empty_1.fastq", "notes.txt", "cut_2.fastq"]
    files = spark.createDataFrame([(f"/d/{name}", name, 0 if "empty" in name else 9) for name in names], "path string, name string, length long")
    reads = spark.createDataFrame([("/d/cut_2.fastq", 1, "@r")], "file_path string, line_no long, value string")
    told = {r.manifest_path[3:-4]: (r.rule_id, r.row_no, r.message) for r in batch_messages(lines, files, reads).collect()}
    assert "country" in told.pop("country")[2] and told.pop("ending")[2].startswith("Invalid file extension for notes.txt")
    assert told == {
        "gone": ("not_a_file", 1, "reads_2 is not a valid file path: /d/no_2.fastq, does it exist?"),
        "empty": ("empty_file", 1, "reads_1 is empty in sample s1"),
        "same": ("same_reads", 1, "reads_1 and reads_2 paths must be different in sample s1"),
        "twice": ("dup_sample_name", None, "Found duplicate sample names: s1, s1"),
        "files": ("dup_reads_1", None, "Found duplicate FASTQ filenames in reads_1: s1_1.fastq, s1_1.fastq"),
        "ont": ("ont_reads_2", 1, "reads_2 must not be set to a file where instrument_platform is ont (s1)"),
        "platforms": ("one_platform", None, "Samples within a batch must have the same instrument_platform"),
        "schemes": ("one_scheme", None, "Samples within a batch must have the same amplicon_scheme"),
        "scheme": ("no_scheme_for_myco", None, "amplicon_scheme must not and cannot be specified for mycobacteria"),
        "cut": ("line_count", 2, "FASTQ file cut_2.fastq does not have a multiple of 4 lines")}


def test_lines_that_end_early_are_reported(spark):
    lines = manifest(spark, {"good": [], "short": [{}, {"specimen_organism": None, "instrument_platform": None}]})
    assert [(r.manifest_path, r.row_no, r.header_fields, r.fields, r.missing) for r in lines_with_missing_fields(lines).collect()] == [
        ("/d/short.csv", 2, 9, 7, ["specimen_organism", "instrument_platform"])]
