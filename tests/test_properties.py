"""Property checks with generated inputs: chunk plans tile each file, and
every accepted GUID spelling normalises to the canonical form."""

from __future__ import annotations

import uuid

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from seqbatch.functions.ids import is_guid, normalise_guid, split_items
from seqbatch.operators.uploads import chunk_plan

sizes = st.lists(st.tuples(st.integers(0, 10**7), st.integers(1, 10**6)), min_size=1, max_size=30)


@settings(max_examples=15, deadline=None)
@given(sizes)
def test_chunk_plan_tiles_each_file(spark, files):
    uploads = spark.createDataFrame([(f"u{i}", s, c) for i, (s, c) in enumerate(files)],
                                    "upload_id string, size_bytes bigint, chunk_size bigint")
    rows = chunk_plan(uploads).collect()
    by_upload: dict[str, list] = {}
    for r in rows:
        by_upload.setdefault(r["upload_id"], []).append(r)
    for i, (size, chunk) in enumerate(files):
        chunks = sorted(by_upload.get(f"u{i}", []), key=lambda r: r["chunk_index"])
        n = -(-size // chunk)
        assert len(chunks) == n
        assert [r["chunk_index"] for r in chunks] == list(range(n))
        assert all(r["total_chunks"] == n for r in chunks)
        edges = [0] + [r["end"] for r in chunks]
        assert [r["start"] for r in chunks] == edges[:-1]
        assert edges[-1] == size


def _spell(u: uuid.UUID, form: int) -> str:
    text = str(u)
    return [text, text.upper(), "{" + text + "}", "urn:uuid:" + text, "URN:UUID:" + text.upper(),
            u.hex, "{" + u.hex.upper() + "}"][form]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.uuids(), st.integers(0, 6)), min_size=1, max_size=20))
def test_guid_spellings_normalise(spark, items):
    text = ",," + ",".join(_spell(u, f) for u, f in items) + ","
    df = spark.createDataFrame([(text,)], "ids string")
    out = df.select(F.explode(split_items(F.col("ids"))).alias("item")).select(
        "item", is_guid(F.col("item")).alias("valid"), normalise_guid(F.col("item")).alias("norm")).collect()
    want = {_spell(u, f): str(u) for u, f in items}
    assert {r["item"]: r["norm"] for r in out} == want
    assert all(r["valid"] for r in out)


def test_bad_items_are_not_guids(spark):
    bad = ["", "abc", "urn:" + "0" * 32, "{" + "0" * 31 + "}", "g" * 32, "0" * 33, " " + "0" * 32]
    rows = spark.createDataFrame([(b,) for b in bad], "item string").select(
        is_guid(F.col("item")).alias("valid"), normalise_guid(F.col("item")).alias("norm")).collect()
    assert all(not r["valid"] and r["norm"] is None for r in rows)
