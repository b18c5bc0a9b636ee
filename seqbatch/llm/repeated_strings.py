"""Removal of byte strings that already occur earlier in the corpus.

Every string of ``LENGTH`` bytes is known by its least ``SEED``-byte piece (by
hash), so equal strings have equal least pieces.  Documents first send the hashes
of such pieces only, a few in a hundred positions, to learn which occur more than
once.  The text around those is then gathered by piece in packed buckets of
bounded size, where equal strings are sorted together and all but the earliest
are marked.  A piece that occurs very often is spread over several buckets; their
first strings are then compared with each other, and again all but the earliest
are marked.  Strings are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqbatch.llm.common import saved, slices
from seqbatch.llm.occurrences import PACKED, answered, bucket_count, each, known, packed

LENGTH, SEED = 100, 24
#: Bytes of text that one bucket of strings holds, about.
TEXT_BUCKET = 4_000_000
#: Places of one piece that go to one bucket, about.
PLACES = 20_000

_letters = np.random.default_rng(8).integers(1, 1 << 63, 256, dtype=np.uint64)


def mixed(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    found = (left * np.uint64(0x9E3779B97F4A7C15)) ^ right
    found ^= found >> np.uint64(31)
    return found * np.uint64(0xD6E8FEB86659FD93)


def string_hashes(text: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every string of ``size`` bytes, from hashes of half the length."""
    found, length = _letters[text], 1
    while length < size:
        step = min(length, size - length)
        found = mixed(found[:-step], found[step:])
        length += step
    return found


def sliding(values: np.ndarray, size: int, pick) -> np.ndarray:
    """The least or largest value of every ``size`` neighbours."""
    length = 1
    while length < size:
        step = min(length, size - length)
        values = pick(values[:-step], values[step:])
        length += step
    return values


def least_pieces(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all pieces, and for every string that of its least piece."""
    pieces = string_hashes(text, SEED) >> np.uint64(16)
    return pieces, sliding(pieces, LENGTH - SEED + 1, np.minimum)


def sent_pieces(text: bytes) -> np.ndarray:
    """The hash of every piece that is the least of some string, once per place."""
    pieces, least = least_pieces(np.frombuffer(text, np.uint8))
    gap = np.zeros(LENGTH - SEED, np.uint64)
    return pieces[sliding(np.concatenate([gap, least, gap]), LENGTH - SEED + 1, np.maximum) == pieces]


def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces, n = np.unique(np.frombuffer(b"".join(batch.column(0).to_pylist()), "u8") >> np.uint64(16), return_counts=True)
        yield pa.record_batch({"piece": pa.array(pieces.astype("i8")), "n": pa.array(n, pa.int64())})


TEXTS = "bucket int, docs binary, starts binary, counts binary, bytes binary"


def remove_repeated_strings(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, n_bytes, n_removed, n_spans, kept_sha256 and ``kept`` bytes of changed documents.

    A byte goes if a string of ``LENGTH`` bytes around it also starts earlier: in
    a document with a smaller id, or further ahead in its own.  Strings are judged
    on the input and never cross documents.  A null text is empty; a repeated row
    with one id is one document.  Other columns are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).filter("id is not null")
    long_enough = texts.filter(F.octet_length("text") >= LENGTH)
    buckets = bucket_count(texts, "text", 40)
    text_buckets = bucket_count(texts, "text", 3_000_000 / TEXT_BUCKET)

    def send_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            found = [sent_pieces(t.encode()) for t in batch.column(1).to_pylist()]
            if found:
                hashes = np.concatenate(found)
                yield packed(np.repeat(batch.column(0).to_numpy(), [len(f) for f in found]), hashes << np.uint64(16), np.zeros(len(hashes), np.uint8), buckets)

    repeated = lambda docs, groups, marks: (np.bincount(groups) > 1)[groups]
    hits = answered(long_enough.mapInArrow(send_pieces, PACKED), repeated, buckets)
    suspects = saved(long_enough.join(hits, "id"), "suspects")

    often = (suspects.select("hashes").mapInArrow(count_pieces, "piece long, n long").groupBy("piece").agg(F.sum("n").alias("n"))
             .filter(F.col("n") > PLACES).orderBy("piece").collect())
    spread, parts = np.array([r.piece for r in often], "u8"), np.array([r.n // PLACES + 1 for r in often], np.int64)
    first_part = text_buckets + np.cumsum(parts) - parts

    def bucket_of(key: int, hashes: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """The bucket of each piece; one that occurs often has several, dealt out by place."""
        buckets = (hashes % np.uint64(text_buckets)).astype(np.int64)
        at = np.flatnonzero(np.isin(hashes, spread))
        which = np.searchsorted(spread, hashes[at])
        buckets[at] = first_part[which] + (key % 1_000_003 + begins[at]) % parts[which] if len(at) else 0
        return buckets

    def send_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The strings of repeated pieces, neighbours with one piece in one stretch of text."""
        for batch in slices(batches, 1):
            found: dict[int, list] = {}
            for key, text, reply in each([batch]):
                text = text.encode()
                _, least = least_pieces(np.frombuffer(text, np.uint8))
                begins = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
                counts = np.diff(np.append(begins, len(least)))
                hashes = least[begins]
                hit = known(hashes << np.uint64(16), reply)
                for bucket, start, count in zip(bucket_of(key, hashes[hit], begins[hit]).tolist(), begins[hit].tolist(), counts[hit].tolist()):
                    found.setdefault(bucket, []).append((key, start, count, text[start:start + count + LENGTH - 1]))
            columns = [(b, *(np.array(c, t).tobytes() for c, t in zip(list(zip(*rows))[:3], ("i8", "i4", "i4"))),
                        b"".join(r[3] for r in rows)) for b, rows in found.items()]
            if columns:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*columns), (pa.int32(), *[pa.binary()] * 4))],
                                      names=["bucket", "docs", "starts", "counts", "bytes"])

    def compare(table: pa.Table) -> pa.Table:
        """Mark all strings of a bucket but the first of each, as ranges of bytes.

        For a piece with several buckets, the first ones come too, in a row without id.
        """
        joined = lambda name, kind: np.frombuffer(b"".join(table[name].to_pylist()), kind)
        docs, starts, counts, text = joined("docs", "i8"), joined("starts", "i4"), joined("counts", "i4"), joined("bytes", "u1")
        order = np.lexsort((starts, docs))
        begins = np.cumsum(np.append(0, counts + LENGTH - 1))[:-1][order]
        docs, starts, counts = docs[order], starts[order], counts[order]
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        hashes = string_hashes(text, LENGTH)[np.repeat(begins, counts) + within]
        later = np.ones(len(hashes), bool)
        strings, firsts = np.unique(hashes, return_index=True)
        later[firsts] = False
        at = np.flatnonzero(later)
        of_stretch = np.repeat(np.arange(len(counts)), counts)
        stretch = of_stretch[at]
        new = np.append(True, (np.diff(at) != 1) | (np.diff(stretch) != 0))[:len(at)]
        first, last = at[new], at[np.append(new[1:], True)[:len(at)]]
        ranges = np.stack([starts[stretch[new]] + within[first], starts[stretch[new]] + within[last] + LENGTH], axis=1).astype("i4")
        ids, cuts = np.unique(docs[stretch[new]], return_index=True)
        marked = [ranges[a:b].tobytes() for a, b in zip(cuts, [*cuts[1:], len(ranges)])]
        found = pa.table({"id": pa.array(ids, pa.int64()), "ranges": pa.array(marked, pa.binary()), "firsts": pa.nulls(len(ids), pa.binary())})
        if table["bucket"][0].as_py() < text_buckets:
            return found
        own = np.stack([strings.view("i8"), docs[of_stretch[firsts]], starts[of_stretch[firsts]] + within[firsts]], axis=1).astype("i8")
        return pa.concat_tables([found, pa.table({"id": pa.nulls(1, pa.int64()), "ranges": pa.nulls(1, pa.binary()),
                                                  "firsts": pa.array([own.tobytes()], pa.binary())})])

    def list_firsts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in batch.column(0).to_pylist():
                own = np.frombuffer(own, "i8").reshape(-1, 3)
                yield pa.record_batch({name: pa.array(own[:, i]) for i, name in enumerate(("string", "id", "start"))})

    def as_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            starts = batch.column(1).to_numpy()
            ranges = np.stack([starts, starts + LENGTH], axis=1).astype("i4")
            yield pa.record_batch({"id": batch.column(0), "ranges": pa.array([r.tobytes() for r in ranges], pa.binary())})

    ranges = suspects.mapInArrow(send_texts, TEXTS).groupBy("bucket").applyInArrow(compare, "id long, ranges binary, firsts binary")
    if often:
        ranges = saved(ranges, "ranges")
        firsts = ranges.filter("firsts is not null").select("firsts").mapInArrow(list_firsts, "string long, id long, start long")
        place = F.struct("id", "start")
        later = (firsts.groupBy("string").agg(F.min(place).alias("first"), F.collect_list(place).alias("places")).filter(F.size("places") > 1)
                 .select("first", F.explode("places").alias("place")).filter("place <> first").select("place.id", "place.start"))
        ranges = ranges.filter("id is not null").select("id", "ranges").unionByName(later.mapInArrow(as_ranges, "id long, ranges binary"))
    ranges = ranges.groupBy("id").agg(F.collect_list("ranges").alias("ranges"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            rows = []
            for key, text, replies in each([batch]):
                text = np.frombuffer(text.encode(), np.uint8)
                edges = np.zeros(len(text) + 1, np.int64)
                found = np.frombuffer(b"".join(replies), "i4").reshape(-1, 2)
                np.add.at(edges, found[:, 0], 1)
                np.add.at(edges, found[:, 1], -1)
                gone = np.cumsum(edges[:-1]) > 0
                left = text[~gone].tobytes()
                rows.append((key, int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()), hashlib.sha256(left).hexdigest(), left))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()))],
                                  names=["id", "removed", "spans", "digest", "kept"])

    changed = suspects.select("id", "text").join(ranges, "id").mapInArrow(remove, "id long, removed long, spans long, digest string, kept binary")
    text = F.coalesce("text", F.lit(""))
    whole = texts.select("id", F.octet_length(text).cast("long").alias("n_bytes"), F.sha2(text, 256).alias("whole"))
    none = F.lit(0).cast("long")
    return whole.join(changed, "id", "left").select(
        F.col("id").alias(id_column), "n_bytes", F.coalesce("removed", none).alias("n_removed"), F.coalesce("spans", none).alias("n_spans"),
        F.coalesce("digest", "whole").alias("kept_sha256"), "kept")
