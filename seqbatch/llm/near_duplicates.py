"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

A document is the set of its five-word shingles.  Its signature holds ``CHUNKS``
chunks of ``WIDTH`` 16-bit MinHash values.  If two signatures differ in fewer
than twice as many places as there are chunks, some chunk differs in at most one
place; so every chunk is entered once for each place that may differ, and all
pairs within that distance meet under a common key.  Two documents of similarity
0.75 miss each other in every chunk about six times in a million.

Candidates are confirmed on full shingle sets.  Equal word sequences are one
document from the start.  Under a key, documents are first compared with one
other only; what this joins needs no more comparing, and only documents of one
key that are still apart are compared with each other, in blocks of bounded size
where a key has many.  For that, full sets are
sent once per block of documents, not once per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqbatch.llm.common import saved, slices
from seqbatch.llm.links import components
from seqbatch.llm.occurrences import split

SHINGLE, CHUNKS, WIDTH = 5, 12, 5
#: Least similarity of linked documents, in percent.
SIMILAR = 75
#: Equal signature values of documents worth confirming; linked ones have fewer about four times in a million.
LEAST_EQUAL = 30
#: Shingles of a set of documents that is compared with another such set in one task, about.
BLOCK = 1_000_000
#: Documents of one key on each side of a comparison of signatures in one task, about.
MEMBERS = 50_000
#: Pairs that a task holds while it finds them, and that it confirms at once, about.
PAIRS = 500_000

_random = np.random.default_rng(20)
FACTORS = _random.integers(1, 1 << 63, CHUNKS * WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
SHIFTS = _random.integers(0, 1 << 63, CHUNKS * WIDTH, dtype=np.uint64)


def word_hashes(text: str) -> np.ndarray:
    """A 64-bit hash of every word; A-Z are lower-cased."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of a word sequence; a shorter sequence is one shingle."""
    if not len(words):
        return words
    size = min(SHINGLE, len(words))
    mixed = np.full(len(words) - size + 1, size, np.uint64)
    for n in range(size):
        mixed = (mixed ^ words[n:len(words) - size + 1 + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(found: np.ndarray) -> np.ndarray:
    """The low 16 bits of the smallest value of the set under each hash function."""
    least = np.full(len(FACTORS), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(found), 1024):
        mixed = found[start:start + 1024, None] * FACTORS + SHIFTS
        least = np.minimum(least, (mixed >> np.uint64(20)).min(axis=0))
    return least & np.uint64(0xFFFF)


def chunk_keys(values: np.ndarray) -> np.ndarray:
    """One key per chunk and place in it that may differ."""
    chunks = values.reshape(CHUNKS, 1, WIDTH).repeat(WIDTH, axis=1)
    chunks[:, np.arange(WIDTH), np.arange(WIDTH)] = 1 << 16
    keys = np.arange(CHUNKS * WIDTH, dtype=np.uint64).reshape(CHUNKS, WIDTH)
    for n in range(WIDTH):
        keys = (keys ^ chunks[:, :, n]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys.ravel().view(np.int64)


def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: id, number of shingles, a key of its word sequence and its chunk keys."""
    for batch in slices(batches, 1):
        sizes, sequences, signatures, keys = [], [], [], []
        for text in batch.column(1).to_pylist():
            words = word_hashes(text or "")
            found = shingles(words)
            sizes.append(len(found))
            sequences.append(xxhash.xxh3_128_digest(words) if len(words) else None)
            values = signature(found) if len(words) else None
            signatures.append(values.astype("u2").tobytes() if len(words) else None)
            keys.append(chunk_keys(values) if len(words) else None)
        yield pa.record_batch({"id": batch.column(0), "n_shingles": pa.array(sizes, pa.int64()),
                               "sequence": pa.array(sequences, pa.binary()),
                               "signature": pa.array(signatures, pa.binary()), "keys": pa.array(keys, pa.list_(pa.int64()))})


def shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 1, 500_000):
        found = [shingles(word_hashes(text)).view(np.int64) for text in batch.column(1).to_pylist()]
        yield pa.record_batch({"id": batch.column(0), "shingles": pa.array(found, pa.list_(pa.int64()))})


def first_common_key(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """For each two signatures the first of the keys that they share."""
    equal = (one == other).reshape(-1, CHUNKS, WIDTH)
    chunk = np.argmax(equal.sum(axis=2) >= WIDTH - 1, axis=1)
    every = np.arange(len(one))
    place = np.argmin(equal[every, chunk], axis=1)
    values = one.reshape(-1, CHUNKS, WIDTH)[every, chunk].astype(np.uint64)
    values[every, place] = 1 << 16
    keys = (chunk * WIDTH + place).astype(np.uint64)
    for n in range(WIDTH):
        keys = (keys ^ values[:, n]) * np.uint64(0xD6E8FEB86659FD93)
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def packed_pairs(pairs: np.ndarray, blocks: int) -> pa.RecordBatch:
    """Pairs as one row for every two of ``blocks`` sets of documents that they belong to."""
    pairs = np.sort(pairs, axis=1)
    block = np.sort(pairs % blocks, axis=1)
    task = block[:, 0] * blocks + block[:, 1]
    order = np.argsort(task, kind="stable")
    cuts = [(task[order[start]], pairs[order[start:stop]]) for start, stop in split(task[order])]
    return pa.record_batch({"task": pa.array([t for t, _ in cuts], pa.int64()),
                            "ids": pa.array([np.unique(some) for _, some in cuts], pa.list_(pa.int64())),
                            "pairs": pa.array([some.tobytes() for _, some in cuts], pa.binary())})


def close_pairs(blocks: int):
    """A function that finds the pairs still to confirm among documents under the same keys.

    Under every key, documents marked ``one`` are compared by signature with those
    marked ``other`` that are apart from them.  A pair counts only under the first key
    it shares.  Pairs leave packed as soon as ``PAIRS`` are found, so a task never
    holds all of them.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        order = np.argsort(table["key"].to_numpy(), kind="stable")
        key, source, ids, component, one, other = (table[c].to_numpy()[order] for c in ("key", "source", "id", "component", "one", "other"))
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), "u2").reshape(-1, CHUNKS * WIDTH)[order]
        found, held = [], 0
        for start, stop in split(key):
            ones, others = start + np.flatnonzero(one[start:stop]), start + np.flatnonzero(other[start:stop])
            step = max(1, 200_000 // max(1, len(others)))
            for at in range(0, len(ones) if len(others) else 0, step):
                some = ones[at:at + step]
                equal = (values[some, None] == values[None, others]).sum(axis=2)
                i, j = np.nonzero((equal >= LEAST_EQUAL) & (component[some, None] != component[None, others]))
                i, j = some[i], others[j]
                first = first_common_key(values[i], values[j]) == source[start]
                found.append(np.stack([ids[i[first]], ids[j[first]]], axis=1))
                held += first.sum()
                if held > PAIRS:
                    yield packed_pairs(np.concatenate(found), blocks)
                    found, held = [], 0
        if held:
            yield packed_pairs(np.concatenate(found), blocks)
    return find


def in_blocks(members: DataFrame) -> DataFrame:
    """Rows (key, source, id, component, one, other): every document outside its key's largest component meets all of the key.

    ``members`` has key, id, component, largest, and the numbers of documents under the key, ``n_all``, and of
    those outside the largest component, ``n_apart``.  Both are cut into blocks, and each two blocks get a key;
    ``source`` is the key they come from.
    """
    number = lambda n: F.floor(F.col(n) / MEMBERS) + 1
    own = lambda n: F.pmod(F.xxhash64("id"), number(n))
    smaller = F.col("component") != F.col("largest")
    cells = lambda n, cell: F.transform(F.sequence(F.lit(0).cast("long"), number(n) - 1), cell)
    cell = lambda one, other: F.struct(one.alias("one"), other.alias("other"))
    as_other = cells("n_apart", lambda one: cell(one, own("n_all")))
    as_one = cells("n_all", lambda other: cell(own("n_apart"), other))
    return (members.withColumn("cell", F.explode(F.when(smaller, F.array_union(as_other, as_one)).otherwise(as_other)))
            .select(F.xxhash64("key", "cell.one", "cell.other").alias("key"), F.col("key").alias("source"), "id", "component",
                    (smaller & (F.col("cell.one") == own("n_apart"))).alias("one"), (F.col("cell.other") == own("n_all")).alias("other")))


def similar_pairs(packed: pa.Table, sets: pa.Table) -> pa.Table:
    """The packed pairs whose full shingle sets, all given in ``sets``, are similar enough."""
    pairs = np.unique(np.frombuffer(b"".join(packed["pairs"].to_pylist()), "i8").reshape(-1, 2), axis=0)
    lengths = pc.list_value_length(sets["shingles"]).to_numpy()
    number = np.unique(pc.list_flatten(sets["shingles"]).to_numpy(), return_inverse=True)[1]
    members = dict(zip(sets["id"].to_pylist(), np.split(number, np.cumsum(lengths)[:-1])))
    here = np.zeros(len(number), bool)
    found = [np.zeros((0, 2), np.int64)]
    for start, stop in split(pairs[:, 0]):
        one = members[int(pairs[start, 0])]
        others = [members[other] for other in pairs[start:stop, 1].tolist()]
        sizes = np.fromiter(map(len, others), np.int64, len(others))
        here[one] = True
        shared = np.add.reduceat(here[np.concatenate(others)], np.cumsum(sizes) - sizes, dtype=np.int64)
        here[one] = False
        found.append(pairs[start:stop][100 * shared >= SIMILAR * (len(one) + sizes - shared)])
    links = np.concatenate(found)
    return pa.table({"a": links[:, 1], "b": links[:, 0]})


def confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    likely = 100 * F.least(F.size("of_a"), F.size("of_b")) >= SIMILAR * F.greatest(F.size("of_a"), F.size("of_b"))
    return both.filter(likely & (100 * shared >= SIMILAR * (F.size("of_a") + F.size("of_b") - shared))).select("a", "b")


def joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components after some more links."""
    links = saved(links, "links")
    if links.isEmpty():
        return groups
    return components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(links))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: id, n_shingles, component_id (the smallest id it is linked to, over
    any number of links, or its own) and kept (whether that is its own).

    A null or empty text, or one of white space, has no shingles and no links.
    Ids are integers; repeated rows with one id are one document.  Other columns
    are not read.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    found = saved(texts.mapInArrow(described, "id long, n_shingles long, sequence binary, signature binary, keys array<long>"), "signatures")
    first = found.filter("sequence is not null").groupBy("sequence").agg(F.min_by("keys", "id").alias("keys"), F.min("id").alias("id"))
    key = Window.partitionBy("key")
    keyed = saved(first.select("id", F.explode("keys").alias("key")).withColumn("hub", F.min("id").over(key))
                  .withColumn("last", F.max("id").over(key)).filter("hub < last"), "shared-keys")
    sets = saved(texts.join(keyed.select("id").distinct(), "id").dropDuplicates(["id"])
                 .mapInArrow(shingle_sets, "id long, shingles array<long>"), "shingle-sets")
    links = saved(confirmed(keyed.filter("id > hub").select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), sets), "links")
    groups = components(links)
    placed = lambda: keyed.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "key", "id", F.coalesce("component", "id").alias("component"))
    for turn in (1, 2):  # where some are apart, compare with another document, a different one under every key
        hub = F.min_by("id", F.xxhash64("id", "key", F.lit(turn)))
        apart = placed().withColumn("hub", hub.over(key)).withColumn("other", F.max_by("component", F.struct(
            (F.col("id") == F.col("hub")), "id")).over(key)).filter("component <> other")
        groups = joined(groups, confirmed(apart.select(F.col("id").alias("a"), F.col("hub").alias("b")).distinct(), sets))
    sizes = placed().groupBy("key", "component").agg(F.count("*").alias("members"))
    largest = sizes.groupBy("key").agg(F.max_by("component", F.struct("members", "component")).alias("largest"),
                                       F.count("*").alias("parts"), F.sum("members").alias("n_all"),
                                       (F.sum("members") - F.max("members")).alias("n_apart")).filter("parts > 1")
    here = saved(in_blocks(placed().join(largest, "key")), "apart")
    parts = here.count() // 100_000 + 1
    size = sets.join(here.select("id").distinct(), "id").agg(F.sum(F.size("shingles"))).first()[0] or 0
    blocks = size // BLOCK + 1
    pairs = saved(here.join(found.select("id", "signature"), "id").groupBy(F.pmod(F.xxhash64("key"), F.lit(parts)))
                  .applyInArrow(close_pairs(blocks), "task long, ids array<long>, pairs binary"), "close-pairs")
    # Two sets of documents with very many pairs are confirmed in several tasks.
    tasks = pairs.groupBy("task").agg(F.floor(F.sum(F.octet_length("pairs")) / (16 * PAIRS)).alias("more"))
    pairs = pairs.join(tasks, "task").select(F.xxhash64("task", F.pmod(F.xxhash64("pairs"), F.col("more") + 1)).alias("task"), "ids", "pairs")
    needed = pairs.select(F.col("task").alias("of_task"), F.explode("ids").alias("id")).distinct().join(sets, "id")
    groups = joined(groups, pairs.groupBy("task").cogroup(needed.groupBy("of_task")).applyInArrow(similar_pairs, "a long, b long"))
    of_sequence = first.select("sequence", "id").join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "sequence", F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "id")
    return (found.drop("keys", "signature").join(of_sequence, "sequence", "left")
            .select(F.col("id").alias(id_column), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")))
