"""Documents drawn so that their words are spread like those of a target text collection.

Features are runs of consecutive words, hashed into buckets.  A bucket gains
weight where the target holds it more often than the documents do, a document's
weight is the sum over its features, and seeded Gumbel noise turns the highest
weights into a draw without replacement.

A batch of texts is joined with separators and searched for words once.  The place
of each word tells its document, and runs that reach into another document are
masked before the buckets are counted.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seqbatch.functions.shipping import ship_by_value
from seqbatch.llm.common import saved, slices
from seqbatch.operators.ordered import row_position

#: ASCII letters and digits, and all bytes of other characters.
WORD = rb"[0-9a-z\x80-\xff]+"
#: The separator of joined texts, which no word holds.
BETWEEN = b"\n"


def features(texts: list[bytes], longest: int, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document and bucket of every run of 1 to ``longest`` words, and the words of each document."""
    joined = BETWEEN.join(texts).lower()
    found = [(m.start(), m[0]) for m in re.finditer(WORD, joined)]
    words = [word for _, word in found]
    starts = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
    owner = np.searchsorted(starts, np.fromiter((at for at, _ in found), np.int64, len(found)), side="right") - 1
    owners, hashed = [], []
    runs = words
    for length in range(1, longest + 1):
        if length > 1:
            runs = [b"%b %b" % pair for pair in zip(runs, words[length - 1:])]
        within = owner[:len(runs)] == owner[length - 1:]
        owners.append(owner[:len(runs)][within])
        hashed.append((np.fromiter(map(zlib.crc32, runs), np.int64, len(runs)) % buckets)[within])
    return np.concatenate(owners), np.concatenate(hashed), np.bincount(owner, minlength=len(texts))


def texts_of(column: pa.Array) -> list[bytes]:
    return [text or b"" for text in column.cast(pa.binary()).to_pylist()]


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` (one string column) fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in slices(batches, 0):
            total += np.bincount(features(texts_of(batch.column(0)), longest, buckets)[1], minlength=buckets)
        yield pa.record_batch({"bucket": np.flatnonzero(total), "n": total[total > 0]})

    counts = np.zeros(buckets, np.int64)
    for row in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed bucket shares, rounded down."""
    buckets = len(documents)
    return np.floor(1000 * np.log((target + 1.0) * (documents.sum() + buckets) / ((documents + 1.0) * (target.sum() + buckets)))).astype(np.int64)


def noise(key: Column, seed: int) -> Column:
    """Thousandths of seeded Gumbel noise; a null key draws like an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(share)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 2024, text_column: str = "text", key_column: str = "doc_id") -> DataFrame:
    """The keys of ``docs`` with ``n_features``, ``weight``, ``score`` and ``rank``, the place in the draw.

    ``percent`` of the documents with at least ``least_words`` words are drawn by
    the highest scores, ties to the smaller key; the others have no rank.  A null
    or empty text has no features and weight 0.  Repeated rows are documents of
    their own, null keys come first in ties, and an empty target favours rare features.
    Only counts per bucket reach the driver.
    """
    texts = lambda of: of.select(F.col(text_column).cast("string"))
    gain = gains(bucket_counts(texts(docs), longest, buckets), bucket_counts(texts(target), longest, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1):
            owner, bucket, words = features(texts_of(batch.column(1)), longest, buckets)
            count = lambda weights=None: pa.array(np.bincount(owner, weights, batch.num_rows).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words), count(), count(gain[bucket])], ["key", "words", "n_features", "weight"])

    key = docs.select(F.col(key_column).alias("key"), F.col(text_column).cast("string").alias("text"))
    weighed = saved(key.mapInArrow(weigh, f"key {key.schema['key'].dataType.simpleString()}, words long, n_features long, weight long"), "weights")
    scored = weighed.withColumn("score", F.col("weight") + noise(F.col("key"), seed))
    long_enough = F.col("words") >= least_words
    drawn = scored.filter(long_enough).count() * percent // 100
    # Slices of the order with about equally many documents; the bounds are a few numbers.
    bounds = sorted(set(scored.filter(long_enough).select(F.percentile_approx("score", [n / 64 for n in range(1, 64)])).first()[0] or []), reverse=True)
    slice_no = F.size(F.filter(F.lit(bounds or [0]), lambda bound: F.col("score") <= bound))
    ranked = row_position(scored.filter(long_enough), [], [F.desc("score"), F.asc("key")], "place", slice_no)
    rest = scored.filter(~long_enough).withColumn("place", F.lit(None).cast("long"))
    return ranked.unionByName(rest).select(
        F.col("key").alias(key_column), "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


ship_by_value(__name__)
