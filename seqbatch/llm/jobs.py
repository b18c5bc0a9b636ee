"""The corpus operators applied to the landed tables of one folder.

Every job takes (spark, folder), reads whole tables and whole texts, and returns
one row per document, piece or result with the operator's figures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seqbatch.llm.class_model import language_model_scores
from seqbatch.llm.common import tokenizer_path
from seqbatch.llm.fill_in_middle import fill_in_middle, restored
from seqbatch.llm.mixing import mix_sources
from seqbatch.llm.near_duplicates import near_duplicates
from seqbatch.llm.nearest_vectors import nearest_vectors
from seqbatch.llm.packing import pack_documents
from seqbatch.llm.personal_data import find_personal_data
from seqbatch.llm.quality import judge
from seqbatch.llm.repeated_passages import remove_repeated_passages
from seqbatch.llm.repeated_strings import remove_repeated_strings
from seqbatch.llm.secrets import find_secrets
from seqbatch.llm.target_resampling import resample
from seqbatch.llm.token_counts import prefix_token_counts
from seqbatch.sources.tables import read_table

#: The longest text, in tokens, that is not reported as over the limit.
TOKEN_LIMIT = 2048
#: Weights of the sources in code-point order, taken in turn.
SOURCE_WEIGHTS = [5, 2, 1]


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and exact tokens of every document, and whether it is over the token limit."""
    counted = prefix_token_counts(read_table(spark, folder, "documents"), tokenizer_path("word_bpe_49k.json"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken"), with_ids=False).drop("ids")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document, the base verdict and the verdict of the rule table."""
    found = judge(read_table(spark, folder, "documents"))
    m = F.col("measures")
    base_failed = (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"])
    return found.select("doc_id", *(m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")),
                        base_failed.alias("base_failed"), (~base_failed & F.col("kept")).alias("kept"), "failed")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the target mixture takes from every document."""
    return mix_sources(read_table(spark, folder, "documents"), SOURCE_WEIGHTS)


def span_list(spans: str | Column) -> Column:
    """Spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def spans_of_kind(kind: str) -> Column:
    return F.size(F.filter("strict_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts and a digest of the strict spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    return found.select("doc_id", *map(spans_of_kind, ("email", "ip", "card", "phone")),
                        F.sha2(span_list("strict_spans"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the strict spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", *map(spans_of_kind, ("assign", "access", "hex")),
                        F.sha2(span_list("strict_spans"), 256).alias("base_sha256"), span_list("spans").alias("spans"))


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged, with digests of the output and of the text rebuilt from it."""
    made = fill_in_middle(read_table(spark, folder, "documents"))
    return made.select("doc_id", F.col("units").alias("n"), "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by how much their words are like those of the benchmark texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), longest=1)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, of which the smallest id is kept."""
    return near_duplicates(read_table(spark, folder, "documents"))


def nearest_vectors_of_every_twentieth(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 largest inner products of every vector whose id is divisible by 20."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), "vec_id % 20 = 0")


def document_language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of all documents; a seventh of them is held out from training."""
    held_out = "coalesce(crc32(cast(doc_id as string)) % 7 = 2, false)"
    scores = language_model_scores(read_table(spark, folder, "documents"), f"not {held_out}")
    return scores.withColumn("held_out", F.expr(held_out))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that go because an earlier document has the same passage."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept_text")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes of every document that go because the same 100 bytes occur earlier."""
    return remove_repeated_strings(read_table(spark, folder, "documents")).drop("kept")
