"""A training corpus from raw documents, stage by stage.

Every stage takes (spark, docs, folder) and returns a DataFrame that is written
as Parquet and read again as the next stage's documents.  All but the last
return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqbatch.llm.common import saved, tokenizer_path
from seqbatch.llm.jobs import SOURCE_WEIGHTS
from seqbatch.llm.mixing import mix_sources
from seqbatch.llm.near_duplicates import near_duplicates
from seqbatch.llm.packing import pack_documents
from seqbatch.llm.personal_data import redact
from seqbatch.llm.quality import judge
from seqbatch.sources.tables import read_table


def keep_clean(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that break no quality rule."""
    return judge(docs.select(F.struct("*").alias("document"), "text")).filter("kept").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near duplicates, and one row of a repeated id.

    Documents without an id stay as they are.
    """
    copies = saved(near_duplicates(docs).filter("not kept").select("doc_id").distinct(), "near-copies")
    again = docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    once = docs.join(copies.union(again), "doc_id", "left_anti").select(*docs.columns)
    nth = F.row_number().over(Window.partitionBy("doc_id").orderBy("document"))
    first = (docs.join(again.join(copies, "doc_id", "left_anti"), "doc_id", "left_semi")
             .select(F.struct(*docs.columns).alias("document"), "doc_id").select("document", nth.alias("nth")).filter("nth = 1"))
    return once.unionByName(first.select("document.*"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with personal data replaced by its kind."""
    return redact(docs)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the target mixture of sources takes them.

    Rows are told apart by all their values, so documents without an id or with a
    repeated one are taken too; the first of several equal rows stands for all.
    """
    key = F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64(*docs.columns).cast("string")).alias("key")
    rows = docs.select(F.struct(*docs.columns).alias("document"), key)
    taken = (mix_sources(docs.select(key, "text", "source"), SOURCE_WEIGHTS, id_column="key")
             .groupBy("key").agg(F.sum("copies").cast("int").alias("copies")).filter("copies > 0"))
    first = F.row_number().over(Window.partitionBy("key").orderBy("key")) == 1
    copies = F.when(F.col("first"), F.col("copies")).otherwise(0)
    return (rows.withColumn("first", first).join(taken, "key")
            .select("document", F.explode(F.array_repeat(F.lit(0), copies))).select("document.*"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents as pieces of training sequences."""
    return pack_documents(docs, tokenizer_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("quality rules", keep_clean),
    ("near duplicates", keep_one_of_each_group),
    ("personal data", redact_personal_data),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages applied to the documents table of ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
