"""Connected components of a link table, found by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seqbatch.llm.common import saved


def star(links: DataFrame, outward: bool) -> DataFrame:
    """Replace every node's links by links to its smallest neighbour.

    ``links`` has rows (a, b) with a > b.  Outward, a node sees all neighbours
    and hands on the larger ones; inward, only the smaller ones and itself.
    """
    seen = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if outward else links
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    handed = seen.join(least, "a").filter(F.col("b") > F.col("a") if outward else F.lit(True)).select(F.col("b").alias("a"), "least")
    if not outward:
        handed = handed.unionByName(least)
    return handed.filter("a > least").select("a", F.col("least").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every linked node but the smallest of its component.

    Outward and inward stars alternate until nothing changes; every round is
    written to the shared folder.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct()
    digest = None
    while True:
        links = saved(star(star(links, True), False), "components")
        found = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if found == digest:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        digest = found
