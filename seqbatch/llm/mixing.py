"""Mixing of document sources to target weights by exact word budgets.

Every source gets a word budget.  Whole copies of a source are taken while they
fit; for the rest of the budget, documents are counted by exact length and a
bounded knapsack finds how many of each length fill it.  Documents of a length
are then chosen in a seeded order.  Only counts by source and length are
brought together; documents stay where they are.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqbatch.llm.common import WORD_PATTERN, saved

#: Documents of one source and length that are put in order together.
ORDERED_TOGETHER = 5000


def fill_budget(sizes: list[int], counts: list[int], budget: int) -> list[int]:
    """How many documents of each size to take for a total near ``budget``, never above it.

    An even share of every size comes first.  The knapsack over the rest marks
    reachable totals as bits of one number, with counts in powers of two, and
    is as long as a few of the largest documents.
    """
    words = sum(s * n for s, n in zip(sizes, counts))
    if not words or budget >= words:
        return list(counts)
    taken = [n * budget // words for n in counts]
    left = budget - sum(s * n for s, n in zip(sizes, taken))
    order = sorted((i for i, s in enumerate(sizes) if s), key=lambda i: -sizes[i])
    small = min(sizes[i] for i in order)
    for i in order:  # large sizes first, until what is left is as small as a document
        if left <= 4 * sizes[i] and left < 1 << 20:
            break
        more = min(counts[i] - taken[i], left // sizes[i])
        taken[i] += more
        left -= more * sizes[i]
    if left < small:
        return taken
    reach, steps = 1, []
    mask = (1 << (left + 1)) - 1
    for i in order:
        free, part = min(counts[i] - taken[i], left // sizes[i]), 1
        while free > 0 and not reach >> left:
            part = min(part, free)
            steps.append((i, part, reach))
            reach |= (reach << (part * sizes[i])) & mask
            free, part = free - part, part * 2
        if reach >> left:
            break
    total = reach.bit_length() - 1
    for i, part, before in reversed(steps):
        if not before >> total & 1:
            taken[i] += part
            total -= part * sizes[i]
    return taken


def source_targets(sizes: DataFrame, weights: list[float], most_copies: int) -> DataFrame:
    """Per source: its words and its target, from rows (named, name, size).

    Sources in code-point order, the unnamed one last, have the weights in turn
    and share all words.  A target stops at ``most_copies`` times the source;
    the excess is shared again by weight until none is above, which is the
    level that the sources with the least room per weight fix in turn.
    """
    totals = sizes.groupBy("named", "name").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.desc("named"), "name")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    room = F.col("source_size") * most_copies
    by_room = Window.orderBy("room_per_weight", "named", "name")
    before, everywhere = by_room.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(1))
    level = ((F.sum("source_size").over(everywhere) - F.coalesce(F.sum(room).over(before), F.lit(0)))
             / (F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing))))
    return (totals.withColumn("weight", weight).withColumn("room_per_weight", room / F.col("weight"))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("room_per_weight"), F.col("level"))).over(everywhere))
            .select("named", "name", "source_size",
                    F.least(room.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def mix_sources(docs: DataFrame, weights: list[float], most_copies: int = 3, seed: str = "mix",
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Per document: id, size (words), source_size, target (its source's), copies and taken words.

    A document is taken at most ``most_copies`` times.  A null text has no
    words, a null source is a source of its own.  Repeated ids are ordered by
    their rows' other values and may be taken differently; reruns agree.  Other
    columns are not read.
    """
    source = F.col(source_column).cast("string")
    words = saved(docs.select(
        F.col(id_column).alias("id"), source.isNotNull().alias("named"), F.coalesce(source, F.lit("")).alias("name"),
        F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size"),
    ), "document-sizes")
    targets = source_targets(words, weights, most_copies)

    def fit(lengths: pd.DataFrame) -> pd.DataFrame:
        """The copies of each length of one source; its rows are distinct lengths, not documents."""
        lengths = lengths.sort_values("size")
        total, target = int(lengths.source_size.iloc[0]), lengths.target.iloc[0]
        whole = min(most_copies, int(target // total)) if total else 0
        more = fill_budget(lengths["size"].tolist(), lengths.documents.tolist(),
                           round(target) - whole * total) if whole < most_copies and total else 0
        return lengths[["named", "name", "size", "documents", "source_size", "target"]].assign(whole=whole, more=more)

    plan = (words.groupBy("named", "name", "size").agg(F.count("*").alias("documents")).join(targets, ["named", "name"])
            .groupBy("named", "name").applyInPandas(fit, "named boolean, name string, size long, documents long, "
                                                         "source_size long, target double, whole long, more long"))
    chance = F.xxhash64(F.lit(seed), F.col("id").cast("string"))
    share = (chance.cast("double") / F.lit(2.0**64)) + 0.5
    placed = (words.join(plan, ["named", "name", "size"]).withColumn("chance", chance)
              .withColumn("part", F.floor(share * F.ceil(F.col("documents") / ORDERED_TOGETHER))))
    group = ["named", "name", "size"]
    before = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (placed.groupBy(*group, "part").agg(F.count("*").alias("here"))
             .withColumn("earlier", F.coalesce(F.sum("here").over(before), F.lit(0))).drop("here"))
    order = F.row_number().over(Window.partitionBy(*group, "part").orderBy("chance", "id"))
    copies = F.col("whole") + (F.col("earlier") + order <= F.col("more")).cast("long")
    return (placed.join(parts, [*group, "part"]).withColumn("copies", copies)
            .select(F.col("id").alias(id_column), "size", "source_size", "target", "copies",
                    (F.col("copies") * F.col("size")).alias("taken")))
