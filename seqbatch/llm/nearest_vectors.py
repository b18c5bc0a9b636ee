"""Exact top-k search by inner product with cover trees on both sides.

Queries and candidates are dealt into blocks of bounded size, and every pair of
blocks is searched by one task.  Both blocks are arranged as cover trees: a node
has a centre and a radius that covers its points, its children cover them with
smaller radii.  No inner product between two nodes exceeds

    <q, c> + |q| r_c + |c| r_q + r_q r_c

so a pair of nodes is skipped as soon as this bound is below the worst k-th
score found so far in the query node.  Points that a few smaller balls cannot
cover stay together in one node, since no bound would tell such balls apart;
nodes without children are compared by matrix products.  The best k of all
blocks are merged.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, field
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seqbatch.llm.common import saved

#: Points that a node holds without children, how much smaller the children's radii are, and how many children cover a node.
LEAF, SHRINK, CHILDREN = 512, 0.7, 16
#: Queries and candidates of one matrix product at most.
TILE = 1024, 4096


@dataclass
class Node:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    length: float
    children: list[Node] = field(default_factory=list)


def cover_tree(points: np.ndarray, rows: np.ndarray | None = None) -> Node:
    """A cover tree over the rows of ``points``; the first row of a node is its centre.

    The children's centres are the points farthest from all centres before them.
    """
    rows = np.arange(len(points)) if rows is None else rows
    own = points[rows]
    away = np.linalg.norm(own - own[0], axis=1)
    node = Node(rows, own[0].astype("float64"), float(away.max()) * (1 + 1e-6), float(np.linalg.norm(own[0].astype("float64"))))
    if len(rows) <= LEAF or not node.radius:
        return node
    nearest, centres = np.zeros(len(rows), np.int64), [0]
    while away.max() > SHRINK * node.radius:
        if len(centres) == CHILDREN:
            return node
        centres.append(int(away.argmax()))
        distance = np.linalg.norm(own - own[centres[-1]], axis=1)
        nearest[distance < away] = len(centres) - 1
        away = np.minimum(away, distance)
    for number, centre in enumerate(centres):
        others = np.flatnonzero(nearest == number)
        node.children.append(cover_tree(points, rows[np.concatenate([[centre], others[others != centre]])]))
    return node


class Best:
    """The k best candidates of every query; ties go to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take what belongs to the best from the ``scores`` of some queries against ``ids``."""
        k = self.scores.shape[1]
        least = self.scores[rows, -1].astype(scores.dtype)
        if np.isneginf(least).any() and len(ids) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        query, candidate = np.divmod(np.flatnonzero(scores >= least[:, None]), len(ids))
        found, found_ids = scores[query, candidate], ids[candidate]
        better = (found > self.scores[rows[query], -1]) | (found_ids < self.ids[rows[query], -1])
        query, found, found_ids = query[better], found[better], found_ids[better]
        changed, query = np.unique(query, return_inverse=True)
        own = rows[changed]
        query = np.concatenate([np.repeat(np.arange(len(own)), k), query])
        found = np.concatenate([self.scores[own].ravel(), found])
        found_ids = np.concatenate([self.ids[own].ravel(), found_ids])
        order = np.lexsort((found_ids, -found, query))
        first = np.searchsorted(query[order], np.arange(len(own)))
        kept = order[first[:, None] + np.arange(k)]
        self.scores[own], self.ids[own] = found[kept], found_ids[kept]


def first_copies(points: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Rows in the order of their ids, without those that have more than ``k`` smaller ids with an equal vector.

    They score like their copies, so they are never among the best k.
    """
    whole = np.ascontiguousarray(points).view(np.dtype((np.void, points.dtype.itemsize * points.shape[1]))).ravel()
    _, same = np.unique(whole, return_inverse=True)
    order = np.lexsort((ids, same))
    start = np.diff(same[order], prepend=-1) != 0
    number = np.cumsum(start | (np.diff(ids[order], prepend=ids[order[0]]) != 0))
    kept = order[number - np.maximum.accumulate(np.where(start, number, 0)) <= k]
    return kept[np.argsort(ids[kept], kind="stable")]


def search(queries: np.ndarray, query_ids: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """Dual-tree search of one block pair, the most promising node pairs first."""
    best, order = Best(len(queries), k), count()
    some = first_copies(points, ids, k)
    points, ids = points[some], ids[some]

    def bound(q: Node, c: Node) -> float:
        most = float(q.centre @ c.centre) + q.length * c.radius + c.length * q.radius + q.radius * c.radius
        return most + 1e-9 * abs(most)

    def compare(rows: np.ndarray, others: np.ndarray) -> None:
        start = 0
        while start < len(others):
            part = others[start:start + min(max(start, LEAF), TILE[1])]
            scores = queries[rows] @ points[part].T
            scores[query_ids[rows, None] == ids[part]] = -np.inf
            best.add(rows, scores, ids[part])
            start += len(part)

    start = cover_tree(queries), cover_tree(points)
    waiting = [(-bound(*start), next(order), *start)]
    while waiting:
        least, _, q, c = heapq.heappop(waiting)
        if -least < best.scores[q.rows, -1].min():
            continue
        if not q.children and not c.children:
            for first in range(0, len(q.rows), TILE[0]):
                compare(q.rows[first:first + TILE[0]], c.rows)
            continue
        split_query = q.children and (not c.children or q.radius > c.radius)
        for pair in [(child, c) for child in q.children] if split_query else [(q, child) for child in c.children]:
            heapq.heappush(waiting, (-bound(*pair), next(order), *pair))
    return best


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, scale: float = 64.0, block: int = 32768,
                    id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Per query and rank: query_id, rank (from 1), the candidate's id and score.

    Components become floor(scale * x); the score is the integer inner product,
    exact below 2**53.  ``is_query`` is a condition on the columns of
    ``vectors``; candidates are all rows but those with the query's own id.
    Vectors that are null, empty or hold a null or non-finite component take no
    part, and vectors meet only others of their length.
    """
    vector = F.transform(F.col(vector_column), lambda x: F.floor(x.cast("double") * scale).cast("double"))
    fits = ~F.exists(vector_column, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = saved(vectors.filter(fits & (F.size(vector_column) > 0)).select(
        F.col(id_column).cast("long").alias("id"), F.size(vector_column).alias("width"), vector.alias("vector"),
        F.expr(is_query).alias("asked")), "vectors")
    longest = F.max(F.aggregate("vector", F.lit(0.0), lambda length, x: length + x * x))
    total, asked, longest = rows.agg(F.count("*"), F.count_if("asked"), longest).first()
    # No sum of products exceeds the longest vector's square; below 2**24 single precision holds every one exactly.
    if (longest or 0) < 2**24:
        rows = rows.withColumn("vector", F.col("vector").cast("array<float>"))
    parts, query_parts = -(-total // block) or 1, -(-asked // block) or 1
    dealt = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.select("id", "width", "vector", dealt(parts).alias("part"), every(query_parts).alias("query_part"))
    queries = rows.filter("asked").select("id", "width", "vector", dealt(query_parts).alias("query_part"), every(parts).alias("part"))

    def best(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return pa.table({"query_id": pa.array([], pa.int64()), "id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        matrix = lambda t: t["vector"].combine_chunks().flatten().to_numpy().reshape(t.num_rows, -1)
        query_ids, ids = left["id"].to_numpy(), right["id"].to_numpy()
        found = search(matrix(left), query_ids, matrix(right), ids, k)
        kept = np.isfinite(found.scores)
        return pa.table({"query_id": np.repeat(query_ids, k)[kept.ravel()], "id": found.ids[kept],
                         "score": found.scores[kept].astype(np.int64)})

    keys = ["part", "query_part", "width"]
    found = queries.groupBy(*keys).cogroup(candidates.groupBy(*keys)).applyInArrow(best, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
