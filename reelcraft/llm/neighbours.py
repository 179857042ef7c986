"""Exact top-k search by inner product with a KD-tree per shard of the vectors.

Vectors are dealt into shards of bounded size, queries into blocks. Each query
first searches its own shard; the score of its kth hit then travels with it to
all other shards, where whole branches that cannot beat it are skipped. A branch
is bounded by the best inner product that its bounding box allows.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.llm.text import saved

SHARD_ROWS = 4096
BLOCK_QUERIES = 4096
LEAF_ROWS = 128
HITS = "query_id bigint, vec_id bigint, score bigint"


class Tree:
    """Median splits along the widest side, with tight boxes and the smallest id of every branch."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.low, self.high, self.first_id = rows.min(axis=0), rows.max(axis=0), int(ids.min())
        self.ids, self.rows, self.parts = ids, rows, ()
        wide = self.high - self.low
        if len(ids) > LEAF_ROWS and wide.max(initial=0) > 0:
            order = np.argsort(rows[:, wide.argmax()], kind="stable")
            self.parts = tuple(Tree(ids[half], rows[half]) for half in np.array_split(order, 2))
            self.ids = self.rows = None

    def bound(self, query: np.ndarray) -> tuple[int, int]:
        """No row below ranks before this (score, -id)."""
        return int(np.maximum(query * self.low, query * self.high).sum()), -self.first_id


def search(tree: Tree, query_id: int, query: np.ndarray, k: int, beat: tuple[int, int]) -> list[tuple[int, int]]:
    """The at most k best (score, -id) under ``tree`` that rank before ``beat``, best branch first."""
    hits: list[tuple[int, int]] = []
    branches = [(-tree.bound(query)[0], tree.first_id, 0, tree)]
    pushed = 0
    while branches:
        worst, first_id, _, node = heapq.heappop(branches)
        if (-worst, -first_id) < beat:
            break
        for part in node.parts:
            pushed += 1
            score, first = part.bound(query)
            heapq.heappush(branches, (-score, -first, pushed, part))
        if not node.parts:
            scores = node.rows @ query
            for at in np.flatnonzero((scores >= beat[0]) & (node.ids != query_id)):
                hit = int(scores[at]), -int(node.ids[at])
                if hit > beat:
                    (heapq.heappushpop if len(hits) == k else heapq.heappush)(hits, hit)
                    beat = max(beat, hits[0]) if len(hits) == k else beat
    return hits


def integer_vectors(vectors: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector, width): components as floor(256 * x), without vectors that lack a finite number."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return vectors.where(F.col(vector).isNotNull() & finite & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("bigint"),
        F.transform(vector, lambda x: F.floor(256 * x.cast("double"))).alias("vector"),
        F.size(vector).alias("width"))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank (from 1), vec_id and score of the k best other rows for every query.

    ``vectors`` comes from ``integer_vectors``. Ties go to the smaller vec_id;
    rows that share the query's id are never its hits, and other repeated rows
    count one by one. Only vectors of equal width are compared.
    """
    vectors = saved(vectors)
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    blocks = max(1, -(-vectors.where(is_query).count() // BLOCK_QUERIES))
    shard = lambda: F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    numbers = lambda end: F.explode(F.sequence(F.lit(0), F.lit(end - 1)))
    rows = vectors.withColumns({"shard": shard(), "block": numbers(blocks)})
    queries = vectors.where(is_query).select(
        F.col("vec_id").alias("query_id"), F.col("vector").alias("query"), (F.col("width") + 0).alias("width"), shard().alias("home"),
        F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)).cast("int").alias("block"),
    ).distinct()

    def search_shard(candidates: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(candidates) and len(asked):
            tree = Tree(candidates["vec_id"].to_numpy("int64"), np.stack(candidates["vector"]).astype("int64"))
            for query_id, query, score, vec_id in zip(
                    asked["query_id"], asked["query"], asked["kth_score"], asked["kth_id"]):
                hits = search(tree, query_id, np.asarray(query, "int64"), k, (int(score), -int(vec_id)))
                found += [(query_id, -minus_id, score) for score, minus_id in hits]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype("int64")

    def searched(asked: DataFrame) -> DataFrame:
        keys = ["shard", "block", "width"]
        return rows.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInPandas(search_shard, HITS)

    lowest = F.lit(-(1 << 63)).cast("bigint")
    at_home = saved(searched(queries.withColumns({
        "shard": F.col("home"), "kth_score": lowest, "kth_id": F.lit(0).cast("bigint")})))
    kth = at_home.groupBy("query_id").agg(F.min(F.struct("score", (-F.col("vec_id")).alias("minus_id"))).alias("kth"),
                                          F.count("*").alias("n")).where(F.col("n") >= k)
    travelling = (
        queries.join(kth, "query_id", "left").withColumn("shard", numbers(shards)).where("shard <> home")
        .withColumns({"kth_score": F.coalesce("kth.score", lowest), "kth_id": F.coalesce(-F.col("kth.minus_id"), F.lit(0))})
        .drop("kth", "n")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        at_home.unionByName(searched(travelling)).withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
    )
