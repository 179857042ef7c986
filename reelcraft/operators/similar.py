"""Most similar documents by the cosine of their term weights, without writing out all pairs.

The documents of a kind are cut into blocks of bounded size, and every pair of
blocks is a task of its own. It holds an inverted index over the terms of one
block and looks up each document of the other, so that only documents with a
common term cost any work. A task returns no more than the ``k`` best of its
block for every document; the best of all blocks are then taken per document.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.config import stored

BLOCK_DOCUMENTS = 20_000
SMALL_BLOCK = 500


def unit_vectors(weights: DataFrame, document: str) -> DataFrame:
    """One row per (kind, document) with positive weights: its terms in order and their unit-length weights."""
    vectors = weights.where("weight > 0").groupBy("kind", F.col(document).alias("document")).agg(
        F.sort_array(F.collect_list(F.struct("term", "weight"))).alias("v"))
    norm = F.sqrt(F.aggregate("v.weight", F.lit(0.0), lambda total, w: total + w * w))
    return vectors.withColumn("norm", norm).select(
        "kind", "document", F.col("v.term").alias("terms"), F.transform("v.weight", lambda w: w / F.col("norm")).alias("weights"))


def closest_in_block(queries: pd.DataFrame, items: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` most similar of ``items`` for each of ``queries``; equal ones in string order."""
    if queries.empty or items.empty:
        return pd.DataFrame(columns=["kind", "document", "closest", "similarity"])
    items = items.sort_values("document", ignore_index=True)
    names = items["document"].to_numpy()
    postings = pd.DataFrame({
        "item": np.repeat(np.arange(len(items)), items["terms"].map(len)),
        "weight": np.concatenate(items["weights"].to_numpy())}).groupby(np.concatenate(items["terms"].to_numpy()))
    index = {term: (rows["item"].to_numpy(), rows["weight"].to_numpy()) for term, rows in postings}
    own = {name: at for at, name in enumerate(names)}
    found = []
    for name, terms, weights in zip(queries["document"], queries["terms"], queries["weights"]):
        scores = np.zeros(len(items))
        for term, weight in zip(terms, weights):
            if term in index:
                at, other = index[term]
                scores[at] += weight * other
        if name in own:
            scores[own[name]] = 0
        scores = np.minimum(scores.round(12), 1)  # rounding errors must not order equal ones
        least = np.partition(scores, -k)[-k] if len(scores) > k else 0
        best = np.flatnonzero((scores >= least) & (scores > 0))
        best = best[np.argsort(-scores[best], kind="stable")][:k]
        found.append((best, scores[best]))
    return pd.DataFrame({
        "kind": queries["kind"].iloc[0], "document": np.repeat(queries["document"].to_numpy(), [len(best) for best, _ in found]),
        "closest": names[np.concatenate([best for best, _ in found])], "similarity": np.concatenate([s for _, s in found])})


def closest_documents(weights: DataFrame, document: str, k: int) -> DataFrame:
    """kind, ``document``, closest, position (from 1) and similarity, in (0, 1].

    ``weights`` has a row per kind, document and term. Documents without a
    positive weight are similar to none.
    """
    vectors = stored(unit_vectors(weights, document), "unit-vectors")
    size = F.count(F.lit(1))
    blocks = vectors.groupBy("kind").agg(F.greatest(
        F.ceil(size / BLOCK_DOCUMENTS), F.least(F.lit(4), F.ceil(size / SMALL_BLOCK))).cast("int").alias("blocks"))
    placed = vectors.join(F.broadcast(blocks), "kind").withColumn(
        "block", F.pmod(F.xxhash64("document"), F.col("blocks")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    queries = placed.withColumns({"asks": F.lit(True), "other": every})
    items = placed.withColumns({"asks": F.lit(False), "other": F.col("block")}).withColumn("block", every)

    def compare(pair: pd.DataFrame) -> pd.DataFrame:
        return closest_in_block(pair[pair["asks"]], pair[~pair["asks"]], k)

    best = queries.unionByName(items).groupBy("kind", "block", "other").applyInPandas(
        compare, "kind string, document string, closest string, similarity double")
    order = Window.partitionBy("kind", "document").orderBy(F.col("similarity").desc(), "closest")
    return best.withColumn("position", F.row_number().over(order)).where(F.col("position") <= k).select(
        "kind", F.col("document").alias(document), "closest", "position", "similarity")
