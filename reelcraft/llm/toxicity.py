"""Toxicity scores from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: the unlabelled sample stands for all
text, toxic or not. Its risk as clean text is corrected by what the known share
of toxic text adds to it, and the corrected part may not fall below zero. A
logistic model over the distinct words of a text is fitted with numpy on bounded
samples; every whole text is then scored on the executors.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcraft.llm.text import let, split_words

MAX_POSITIVES = 4_000
MAX_UNLABELLED = 10_000


def word_hashes(text: Column) -> Column:
    """Hashes of the distinct words of a text, letters only and in lower case."""
    words = F.array_distinct(split_words(F.lower(text), r"[^\p{L}]+"))
    return let(words, lambda found: F.transform(found, lambda word: F.xxhash64(word)))


def flattened(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """All hashes of a batch of texts, and the row that each belongs to."""
    sizes = texts.map(len).to_numpy("int64")
    hashes = np.concatenate([*texts, np.empty(0, "int64")]).astype("int64")
    return hashes, np.repeat(np.arange(len(texts)), sizes)


@dataclass
class WordModel:
    """Logistic model: a weight for each known word and a bias."""

    words: np.ndarray
    weights: np.ndarray
    bias: float = 0.0

    def places(self, texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
        """(row, word number) of every known word in the texts."""
        hashes, rows = flattened(texts)
        at = np.searchsorted(self.words, hashes).clip(max=len(self.words) - 1)
        known = self.words[at] == hashes
        return rows[known], at[known]

    def probability(self, texts: pd.Series) -> np.ndarray:
        rows, at = self.places(texts)
        return sigmoid(np.bincount(rows, self.weights[at], len(texts)) + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(positives: pd.Series, unlabelled: pd.Series, prior: float, min_texts: int = 5, steps: int = 250,
        rate: float = 0.05, sparsity: float = 5e-4) -> WordModel:
    """Minimise the non-negative risk over words found in at least ``min_texts`` sample texts.

    ``sparsity`` shrinks weights towards 0, which leaves most words without one.
    """
    words, texts = np.unique(np.concatenate([flattened(positives)[0], flattened(unlabelled)[0]]), return_counts=True)
    words = words[texts >= min_texts]
    if not len(words):
        words = np.zeros(1, "int64")
    model = WordModel(words, np.zeros(len(words)))
    samples = [(*model.places(texts), len(texts)) for texts in (positives, unlabelled)]
    mean, square = np.zeros(len(words) + 1), np.zeros(len(words) + 1)
    for step in range(1, steps + 1):
        toxic, other = [sigmoid(np.bincount(r, model.weights[w], n) + model.bias) for r, w, n in samples]
        clean_risk = -np.log1p(-other.clip(max=1 - 1e-12)).mean() + prior * np.log1p(-toxic.clip(max=1 - 1e-12)).mean()
        # Derivatives of the losses by the outputs; a negative clean risk is pushed back up alone.
        if clean_risk >= 0:
            pulls = [(prior * (toxic - 1) - prior * toxic) / len(toxic), other / len(other)]
        else:
            pulls = [prior * toxic / len(toxic), -other / len(other)]
        slope = np.zeros(len(words) + 1)
        for (rows, at, _), pull in zip(samples, pulls):
            slope[:-1] += np.bincount(at, pull[rows], len(words))
            slope[-1] += pull.sum()
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        pace = rate / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        moved = np.append(model.weights, model.bias) - pace * mean / (1 - 0.9**step)
        model.weights = np.sign(moved[:-1]) * np.maximum(np.abs(moved[:-1]) - sparsity * pace[:-1], 0)
        model.bias = moved[-1]
    return model


def learn(docs: DataFrame, labels: DataFrame) -> WordModel | None:
    """Fit on at most MAX_POSITIVES toxic and MAX_UNLABELLED other texts of ``docs``.

    ``labels`` (doc_id, toxic) names the confirmed examples and the share of
    toxic text. Both samples are the same on every run. Without a toxic example
    there is no model.
    """
    sample = lambda ids, size: ids.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)
    chosen = sample(labels.where("toxic = 1").select("doc_id"), MAX_POSITIVES).withColumn("toxic", F.lit(True)).unionByName(
        sample(docs.select("doc_id"), MAX_UNLABELLED).withColumn("toxic", F.lit(False)))
    texts = docs.join(F.broadcast(chosen), "doc_id").select("toxic", word_hashes(F.col("text")).alias("words")).toArrow().to_pandas()
    toxic = texts["toxic"].to_numpy(bool)
    if not toxic.any() or toxic.all():
        return None
    return fit(texts["words"][toxic], texts["words"][~toxic], labels.agg(F.avg("toxic")).first()[0])


def score(docs: DataFrame, model: WordModel | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on), from the text alone.

    A null text counts as an empty one. Without a model every score is 0.
    """
    @F.pandas_udf("double")
    def probability(words: pd.Series) -> pd.Series:
        return pd.Series(model.probability(words))

    value = probability(word_hashes(F.col("text"))) if model else F.lit(0.0)
    return docs.withColumn("score", value).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
