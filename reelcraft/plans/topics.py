"""Plot-text jobs: corpus, document numbering, vocabulary, counts, TF-IDF and topics."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.config import stored
from reelcraft.operators import corpus as cp
from reelcraft.operators import similar
from reelcraft.plans.catalog import titles

VOCAB_SIZE = 5000
MIN_DF = 10


def plot_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.plot_corpus(
        titles(spark, tables_dir, "kind", "title_id", "title", "year", "score", "description"), cp.SHORT_STOP_WORDS)


def prepare_plot_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plot_corpus(spark, tables_dir).select("kind", "title_id", "words")


def index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.index_documents(plot_corpus(spark, tables_dir))


def build_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cp.vocabulary(plot_corpus(spark, tables_dir), VOCAB_SIZE, MIN_DF)


def count_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = plot_corpus(spark, tables_dir)
    return cp.count_vectors(corpus, cp.vocabulary(corpus, VOCAB_SIZE, MIN_DF))


def tf_idf(spark: SparkSession, tables_dir: str) -> DataFrame:
    corpus = plot_corpus(spark, tables_dir)
    return cp.tf_idf(corpus, cp.vocabulary(corpus, VOCAB_SIZE, MIN_DF))


def similar_plots(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` titles of the same kind with the most similar plots, for every title."""
    corpus = stored(plot_corpus(spark, tables_dir).select("kind", "title_id", "title", "words"), "plot-corpus")
    weights = cp.tf_idf(corpus, cp.vocabulary(corpus, VOCAB_SIZE, MIN_DF), "title")
    return similar.closest_documents(weights, "title", k).withColumnsRenamed(
        {"closest": "similar_title", "position": "similar_rank"})


def plot_topics(spark: SparkSession, tables_dir: str, k: int = 10, max_iter: int = 100) -> DataFrame:
    """Ten LDA topics per kind over all of that kind's plots; five words per topic.

    The corpus is stored once; each kind's model is a separate
    distributed fit over that kind's documents. Only the vocabulary (at most
    VOCAB_SIZE terms per kind) reaches the driver.
    """
    corpus = stored(plot_corpus(spark, tables_dir).select("kind", "title_id", "title", "words"), "plot-corpus")
    vocab = cp.vocabulary(corpus, VOCAB_SIZE, MIN_DF)
    terms: dict[str, list[str]] = {}
    for row in vocab.orderBy("kind", "term_rank").select("kind", "term").collect():
        terms.setdefault(row["kind"], []).append(row["term"])
    parts = []
    for kind, vocab_terms in sorted(terms.items()):
        docs = corpus.where(F.col("kind") == kind)
        topics = cp.fit_topics(docs, vocab_terms, k=k, max_iter=max_iter)
        parts.append(topics.select(F.lit(kind).alias("kind"), "*"))
    if not parts:
        return spark.createDataFrame([], "kind string, topic int, word_rank int, term string, weight double")
    return reduce(DataFrame.unionByName, parts)
