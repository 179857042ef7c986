"""Jobs over a folder of corpus tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.llm import (
    alignment, jaccard, licenses, lines, mixing, neighbours, packing, quality, secret_rules, tokens, toxicity,
)
from reelcraft.llm.text import saved, table

SEQUENCE_TOKENS = 4096


def judge_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    trusted = quality.trusted_sample(table(spark, tables_dir, "labels"))
    return quality.quality_rules(docs, quality.likelihood_ratios(docs, trusted)).drop("text")


def scan_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that every document names."""
    return licenses.scan_licenses(table(spark, tables_dir, "documents"))


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places of secrets in every document: counts and a digest of the base rules, and all spans."""
    found = secret_rules.find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"].isin(*secret_rules.BASE_KINDS))
    return found.select(
        "doc_id", *[number(kind).alias(f"n_{kind}") for kind in secret_rules.BASE_KINDS],
        F.sha2(secret_rules.listed(base).cast("binary"), 256).alias("base_sha256"),
        secret_rules.listed(F.col("secrets")).alias("spans"))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The words that a weighted mix of all sources takes of every document."""
    docs = table(spark, tables_dir, "documents")
    return mixing.mix_sources(saved(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
                              ).select("doc_id", "size", "source_size", "target", "taken")


def pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 4096 tokens."""
    pieces = tokens.token_pieces(table(spark, tables_dir, "documents"), SEQUENCE_TOKENS)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("token_ids").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS, [F.col("doc_id"), F.col("piece"), F.col("ids_crc32")])


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five vectors with the highest inner product, for every fiftieth vector."""
    vectors = neighbours.integer_vectors(table(spark, tables_dir, "embeddings"))
    return neighbours.top_k(vectors, F.col("vec_id") % 50 == 0, k=5)


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; the model never sees a fifth of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select("doc_id", "toxic")
    model = toxicity.learn(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score(docs.withColumn("held_out", held_out), model).drop("text")


def group_similar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles, directly or in steps."""
    return jaccard.similar_groups(table(spark, tables_dir, "documents"), width=4, percent=85)


def drop_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one, and the places of those lines."""
    return lines.drop_repeated_lines(table(spark, tables_dir, "documents").select("doc_id", "text"))


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of two tokenizers that end together in every document, and how usual their pairs are."""
    return alignment.weigh_links(alignment.align_documents(table(spark, tables_dir, "documents")))
