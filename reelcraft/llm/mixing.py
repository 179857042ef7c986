"""Mixing sources to target weights: how many words of every document a training mix takes.

A source's target follows from its weight and size. Its documents get uniform
hash keys; in key order, prefix sums of their sizes decide which are taken, and
the budget is cut at the exact word. A source with more budget than words is
taken whole as often as it fits before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.llm.text import saved, split_words
from reelcraft.operators.ordering import number_within

WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
BUCKET_ROWS = 512
BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    """Number of words; 0 for a null text."""
    return F.size(split_words(text)).cast("long")


def source_targets(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """One row per source: source, source_no, source_docs, source_size and target.

    Sources in code point order, null last, take the weights in turn and share
    the size of the whole input. No target passes ``max_epochs`` times its
    source's size: what is left over raises the others by weight, until none is
    above. That is one level per unit of weight, found from a few sums.
    """
    totals = docs.groupBy("source").agg(F.count("*").alias("source_docs"), F.sum("size").alias("source_size"))
    numbered = number_within(totals.withColumn("_all", F.lit(0)), "_all", [F.col("source").asc_nulls_last()],
                             "source_no", start=0)
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.col("source_no") % len(weights) + 1).cast("int"))
    weighed = saved(numbered.drop("_all").withColumns({"weight": weight, "most": max_epochs * F.col("source_size")}))
    level, raised = 0.0, True
    while raised:
        full = F.col("most") <= level * F.col("weight")
        row = weighed.agg(F.sum("source_size").alias("total"), F.sum(F.when(full, F.col("most"))).alias("full"),
                          F.sum(F.when(~full, F.col("weight"))).alias("open")).first()
        found = ((row.total or 0) - (row.full or 0)) / row.open if row.open else level
        level, raised = max(level, found), found > level * (1 + 1e-12)
    return weighed.withColumn("target", F.least(F.col("most").cast("double"), level * F.col("weight"))).drop(
        "weight", "most")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``docs`` with source_size, target and ``taken``, the words that the mix takes of each row.

    ``docs`` needs source and size (words). Documents are drawn in the order of
    a hash over all their columns, so reruns agree; rows equal in every column
    are interchangeable. Rows without words are never taken. The prefix sums run
    over small ranges of keys, so a source of any size is spread over all tasks.
    """
    names = ["source_no", "source_docs", "source_size", "target", "taken"]
    docs = docs.drop(*names)
    targets = source_targets(docs, weights, max_epochs).withColumnRenamed("source", "_source")
    if targets.count() <= BROADCAST_SOURCES:
        targets = F.broadcast(targets)
    key = F.shiftrightunsigned(F.xxhash64(*docs.columns), 11) / F.lit(float(1 << 53))
    keyed = (
        docs.withColumn("_key", key)
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_range", F.floor(F.col("_key") * F.ceil(F.col("source_docs") / BUCKET_ROWS)))
    )
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    sums = (
        keyed.groupBy("source_no", "_range").agg(F.sum("size").alias("_sum"))
        .withColumn("_offset", F.coalesce(
            F.sum("_sum").over(before.partitionBy("source_no").orderBy("_range")), F.lit(0)))
        .drop("_sum")
    )
    within = F.sum("size").over(before.partitionBy("source_no", "_range").orderBy("_key", "size"))
    epochs = F.floor(F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0))
    rest = F.floor(F.col("target") - epochs * F.col("source_size"))
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("_offset") - F.col("_within")))
    return (
        keyed.withColumn("_within", F.coalesce(within, F.lit(0)))
        .join(sums, ["source_no", "_range"])
        .withColumn("taken", (epochs * F.col("size") + part).cast("long"))
        .select(*docs.columns, "source_size", "target", "taken")
    )


def take_mix(mixed: DataFrame) -> DataFrame:
    """The documents of a mix: each row as often as it is taken whole, then its first words.

    ``mixed`` comes from ``mix_sources``; n_chars is brought in line. A cut
    text has its words joined by single blanks.
    """
    whole = F.floor(F.col("taken") / F.col("size")).cast("int")
    rest = (F.col("taken") % F.col("size")).cast("int")
    cut = F.when(rest > 0, F.array(F.array_join(F.slice(split_words(F.col("text")), 1, rest), " "))).otherwise(
        F.array().cast("array<string>"))
    texts = F.concat(F.array_repeat("text", whole), cut)
    taken = mixed.where("taken > 0").withColumn("text", F.explode(texts))
    return taken.withColumn("n_chars", F.length("text").cast(dict(mixed.dtypes)["n_chars"])).drop(
        "size", "source_size", "target", "taken")
