"""Quality rules: how much a text reads like trusted documents rather than the raw corpus.

Every text is a bag of hashed words and word pairs. Two multinomials over the
hash buckets are counted, one from trusted documents and one from the whole
corpus. A document's score is the mean log-likelihood ratio of its n-grams, so
length does not matter, and a fixed threshold decides about every document.
Counting and scoring are two scans; no text is shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelcraft.llm.text import let, split_words

BUCKETS = 1 << 15
TRUSTED_DOCUMENTS = 20_000
MIN_RATIO = -0.05
PRIOR_COUNT = 20  # n-grams per bucket that the trusted counts borrow from the corpus


def ngram_buckets(words: Column, buckets: int = BUCKETS) -> Column:
    """Hash buckets of all words and all pairs of neighbours (the last word pairs with the end)."""
    def of(hashes: Column) -> Column:
        pairs = F.zip_with(hashes, F.slice(hashes, 2, F.size(hashes)), lambda a, b: F.xxhash64(a, b))
        return F.transform(F.concat(hashes, pairs), lambda h: F.pmod(h, F.lit(buckets)).cast("int"))

    return let(F.transform(words, lambda w: F.xxhash64(w)), of)


def trusted_sample(labels: DataFrame, size: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """Ids of at most ``size`` documents labelled as good, the same ones on every run.

    ``size`` bounds what is broadcast to the scan that counts n-grams.
    """
    good = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    return good.orderBy(F.xxhash64("doc_id"), "doc_id").limit(size)


def likelihood_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS) -> list[float]:
    """Per bucket, log P(bucket | trusted) - log P(bucket | corpus).

    ``docs`` needs doc_id and text; ``trusted`` holds a bounded list of ids.
    Trusted counts are smoothed towards the corpus, so a small trusted sample
    says little instead of rejecting words it happens to lack. Without any trusted text all ratios are 0, so
    nothing is told apart.
    """
    marked = docs.select("doc_id", "text").join(
        F.broadcast(trusted.select("doc_id", F.lit(1).alias("trusted"))), "doc_id", "left")
    counts = (
        marked.select("trusted", F.explode(ngram_buckets(split_words(F.col("text")), buckets)).alias("bucket"))
        .groupBy("bucket").agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
    )
    found = {row.bucket: row for row in counts.collect()}  # at most one row per bucket
    raw_total = sum(row.raw for row in found.values())
    target_total = sum(row.target for row in found.values())
    if not target_total:
        return [0.0] * buckets

    def ratio(raw: int, target: int) -> float:
        corpus_share = (raw + 1) / (raw_total + buckets)
        smoothed = target + PRIOR_COUNT * buckets * corpus_share
        return math.log(smoothed / (target_total + PRIOR_COUNT * buckets)) - math.log(corpus_share)

    return [ratio(found[b].raw, found[b].target) if b in found else ratio(0, 0) for b in range(buckets)]


def mean_ratio(words: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a text's n-grams; 0 for a text without words."""
    table = F.split(F.lit(" ".join(f"{r:.6g}" for r in ratios)), " ").cast("array<double>")
    mean = lambda grams: F.aggregate(
        grams, F.lit(0.0), lambda total, gram: total + table[gram]) / F.size(grams)
    return F.when(F.size(words) > 0, let(ngram_buckets(words, len(ratios)), mean)).otherwise(0.0)


def repeated_window_words(words: Column, width: int = 8) -> Column:
    """Words covered by windows of ``width`` words that occur at least twice in the text."""
    def windows(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(hashes) - (width - 1)),
                           lambda i: F.xxhash64(F.slice(hashes, i, width)))

    def repeated_starts(sorted_windows: Column) -> Column:
        same = lambda a, b: F.coalesce(F.get(sorted_windows, a)["hash"] == F.get(sorted_windows, b)["hash"],
                                       F.lit(False))
        kept = F.filter(sorted_windows, lambda _, i: same(i, i - 1) | same(i, i + 1))
        return F.sort_array(F.transform(kept, lambda w: w["start"]))

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda s, i: F.least(
            F.coalesce(F.get(starts, i + 1) - s, F.lit(width)), F.lit(width)))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda total, gap: total + gap)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("start"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(
            let(let(placed, repeated_starts), covered))

    return F.when(F.size(words) >= width, let(let(F.transform(words, lambda w: F.xxhash64(w)), windows), count)
                  ).otherwise(F.lit(0).cast("long"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line of the same text."""
    return let(F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
               lambda lines: F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def quality_rules(docs: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """``docs`` with its measures, ``base_failed`` and ``kept``.

    A document fails the base rules with under 20 words or with over 30 % of
    its words in repeated windows; of the others, those whose mean ratio is at
    least ``min_ratio`` are kept. A null text counts as an empty one. Rows are
    judged one by one, so repeated rows and null ids need no special care. The
    measures replace columns of the same name.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = (
        docs.withColumn("_words", split_words(text))
        .withColumns({
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
            "n_dup_lines": repeated_lines(text),
            "n_repeat_words": repeated_window_words(F.col("_words")),
            "ratio": mean_ratio(F.col("_words"), ratios),
        }).drop("_words")
    )
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= min_ratio))
