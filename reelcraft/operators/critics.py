"""External critic and audience ratings: keyed load and comparison with site scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcraft.operators.curate import keep_first, latest_first

CRITIC_KEYS = ["title_id", "critic_site_id"]
CRITIC_MEASURES = ["audience_average", "audience_percent", "audience_ratings",
                   "critic_average", "critic_percent"]


def keyed_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("title_id").isNotNull() & F.col("critic_site_id").isNotNull())


def keyless_rows(feed: DataFrame) -> DataFrame:
    return feed.where(F.col("title_id").isNull() | F.col("critic_site_id").isNull())


def latest_critic_ratings(feed: DataFrame) -> DataFrame:
    """One row per (title_id, critic_site_id): the values of the newest record.

    Rows without a full key are left out. Equal rows collapse; among
    different rows with the same time the smallest values win, so reloading
    the same feed always gives the same table.
    """
    return keep_first(keyed_rows(feed), CRITIC_KEYS, [latest_first(F.col("updated_at"))],
                      [*CRITIC_MEASURES, "updated_at"])


def highest_of_latest(feed: DataFrame) -> DataFrame:
    """One row per (title_id, critic_site_id): each measure's highest value at the key's greatest time."""
    highest = keyed_rows(feed).groupBy(*CRITIC_KEYS, "updated_at").agg(*[F.max(m).alias(m) for m in CRITIC_MEASURES])
    return highest.groupBy(*CRITIC_KEYS).agg(F.max(F.struct("updated_at", *CRITIC_MEASURES)).alias("last")).select(
        *CRITIC_KEYS, "last.*")


def title_averages(feed: DataFrame) -> DataFrame:
    """Per title id: its critic sites and the mean of their latest critic averages."""
    last = F.max(F.struct("updated_at", "critic_average"))
    sites = keyed_rows(feed).groupBy(*CRITIC_KEYS).agg(last.alias("last"))
    return sites.groupBy("title_id").agg(
        F.count(F.lit(1)).alias("critic_sites"), F.avg("last.critic_average").alias("critic_average"))


def critic_vs_user_scores(titles: DataFrame, critics: DataFrame) -> DataFrame:
    """Per kind: pairs of a site score and an external critic average, their means and correlation."""
    scored = titles.where(F.col("score") > 0).select("title_id", "kind", "score")
    pairs = scored.join(critics.where(F.col("critic_average").isNotNull())
                        .select("title_id", "critic_average"), "title_id")
    agg = pairs.groupBy("kind").agg(
        F.count(F.lit(1)).alias("pairs"),
        F.avg("score").alias("avg_score"),
        F.avg("critic_average").alias("avg_critic"),
        F.corr("score", "critic_average").alias("r"),
        F.var_samp("score").alias("vs"),
        F.var_samp("critic_average").alias("vc"),
    )
    defined = (F.col("pairs") >= 2) & (F.col("vs") > 0) & (F.col("vc") > 0)
    return agg.select("kind", "pairs", "avg_score", "avg_critic",
                      F.when(defined, F.col("r")).alias("correlation"))
