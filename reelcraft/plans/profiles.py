"""One wide table of all that the sources know about each curated title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.operators import api, critics, ratings
from reelcraft.operators.curate import keep_first, latest_first
from reelcraft.plans.catalog import titles
from reelcraft.plans.entities import films
from reelcraft.plans.lookups import responses
from reelcraft.plans.ratings import critic_feed, current_ratings


def build_title_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each curated title with critic average, user ratings, knowledge-graph entity and awards.

    Every source is reduced to one row per title id before it is joined, so
    that no join adds or repeats titles; a title that a source doesn't know has
    nulls there, and counts of 0.
    """
    audience = ratings.movie_rating_stats(current_ratings(spark, tables_dir)).select(
        "movie_id", "raters", F.col("avg_rating").alias("user_average"))
    entities = films(spark, tables_dir).groupBy("title_id").agg(F.min("wikidata_id").alias("wikidata_id"))
    awards = keep_first(api.enrichment(responses(spark, tables_dir)), ["title_id"],
                        [latest_first(F.col("fetched_at")), F.col("awards").isNull(), F.col("awards")], ["awards"])
    return (
        titles(spark, tables_dir, "kind", "title", "title_id", "year", "votes", "score")
        .withColumn("movie_id", ratings.movie_number(F.col("title_id")))
        .join(critics.title_averages(critic_feed(spark, tables_dir)), "title_id", "left")
        .join(audience, "movie_id", "left").join(entities, "title_id", "left").join(awards, "title_id", "left")
        .fillna(0, ["critic_sites", "raters"])
        .select("kind", "title", "title_id", "year", "votes", "score", "critic_sites", "critic_average",
                "raters", "user_average", "wikidata_id", "awards"))
