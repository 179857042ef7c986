"""Jobs over the user rating log and the external critic rating feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.config import work_path
from reelcraft.operators import critics, ratings
from reelcraft.plans.catalog import titles
from reelcraft.schemas import TABLE_SCHEMAS
from reelcraft.sources.store import SnapshotStore, quarantine, with_copies
from reelcraft.sources.tables import read_table


def rating_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "user_ratings")


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.latest_user_ratings(rating_log(spark, tables_dir))


def latest_user_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_ratings(spark, tables_dir)


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.movie_rating_stats(current_ratings(spark, tables_dir))


def most_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.most_rated_movies(ratings.movie_rating_stats(current_ratings(spark, tables_dir)), 20)


def monthly_rating_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.monthly_rating_activity(rating_log(spark, tables_dir))


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.approx_distinct_raters(rating_log(spark, tables_dir))


def user_rating_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.user_rating_profile(current_ratings(spark, tables_dir))


def kind_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.kind_rating_stats(
        current_ratings(spark, tables_dir), titles(spark, tables_dir, "kind", "title_id"))


def critic_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "critic_ratings")


def refused_ratings(spark: SparkSession, store_path: str) -> SnapshotStore:
    """The quarantine beside a ratings table: feed rows without a full key, and their copies."""
    return quarantine(spark, f"{store_path}/quarantine", TABLE_SCHEMAS["critic_ratings"].names)


def load_critic_ratings(spark: SparkSession, tables_dir: str, store_path: str | None = None) -> DataFrame:
    """Upsert the feed into the keyed ratings table; count and quarantine rows without a key.

    The store keeps one row per (title_id, critic_site_id), the newest
    record winning. The quarantine holds each refused row once, with its
    number of copies. Loading the same feed twice changes neither.
    """
    feed = critic_feed(spark, tables_dir)
    base = store_path or work_path(spark, "critic-ratings")
    refused_ratings(spark, base).upsert(with_copies(critics.keyless_rows(feed)))
    store = SnapshotStore(spark, f"{base}/table", critics.CRITIC_KEYS, "updated_at")
    store.upsert(critics.keyed_rows(feed))
    cols = [*critics.CRITIC_KEYS, *critics.CRITIC_MEASURES, "updated_at"]
    return store.read().select(*cols)


def critic_vs_user_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    crit = critics.latest_critic_ratings(critic_feed(spark, tables_dir))
    return critics.critic_vs_user_scores(titles(spark, tables_dir, "kind", "title_id", "score"), crit)
