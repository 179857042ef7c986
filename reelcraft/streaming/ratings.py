"""Streaming maintenance of current user ratings and per-movie rating statistics.

Each micro-batch is merged into a store of current ratings keyed by
(user_id, movie_id): the newest ``rated_at`` wins and, at equal times, the
higher rating, so a late older event never replaces a newer one and a
repeated delivery changes nothing. The per-movie statistics are then
recomputed only for the movies the micro-batch touched and merged into the
statistics store. Both stores are versioned by epoch, so a replayed epoch is
a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.operators import ratings
from reelcraft.operators.curate import latest_first
from reelcraft.schemas import USER_RATINGS
from reelcraft.sources.store import SnapshotStore
from reelcraft.streaming.common import file_stream, run_until_drained


def pair_store(spark: SparkSession, out_dir: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{out_dir}/current", ["user_id", "movie_id"],
                         order=lambda: [latest_first(F.col("rated_at")), -F.col("rating")])


def stats_store(spark: SparkSession, out_dir: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{out_dir}/stats", ["movie_id"], order=lambda: [-F.col("epoch")])


def _sink(spark: SparkSession, out_dir: str):
    pairs, stats = pair_store(spark, out_dir), stats_store(spark, out_dir)

    def merge(batch: DataFrame, epoch_id: int) -> None:
        version = epoch_id + 1
        rows = batch.where(F.col("rating").isNotNull()).select("user_id", "movie_id", "rated_at", "rating")
        pairs.upsert(rows, version=version)
        if version in stats.versions():
            return
        touched = rows.select("movie_id").distinct()
        fresh = ratings.movie_rating_stats(pairs.read().join(touched, "movie_id", "left_semi"))
        stats.upsert(fresh.withColumn("epoch", F.lit(version)), version=version)
    return merge


def run_rating_stream(spark: SparkSession, landing: str, out_dir: str, max_files: int | None = None) -> None:
    log = file_stream(spark, landing, USER_RATINGS, max_files)
    run_until_drained(log.writeStream.foreachBatch(_sink(spark, out_dir))
                      .option("checkpointLocation", f"{out_dir}/_checkpoints/ratings"))


def streamed_movie_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    return stats_store(spark, out_dir).read().select("movie_id", "raters", "avg_rating")
