"""Streaming upkeep of the keyed external ratings table.

Records with a full key are merged into the store keyed by (title_id,
critic_site_id); the newest ``updated_at`` wins, so an older record arriving
late never overwrites a newer one. Records without a key go to an
append-only quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelcraft.operators import critics
from reelcraft.schemas import CRITIC_RATINGS
from reelcraft.sources.store import SnapshotStore
from reelcraft.streaming.common import file_stream, run_until_drained, store_sink


def critic_store(spark: SparkSession, out_dir: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{out_dir}/ratings", critics.CRITIC_KEYS, "updated_at")


def run_critic_stream(spark: SparkSession, landing: str, out_dir: str, max_files: int | None = None) -> None:
    feed = file_stream(spark, landing, CRITIC_RATINGS, max_files)
    run_until_drained(
        critics.keyless_rows(feed).writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine").outputMode("append"))
    keyed = critics.keyed_rows(feed).select(*critics.CRITIC_KEYS, *critics.CRITIC_MEASURES, "updated_at")
    run_until_drained(keyed.writeStream.foreachBatch(store_sink(critic_store(spark, out_dir)))
                      .option("checkpointLocation", f"{out_dir}/_checkpoints/ratings"))


def streamed_critic_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    return critic_store(spark, out_dir).read().select(
        "title_id", "critic_site_id", "critic_average", "audience_average", "updated_at")
