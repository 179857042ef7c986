"""Streaming upkeep of the latest API answer status per title id.

Each micro-batch of cached answers is classified, then reduced together with
the stored result by the same per-title reduction as the batch job (latest
answer wins, ties by status preference, ``answered`` ORed). The reduction is
associative and commutative, so any arrival order — late answers included —
ends in the batch result; each epoch is a version of the store, so a replayed
epoch is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.operators import api
from reelcraft.schemas import API_RESPONSES
from reelcraft.sources.store import SnapshotStore
from reelcraft.streaming.common import file_stream, run_until_drained, store_sink


def status_store(spark: SparkSession, out_dir: str) -> SnapshotStore:
    return SnapshotStore(spark, f"{out_dir}/status", ["title_id"], reduce=api.reduce_status)


def run_lookup_stream(spark: SparkSession, landing: str, out_dir: str, max_files: int | None = None) -> None:
    answers = api.with_status(file_stream(spark, landing, API_RESPONSES, max_files)).select(
        "title_id", "status", "fetched_at", F.col("final").alias("answered"))
    run_until_drained(answers.writeStream.foreachBatch(store_sink(status_store(spark, out_dir)))
                      .option("checkpointLocation", f"{out_dir}/_checkpoints/status"))


def streamed_status(spark: SparkSession, out_dir: str) -> DataFrame:
    return status_store(spark, out_dir).read()
