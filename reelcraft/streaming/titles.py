"""Streaming curation of raw title batches into the keyed titles table.

Each micro-batch is cleaned and classified with the batch rules; rejected
rows go to an append-only quarantine (a file sink, exactly-once through its
checkpoint) and accepted rows are merged into the titles store keyed by
(kind, title). The merge keeps the lowest title id, then the latest fetch,
exactly like batch curation, and it is associative, so the final table is the
same whatever the arrival order and however the input is cut into batches —
including a winning row that arrives late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcraft.operators import curate
from reelcraft.schemas import RAW_TITLES, TITLE_COLUMNS
from reelcraft.sources.store import SnapshotStore
from reelcraft.streaming.common import file_stream, run_until_drained, store_sink

STREAM_TITLE_COLUMNS = [c for c in TITLE_COLUMNS] + ["fetched_at"]


def title_store(spark: SparkSession, out_dir: str) -> SnapshotStore:
    def order():
        payload = [c for c in STREAM_TITLE_COLUMNS if c not in ("kind", "title", "title_id", "fetched_at")]
        return [F.col("title_id"), curate.latest_first(F.col("fetched_at")), *[F.col(c) for c in payload]]
    return SnapshotStore(spark, f"{out_dir}/titles", ["kind", "title"], order=order)


def run_title_stream(spark: SparkSession, landing: str, out_dir: str, max_files: int | None = None) -> None:
    """Curate every raw batch file that has landed and not been processed yet."""
    raw = file_stream(spark, landing, RAW_TITLES, max_files)
    typed = curate.classify_and_type(raw)
    rejects = typed.where(F.col("reason").isNotNull()).select(
        "title_id", "title", "year_label", "reason", "batch", "fetched_at")
    run_until_drained(
        rejects.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
        .option("checkpointLocation", f"{out_dir}/_checkpoints/quarantine").outputMode("append"))
    accepted = typed.where(F.col("reason").isNull()).select(*STREAM_TITLE_COLUMNS)
    store = title_store(spark, out_dir)
    run_until_drained(
        accepted.writeStream.foreachBatch(store_sink(store))
        .option("checkpointLocation", f"{out_dir}/_checkpoints/titles"))


def streamed_titles(spark: SparkSession, out_dir: str) -> DataFrame:
    return title_store(spark, out_dir).read().select(*TITLE_COLUMNS)


def streamed_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/quarantine")
