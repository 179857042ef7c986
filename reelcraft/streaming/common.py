"""Shared pieces of the streaming jobs: file sources, keyed-store sinks, run helpers.

Sources are file streams with a declared schema, so new files are picked up
as they land and progress (which files were read) lives in the query's
checkpoint. Keyed results go to a ``SnapshotStore`` from ``foreachBatch``,
with the epoch number as the snapshot version: a replayed epoch finds its
snapshot already written and does nothing, which makes the sink
exactly-once across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from reelcraft.sources.store import SnapshotStore

BATCH_BYTES = 256 * 1024**2

def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A Parquet file stream under a declared schema.

    A micro-batch takes files of up to BATCH_BYTES together, so that many small
    files don't make many merges; with ``max_files``, at most that many.
    """
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).option("recursiveFileLookup", "false").parquet(path)


def store_sink(store: SnapshotStore):
    """``foreachBatch`` function merging each micro-batch into ``store`` as snapshot epoch+1."""
    def merge(batch: DataFrame, epoch_id: int) -> None:
        store.upsert(batch, version=epoch_id + 1)
    return merge


def run_until_drained(writer: DataStreamWriter) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = writer.trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
