"""Distributed ordering helpers: per-group numbering and top-k without a single-task sort.

``number_within`` gives every row its 1-based position inside its group in a
stated order. A window partitioned only by the group would put a whole kind
(millions of movies) into one task; instead the rows are range-partitioned on
``(group, order...)``, numbered inside each partition, and shifted by the row
counts of the earlier partitions of the same group. The offset table has at
most (partitions x groups) rows, which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcraft.config import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def number_within(df: DataFrame, group: str, order: list[Column], name: str = "position",
                   start: int = 1) -> DataFrame:
    """Add ``name``: the row's position in its group under ``order`` (a total order).

    The numbered frame is checkpointed to the session's shared checkpoint
    folder so that both the offset aggregation and the final projection read
    the exact same partitioning and row order, and so that a lost executor
    does not renumber rows.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    keys = [F.col(group), *order]
    numbered = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_rid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    pid = F.shiftright(F.col("_rid"), _LOCAL_BITS)
    counts = (
        numbered.groupBy(pid.alias("_pid"), F.col(group).alias("_grp"))
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    )
    w = Window.partitionBy("_grp").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_pid", "_grp", "_first",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"),
    )
    on = (pid == F.col("_pid")) & F.col(group).eqNullSafe(F.col("_grp"))
    joined = numbered.join(F.broadcast(offsets), on)
    position = (F.col("_offset") + (F.col("_rid") - F.col("_first")) + F.lit(start)).cast("bigint")
    return joined.select(*df.columns, position.alias(name))


def top_k_within(df: DataFrame, group: str, order: list[Column], k: int,
                 name: str = "position") -> DataFrame:
    """The first k rows of each group under ``order``, numbered 1..k.

    ``row_number() <= k`` lets Spark apply a group limit on each partition
    before the shuffle, so no task ever holds more than k rows per group from
    any input partition.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)
