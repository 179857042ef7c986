"""Session-level helpers: where jobs may write intermediate tables.

Jobs that write files (exports, snapshots, models, stream checkpoints) put them
under the shared folder the cluster names in ``spark.checkpoint.dir``. That
folder must be visible to every executor, so a machine-local temporary folder
is only ever used when the session runs in local mode and no folder is set.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    The folder comes from ``spark.checkpoint.dir``. A local-mode session with
    none configured gets a fresh folder of its own (the same thing a test
    session does); on a cluster an unset folder is an error, because a local
    path would not be reachable from the executors.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        existing = sc.getCheckpointDir()
        if existing:
            return existing
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="reelcraft-ckpt-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path under the checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/reelcraft/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint root and read from there.

    Steps that use it more than once neither repeat the work behind it nor
    depend on the executors that did it.
    """
    path = work_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Path of one input table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")
