"""Shared scratch storage that survives executor loss."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return the session's shared checkpoint directory, setting it on the SparkContext if needed.

    If none is configured, a local session falls back to a temporary directory; any other session raises.
    """
    context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or context.getCheckpointDir()
    if not root:
        if context.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        root = tempfile.mkdtemp(prefix="millage-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in scratch storage."""
    return posixpath.join(get_scratch_root(spark), f"millage-{uuid.uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in scratch storage and truncate its lineage.

    Use for results that are reused downstream, or whose partitioning must be stable across retries.
    """
    get_scratch_root(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like ``checkpoint``, but write Parquet to enable column pruning, partition pruning and size statistics."""
    folder = new_scratch_path(df.sparkSession)
    df.write.partitionBy(*partition_by).parquet(folder)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(folder)
        .select(*(f"`{name}`" for name in df.columns))
    )
