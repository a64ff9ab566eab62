"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from chronomart.storage.parquet import write_parquet


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the session's checkpoint directory.

    The checkpoint directory is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="chronomart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/chronomart-{uuid4().hex}"


def materialize(df: DataFrame, target_session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, in `target_session` if given.

    Like a checkpoint, this truncates lineage and survives executor loss, but downstream reads also get
    column pruning and measured size statistics.
    """
    path = new_scratch_path(df.sparkSession)
    write_parquet(df, path)
    return (target_session or df.sparkSession).read.schema(df.schema).parquet(path)
