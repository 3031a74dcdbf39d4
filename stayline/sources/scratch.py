"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="stayline-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/stayline-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialise_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Checkpoint the DataFrame and count its rows, or only those matching ``where`` if given."""
    checkpointed = materialise(df)
    return (
        checkpointed,
        (checkpointed if where is None else checkpointed.filter(where)).count(),
    )


def store(df: DataFrame) -> DataFrame:
    """Materialise the DataFrame as Parquet and clean up the job's shuffle files.

    Prefer this to ``materialise`` for wide rows or heavy jobs. Spark would otherwise keep the
    shuffle files on the executors' disks until the next garbage collection.
    """
    spark = df.sparkSession
    path = new_scratch_folder(spark)
    previous_cleanup = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_cleanup)
    return spark.read.schema(df.schema).parquet(path)
