"""Helpers for reading file streams and running streaming queries against a warehouse."""

from __future__ import annotations

import math
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from stayline.sources.inputs import input_path, read_input
from stayline.sources.schemas import INPUTS
from stayline.sources.tables import BatchId, Warehouse
from stayline.sources.versions import VersionLog

REPLAY_BATCHES = 3


def file_stream(spark: SparkSession, files_per_batch: int) -> DataStreamReader:
    """Return a file source stream reader that does not skip files because of their age."""
    return spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def replay_input(
    data_dir: str,
    table_name: str,
    warehouse: Warehouse,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Stream an input table in about ``num_batches`` micro-batches, using its declared schema.

    A table with enough files is streamed in place. Otherwise it is first split into files in the
    warehouse. The split happens only once, so that a restarted job sees the same files.
    """
    spark = warehouse.spark
    df = read_input(spark, data_dir, table_name)
    replay_log = VersionLog(spark, warehouse.folder(f"{table_name}_replay"))
    if replay_log.latest() is None:
        source_dir = input_path(data_dir, table_name)
        if len(df.inputFiles()) < num_batches:
            source_dir = f"{replay_log.path}/{replay_log.new_folder()}"
            rows_per_file = math.ceil(df.count() / num_batches)
            df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
        replay_log.publish(None, folder=source_dir)
    source_dir = replay_log.current()["folder"]
    num_files = len(
        spark.read.schema(INPUTS[table_name]).parquet(source_dir).inputFiles()
    )
    return (
        file_stream(spark, max(num_files // num_batches, 1))
        .schema(INPUTS[table_name])
        .parquet(source_dir)
    )


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    job_name: str,
    process_batch: Callable[[DataFrame, BatchId], None],
    every: timedelta | None = None,
) -> None:
    """Call ``process_batch`` on each micro-batch. The last batch may be replayed after a restart.

    By default, return once all available data is processed. If ``every`` is set, trigger at that
    interval until the query is stopped.
    """
    writer = stream.writeStream.foreachBatch(
        lambda df, batch_id: process_batch(df, BatchId(job_name, batch_id))
    )
    writer = writer.option(
        "checkpointLocation", warehouse.folder(f"{job_name}_checkpoint")
    )
    if every is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every.total_seconds()} seconds")
    query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
