"""Atomic, exactly-once ingestion of CSV files from a landing folder.

Readiness is determined by the manifest and the file log, not by what the stream has seen: a file
is ready once its manifest entry and all its volumes have arrived, in any order.
"""

from __future__ import annotations

import logging
import time
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.ingest.landing import (
    FILE_KEY,
    STORED_NAME_EXPR,
    open_records,
    read_manifest,
)
from stayline.ingest.records import DEFAULT_FORMAT, CsvFormat
from stayline.operators.joins import lookup_join
from stayline.operators.unions import union_all
from stayline.session import run_concurrently
from stayline.sources.files import Folder
from stayline.sources.frames import create_small_dataframe
from stayline.sources.schemas import SOURCES
from stayline.sources.scratch import materialise
from stayline.sources.tables import BatchId, Warehouse
from stayline.streaming.runner import file_stream, run_stream

logger = logging.getLogger(__name__)

JOB = "csv_ingest"
LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
FILE_LOG_SCHEMA = """
    file_name string, source_table string, load_no bigint,
    record_count bigint, bad_records bigint, empty_volumes bigint"""


class FileIngestor:
    """Loads files into per-source history tables and logs each ingested or rejected file."""

    def __init__(
        self, landing: str, warehouse: Warehouse, csv_format: CsvFormat
    ) -> None:
        self._landing = landing
        self._format = csv_format
        self._spark = warehouse.spark
        self._claimed = warehouse.table("claimed_files")
        self._log = warehouse.table("file_log")
        self._log.create(StructType.fromDDL(FILE_LOG_SCHEMA))
        self._histories = {name: warehouse.table(f"{name}_history") for name in SOURCES}
        for name, history_table in self._histories.items():
            history_table.create(
                StructType([*SOURCES[name]]).add("file_name", "string")
            )

    def take_due(self, volumes_df: DataFrame | None = None) -> None:
        """Ingest all ready files, or only those with a volume listed in ``volumes_df``.

        A batch's files are claimed first, so an interrupted batch resumes with the same files.
        """
        if self._claimed.has_taken(self._log.next_batch(JOB)):
            self._take_claimed()
        ready_df = materialise(self._due(volumes_df))
        if not ready_df.isEmpty():
            self._claimed.replace(ready_df, self._log.next_batch(JOB))
            self._take_claimed()

    def report(self) -> DataFrame:
        """Return every logged file, with its history table row count as ``loaded_rows``."""
        loaded_df = union_all(
            table.read().select("file_name") for table in self._histories.values()
        )
        counts_df = loaded_df.groupBy("file_name").agg(
            F.count("*").alias("loaded_rows")
        )
        files_df = self._log.read().drop("empty_volumes")
        return files_df.join(counts_df, "file_name", "left").fillna({"loaded_rows": 0})

    def _due(self, volumes_df: DataFrame | None) -> DataFrame:
        file_names = [(name,) for name in Folder(self._spark, self._landing).names()]
        landed_df = create_small_dataframe(self._spark, file_names, "stored_as string")
        manifest_df = read_manifest(self._spark, self._landing)
        pending_df = manifest_df.join(self._log.read(), FILE_KEY, "left_anti")
        ready_df = pending_df.join(
            pending_df.join(landed_df, "stored_as", "left_anti"), FILE_KEY, "left_anti"
        )
        if volumes_df is None:
            return ready_df
        return ready_df.join(
            pending_df.join(volumes_df, "stored_as", "left_semi"), FILE_KEY, "left_semi"
        )

    def _take_claimed(self) -> None:
        batch = self._log.next_batch(JOB)
        with open_records(self._landing, self._claimed.read(), self._format) as (
            records_df,
            files_df,
        ):
            is_valid = F.expr("bad_records = 0 AND empty_volumes = 0")
            valid_df = lookup_join(
                records_df,
                files_df.filter(is_valid).select(*FILE_KEY),
                FILE_KEY,
                "left_semi",
            )
            table_names, rejected_count = files_df.agg(
                F.collect_set("source_table"), F.count_if(~is_valid)
            ).first()

            def append_to_history(name: str) -> None:
                df = valid_df.filter(F.col("source_table") == name)
                self._histories[name].append(
                    df.select(*SOURCES[name].names, "file_name"), batch
                )

            run_concurrently(self._spark, append_to_history, table_names)
        self._log.append(files_df.select(*self._log.read().columns), batch)
        if rejected_count:
            logger.warning(
                "Rejected %d faulty or empty files; see %s",
                rejected_count,
                self._log.path,
            )


def ingest_files(
    landing: str,
    warehouse: Warehouse,
    files_per_batch: int = 1000,
    poll_interval: timedelta | None = None,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> DataFrame:
    """Append each valid file to its history table and return a per-file ingestion report.

    A file with a bad record, or an empty one with no header, is rejected in full without stopping
    the stream. If ``poll_interval`` is set, poll at that interval until stopped.
    """
    ingestor = FileIngestor(landing, warehouse, csv_format)
    reader = file_stream(warehouse.spark, files_per_batch)
    listing_df = reader.load(landing, "binaryFile", LISTING_SCHEMA)

    def process_batch(landed_df: DataFrame, _: BatchId) -> None:
        ingestor.take_due(landed_df)

    while True:
        run_stream(
            listing_df.selectExpr(STORED_NAME_EXPR), warehouse, JOB, process_batch
        )
        # The stream does not report empty files or manifest entries that arrive after their file.
        ingestor.take_due()
        if poll_interval is None:
            return ingestor.report()
        time.sleep(poll_interval.total_seconds())
