"""Load a landing folder into the typed source tables.

A load is a full extract of one table. It is accepted only if every record is valid, in which case
it overwrites the table. A rejected load leaves the table unchanged.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayline.ingest.landing import open_records, read_manifest
from stayline.ingest.records import DEFAULT_FORMAT, CsvFormat
from stayline.session import run_jobs_concurrently
from stayline.sources.frames import create_small_dataframe
from stayline.sources.inputs import Sources
from stayline.sources.schemas import SOURCES
from stayline.sources.scratch import materialise_and_count
from stayline.sources.tables import BatchId, Warehouse

logger = logging.getLogger(__name__)

LOAD_KEY = ["source_table", "load_no"]
LOAD_LOG = "load_log"
LOAD_LOG_SCHEMA = """
    source_table string, load_no bigint, file_count bigint, record_count bigint,
    bad_records bigint, accepted boolean"""
REJECTIONS = "load_rejections"
REJECTIONS_SCHEMA = """
    file_name string, source_table string, load_no bigint, record_count bigint, bad_records bigint,
    first_bad_record bigint, reason string, column_name string, line_text string"""


def load_sources(
    landing: str,
    warehouse: Warehouse,
    tables: Sequence[str] = tuple(SOURCES),
    csv_format: CsvFormat = DEFAULT_FORMAT,
    load_no: int | None = None,
) -> DataFrame:
    """Create any missing source tables, process pending loads and return a per-load report.

    The result is equivalent to applying the loads sequentially by load number. All new loads, or
    only those matching ``load_no``, are validated in one pass, and only each table's latest accepted
    load is written. A rerun reads only new loads and rejected loads that have not been superseded.
    Per-file errors are recorded in the ``load_rejections`` table.
    """
    load_log = warehouse.table(LOAD_LOG)
    rejections = warehouse.table(REJECTIONS)
    load_log.create(StructType.fromDDL(LOAD_LOG_SCHEMA))
    rejections.create(StructType.fromDDL(REJECTIONS_SCHEMA))
    for name in tables:
        warehouse.table(name).create(SOURCES[name])

    spark = warehouse.spark
    table_filter = F.col("source_table").isin(*tables)
    manifest = read_manifest(spark, landing).filter(table_filter)
    if load_no is not None:
        manifest = manifest.filter(F.col("load_no") == load_no)
    pending, pending_count = materialise_and_count(
        manifest.join(_get_finalised_loads(load_log.read()), LOAD_KEY, "left_anti")
    )
    if pending_count:
        with open_records(landing, pending, csv_format) as (records, file_report):
            loads = _validate_loads(file_report)
            outcomes = create_small_dataframe(spark, loads, LOAD_LOG_SCHEMA)
            latest_accepted = {
                load.source_table: load for load in loads if load.accepted
            }
            rejected_files = file_report.join(
                outcomes.filter("NOT accepted"), LOAD_KEY, "left_semi"
            )
            rejection_details = rejected_files.select(*rejections.read().columns)
            run_jobs_concurrently(
                spark,
                partial(
                    rejections.upsert, rejection_details, LOAD_KEY, removing=outcomes
                ),
                *(
                    partial(_publish, records, load, warehouse)
                    for load in latest_accepted.values()
                ),
            )
        load_log.upsert(outcomes, LOAD_KEY)

    load_window = Window.partitionBy("source_table").orderBy("load_no")
    table_rows = F.last(F.expr("if(accepted, record_count, NULL)"), True).over(
        load_window
    )
    return (
        load_log.read()
        .filter(table_filter)
        .withColumn("table_rows", F.coalesce(table_rows, F.lit(0)))
    )


def loaded_sources(warehouse: Warehouse) -> Sources:
    """Read the three source tables from a warehouse."""
    return Sources(*(warehouse.table(name).read() for name in Sources._fields))


def _get_finalised_loads(load_log: DataFrame) -> DataFrame:
    """Return the logged loads up to and including each table's latest accepted load."""
    latest_accepted = F.max(F.expr("if(accepted, load_no, NULL)")).over(
        Window.partitionBy("source_table")
    )
    return load_log.withColumn("current", latest_accepted).filter("load_no <= current")


def _validate_loads(file_report: DataFrame) -> list[Row]:
    """Return one validation result per load, sorted by table and load number.

    A file that lacks even its expected header is treated as lost and raises ``OSError``.
    """
    first_error = (
        "struct(file_name, first_bad_record, reason, coalesce(column_name, 'record'))"
    )
    loads = file_report.groupBy(*LOAD_KEY).agg(
        F.count("*").alias("file_count"),
        F.sum("record_count").alias("record_count"),
        F.sum("bad_records").alias("bad_records"),
        F.expr("bool_and(reason IS NULL) AS accepted"),
        F.expr("min(file_name) FILTER (WHERE empty_volumes > 0) AS lost_file"),
        F.expr(f"min({first_error}) FILTER (WHERE reason IS NOT NULL) AS first_fault"),
    )
    loads = sorted(loads.collect())
    for load in loads:
        if load.lost_file is not None:
            raise OSError(
                f"{load.lost_file} of load {load.load_no} is empty or not a file"
            )
        if not load.accepted:
            logger.warning(
                "Rejected load %d of %s: %d of its %d records are bad, first %s record %d (%s: %s)",
                load.load_no,
                load.source_table,
                load.bad_records,
                load.record_count,
                *load.first_fault,
            )
    return loads


def _publish(records: DataFrame, load: Row, warehouse: Warehouse) -> None:
    name = load.source_table
    df = records.filter(
        (F.col("source_table") == name) & (F.col("load_no") == load.load_no)
    )
    warehouse.table(name).replace(
        df.select(*SOURCES[name].names), BatchId("csv", load.load_no)
    )
