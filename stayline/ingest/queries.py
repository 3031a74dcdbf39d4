"""Built-in ingestion jobs over ``csv_lines``, the archive of delivered files.

Jobs that write tables use a new scratch warehouse unless one is provided.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from stayline.ingest.archive import restore_landing
from stayline.ingest.landing import read_manifest
from stayline.ingest.loader import REJECTIONS, load_sources
from stayline.ingest.records import bad_records
from stayline.ingest.reload_diff import diff_latest_loads
from stayline.plans.views import deploy_views, view_sizes
from stayline.sources.frames import create_small_dataframe
from stayline.sources.inputs import read_input
from stayline.sources.tables import Warehouse


def _load_table(
    spark: SparkSession, data_dir: str, table: str, warehouse: Warehouse | None
) -> DataFrame:
    warehouse = warehouse or Warehouse.scratch(spark)
    lines = read_input(spark, data_dir, "csv_lines").filter(f"source_table = '{table}'")
    load_sources(restore_landing(lines), warehouse, [table])
    return warehouse.table(table).read()


def load_encounters_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the delivered encounter files atomically and return the typed table."""
    return _load_table(spark, data_dir, "encounters", warehouse)


def load_diagnoses_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the delivered diagnosis files atomically and return the typed table."""
    return _load_table(spark, data_dir, "diagnoses", warehouse)


def load_vitals_csv(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the delivered vital-sign files atomically and return the typed table."""
    return _load_table(spark, data_dir, "vitals", warehouse)


def load_all_sources(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Create the three source tables, run every delivered load and report each outcome."""
    landing = restore_landing(read_input(spark, data_dir, "csv_lines"))
    return load_sources(landing, warehouse or Warehouse.scratch(spark))


def load_rejection_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Run every delivered load and return per-file validation results for rejected loads."""
    warehouse = warehouse or Warehouse.scratch(spark)
    load_all_sources(spark, data_dir, warehouse)
    return warehouse.table(REJECTIONS).read()


def catalog_views_across_loads(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> DataFrame:
    """Deploy tables and views once, then count view rows from another session after each load."""
    warehouse = Warehouse.scratch(spark, namespace or f"stayline_{uuid.uuid4().hex}")
    deploy_views(warehouse)
    landing = restore_landing(read_input(spark, data_dir, "csv_lines"))
    reader_session, sizes = spark.newSession(), []
    for (load_no,) in sorted(
        read_manifest(spark, landing).select("load_no").distinct().collect()
    ):
        load_sources(landing, warehouse, load_no=load_no)
        sizes += [
            (load_no, *row)
            for row in view_sizes(reader_session, warehouse.namespace).collect()
        ]
    schema = (
        "load_no bigint, view_name string, row_count bigint, encounter_count bigint"
    )
    return create_small_dataframe(spark, sizes, schema)


def csv_bad_records(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate the delivered files without loading them, and quarantine every bad record."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return warehouse.store(
        "csv_quarantine", bad_records(read_input(spark, data_dir, "csv_lines"))
    )


def csv_reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records added, removed or changed between each table's last two accepted loads."""
    return diff_latest_loads(read_input(spark, data_dir, "csv_lines"))
