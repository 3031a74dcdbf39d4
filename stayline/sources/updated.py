"""Read source tables with their change feeds applied."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.times import timestamp_ntz_literal
from stayline.operators.changes import apply_changes, latest_changes
from stayline.session import run_concurrently
from stayline.sources.inputs import Sources, read_input
from stayline.sources.schemas import FEED_NAMES, RECORD_IDS
from stayline.sources.scratch import materialise
from stayline.sources.tables import Warehouse


def read_updated(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    received_by: datetime | None = None,
) -> DataFrame:
    """Read a source table and apply its change feed, up to ``received_by`` if given."""
    updates_df = read_input(spark, data_dir, FEED_NAMES[table_name])
    if received_by is not None:
        updates_df = updates_df.filter(
            F.col("received_at") <= timestamp_ntz_literal(received_by)
        )
    changes_df = materialise(latest_changes(updates_df, RECORD_IDS[table_name]))
    return apply_changes(
        read_input(spark, data_dir, table_name), changes_df, RECORD_IDS[table_name]
    )


def read_updated_sources(
    spark: SparkSession, data_dir: str, received_by: datetime | None = None
) -> Sources:
    """Run ``read_updated`` for all three source tables.

    The two smaller tables are materialised so the mart's query plan does not repeat their merges
    in many branches.
    """
    scratch_warehouse = Warehouse.scratch(spark)

    def read_source(table_name: str) -> DataFrame:
        df = read_updated(spark, data_dir, table_name, received_by)
        return df if table_name == "vitals" else scratch_warehouse.store(table_name, df)

    return Sources(*run_concurrently(spark, read_source, Sources._fields))
