"""Detect record-level changes between full loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayline.ingest.loader import LOAD_KEY
from stayline.ingest.records import validate_records, parse_records
from stayline.operators.unions import union_all
from stayline.sources.schemas import RECORD_IDS, SOURCES
from stayline.sources.scratch import materialise


def _get_last_two_accepted_loads(lines: DataFrame) -> DataFrame:
    """Return each table's last two accepted loads with an ``is_newer`` flag.

    Tables with fewer than two accepted loads are omitted.
    """
    rejected = (
        validate_records(lines).filter("fault IS NOT NULL").select(*LOAD_KEY).distinct()
    )
    table_window = Window.partitionBy("source_table")
    return (
        lines.select(*LOAD_KEY)
        .distinct()
        .join(rejected, LOAD_KEY, "left_anti")
        .withColumn("age", F.row_number().over(table_window.orderBy(F.desc("load_no"))))
        .withColumn("loads", F.count("*").over(table_window))
        .filter("age <= 2 AND loads >= 2")
        .selectExpr(*LOAD_KEY, "age = 1 AS is_newer")
    )


def _find_changed_records(lines: DataFrame, table: str) -> DataFrame:
    return (
        parse_records(lines, table)
        .groupBy(*SOURCES[table].names)
        .agg(
            F.expr("count_if(NOT is_newer) AS old"), F.expr("count_if(is_newer) AS new")
        )
        .groupBy(F.col(RECORD_IDS[table]).alias("record_id"))
        .agg(
            F.sum("old").alias("old_rows"),
            F.sum("new").alias("new_rows"),
            F.expr("bool_or(old = 0 OR new = 0) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            f"'{table}' AS source_table",
            "record_id",
            """CASE WHEN old_rows = 0 THEN 'added' WHEN new_rows = 0 THEN 'removed'
                    ELSE 'changed' END AS change""",
            "old_rows",
            "new_rows",
        )
    )


def diff_latest_loads(lines: DataFrame) -> DataFrame:
    """Return record IDs added, removed or changed between each table's last two accepted loads.

    Records are compared after parsing, so quoting, value formatting and duplicates are ignored.
    """
    lines = lines.filter(
        F.col("load_no").isNotNull() & F.col("source_table").isin(*SOURCES)
    )
    # Safe to broadcast: at most six rows, two per source table.
    latest_loads = F.broadcast(materialise(_get_last_two_accepted_loads(lines)))
    lines_to_compare = lines.join(latest_loads, LOAD_KEY)
    return union_all(
        _find_changed_records(lines_to_compare, table) for table in SOURCES
    )
