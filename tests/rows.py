"""Helpers for building source rows. All patients and readings in the tests are synthetic."""

from __future__ import annotations

from datetime import datetime
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from stayline import Sources
from stayline.sources.frames import create_small_dataframe
from stayline.sources.schemas import FEED_NAMES, INPUTS, SOURCES

NOON = datetime(2023, 3, 1, 12)

_ids = count()


def encounter(
    encounter_id, patient, admitted_at, discharged_at=None, admission_type="Emergency"
):
    return (
        encounter_id,
        patient,
        "Inpatient",
        admission_type,
        admitted_at,
        discharged_at,
    )


def diagnosis(encounter_id, code, sequence=1, patient="P"):
    return f"D{next(_ids)}", encounter_id, patient, code, sequence, NOON


def reading(encounter_id, recorded_at, heart_rate=None, spo2=None, patient="P"):
    return f"V{next(_ids)}", encounter_id, patient, recorded_at, heart_rate, spo2


def make_sources(spark: SparkSession, **tables: list[tuple]) -> Sources:
    """Build ``Sources`` from the given rows. Omitted tables are empty."""
    return Sources(
        *(
            create_small_dataframe(spark, tables.get(name, []), SOURCES[name])
            for name in SOURCES
        )
    )


def feed(spark: SparkSession, table: str, *messages: tuple) -> DataFrame:
    """Build a table's change feed from (update_id, is_deleted, record) messages."""
    rows = [
        (update_id, NOON, is_deleted, *record)
        for update_id, is_deleted, record in messages
    ]
    return create_small_dataframe(spark, rows, INPUTS[FEED_NAMES[table]])


def make_feeds(spark: SparkSession, **messages: list[tuple]) -> Sources:
    """Build all three change feeds. Omitted feeds are empty."""
    return Sources(
        *(feed(spark, table, *messages.get(table, [])) for table in Sources._fields)
    )


def sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sorted((tuple(row) for row in df.collect()), key=repr)


def by_first_column(df: DataFrame) -> dict[object, tuple]:
    """Map each row's first value, which must be unique, to a tuple of its remaining values."""
    rows = df.collect()
    rows_by_key = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
