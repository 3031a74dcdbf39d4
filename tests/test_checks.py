"""Tests for each type of data quality check, with passing and failing cases."""

from __future__ import annotations

import pytest

from stayline import audit_checks, audit_table, key_tests, quality_checks, scan_table
from stayline.functions.times import DAY, MICROSECOND, instant
from stayline.plain_sql import plain_sql
from stayline.quality.checks import Freshness, NotNull, run_checks
from stayline.quality.queries import mart_range_quarantine
from stayline.sources.frames import create_small_dataframe
from tests.comparison import assert_same_rows, run_sql
from tests.rows import NOON, by_first_column, sorted_tuples


@pytest.fixture
def faulty_mart(spark):
    rows = [
        ("E1", "P", 29.0, 49),
        ("E1", None, 30.0, 50),
        ("gone", "P", 250.0, 100),
        (None, "P", 251.0, 101),
        ("E2", "P", None, None),
    ]
    schema = """
        encounter_id string, patient_key string,
        avg_heart_rate_final_24h double, min_spo2_final_24h bigint"""
    return create_small_dataframe(spark, rows, schema).withColumn(
        "_loaded_at", instant(NOON)
    )


@pytest.fixture
def parents(spark):
    return create_small_dataframe(
        spark, [("E1",), ("E1",), ("E2",), (None,)], "encounter_id string"
    )


def test_scan_runs_all_checks_and_leaves_table_published(
    warehouse, faulty_mart, parents
):
    table = warehouse.table("mart")
    table.replace(faulty_mart)
    result = scan_table(table, quality_checks(parents), now=NOON)
    assert by_first_column(result.report) == {
        "freshness": (0, True),
        "missing_patient_key": (1, False),
        "missing_encounter_id": (1, False),
        "invalid_avg_heart_rate": (2, False),
        "invalid_min_spo2": (2, False),
        "encounter_id_in_source": (1, False),
    }
    assert not result.passed
    assert table.read().count() == 5


def test_audit_stores_each_row_once_per_failed_check(warehouse, faulty_mart, parents):
    table = warehouse.table("mart")
    failures_table = warehouse.table("failures")
    table.replace(faulty_mart.union(faulty_mart.filter("encounter_id IS NULL")))
    result = audit_table(table, audit_checks(parents), failures_table)
    duplicates_df = (
        failures_table.read()
        .filter("check_name = 'encounter_id_unique'")
        .drop("check_name")
    )
    assert sorted_tuples(duplicates_df) == sorted_tuples(
        faulty_mart.filter("encounter_id = 'E1'")
    )
    assert not result.passed and by_first_column(result.report.drop("passed")) == {
        "encounter_id_unique": (2,),
        "encounter_id_not_null": (2,),
        "patient_key_not_null": (1,),
        "encounter_id_in_source": (1,),
        "invalid_avg_heart_rate": (3,),
        "invalid_min_spo2": (3,),
    }
    table.replace(faulty_mart.filter("encounter_id = 'E2'"))
    result = audit_table(table, audit_checks(parents), failures_table)
    assert result.passed and result.report.filter("measured = 0").count() == 6
    assert failures_table.read().isEmpty()


def test_valid_table_passes_all_checks(faulty_mart, parents):
    valid_df = faulty_mart.filter("encounter_id = 'E2'")
    assert run_checks(valid_df, quality_checks(parents), now=NOON).passed


def test_key_checks_return_failing_rows(faulty_mart, parents):
    keys_df = faulty_mart.select("encounter_id", "patient_key")
    failing_rows = [
        sorted_tuples(check.failing_rows(keys_df)) for check in key_tests(parents)
    ]
    assert failing_rows == [[(None, "P")], [("E1", None)], [("gone", "P")]]


@pytest.mark.parametrize(
    ("age", "rows", "outcome"),
    [
        (DAY - MICROSECOND, 5, (23, True)),
        (DAY, 5, (24, False)),
        (DAY, 0, (None, False)),
    ],
)
def test_freshness_fails_at_threshold_or_on_empty_table(
    faulty_mart, age, rows, outcome
):
    result = run_checks(
        faulty_mart.limit(rows), [Freshness("fresh", "_loaded_at")], now=NOON + age
    )
    assert by_first_column(result.report) == {"fresh": outcome}
    assert result.passed == outcome[1]


def test_rejects_duplicate_check_names(faulty_mart):
    with pytest.raises(ValueError):
        run_checks(
            faulty_mart,
            [NotNull("twice", "patient_key"), NotNull("twice", "encounter_id")],
        )


def test_every_mart_row_is_either_published_or_quarantined(
    spark, awkward_dir, warehouse
):
    for _ in range(2):
        mart_range_quarantine(spark, awkward_dir, warehouse)
    published_df = warehouse.table("readmission_mart").read()
    quarantined_df = (
        warehouse.table("mart_quarantine").read().select(*published_df.columns)
    )
    expected = run_sql(plain_sql("readmission_mart"), awkward_dir)
    assert_same_rows(published_df.union(quarantined_df), expected)
