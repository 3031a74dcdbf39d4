"""Helpers for comparing Spark results with reference SQL run in DuckDB."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from stayline.plain_sql import plain_sql
from stayline.sources.schemas import INPUTS

WALL_CLOCK_QUERIES = {"mart_incremental_update", "stream_mart_upsert"}


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in INPUTS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(statement).to_arrow_table()


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    def normalize_type(data_type: pa.DataType) -> str:
        if pa.types.is_list(data_type):
            return f"list of {normalize_type(data_type.value_type)}"
        if pa.types.is_timestamp(data_type):
            return "instant" if data_type.tz else "wall clock"
        return str(data_type).removeprefix("large_")

    return [(field.name, normalize_type(field.type)) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def non_float_sort_key(row: tuple) -> list:
        return [(value is None, value) for value in row if not isinstance(value, float)]

    floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return sorted(
        zip(*(table[field.name].to_pylist() for field in floats_last)),
        key=non_float_sort_key,
    )


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(result: DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual = result.toArrow()
    expected = expected.toArrow() if isinstance(expected, DataFrame) else expected
    assert _column_types(actual) == _column_types(
        expected
    ), f"{_column_types(actual)} != {_column_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def sql_name_for(query_name: str) -> str:
    """Return the name of the reference SQL statement for a query."""
    return "updated_mart_rows" if query_name in WALL_CLOCK_QUERIES else query_name


def assert_query_matches_sql(
    result: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that a query's result matches its reference SQL run against ``data_dir``."""
    if query_name in WALL_CLOCK_QUERIES:
        result = result.filter("_loaded_at IS NOT NULL").drop("_loaded_at")
    assert_same_rows(result, run_sql(plain_sql(sql_name_for(query_name)), data_dir))
