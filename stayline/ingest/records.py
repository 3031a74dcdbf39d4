"""Parse CSV lines into typed records and report validation errors.

Spark's CSV reader skips blank lines, tolerates stray quotes and checks only the columns that a
query uses, so it cannot fully validate a delivery. This module uses column expressions instead.

Fields appear in schema order and are never trimmed. Each is either unquoted, or quoted with
embedded quotes doubled. Timestamps are ISO dates with an optional time of day. Numbers may have
decimals and are rounded half away from zero.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, TimestampNTZType

from stayline.functions.sql import text_literal
from stayline.operators.unions import union_all
from stayline.sources.schemas import SOURCES

TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d([ T]\d\d:\d\d:\d\d(\.\d{1,6})?)?\z"
NUMBER_PATTERN = r"^[+-]?\d+(\.\d+)?\z"


@dataclass(frozen=True)
class CsvFormat:
    """CSV dialect of the delivered files. Null tokens are read as null even when quoted."""

    delimiter: str = ","
    quote: str = '"'
    header_lines: int = 1
    null_tokens: tuple[str, ...] = ("", "NULL")

    def __post_init__(self) -> None:
        chars = {self.delimiter, self.quote}
        if len(chars) != 2 or any(len(char) != 1 or char in "\r\n" for char in chars):
            raise ValueError(
                "delimiter and quote must be two different characters within a line"
            )
        if self.header_lines < 0:
            raise ValueError("header_lines must not be negative")


DEFAULT_FORMAT = CsvFormat()


def _fields(field_count: int, csv_format: CsvFormat) -> str:
    """Return SQL that splits a line into fields without outer quotes (null if malformed)."""
    delimiter = re.escape(csv_format.delimiter)
    quote = re.escape(csv_format.quote)
    # Possessive quantifiers prevent backtracking, regardless of field length.
    unquoted = f"[^{quote}{delimiter}]*+"
    quoted = f"[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+"
    field = f"(?:{quote}{quoted}{quote}|{unquoted})"
    record_regex = text_literal(
        rf"^{field}(?:{delimiter}{field}){{{field_count - 1}}}\z"
    )
    value_regex = text_literal(
        f"{quote}?+((?<={quote}){quoted}|{unquoted}){quote}?+{delimiter}"
    )
    split_expr = f"split(line_text, {text_literal(delimiter)})"
    return f"""CASE
        WHEN NOT contains(line_text, {text_literal(csv_format.quote)})
        THEN if(size({split_expr}) = {field_count}, {split_expr}, NULL)
        WHEN line_text RLIKE {record_regex}
        THEN regexp_extract_all(line_text || {text_literal(csv_format.delimiter)}, {value_regex}, 1)
        END"""


def _text(position: int, csv_format: CsvFormat) -> str:
    """Return SQL for a field's unescaped text (null if it matches a null token)."""
    field = f"get(fields, {position})"
    quote = csv_format.quote
    tokens = (
        text_literal(token.replace(quote, 2 * quote))
        for token in csv_format.null_tokens
    )
    unescaped = f"replace({field}, {text_literal(2 * quote)}, {text_literal(quote)})"
    return f"if({field} IN ({', '.join(tokens) or 'NULL'}), NULL, {unescaped})"


def _prevent_inlining(expression: str) -> Column:
    """Wrap an expensive expression in a generator so Spark cannot inline it into later filters."""
    return F.expr(f"explode(array({expression}))")


def _cast_field_sql(column: StructField) -> str:
    """Return SQL that casts a field's text to the column's type (null if it cannot be parsed)."""
    text = f"{column.name}_text"
    if column.dataType == TimestampNTZType():
        return f"if({text} RLIKE r'{TIMESTAMP_PATTERN}', try_cast({text} AS timestamp_ntz), NULL)"
    if column.dataType == LongType():
        rounded = f"try_cast(try_cast({text} AS decimal(19, 0)) AS bigint)"
        return f"if({text} RLIKE r'{NUMBER_PATTERN}', {rounded}, NULL)"
    return text


def _first_error_sql(columns: Iterable[StructField]) -> str:
    """Return SQL for a record's first error as a (reason, column_name) struct (null if valid)."""
    cases = [("fields IS NULL", "shape", "string(NULL)")]
    for column in columns:
        name = column.name
        if not column.nullable:
            cases.append((f"{name}_text IS NULL", "missing", f"'{name}'"))
        cases.append(
            (f"{name}_text IS NOT NULL AND {name} IS NULL", "unreadable", f"'{name}'")
        )
    branches = (
        f"WHEN {condition} THEN struct('{reason}' AS reason, {name} AS column_name)"
        for condition, reason, name in cases
    )
    return f"CASE {' '.join(branches)} END"


def parse_lines(
    lines: DataFrame, table: str, csv_format: CsvFormat = DEFAULT_FORMAT
) -> DataFrame:
    """Parse ``line_text``, adding the table's typed columns and a ``fault`` error column."""
    schema = SOURCES[table]
    text_exprs = (
        f"{_text(i, csv_format)} AS {name}_text" for i, name in enumerate(schema.names)
    )
    return (
        lines.withColumn("fields", _prevent_inlining(_fields(len(schema), csv_format)))
        .selectExpr("*", *text_exprs)
        .selectExpr(
            "*", *(f"{_cast_field_sql(column)} AS {column.name}" for column in schema)
        )
        .selectExpr(
            *lines.columns, *schema.names, f"{_first_error_sql(schema)} AS fault"
        )
    )


def parse_records(lines: DataFrame, table: str) -> DataFrame:
    """Apply ``parse_lines`` to one table's archived lines, skipping headers."""
    return parse_lines(lines.filter(f"source_table = '{table}' AND line_no > 1"), table)


def validate_records(
    lines: DataFrame, tables: Iterable[str] = tuple(SOURCES)
) -> DataFrame:
    """Return the tables' non-header lines with a ``fault`` column that is null if valid."""
    error = _prevent_inlining("fault").alias("fault")
    return union_all(
        parse_records(lines, table).select(*lines.columns, error) for table in tables
    )


def bad_records(lines: DataFrame) -> DataFrame:
    """Return every record that would fail its load, with the reason and first invalid column."""
    return (
        validate_records(lines.filter("load_no IS NOT NULL"))
        .filter("fault IS NOT NULL")
        .select(
            "file_name", "line_no", "source_table", "load_no", "fault.*", "line_text"
        )
    )
