"""Declarative data quality checks, evaluated together in a single table scan."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayline.functions.times import HOUR, MICROSECOND, instant, utc_now
from stayline.operators.joins import lookup_join
from stayline.rules import MAX_AGE, ValidRange
from stayline.sources.frames import create_small_dataframe
from stayline.sources.scratch import materialise_and_count
from stayline.sources.tables import Table


@dataclass(frozen=True)
class Check(ABC):
    """A named data quality check on one column."""

    name: str
    column: str

    def prepare(self, df: DataFrame) -> DataFrame:
        """Add any helper columns the check needs, preserving all rows."""
        return df

    @abstractmethod
    def outcome(self, now: datetime) -> tuple[Column, Column]:
        """Return the metric and pass flag as aggregate expressions over the prepared rows."""


class RowCheck(Check):
    """A check that counts failing rows and passes when there are none."""

    @abstractmethod
    def fails(self) -> Column:
        """Return a predicate that is true for prepared rows that fail the check."""

    def outcome(self, now: datetime) -> tuple[Column, Column]:
        failure_count = F.count_if(self.fails())
        return failure_count, failure_count == 0

    def failing_rows(self, df: DataFrame) -> DataFrame:
        """Return the rows that fail this check."""
        return self.prepare(df).filter(self.fails()).select(*df.columns)


class NotNull(RowCheck):
    """Checks that the column contains no nulls."""

    def fails(self) -> Column:
        return F.col(self.column).isNull()


class Unique(RowCheck):
    """Checks that the column's values are unique. Nulls pass."""

    def repeated_values(self, df: DataFrame) -> DataFrame:
        """Return each duplicate value with its row count."""
        counts = df.groupBy(self.column).agg(
            F.count(self.column).alias(f"_{self.name}")
        )
        return counts.filter(F.col(f"_{self.name}") > 1)

    def prepare(self, df: DataFrame) -> DataFrame:
        return lookup_join(df, self.repeated_values(df), [self.column], "left")

    def fails(self) -> Column:
        return F.col(f"_{self.name}").isNotNull()


@dataclass(frozen=True)
class InRange(RowCheck):
    """Checks that the column's values are within the valid range. Nulls pass."""

    valid: ValidRange

    def fails(self) -> Column:
        return self.valid.violated_by(self.column)


@dataclass(frozen=True)
class AcceptedValues(RowCheck):
    """Checks that the column contains only the listed values. Nulls pass."""

    values: Sequence[str]

    def fails(self) -> Column:
        return ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class ExistsIn(RowCheck):
    """Checks referential integrity against the same-named column in ``parents``. Nulls pass."""

    parents: DataFrame

    def prepare(self, df: DataFrame) -> DataFrame:
        parent_keys = self.parents.select(
            self.column, F.lit(True).alias(f"_{self.name}")
        ).distinct()
        return df.join(parent_keys, self.column, "left")

    def fails(self) -> Column:
        return F.col(self.column).isNotNull() & F.col(f"_{self.name}").isNull()


@dataclass(frozen=True)
class Freshness(Check):
    """Checks that the age of the column's latest timestamp is strictly less than ``max_age``.

    The metric is the age in whole hours. An empty table has a null age and fails.
    """

    max_age: timedelta = MAX_AGE

    def outcome(self, now: datetime) -> tuple[Column, Column]:
        age_micros = F.unix_micros(instant(now)) - F.unix_micros(F.max(self.column))
        passed = (age_micros < self.max_age // MICROSECOND).eqNullSafe(True)
        return F.floor(age_micros / (HOUR // MICROSECOND)), passed


class ScanResult(NamedTuple):
    """A per-check report (``check_name``, ``measured``, ``passed``) and the overall pass flag."""

    report: DataFrame
    passed: bool


def run_checks(
    df: DataFrame, checks: Sequence[Check], now: datetime | None = None
) -> ScanResult:
    """Evaluate all checks as of ``now`` (default: the current time), even if some fail."""
    if len({check.name for check in checks}) != len(checks) or not checks:
        raise ValueError("Give at least one check, each with a name of its own")
    outcomes = []
    for check in checks:
        df = check.prepare(df)
        metric, passed = check.outcome(now or utc_now())
        name = F.lit(check.name).alias("check_name")
        outcomes.append(
            F.struct(name, metric.alias("measured"), passed.alias("passed"))
        )
    report = df.agg(F.array(*outcomes).alias("outcomes")).select(F.inline("outcomes"))
    report, failure_count = materialise_and_count(report, where=~F.col("passed"))
    return ScanResult(report, passed=failure_count == 0)


def scan_table(
    table: Table, checks: Sequence[Check], now: datetime | None = None
) -> ScanResult:
    """Run read-only checks on a stored table. The table stays published if a check fails."""
    return run_checks(table.read(), checks, now)


def audit_table(
    table: Table, checks: Sequence[RowCheck], failures_table: Table
) -> ScanResult:
    """Run row checks like ``scan_table`` and overwrite ``failures_table`` with the failing rows.

    A row is written once for each check it fails.
    """
    df = table.read()
    columns = df.columns
    for check in checks:
        df = check.prepare(df)
    failed = F.array_compact(
        F.array(*(F.when(check.fails(), check.name) for check in checks))
    )
    failures_table.replace(df.select(F.explode(failed).alias("check_name"), *columns))

    counts = dict(failures_table.read().groupBy("check_name").count().collect())
    report = [
        (check.name, counts.get(check.name, 0), check.name not in counts)
        for check in checks
    ]
    schema = "check_name string, measured bigint, passed boolean"
    return ScanResult(
        create_small_dataframe(table.spark, report, schema), passed=not counts
    )
