"""Business rules shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rules:
    """Parameters for cohort selection, the readmission window and the final vitals window.

    Attributes:
        excluded_types: admission types excluded from both stays and readmissions (exact match).
        horizon: time window after a stay in which an admission counts as a readmission.
        lookback: time window before the end of a stay from which its final readings are taken.
    """

    excluded_types: tuple[str, ...] = ("Elective",)
    horizon: timedelta = timedelta(days=30)
    lookback: timedelta = timedelta(hours=24)

    def __post_init__(self) -> None:
        if self.horizon <= timedelta(0) or self.lookback <= timedelta(0):
            raise ValueError("horizon and lookback must be positive")


@dataclass(frozen=True)
class ValidRange:
    """An inclusive range of valid values for a measurement."""

    low: int
    high: int

    def contains(self, column: str) -> Column:
        """Return a predicate that is true for in-range values and null for null values."""
        return F.col(column).between(self.low, self.high)

    def violated_by(self, column: str) -> Column:
        """Return a predicate that is true for out-of-range values. Nulls are not violations."""
        return self.contains(column).eqNullSafe(False)


DEFAULT_RULES = Rules()

# Clinically plausible heart rate (beats per minute) and oxygen saturation (percent).
HEART_RATE_RANGE = ValidRange(30, 250)
SPO2_RANGE = ValidRange(50, 100)

# Accepted values of encounter_type.
ENCOUNTER_TYPES = ("Inpatient", "Outpatient")

# Freshness threshold: data is fresh while its age is strictly less than this.
MAX_AGE = timedelta(hours=24)

# Default timestamps for the predefined queries, in UTC: the source extraction time and the end
# of the following month of updates.
EXTRACT_TIME = datetime(2026, 1, 1)
REFRESH_TIME = datetime(2026, 2, 1)
