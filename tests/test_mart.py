"""Test the mart's business rules against hand-computed cases."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from stayline import Rules, build_mart, read_sources
from stayline.functions.times import DAY, HOUR
from stayline.monitoring.series import rolling_statistics
from stayline.plans import all_returns
from stayline.plans.all_returns import count_returns, return_pairs
from stayline.plans.cohort import select_stays
from stayline.plans.returns import flag_readmissions
from stayline.plans.vitals import summarise_final_vitals
from stayline.sources.schemas import MART
from tests.rows import (
    NOON,
    by_first_column,
    diagnosis,
    encounter,
    reading,
    make_sources,
    sorted_tuples,
)

SECOND = timedelta(seconds=1)
NO_RETURN = (False, None)

# name: ((admission, discharge, codes), other visits as (start, codes, type), expected result)
RETURN_CASES = {
    "at the discharge": ((NOON - DAY, NOON, ""), [(NOON, "", "Urgent")], NO_RETURN),
    "a second later": (
        (NOON - DAY, NOON, ""),
        [(NOON + SECOND, "", "Urgent")],
        (True, 0),
    ),
    "over midnight": (
        (NOON, NOON + 11 * HOUR, ""),
        [(NOON + 13 * HOUR, "", "Urgent")],
        (True, 1),
    ),
    "at the horizon": (
        (NOON - DAY, NOON, ""),
        [(NOON + 30 * DAY, "", "Urgent")],
        (True, 30),
    ),
    "past it": (
        (NOON - DAY, NOON, ""),
        [(NOON + 30 * DAY + SECOND, "", "Urgent")],
        NO_RETURN,
    ),
    "elective": ((NOON - DAY, NOON, ""), [(NOON + DAY, "", "Elective")], NO_RETURN),
    "lower-case elective": (
        (NOON - DAY, NOON, ""),
        [(NOON + DAY, "", "elective")],
        (True, 1),
    ),
    "during the stay, then after": (
        (NOON - 3 * DAY, NOON, ""),
        [(NOON - DAY, "", "Urgent"), (NOON + 5 * DAY, "", "Urgent")],
        (True, 5),
    ),
    "open without codes": ((NOON, None, ""), [(NOON + DAY, "A", "Urgent")], NO_RETURN),
    "open, same instant": ((NOON, None, "A"), [(NOON, "A", "Urgent")], NO_RETURN),
    "open, only the later visit shares a code": (
        (NOON, None, "AB"),
        [(NOON + 3 * DAY, "C", "Urgent"), (NOON + 9 * DAY, "CB", "Urgent")],
        (True, 9),
    ),
    "backwards and alone": ((NOON + DAY, NOON, ""), [], NO_RETURN),
    "backwards, visit behind it": (
        (NOON + DAY, NOON, ""),
        [(NOON + 4 * DAY, "", "X")],
        (True, 4),
    ),
    "backwards, visit beside it": (
        (NOON + DAY, NOON, ""),
        [(NOON + DAY, "", "X")],
        (True, 1),
    ),
}

# name: (discharge, readings as (time, heart rate, SpO2), five expected features or None if no row)
WINDOW_CASES = {
    "both edges count": (
        NOON,
        [
            (NOON - DAY - SECOND, 1, 1),
            (NOON - DAY, 60, 90),
            (NOON, 70, 94),
            (NOON + SECOND, 1, 1),
        ],
        (65.0, 50.0, 92.0, 8.0, 90),
    ),
    "one reading": (NOON, [(NOON, 60, 95)], (60.0, None, 95.0, None, 95)),
    "nulls": (
        NOON,
        [(NOON, None, None), (NOON, 60, None), (NOON, 70, None)],
        (65.0, 50.0, None, None, None),
    ),
    "equal values": (
        NOON,
        [(NOON - n * HOUR, 97, 97) for n in range(21)],
        (97, 0, 97, 0, 97),
    ),
    "huge values": (
        NOON,
        [(NOON, 10**12, None), (NOON, 10**12 + 2, None)],
        (10**12 + 1, 2.0, None, None, None),
    ),
    "before admission": (
        NOON,
        [(NOON - 5 * HOUR, 80, 99)],
        (80.0, None, 99.0, None, 99),
    ),
    "empty last reading ends an open stay": (
        None,
        [(NOON, 60, 95), (NOON + 30 * HOUR, None, None)],
        (None,) * 5,
    ),
    "nothing inside": (NOON, [(NOON - 2 * DAY, 60, 95)], None),
}


@pytest.fixture(scope="module")
def flags(spark):
    encounters, diagnoses = [], []
    for name, ((admitted, discharged, codes), visits, _) in RETURN_CASES.items():
        encounters.append(encounter(name, name, admitted, discharged))
        diagnoses += [diagnosis(name, code) for code in codes]
        for n, (start, visit_codes, visit_type) in enumerate(visits):
            encounters.append(
                encounter(f"{name} {n}", name, start, start + HOUR, visit_type)
            )
            diagnoses += [diagnosis(f"{name} {n}", code) for code in visit_codes]
    sources = make_sources(spark, encounters=encounters, diagnoses=diagnoses)
    return by_first_column(
        flag_readmissions(select_stays(sources.encounters), sources.diagnoses)
    )


@pytest.fixture(scope="module")
def features(spark):
    cases = WINDOW_CASES.items()
    sources = make_sources(
        spark,
        encounters=[
            encounter(name, "other", NOON - 2 * HOUR, end)
            for name, (end, _, _) in cases
        ],
        vitals=[
            reading(name, *values) for name, (_, rows, _) in cases for values in rows
        ],
    )
    return by_first_column(summarise_final_vitals(sources.encounters, sources.vitals))


@pytest.mark.parametrize("case", RETURN_CASES)
def test_readmission_rule(flags, case):
    assert flags[case] == RETURN_CASES[case][2]


@pytest.mark.parametrize("case", WINDOW_CASES)
def test_final_vitals_window_rule(features, case):
    assert features.get(case) == WINDOW_CASES[case][2]


def test_rules_are_configurable(spark):
    sources = make_sources(
        spark,
        encounters=[
            encounter("first", "P", NOON - 3 * DAY, NOON),
            encounter("transfer", "P", NOON + DAY, None, "Transfer"),
            encounter("planned", "P", NOON + 40 * DAY, None, "Elective"),
        ],
        vitals=[reading("first", NOON - 40 * HOUR, 70), reading("first", NOON, 90)],
    )
    mart = build_mart(
        sources, rules=Rules(("Transfer",), horizon=45 * DAY, lookback=2 * DAY)
    )
    columns = [
        "encounter_id",
        "days_to_readmission",
        "avg_heart_rate_final_24h",
        "dx_count",
    ]
    assert sorted_tuples(mart.select(columns)) == [
        ("first", 40, 80.0, 0),
        ("planned", None, None, 0),
    ]
    assert select_stays(sources.encounters, excluded_types=()).count() == 3


def test_rules_reject_zero_horizon():
    with pytest.raises(ValueError):
        Rules(horizon=timedelta(0))


def test_loaded_at_is_independent_of_session_time_zone(spark):
    sources = make_sources(spark, encounters=[encounter("E", "P", NOON)])
    in_utc = datetime(1970, 1, 2)
    in_paris = datetime(1970, 1, 2, 1, tzinfo=timezone(HOUR))
    for loaded_at in (in_utc, in_paris):
        mart = build_mart(sources, loaded_at)
        assert mart.schema.simpleString() == MART.simpleString()
        assert mart.select(F.unix_seconds("_loaded_at")).first()[0] == 86400


def test_mart_is_identical_under_any_row_order_and_partitioning(
    spark, awkward_dir, settings
):
    original = read_sources(spark, awkward_dir)
    expected = sorted_tuples(build_mart(original, NOON))
    settings("spark.sql.shuffle.partitions", "3")
    settings("spark.stayline.hotKeyRows", "1000000")
    shuffled = original._make(df.repartition(7) for df in original)
    assert sorted_tuples(build_mart(shuffled, NOON)) == expected


def test_return_counts_span_many_bitmap_words(spark):
    starts = [NOON + 3 * (n // 2) * HOUR for n in range(700)]
    sources = make_sources(
        spark,
        encounters=[
            encounter(f"E{n}", "P", start, None if n % 3 else start + (n % 5 - 1) * DAY)
            for n, start in enumerate(starts)
        ],
        diagnoses=[
            diagnosis(f"E{n}", f"C{n % m}") for n in range(700) for m in (7, 11)
        ],
    )
    expected = (
        return_pairs(sources.encounters, sources.diagnoses)
        .groupBy("index_encounter_id")
        .count()
    )
    assert sorted_tuples(
        count_returns(sources.encounters, sources.diagnoses)
    ) == sorted_tuples(expected)


def test_subset_based_return_counts_match_pair_counts(spark, monkeypatch):
    monkeypatch.setattr(all_returns, "MAX_BITMAP_ADMISSIONS", 40)
    rng = random.Random(3)
    sources = make_sources(
        spark,
        encounters=[
            encounter(f"E{n}", "P", NOON + rng.randrange(70) * DAY) for n in range(300)
        ],
        diagnoses=[
            diagnosis(f"E{n}", f"C{code}")
            for n in range(300)
            for code in rng.sample(range(40), rng.choice([0, 1, 2, 3, 3, 8, 9, 15]))
        ],
    )
    expected = (
        return_pairs(sources.encounters, sources.diagnoses)
        .groupBy("index_encounter_id")
        .count()
    )
    assert sorted_tuples(
        count_returns(sources.encounters, sources.diagnoses)
    ) == sorted_tuples(expected)


def test_rolling_and_final_variances_agree_for_large_values(spark):
    pairs = {
        "A": (10**8, 10**8 + 2),
        "B": (10**12 - 1, 10**12 + 1),
        "C": (-(2**62), 2**62),
    }
    sources = make_sources(
        spark,
        encounters=[encounter(name, "P", NOON) for name in pairs],
        vitals=[
            reading(name, NOON + 13 * n * HOUR, value, 2**63 - 1)
            for name, values in pairs.items()
            for n, value in enumerate(values)
        ],
    )
    rolling = (
        rolling_statistics(sources.vitals)
        .filter("readings = 2")
        .drop("recorded_at", "readings")
    )
    actual = by_first_column(rolling)
    assert [actual[name][1] for name in pairs] == [2.0, 2.0, 2.0**125]
    assert actual == by_first_column(
        summarise_final_vitals(sources.encounters, sources.vitals)
    )
