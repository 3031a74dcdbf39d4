"""Tests for catalog queries against hand-calculated results on a small synthetic dataset.

B and C are readmissions of A. Both are admitted exactly 720 hours after its discharge, at the
latest admission time in the data. D has no discharge date, and its readmission is F because E
shares no diagnosis code with it. F is admitted exactly at E's discharge time, so it does not
count as a readmission of E. H's discharge precedes its admission.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from math import log, sqrt
from typing import NamedTuple

import pytest

from stayline.catalog import discover_queries
from stayline.functions.times import MICROSECOND
from tests.awkward_data import write_tables
from tests.rows import diagnosis, encounter, reading


def t(days, hours=0):
    return datetime(2025, 12, 1) + timedelta(days=days, hours=hours)


def day(days):
    return t(days).date()


def sql_in_predicate(column, *values):
    return f"string({column}) IN ({', '.join(repr(str(value)) for value in values)})"


NOVEMBER = date(2025, 11, 1)
DECEMBER = day(0)
JANUARY = day(31)
MIN_SPO2 = "min_spo2_final_24h"

A, B, C, D, E, F, G, H = ENCOUNTERS = [
    encounter("A", "P", t(0), t(1)),
    encounter("B", "P", t(31)),
    encounter("C", "P", t(31), t(33)),
    encounter("D", "Q", t(0)),
    encounter("E", "Q", t(2), t(4)),
    encounter("F", "Q", t(4), t(5)),
    encounter("G", "Q", t(6), t(6), "Elective"),
    encounter("H", "R", t(0, 12), t(0)),
]
BASE_TABLES = {
    "encounters": [*ENCOUNTERS, A],
    "diagnoses": [
        diagnosis(stay, code, int(sequence))
        for stay, code, sequence in "AX1 AW1 BX2 DX1 DX2 EY1 FY1 FX2".split()
    ],
    "vitals": [
        reading("A", t(0) - MICROSECOND, 200, 60),
        reading("A", t(0), 60, 88),
        reading("A", t(0, 12), None, 89),
        reading("A", t(1), 80, 90),
        reading("A", t(1), 100, 98),
        reading("A", t(1, 1), 300, None),
        reading("D", t(0), 20, 101),
        *[reading("D", t(1), 260, 50)] * 2,
        reading("D", t(1, 12), 30, None),
        reading("D", t(2), None, None),
    ],
    "encounter_updates": [
        *[(2, t(32), False, *encounter("D", "Q", t(0), t(1)))] * 2,
        (1, t(33), False, *D),
        (3, t(46), True, *B),
        (4, t(46) + MICROSECOND, True, *C),
        (5, t(32), False, *E),
        (6, t(32), False, *encounter("N", "R", t(3))),
    ],
}


class Example(NamedTuple):
    """A query's ``expected`` output after appending the ``added`` rows to the base tables.

    ``where`` and ``columns`` restrict the rows and columns that are compared.
    """

    expected: list[tuple]
    where: str = "true"
    columns: str = "*"
    added: dict[str, list[tuple]] | None = None


def load(load_no, *records):
    lines = ["header", *(f"{record},70,NULL" for record in records)]
    return [
        (f"{load_no}.csv", line_no, "vitals", load_no, line)
        for line_no, line in enumerate(lines, 1)
    ]


MODEL_EXAMPLES = {
    "diagnosis_summary": Example(
        [("A", 2, ["W", "X"]), ("B", 1, ["X"]), ("D", 2, ["X", "X"])],
        "encounter_id < 'E'",
    ),
    "stay_ends": Example(
        [("B", None, "unknown"), ("D", t(2), "last_reading"), ("H", t(0), "discharge")],
        sql_in_predicate("encounter_id", *"BDGH"),
    ),
    "final_window_readings": Example(
        [
            ("A", t(1), True, t(0), 60, 88),
            ("A", t(1), True, t(0, 12), None, 89),
            ("A", t(1), True, t(1), 80, 90),
            ("A", t(1), True, t(1), 100, 98),
            *[("D", t(2), False, t(1), 260, 50)] * 2,
            ("D", t(2), False, t(1, 12), 30, None),
            ("D", t(2), False, t(2), None, None),
        ],
        columns="* EXCEPT (vital_id)",
    ),
    "qualifying_return_pairs": Example(
        [
            ("A", "B", "discharged", 30, 1),
            ("A", "C", "discharged", 30, 0),
            ("D", "F", "open", 4, 1),
        ]
    ),
    "comorbidity_pairs": Example(
        [("W", "X", 1, 1, 4, 1.25), ("X", "Y", 1, 4, 2, 0.625)]
    ),
    "frequent_care_paths": Example(
        [(["X", "Y"], 2)],
        added={
            "encounters": [encounter(f"S{n}", "S", t(min(n, 1))) for n in range(3)],
            "diagnoses": [diagnosis(f"S{n}", code) for n, code in enumerate("XYY")],
        },
    ),
}

CHANGE_EXAMPLES = {
    "csv_reload_diff": Example(
        [("vitals", "b", "changed", 1, 1), ("vitals", "c", "removed", 1, 0)]
        + [("vitals", "d", "added", 0, 2)],
        added={
            "csv_lines": load(
                1, "a,E,P,2025-01-01", "b,E,P,2025-01-01", "c,E,P,2025-01-01"
            )
            + load(
                2,
                '"a",E,P,2025-01-01T00:00:00',
                "b,E,Q,2025-01-01",
                *["d,E,P,2025-01-01"] * 2,
            )
            + load(3, "a,E,P,not a time")
        },
    ),
    "encounter_version_history": Example(
        [
            ("B", None, 1, None, t(46)),
            ("D", None, 1, None, t(32)),
            ("D", t(1), 2, t(32), None),
            ("E", t(4), 1, None, None),
            ("N", None, 1, t(32), None),
        ],
        sql_in_predicate("encounter_id", *"BDEN"),
        "encounter_id, discharge_date, version_no, valid_from, valid_to",
    ),
    "readmission_flag_changes": Example(
        [
            ("A", "unflagged", 30, None),
            ("B", "removed", None, None),
            ("C", "removed", None, None),
            ("D", "days_changed", 4, 1),
            ("H", "flagged", None, 3),
            ("N", "added", None, None),
        ]
    ),
    "mart_as_published": Example(
        [
            ("A", 30, 80.0),
            ("C", None, None),
            ("D", 1, 180.0),
            ("H", 3, None),
            ("N", None, None),
        ],
        "encounter_id NOT IN ('E', 'F')",
        "encounter_id, days_to_readmission, avg_heart_rate_final_24h",
    ),
    "vitals_compaction": Example(
        [
            (NOVEMBER, 1, 1, 1, 1, t(0) - MICROSECOND, t(0) - MICROSECOND, 1),
            (DECEMBER, 10, 2, 8, 7, t(0), t(2), 1),
        ]
    ),
}

ANALYTICS_EXAMPLES = {
    "first_return_details": Example(
        [
            ("A", "P", "B", "Inpatient", t(31), 30, 2),
            ("D", "Q", "F", "Inpatient", t(4), 4, 1),
        ]
    ),
    "return_diagnosis_transitions": Example(
        [("W", "X", 1, 1.0, 30.0), ("X", "Y", 1, 1.0, 4.0)]
    ),
    "readmission_chains": Example(
        [("A", "P", "A", 1, 2), ("B", "P", "A", 2, 2), ("C", "P", "C", 1, 1)]
        + [("D", "Q", "D", 1, 2), ("E", "Q", "E", 1, 1), ("F", "Q", "D", 2, 2)]
        + [("H", "R", "H", 1, 1)]
    ),
    "readmission_survival_curve": Example(
        [(26, 4, 1, 1, 0.75), (27, 2, 0, 1, 0.75), (30, 1, 0, 1, 0.75)],
        columns="* EXCEPT (encounter_type)",
        added={"encounters": [encounter("I", "R", t(26))]},
    ),
    "readmission_rate_cube": Example(
        [
            (None, None, None, 7, 3, 2, 2 / 7, 17.0),
            (DECEMBER, None, None, 5, 3, 2, 0.4, 17.0),
            (JANUARY, None, None, 2, 1, 0, 0.0, None),
        ],
        "admission_type IS NULL AND encounter_type IS NULL",
    ),
    "rolling_readmission_rate": Example(
        [
            (day(0), 2, 1, 2, 1, 0.5),
            (day(89), 0, 0, 7, 2, 2 / 7),
            (day(90), 0, 0, 5, 1, 0.2),
            (day(123), 0, 0, 0, 0, None),
        ],
        sql_in_predicate("anchor_day", *map(day, (-1, 0, 89, 90, 123, 125))),
        added={"encounters": [encounter("I", "S", t(124))]},
    ),
    "readmission_by_diagnosis": Example(
        [
            ("W", 1, 1, 1.0, 0.206543, 1.0, 6.0),
            ("X", 4, 2, 0.5, 0.150036, 0.849964, None),
            ("Y", 2, 0, 0.0, 0.0, 0.657628, 0.0),
        ]
    ),
    "readmission_horizon_sweep": Example(
        [
            *[("Emergency", days, 7, 1, 1 / 7, 5, 1, 0.2) for days in (7, 14)],
            ("Emergency", 30, 7, 2, 2 / 7, 3, 2, 2 / 3),
            *[("Emergency", days, 7, 2, 2 / 7, 0, 0, None) for days in (60, 90)],
        ]
    ),
    "case_mix_adjusted_rate": Example(
        [(DECEMBER, 5, 2, 2.0, 1.0), (JANUARY, 2, 0, 0.0, None)]
    ),
    "frequent_returners": Example([(2025, 1, "Q", 3, 1, 3), (2025, 2, "P", 1, 1, 1)]),
    "readmission_rule_sensitivity": Example(
        [
            ("standard", 7, 2, 0, 0, 0),
            ("primary_code", 7, 1, 0, 1, 0),
            ("no_code_test", 7, 2, 0, 0, 1),
            ("elective_returns", 7, 4, 2, 0, 0),
        ]
    ),
    "prior_utilization": Example(
        [
            *[(first_stay, 0, 0, 0, None, 0) for first_stay in "ADH"],
            *[(tied_stay, 0, 1, 1, 30, 2) for tied_stay in "BC"],
            ("E", 1, 1, 1, None, 1),
            ("F", 2, 2, 2, 0, 2),
        ]
    ),
    "length_of_stay_percentiles": Example(
        [
            ("Inpatient", "Emergency", False, 3, 40.0, 36.0, 48.0, 48.0, 48.0),
            ("Inpatient", "Emergency", True, 1, 24.0, 24.0, 24.0, 24.0, 24.0),
        ]
    ),
    "daily_census": Example(
        [
            (day(0), 3, 1, 2, 2),
            (day(1), 0, 1, 1, 1),
            (day(2), 1, 1, 1, 1),
            (day(3), 0, 0, 1, 1),
        ]
        + [(day(6), 1, 1, 0, 0), (day(7), 0, 0, 0, 0), (day(33), 0, 1, 0, 0)],
        sql_in_predicate("census_day", *map(day, (-1, 0, 1, 2, 3, 6, 7, 33, 34))),
    ),
    "care_episodes": Example(
        [
            ("P", t(0), t(1), 1, True),
            ("P", t(31), t(33), 2, False),
            ("Q", t(0), t(0), 1, True),
            ("Q", t(2), t(5), 2, False),
            ("R", t(0, 12), t(0, 12), 1, False),
        ]
    ),
    "cohort_attrition": Example(
        [
            (1, 8, 3, 0),
            (2, 7, 3, 1),
            (3, 4, 2, 3),
            (4, 1, 1, 3),
            (5, 1, 1, 0),
            (6, 1, 1, 0),
        ]
    ),
    "feature_contrast": Example(
        [
            ("dx_count", 2, 2.0, 0.0, 5, 0.8, sqrt(0.7), 1.2 / sqrt(0.35)),
            (MIN_SPO2, 2, 69.0, sqrt(722), 0, None, None, None),
        ],
        sql_in_predicate("feature", "dx_count", MIN_SPO2),
    ),
    "feature_decile_rates": Example(
        [
            ("dx_count", 1, 2, 0.0, 0.0, 0, 0.0),
            ("dx_count", 3, 2, 1.0, 1.0, 0, 0.0),
            ("dx_count", 6, 3, 2.0, 2.0, 2, 2 / 3),
            (MIN_SPO2, 0, 5, None, None, 0, 0.0),
            (MIN_SPO2, 1, 1, 50.0, 50.0, 1, 1.0),
            (MIN_SPO2, 6, 1, 88.0, 88.0, 1, 1.0),
        ],
        sql_in_predicate("feature", "dx_count", MIN_SPO2),
    ),
    "matched_controls": Example(
        [("A", "J", 24.0), ("D", None, None)],
        added={
            "encounters": [encounter("K", "S", t(-1)), encounter("J", "T", t(1))],
            "diagnoses": [diagnosis(stay, "Z") for stay in "KKJJD"],
        },
    ),
}

MONITORING_EXAMPLES = {
    "vitals_lookback_sweep": Example(
        [
            ("A", 6, 2, 90.0, 200.0, 94.0, 32.0, 90),
            ("A", 12, 3, 90.0, 200.0, 277 / 3, 73 / 3, 89),
            ("D", 6, 1, None, None, None, None, None),
            ("D", 12, 2, 30.0, None, None, None, None),
        ],
        "lookback_hours < 24",
    ),
    "rolling_24h_vitals": Example(
        [
            ("A", t(0), 2, 130.0, 9800.0, 74.0, 392.0, 60),
            ("A", t(1), 4, 80.0, 400.0, 91.25, 62.75 / 3, 88),
            ("D", t(0), 1, 20.0, None, 101.0, None, 101),
            ("D", t(1), 3, 180.0, 19200.0, 67.0, 867.0, 50),
        ],
        sql_in_predicate("recorded_at", t(0), t(1)),
    ),
    "robust_final_vitals": Example(
        [
            ("A", 3, 80.0, 20.0, 4, 89.5, 1.0),
            ("D", 1, 30.0, 0.0, 1, 50.0, 0.0),
            *[(stay, 0, None, None, 0, None, None) for stay in "BCEFH"],
        ]
    ),
    "last_vitals_at_discharge": Example(
        [("A", t(1), 100, t(1), 90, t(1)), ("C", t(33), None, None, None, None)],
        "encounter_id < 'E'",
    ),
    "final_vitals_trend": Example(
        [
            ("A", 1.25, 105 / 396, 0.0, 0.0),
            ("D", -230 / 12, None, 10 / 3, -17.0),
            *[(stay, None, None, None, None) for stay in "BCEFH"],
        ]
    ),
    "final_24h_hourly_grid": Example(
        [("A", 13, t(0, 11), 60.0, 88.0), ("A", 12, t(0, 12), 60.0, 89.0)]
        + [("D", 13, t(1, 11), 260.0, 50.0), ("D", 12, t(1, 12), 30.0, 50.0)]
        + [("A", 0, t(1), 90.0, 94.0), ("D", 0, t(2), 30.0, 50.0)],
        sql_in_predicate("hours_before_end", 0, 12, 13),
    ),
    "low_spo2_episodes": Example(
        [
            ("A", t(0) - MICROSECOND, t(0, 12), 3, 60, t(1)),
            ("D", t(1), t(1), 1, 50, None),
        ]
    ),
    "monitoring_coverage": Example(
        [("A", 3, 3, 12.0, 0.0), *[(stay, 0, 0, 48.0, None) for stay in "CE"]]
        + [("F", 0, 0, 24.0, None)]
    ),
    "approx_vitals_quantiles": Example(
        [(1, 9, 20), (5, 9, 20), (25, 9, 60), (50, 9, 100)]
        + [(75, 9, 260), (95, 9, 300), (99, 9, 300)],
        "measure = 'heart_rate' AND recorded_month IS NULL",
        "percent, value_count, estimate",
    ),
}

QUALITY_EXAMPLES = {
    "orphan_child_rows": Example(
        [("diagnoses", "a", "P"), ("vitals", "A ", "P"), ("vitals", "A ", "P")],
        columns="* EXCEPT (record_id)",
        added={
            "diagnoses": [diagnosis("a", "X"), diagnosis("G", "X")],
            "vitals": [reading("A ", t(0))] * 2,
        },
    ),
    "orphan_id_repairs": Example(
        [(" a", 1, 0, 1, "A"), (" b", 0, 1, 2, None), ("unknown", 0, 1, 0, None)],
        added={
            "encounters": [encounter("b", "S", t(0))],
            "diagnoses": [diagnosis(" a", "X")],
            "vitals": [reading(" b", t(0)), reading("unknown", t(0))],
        },
    ),
    "unaccepted_encounter_types": Example(
        [("inpatient", 3, 2, t(1), t(2))],
        added={
            "encounters": [
                (f"I{n}", "S", "inpatient", "Elective", t(n), None) for n in (1, 1, 2)
            ]
        },
    ),
    "patient_key_mismatches": Example(
        [("vitals", "A", "p", "P", 2, 8), ("vitals", "D", "P", "Q", 5, 5)],
        "source_table = 'vitals'",
        added={
            "vitals": [reading("A", t(0), patient="p")] * 2 + [reading("unknown", t(0))]
        },
    ),
    "raw_vitals_range_audit": Example([("A", 1, 0, 0, False), ("D", 3, 1, 2, True)]),
    "encounter_timeline_faults": Example(
        [("A", False, 0, 1, 1), ("B", False, 1, 0, 0), ("H", True, 0, 0, 0)]
    ),
    "source_freshness_by_hour": Example(
        [
            (t(31, 23), None, 0, False),
            (t(32), t(32), 3, True),
            (t(33, 23), t(33), 0, True),
            (t(34), t(33), 0, False),
        ],
        "feed = 'encounter_updates' AND "
        + sql_in_predicate("checked_at", t(31, 23), t(32), t(33, 23), t(34)),
        "* EXCEPT (feed)",
    ),
    "feed_lateness": Example(
        [("vital_updates", day(32), 2, 1, 1, 1, 1, 745.0)],
        "feed = 'vital_updates'",
        added={
            "vital_updates": [(1, t(32), False, *reading("A", t(31)))] * 2
            + [(2, t(32, 1), True, *reading("A", t(1)))]
        },
    ),
    "source_column_profile": Example(
        [
            ("encounters", "admission_type", 9, 0, 2, 8, 9),
            ("encounters", "discharge_date", 9, 2, 6, 2, None),
            ("vitals", "heart_rate", 11, 2, 8, 2, None),
        ],
        sql_in_predicate(
            "column_name", "admission_type", "discharge_date", "heart_rate"
        ),
    ),
    "mart_feature_drift": Example(
        [
            ("dx_count", JANUARY, 2, 0.0, 0.5 * log(2) + 0.4999 * log(5000)),
            (MIN_SPO2, JANUARY, 2, 1.0, 0.0),
        ],
        f"{sql_in_predicate('feature', 'dx_count', MIN_SPO2)} AND NOT {sql_in_predicate('admission_month', DECEMBER)}",
        added={"encounters": [encounter("Z", "S", datetime(2025, 1, 1) - MICROSECOND)]},
    ),
    "scenario_coverage": Example(
        [(1, 1, "A", True), (2, 1, "H", True), (3, 1, "D", True), (4, 0, None, False)]
        + [(5, 1, "G", True), (6, 1, "A", True), (7, 2, "A", True), (8, 2, "A", True)]
        + [(9, 2, "B", True)],
        added={"encounters": [encounter("I", "R", t(30) + MICROSECOND)]},
    ),
}

EXAMPLES = (
    MODEL_EXAMPLES
    | CHANGE_EXAMPLES
    | ANALYTICS_EXAMPLES
    | MONITORING_EXAMPLES
    | QUALITY_EXAMPLES
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently to save time and yield their futures by name."""

    def run_example(name, data_dir):
        _, where, columns, added = EXAMPLES[name]
        tables = BASE_TABLES | {
            table: BASE_TABLES.get(table, []) + rows
            for table, rows in (added or {}).items()
        }
        result_df = discover_queries()[name](spark, write_tables(data_dir, **tables))
        return [
            tuple(row)
            for row in result_df.filter(where).selectExpr(columns.split(", ")).collect()
        ]

    selected_tests = {item.name for item in request.session.items}
    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(run_example, name, tmp_path_factory.mktemp("ward"))
        for name in EXAMPLES
        if f"test_worked_example[{name}]" in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_worked_example(results, name):
    def with_float_tolerance(row):
        return tuple(
            pytest.approx(v, abs=1e-6) if isinstance(v, float) else v for v in row
        )

    expected = sorted(EXAMPLES[name].expected, key=repr)
    assert sorted(results[name].result(), key=repr) == list(
        map(with_float_tolerance, expected)
    )
