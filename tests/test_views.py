"""Tests that views match the model and stay current across sessions. All records are synthetic."""

from __future__ import annotations

import pytest

from stayline import Rules, Warehouse, deploy_views, load_sources
from stayline.functions.times import DAY
from tests.comparison import assert_query_matches_sql
from tests.landing import LandingZone
from tests.rows import sorted_tuples

STEPS = {
    "int_index_encounters": "index_cohort",
    "int_dx_counts": "diagnosis_summary",
    "int_vitals_24h_agg": "final_24h_vitals",
    "int_readmission_flags": "readmission_flags",
}


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_each_view_matches_reference_sql(spark, request, data):
    data_dir = request.getfixturevalue(data)
    deploy_views(Warehouse.scratch(spark, "steps"), data_dir=data_dir)
    for view, query in STEPS.items():
        assert_query_matches_sql(spark.table(f"steps.{view}"), query, data_dir)


def test_views_reflect_new_loads_and_redeployment_across_sessions(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse", "following")
    landing = LandingZone(tmp_path / "landing")
    deploy_views(warehouse)
    reader_session = spark.newSession()

    def get_days_to_readmission():
        return sorted_tuples(
            reader_session.table("following.int_readmission_flags").drop(
                "is_readmitted"
            )
        )

    assert get_days_to_readmission() == []
    stays = [
        "A,P,Inpatient,Urgent,2024-01-01,2024-01-02",
        "B,P,Inpatient,Elective,2024-02-11,",
    ]
    landing.deliver("one.csv", "encounters", 1, ["X,P,Inpatient,Urgent,2024-01-01,"])
    load_sources(landing.path, warehouse)
    assert get_days_to_readmission() == [("X", None)]
    landing.deliver("two.csv", "encounters", 2, stays)
    load_sources(landing.path, warehouse)
    assert get_days_to_readmission() == [("A", None)]
    deploy_views(warehouse, Rules(excluded_types=(), horizon=45 * DAY))
    assert get_days_to_readmission() == [("A", 40), ("B", None)]
