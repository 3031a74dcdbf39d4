"""Tests that table-writing jobs produce correct results despite executor loss."""

from __future__ import annotations

import pytest

from stayline.catalog import discover_queries
from tests.comparison import assert_query_matches_sql
from tests.failures import losing_the_executor

JOBS = [
    "readmission_mart",
    "load_vitals_csv",
    "encounter_upsert",
    "stream_vitals_dedup",
]


@pytest.mark.parametrize("name", JOBS)
def test_job_recovers_from_executor_loss(spark, awkward_dir, no_broadcasts, name):
    with losing_the_executor(spark):
        assert_query_matches_sql(
            discover_queries()[name](spark, awkward_dir), name, awkward_dir
        )
