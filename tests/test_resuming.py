"""Test that repeatedly interrupted jobs resume and produce the correct tables.

Broadcasts are disabled so the jobs use the same join strategies as they would on large tables.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest

from stayline import Warehouse
from stayline.catalog import discover_queries
from stayline.operators import joins
from stayline.sources.versions import VersionLog
from tests.comparison import assert_query_matches_sql

QUERIES = discover_queries()
RESUMABLE_QUERIES = [
    *(name for name in QUERIES if name.startswith("stream_")),
    "mart_incremental_update",
    "csv_to_checked_mart",
    "load_all_sources",
    "load_rejection_report",
    "mart_refresh",
    "mart_snapshot_backfill",
    "encounter_upsert",
    "vitals_upsert",
]
STOP_MESSAGE = "stopped on purpose"


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_dir):
    """Run the selected jobs, injecting a failure before each snapshot and first table update."""
    original_publish = VersionLog.publish
    attempts = Counter()
    spark = spark.newSession()
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def publish_or_fail(version_log, previous, **metadata):
        if "snapshot" in version_log.path or (previous and previous["number"] == 1):
            attempts[version_log.path] += 1
            if attempts[version_log.path] == 1:
                raise RuntimeError(STOP_MESSAGE)
        original_publish(version_log, previous, **metadata)

    def run_until_finished(name):
        warehouse = Warehouse.scratch(spark)
        interruptions = 0
        while True:
            try:
                return QUERIES[name](spark, awkward_dir, warehouse), interruptions
            except Exception as error:
                if STOP_MESSAGE not in str(error):
                    raise
                interruptions += 1

    selected_tests = {item.name for item in request.session.items}
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionLog, "publish", publish_or_fail)
        patch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        pool = ThreadPoolExecutor(6)
        yield {
            name: pool.submit(run_until_finished, name)
            for name in RESUMABLE_QUERIES
            if f"test_a_stopped_job_resumes[{name}]" in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", RESUMABLE_QUERIES)
def test_a_stopped_job_resumes(interrupted_runs, awkward_dir, name):
    result, interruptions = interrupted_runs[name].result()
    assert interruptions > 0
    assert_query_matches_sql(result, name, awkward_dir)
