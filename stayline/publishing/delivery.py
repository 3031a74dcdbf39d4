"""The end-to-end pipeline, from a landing folder of CSV files to a published and checked mart."""

from __future__ import annotations

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from stayline.functions.times import utc_now
from stayline.ingest.loader import load_sources, loaded_sources
from stayline.ingest.records import DEFAULT_FORMAT, CsvFormat
from stayline.operators.unions import union_labelled
from stayline.plans.mart import MART_TABLE
from stayline.plans.views import deploy_views
from stayline.publishing.refresh import refresh_mart
from stayline.quality.checks import scan_table
from stayline.quality.mart_checks import key_tests, quality_checks
from stayline.rules import DEFAULT_RULES, Rules
from stayline.session import run_concurrently
from stayline.sources.tables import Warehouse

logger = logging.getLogger(__name__)


class DeliveryResult(NamedTuple):
    """The persisted outputs of ``process_delivery``."""

    mart: DataFrame
    load_report: DataFrame
    encounter_id_report: DataFrame
    check_report: DataFrame
    checks_passed: bool


def process_delivery(
    landing_dir: str,
    warehouse: Warehouse,
    loaded_at: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
    csv_format: CsvFormat = DEFAULT_FORMAT,
) -> DeliveryResult:
    """Load the sources, publish the mart, run its checks and store the reports.

    Encounter ids with conflicting records are unreliable and are excluded entirely. Rejected loads
    and failed checks are reported but do not block publication. Every step fully overwrites its
    table, so an interrupted job can be rerun. If the warehouse has a namespace, the model views
    are also deployed.
    """
    loaded_at = loaded_at or utc_now()
    load_report = load_sources(landing_dir, warehouse, csv_format=csv_format)
    sources = loaded_sources(warehouse)
    if warehouse.namespace:
        deploy_views(warehouse, rules)
    id_report = refresh_mart(sources, warehouse, loaded_at, rules).repeated_ids
    mart = warehouse.table(MART_TABLE)

    suites = {
        "keys": key_tests(sources.encounters),
        "quality": quality_checks(sources.encounters),
    }
    results = run_concurrently(
        warehouse.spark,
        lambda checks: scan_table(mart, checks, loaded_at),
        suites.values(),
    )
    reports = {suite: result.report for suite, result in zip(suites, results)}
    check_report = warehouse.store("check_report", union_labelled("suite", reports))
    passed = all(result.passed for result in results)
    if not passed:
        logger.warning(
            "The mart failed checks; see %s", warehouse.folder("check_report")
        )
    return DeliveryResult(mart.read(), load_report, id_report, check_report, passed)
