"""Hospital readmission analytics on Spark.

Exports the core API for reading or loading sources, publishing the mart and validating it.
"""

from stayline.ingest.loader import load_sources, loaded_sources
from stayline.ingest.records import CsvFormat
from stayline.plans.mart import build_mart
from stayline.plans.views import deploy_views
from stayline.publishing.delivery import process_delivery
from stayline.publishing.refresh import publish_mart, refresh_mart
from stayline.quality.checks import audit_table, scan_table
from stayline.quality.mart_checks import audit_checks, key_tests, quality_checks
from stayline.rules import Rules
from stayline.session import session_builder
from stayline.sources.inputs import Sources, read_sources
from stayline.sources.tables import Table, Warehouse

__all__ = [
    "CsvFormat",
    "Rules",
    "Sources",
    "Table",
    "Warehouse",
    "audit_checks",
    "audit_table",
    "build_mart",
    "deploy_views",
    "key_tests",
    "load_sources",
    "loaded_sources",
    "process_delivery",
    "publish_mart",
    "quality_checks",
    "read_sources",
    "refresh_mart",
    "scan_table",
    "session_builder",
]
