"""Tests that rolling features shuffle raw readings rather than their aggregates."""

from __future__ import annotations

from stayline.monitoring.series import rolling_statistics
from stayline.operators.skew import DEFAULT_HOT_KEY_ROWS, HOT_KEY_ROWS_SETTING
from stayline.sources.inputs import read_input
from tests.growth.metrics import force_evaluation, readings, rows_shuffled
from tests.rows import sorted_tuples


def test_readings_without_skew_are_shuffled_once(spark, settings):
    settings(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    vitals = readings(spark, 10_000)
    assert (
        rows_shuffled(spark, lambda: force_evaluation(rolling_statistics(vitals)))
        < 12_000
    )


def test_features_are_independent_of_hot_key_threshold(spark, settings, awkward_dir):
    def compute_features(hot_key_threshold):
        settings(HOT_KEY_ROWS_SETTING, str(hot_key_threshold))
        return sorted_tuples(
            rolling_statistics(read_input(spark, awkward_dir, "vitals"))
        )

    assert compute_features(1) == compute_features(DEFAULT_HOT_KEY_ROWS)
