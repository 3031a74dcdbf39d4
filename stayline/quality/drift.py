"""Monthly feature drift detection, to catch distribution shifts that fixed range checks miss."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.functions.times import truncate_to_month
from stayline.sources.scratch import materialise

BIN_WIDTHS = {
    "dx_count": 1,
    "avg_heart_rate_final_24h": 5,
    "avg_spo2_final_24h": 1,
    "min_spo2_final_24h": 1,
}

# Lower bound on a bin's share, to keep the logarithm finite for empty or nearly empty bins.
MIN_BIN_SHARE = 0.0001


def feature_drift(
    mart: DataFrame, first_month: date, bin_widths: Mapping[str, float] = BIN_WIDTHS
) -> DataFrame:
    """Compute the population stability index (``psi``) per feature and admission month.

    Each month from ``first_month`` onward is compared with a baseline of all stays admitted before
    ``first_month``. Nulls get a separate bin. The index is null if there is no baseline.
    """
    month = truncate_to_month("admission_date")
    bins = ", ".join(
        f"'{name}', floor({name} / {width})" for name, width in bin_widths.items()
    )
    histogram = materialise(
        mart.withColumn("admission_month", F.when(month >= F.lit(first_month), month))
        .selectExpr(
            "admission_month", f"stack({len(bin_widths)}, {bins}) AS (feature, bin)"
        )
        .groupBy(
            "feature", "admission_month", F.expr("coalesce(string(bin), 'null') AS bin")
        )
        .agg(F.count("*").alias("in_bin"))
    )

    group_cols = ["feature", "admission_month"]
    monthly_bins = histogram.filter("admission_month IS NOT NULL")
    baseline = histogram.filter("admission_month IS NULL").selectExpr(
        "feature", "bin", "in_bin AS in_baseline_bin"
    )
    baseline_totals = baseline.groupBy("feature").agg(
        F.sum("in_baseline_bin").alias("baseline")
    )
    monthly_totals = monthly_bins.groupBy(*group_cols).agg(
        F.sum("in_bin").alias("stays"),
        F.expr("sum(if(bin = 'null', in_bin, 0)) / sum(in_bin) AS null_share"),
    )

    actual = F.greatest(F.expr("in_bin / stays"), F.lit(MIN_BIN_SHARE))
    expected = F.greatest(F.expr("in_baseline_bin / baseline"), F.lit(MIN_BIN_SHARE))
    psi_term = F.when(
        F.col("baseline").isNotNull(), (actual - expected) * F.ln(actual / expected)
    )
    return (
        monthly_totals.select(*group_cols)
        .join(baseline, "feature")
        .join(monthly_bins, [*group_cols, "bin"], "full")
        .join(monthly_totals, group_cols)
        .join(baseline_totals, "feature", "left")
        .groupBy(*group_cols, "stays", "null_share")
        .agg(F.sum(psi_term).alias("psi"))
    )
