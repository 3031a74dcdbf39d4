"""Cluster bootstrap of readmission rates, accounting for correlation between a patient's stays."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayline.analytics.rates import stay_count_aggregates

RESULT_SCHEMA = """
    admission_type string, stays bigint, patients bigint, rate double,
    std_error double, rate_low double, rate_high double"""


def bootstrap_rates(
    outcomes: DataFrame,
    num_resamples: int = 2000,
    min_patients: int = 200,
    seed: int = 0,
) -> DataFrame:
    """Return each admission type's rate with a bootstrap standard error and 95% interval.

    Patients with the same stay and readmission counts are interchangeable, so Spark aggregates
    them into a small table of profiles. Sampling patients with replacement is then equivalent to a
    multinomial draw over the profiles, making the cost of a resample independent of data size.
    Groups with fewer than ``min_patients`` get no standard error or confidence interval.
    """

    def bootstrap_group(profiles: pd.DataFrame) -> pd.DataFrame:
        profiles = profiles.sort_values(["stays", "readmitted"])
        group_key = profiles["admission_type"].iloc[0]
        stays, readmitted, patients = (
            profiles[["stays", "readmitted", "patients"]].to_numpy().T
        )
        error_stats = [np.nan] * 3
        if patients.sum() >= min_patients:
            rng = np.random.default_rng([seed, zlib.crc32(group_key.encode())])
            samples = rng.multinomial(
                patients.sum(), patients / patients.sum(), size=num_resamples
            )
            rates = (samples @ readmitted) / (samples @ stays)
            error_stats = [rates.std(ddof=1), *np.percentile(rates, [2.5, 97.5])]
        rate = (patients @ readmitted) / (patients @ stays)
        return pd.DataFrame(
            [[group_key, patients @ stays, patients.sum(), rate, *error_stats]]
        )

    return (
        outcomes.groupBy("admission_type", "patient_key")
        .agg(*stay_count_aggregates())
        .groupBy("admission_type", "stays", "readmitted")
        .agg(F.count("*").alias("patients"))
        .groupBy("admission_type")
        .applyInPandas(bootstrap_group, RESULT_SCHEMA)
    )
