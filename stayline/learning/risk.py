"""Readmission prediction from a stay's encounter record, diagnosis codes and final vitals.

A stay's *traits* are its categorical features, such as codes, code categories and admission type.
Each is target-encoded as a log-odds effect, with rarer traits shrunk more towards zero. A logistic
model takes the sum of these effects alongside the numeric features. Unseen traits have no effect.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.times import hours_between
from stayline.learning.features import RIDGE_PENALTY, count_labels
from stayline.learning.logistic import LogisticModel, fit_logistic
from stayline.operators.joins import broadcast_if_fits
from stayline.plans.codes import diagnosis_category
from stayline.sources.scratch import materialise
from stayline.sources.versions import VersionLog

# Prior standard deviation of a trait's effect, in log odds.
PRIOR_DEVIATION = 0.15

# Features are clipped to these bounds so that one faulty sensor cannot dominate a prediction.
FEATURE_BOUNDS = {
    "dx_count": (0, 15),
    "avg_heart_rate_final_24h": (40, 140),
    "var_heart_rate_final_24h": (0, 400),
    "avg_spo2_final_24h": (85, 100),
    "var_spo2_final_24h": (0, 25),
    "min_spo2_final_24h": (80, 100),
}


def _build_input_columns() -> dict[str, Column]:
    inputs = {}
    for name, (lower, upper) in FEATURE_BOUNDS.items():
        clipped = F.expr(
            f"nvl2({name}, least(greatest({name}, {lower}), {upper}), NULL)"
        )
        inputs[name] = F.log1p(clipped) if name.startswith("var_") else clipped
    hours = hours_between("admission_date", "discharge_date")
    return {
        **inputs,
        "length": F.when(hours >= 0, F.log1p(hours)),
        "traits": F.col("traits"),
    }


def _explode_traits(stays: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per stay and ``trait``."""
    encounter_traits = F.expr("""array(
            'admitted as ' || admission_type,
            'seen as ' || encounter_type,
            if(discharge_date IS NULL, 'not discharged', 'discharged'),
            if(avg_heart_rate_final_24h IS NULL, 'not monitored', 'monitored'))""")
    categories = F.transform(
        "codes", lambda code: F.concat(F.lit("category "), diagnosis_category(code))
    )
    traits = F.array_distinct(F.concat("codes", categories, encounter_traits))
    return stays.select("encounter_id", *extra_cols, F.explode(traits).alias("trait"))


def _with_summed_effects(stays: DataFrame, trait_effects: DataFrame) -> DataFrame:
    summed_effects = trait_effects.groupBy("encounter_id").agg(
        F.sum("effect").alias("traits")
    )
    return stays.join(summed_effects, "encounter_id", "left")


@dataclass(frozen=True)
class RiskModel:
    """A trained model that scores the output of ``enrich_stays`` followed by ``with_code_set``."""

    regression: LogisticModel
    effects: DataFrame

    def score(self, stays: DataFrame) -> DataFrame:
        """Add ``probability``, which is never null."""
        effects = _explode_traits(stays).join(broadcast_if_fits(self.effects), "trait")
        probability = self.regression.probability(_build_input_columns()).alias(
            "probability"
        )
        return _with_summed_effects(stays, effects).select(*stays.columns, probability)

    def save(self, path: str) -> None:
        """Save the model and publish it as the current version at ``path``."""
        spark = self.effects.sparkSession
        version_log = VersionLog(spark, path)
        previous = version_log.latest()
        folder = version_log.new_folder()
        self.regression.to_terms(spark).write.parquet(f"{path}/{folder}/terms")
        self.effects.write.parquet(f"{path}/{folder}/effects")
        version_log.publish(previous, folder=folder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load the current model version from ``path``."""
        version = VersionLog(spark, path).current()
        folder = f"{path}/{version['folder']}"
        terms, effects = (
            spark.read.parquet(f"{folder}/{subdir}") for subdir in ("terms", "effects")
        )
        return cls(LogisticModel.from_terms(terms), effects)


def train_risk_model(stays: DataFrame) -> RiskModel | None:
    """Train on stored or materialised stays. Return None unless both classes are present."""
    positives, negatives = count_labels(stays)
    if not (positives and negatives):
        return None
    base_rate = positives / (positives + negatives)

    def estimate_effect(residual_sum: Column, count: Column) -> Column:
        return (
            residual_sum / (count * base_rate * (1 - base_rate) + PRIOR_DEVIATION**-2)
        ).alias("effect")

    traits = _explode_traits(stays, "is_readmitted")
    residual = F.col("is_readmitted").cast("int") - base_rate
    totals = materialise(
        traits.groupBy("trait").agg(
            F.sum(residual).alias("surplus"), F.count("*").alias("n")
        )
    )
    # Use leave-one-out effects for the training stays to avoid target leakage.
    leave_one_out = traits.join(broadcast_if_fits(totals), "trait").select(
        "encounter_id", estimate_effect(F.col("surplus") - residual, F.col("n") - 1)
    )
    train_df = materialise(_with_summed_effects(stays.drop("codes"), leave_one_out))
    effects = totals.select("trait", estimate_effect(F.col("surplus"), F.col("n")))
    return RiskModel(
        fit_logistic(train_df, _build_input_columns(), RIDGE_PENALTY), effects
    )
