"""Model training and scoring jobs that run on a directory of input tables.

Jobs that save a model use a new scratch warehouse unless one is provided.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayline.functions.times import timestamp_ntz_literal
from stayline.learning.anomalies import score_final_windows
from stayline.learning.evaluation import calibration
from stayline.learning.hazards import fit_hazard_ratios
from stayline.learning.logistic import TERMS_SCHEMA
from stayline.learning.odds import backtest, fit_odds_model
from stayline.learning.risk import RiskModel, train_risk_model
from stayline.learning.topics import fit_topic_model
from stayline.plans.codes import with_code_set
from stayline.plans.cohort import anchor, read_stays
from stayline.plans.mart import build_mart, enrich_stays
from stayline.plans.vitals import summarise_final_vitals
from stayline.rules import DEFAULT_RULES, EXTRACT_TIME
from stayline.sources.frames import create_small_dataframe
from stayline.sources.inputs import read_input, read_sources
from stayline.sources.scratch import materialise
from stayline.sources.tables import Warehouse

# The one-month gap ensures that every training label is final before the scoring period starts.
TRAIN_BEFORE = datetime(2025, 6, 1)
SCORE_FROM = datetime(2025, 7, 1)


def readmission_odds_model(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Fit and save a logistic model of readmission, and report its features' odds ratios."""
    model = fit_odds_model(materialise(build_mart(read_sources(spark, data_dir))))
    if model is None:
        terms = create_small_dataframe(spark, [], TERMS_SCHEMA)
    else:
        terms = (warehouse or Warehouse.scratch(spark)).store(
            "odds_model", model.to_terms(spark)
        )
    return terms.select("term", F.exp("coefficient").alias("odds_ratio"))


def odds_model_backtest(
    spark: SparkSession,
    data_dir: str,
    quarter_starts: Sequence[date] = tuple(
        date(2025, month, 1) for month in (1, 4, 7, 10)
    ),
) -> DataFrame:
    """Run quarterly walk-forward validation of the logistic model."""
    return backtest(build_mart(read_sources(spark, data_dir)), quarter_starts)


def time_to_readmission_model(
    spark: SparkSession, data_dir: str, observed_until: datetime = EXTRACT_TIME
) -> DataFrame:
    """Estimate each mart feature's readmission hazard ratio, accounting for right censoring."""
    ratios = fit_hazard_ratios(
        build_mart(read_sources(spark, data_dir)), observed_until
    )
    return create_small_dataframe(
        spark, list(ratios.items()), "feature string, hazard_ratio double"
    )


def _score_recent_stays(
    data_dir: str, warehouse: Warehouse, train_before: datetime, score_from: datetime
) -> DataFrame:
    spark = warehouse.spark
    sources = read_sources(spark, data_dir)
    stays = materialise(with_code_set(enrich_stays(sources), sources.diagnoses))
    model = train_risk_model(
        stays.filter(anchor() < timestamp_ntz_literal(train_before))
    )
    if model is None:
        return stays.filter(F.lit(False)).withColumn(
            "probability", F.lit(None).cast("double")
        )
    model.save(warehouse.folder("risk_model"))
    loaded_model = RiskModel.load(spark, warehouse.folder("risk_model"))
    return loaded_model.score(
        stays.filter(anchor() >= timestamp_ntz_literal(score_from))
    )


def return_probability_scores(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    train_before: datetime = TRAIN_BEFORE,
    score_from: datetime = SCORE_FROM,
) -> DataFrame:
    """Train and save a readmission model on historical stays, and store scores for recent ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    predictions = _score_recent_stays(data_dir, warehouse, train_before, score_from)
    return warehouse.store(
        "risk_scores", predictions.select("encounter_id", "probability")
    )


def return_probability_calibration(
    spark: SparkSession,
    data_dir: str,
    train_before: datetime = TRAIN_BEFORE,
    score_from: datetime = SCORE_FROM,
    observed_until: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Compare predicted and observed readmission per score decile, on stays with full follow-up."""
    predictions = _score_recent_stays(
        data_dir, Warehouse.scratch(spark), train_before, score_from
    )
    return calibration(
        predictions.filter(
            anchor() <= timestamp_ntz_literal(observed_until - DEFAULT_RULES.horizon)
        )
    )


def comorbidity_topics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Return each encounter's diagnosis topic mixture, and store the top codes per topic."""
    result = fit_topic_model(read_input(spark, data_dir, "diagnoses"))
    (warehouse or Warehouse.scratch(spark)).store("diagnosis_themes", result.themes)
    return result.mixes


def vitals_anomaly_scores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Score each stay's last 24 hours for deterioration and sensor faults; store the baseline."""
    warehouse = warehouse or Warehouse.scratch(spark)
    result = score_final_windows(
        read_stays(spark, data_dir), read_input(spark, data_dir, "vitals")
    )
    warehouse.store("usual_vitals", result.course.join(result.variances, "measure"))
    return result.scores
