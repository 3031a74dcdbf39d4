"""Model tests using brute-force reference fits, holdout data and synthetic data with known structure."""

from __future__ import annotations

import random
from datetime import date

import numpy as np
import pandas as pd
import pytest

from stayline import build_mart, read_sources
from stayline.functions.times import DAY, HOUR
from stayline.learning import queries
from stayline.learning.logistic import LogisticModel
from stayline.learning.odds import score_mart
from stayline.learning.topics import fit_topic_model
from stayline.plain_sql import plain_sql
from stayline.sources.schemas import FEATURES
from tests.awkward_data import write_tables
from tests.comparison import run_sql
from tests.rows import (
    NOON,
    by_first_column,
    diagnosis,
    encounter,
    reading,
    make_sources,
    sorted_tuples,
)


def load_mart(data_dir):
    mart = (
        run_sql(plain_sql("mart_rows"), data_dir).to_pandas().set_index("encounter_id")
    )
    return mart.assign(anchor=mart.discharge_date.fillna(mart.admission_date))


def design_matrix(df, train_df):
    def get_features(input_df):
        return input_df[list(FEATURES)].apply(
            lambda x: np.log1p(x) if x.name[:3] == "var" else x
        )

    return (
        (
            (get_features(df) - get_features(train_df).mean())
            / get_features(train_df).std()
        )
        .fillna(0)
        .to_numpy()
    )


def gradient_descent(gradient_fn, n_params):
    beta = np.zeros(n_params)
    while np.abs(gradient := gradient_fn(beta)).max() > 1e-11:
        beta -= gradient / 2
    return beta


def predict_proba(x, beta):
    return 1 / (1 + np.exp(-x @ beta[1:] - beta[0]))


def fit_logistic(train_df):
    x = design_matrix(train_df, train_df)
    labels = train_df.is_readmitted.to_numpy()

    def compute_gradient(beta):
        error = predict_proba(x, beta) - labels
        return np.r_[error.mean(), error @ x / len(x) + 0.01 * beta[1:]]

    return gradient_descent(compute_gradient, 7)


def auc(scores, labels):
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_odds_ratios_and_saved_model_match_reference_fit(
    spark, request, warehouse, data
):
    data_dir = request.getfixturevalue(data)
    mart = load_mart(data_dir)
    beta = fit_logistic(mart)
    odds_ratios = dict(
        sorted_tuples(queries.readmission_odds_model(spark, data_dir, warehouse))
    )
    assert odds_ratios == pytest.approx(
        dict(zip(["intercept", *FEATURES], np.exp(beta))), rel=1e-8
    )

    saved_model = LogisticModel.from_terms(warehouse.table("odds_model").read())
    scored_df = score_mart(build_mart(read_sources(spark, data_dir)), saved_model)
    expected = dict(zip(mart.index, predict_proba(design_matrix(mart, mart), beta)))
    assert dict(
        sorted_tuples(scored_df.select("encounter_id", "probability"))
    ) == pytest.approx(expected)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_backtest_matches_reference_metrics(spark, request, data):
    data_dir = request.getfixturevalue(data)
    mart, expected = load_mart(data_dir), {}
    for quarter, test_df in mart.groupby(mart.anchor.dt.to_period("Q")):
        if quarter.year == 2025:
            train_df = mart[mart.anchor < quarter.start_time - 30 * DAY]
            scores = predict_proba(
                design_matrix(test_df, train_df), fit_logistic(train_df)
            )
            labels = test_df.is_readmitted
            brier = ((scores - labels) ** 2).mean()
            metrics = (scores.mean(), brier, auc(scores.round(12), labels))
            row = (len(train_df), len(test_df), labels.mean(), *metrics)
            expected[quarter.start_time.date()] = pytest.approx(row, rel=1e-7)
    assert date(2025, 1, 1) in expected
    assert by_first_column(queries.odds_model_backtest(spark, data_dir)) == expected


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_partial_likelihood_gradient_is_zero_at_fitted_hazard_ratios(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    cutoff = pd.Timestamp("2026-01-01")
    mart = load_mart(data_dir)
    mart = mart[mart.discharge_date < cutoff]
    follow_up_days = (cutoff - mart.discharge_date.dt.normalize()).dt.days.clip(
        upper=30
    )
    durations = mart.days_to_readmission.fillna(follow_up_days).to_numpy()
    x = design_matrix(mart, mart)

    hazard_ratios = dict(
        sorted_tuples(queries.time_to_readmission_model(spark, data_dir))
    )
    beta = np.log([hazard_ratios[name] for name in FEATURES])
    gradient = 0.01 * beta
    for event in np.flatnonzero(mart.is_readmitted):
        at_risk = x[durations >= durations[event]]
        gradient += (np.average(at_risk, 0, np.exp(at_risk @ beta)) - x[event]) / len(x)
    assert np.abs(gradient).max() < 1e-9


def test_zero_variance_features_have_no_effect(spark, tmp_path):
    encounters = [
        encounter(f"E{n}", "P", NOON + n * DAY, NOON + n * DAY + HOUR) for n in range(4)
    ]
    data_dir = write_tables(tmp_path, encounters=encounters)
    unit_ratios = dict.fromkeys(FEATURES, 1.0)
    odds_ratios = dict(sorted_tuples(queries.readmission_odds_model(spark, data_dir)))
    assert odds_ratios == pytest.approx({**unit_ratios, "intercept": 3.0})
    assert (
        dict(sorted_tuples(queries.time_to_readmission_model(spark, data_dir)))
        == unit_ratios
    )


def test_risk_scores_outperform_heart_rate_baseline_on_holdout(spark, large_sample_dir):
    mart = load_mart(large_sample_dir)
    holdout_df = mart[mart.anchor >= queries.SCORE_FROM]
    scores = pd.Series(
        dict(sorted_tuples(queries.return_probability_scores(spark, large_sample_dir)))
    )
    assert set(scores.index) == set(holdout_df.index) and scores.between(0, 1).all()
    heart_rate = holdout_df.avg_heart_rate_final_24h.fillna(
        holdout_df.avg_heart_rate_final_24h.mean()
    )
    labels = holdout_df.is_readmitted
    assert auc(scores[holdout_df.index], labels) > auc(heart_rate, labels) + 0.02
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.03)


def test_calibration_summarises_scores_of_encounters_with_complete_follow_up(
    spark, awkward_dir
):
    scores = pd.Series(
        dict(sorted_tuples(queries.return_probability_scores(spark, awkward_dir)))
    )
    encounters = load_mart(awkward_dir).assign(score=scores).dropna(subset="score")
    encounters = encounters[encounters.anchor <= pd.Timestamp("2025-12-02")]
    deciles = 1 + 10 * (encounters.score.rank(method="min") - 1) // len(encounters)
    expected = {
        decile: pytest.approx(
            (len(group), group.is_readmitted.sum(), group.score.mean())
        )
        for decile, group in encounters.groupby(deciles)
    }
    report = queries.return_probability_calibration(spark, awkward_dir)
    assert by_first_column(report.drop("observed_rate", "calibrated")) == expected


def test_topic_model_separates_synthetic_topics(spark):
    rng = random.Random(6)
    diagnoses = [
        diagnosis(f"{topic}{n}", f"{topic}{code}")
        for topic in "ABC"
        for n in range(200)
        for code in rng.sample(range(10), 5)
    ]
    diagnoses += [diagnosis("odd", ""), diagnosis("odd", "")]
    model = fit_topic_model(
        make_sources(spark, diagnoses=diagnoses).diagnoses, topics=6, steps=20
    )
    mixtures = model.mixes.collect()
    assert len(mixtures) == 601 and all(
        sum(row.topic_mix) == pytest.approx(1) for row in mixtures
    )
    is_correct = [
        {c[:1] for c in row.main_topic_codes} == {row.encounter_id[0]}
        for row in mixtures
    ]
    assert np.mean(is_correct) > 0.95


def test_topic_query_recovers_common_and_rare_topics(spark, tmp_path):
    rng = random.Random(8)
    diagnoses = [
        diagnosis(f"{topic}{n}", f"{topic}{code}")
        for topic, n_encounters in {"A": 2500, "B": 2500, "C": 60}.items()
        for n in range(n_encounters)
        for code in rng.sample(range(10), 5)
    ]
    mixtures = queries.comorbidity_topics(
        spark, write_tables(tmp_path, diagnoses=diagnoses)
    ).collect()
    assert len(mixtures) == 5060
    assert all(
        {code[0] for code in row.main_topic_codes} == {row.encounter_id[0]}
        for row in mixtures
    )


def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path):
    def make_encounters(prefix, start, is_readmitted):
        for n in range(80):
            yield encounter(f"{prefix}{n}", f"{prefix}{n}", start, start + n % 5 * DAY)
            if is_readmitted(n):
                yield encounter(f"back {prefix}{n}", f"{prefix}{n}", start + 9 * DAY)

    def score_holdout(name, is_readmitted):
        holdout = make_encounters("recent", queries.SCORE_FROM + DAY, is_readmitted)
        encounters = [*make_encounters("past", NOON, lambda n: n % 5 > 2), *holdout]
        data_dir = write_tables(tmp_path / name, encounters=encounters)
        scored_df = queries.return_probability_scores(spark, data_dir)
        return dict(sorted_tuples(scored_df.where("encounter_id LIKE 'recent%'")))

    baseline_scores = score_holdout("none", lambda n: False)
    assert len(baseline_scores) == 80 and len(set(baseline_scores.values())) > 1
    assert score_holdout("short", lambda n: n % 5 < 2) == pytest.approx(baseline_scores)


def test_detects_and_classifies_anomalies_within_valid_ranges(spark, tmp_path):
    rng = random.Random(7)
    anomaly_injectors = {
        "deterioration": lambda hour, rate, spo2: (rate + 20, spo2 - 5),
        "stuck_sensor": lambda hour, rate, spo2: (77, spo2),
        "erratic_sensor": lambda hour, rate, spo2: (
            rate + (30 if hour % 4 else -30),
            spo2,
        ),
    }
    encounter_ids = [*anomaly_injectors, "always fast", *(f"E{n}" for n in range(300))]
    vitals = []
    for encounter_id in encounter_ids:
        baseline_rate = 125 if encounter_id == "always fast" else rng.gauss(85, 10)
        baseline_spo2 = rng.gauss(94, 1.5)
        for hour in range(0, 73, 2):
            values = round(rng.gauss(baseline_rate - hour / 12, 5)), round(
                rng.gauss(baseline_spo2, 1.2)
            )
            if encounter_id in anomaly_injectors and hour >= 48:
                values = anomaly_injectors[encounter_id](hour, *values)
            vitals.append(reading(encounter_id, NOON + hour * HOUR, *values))
    encounters = [
        encounter(encounter_id, encounter_id, NOON, NOON + 3 * DAY)
        for encounter_id in [*encounter_ids, "unmonitored"]
    ]
    data_dir = write_tables(tmp_path, encounters=encounters, vitals=vitals)

    scores = queries.vitals_anomaly_scores(spark, data_dir)
    findings = dict(sorted_tuples(scores.select("encounter_id", "finding")))
    assert set(findings) == set(encounter_ids)
    assert [
        findings[encounter_id] for encounter_id in [*anomaly_injectors, "always fast"]
    ] == [*anomaly_injectors, "usual"]
    assert list(findings.values()).count("usual") >= 295
