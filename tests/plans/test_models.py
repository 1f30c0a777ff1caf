"""Test that models beat their baselines on a time-based holdout and that future data never leaks into training."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from sillon import season
from sillon.plans.models import forecasts, plots, queries, sensors
from sillon.schemas import (
    FARM_SCHEMA,
    FARM_TABLE,
    MARKET_TABLE,
    READING_KEY,
    READINGS_SCHEMA,
)
from sillon.sources.snapshot import read_table
from tests.builders import at, day, farm_row, frame, reading
from tests.comparison import assert_same_rows, run_sql, collect_tuples


def to_pandas(df):
    return df.toArrow().to_pandas()


def source(sql, snapshot):
    return run_sql(sql, snapshot).to_pandas()


def compute_relative_mae(actual, predicted, baseline):
    return (predicted - actual).abs().mean() / (baseline - actual).abs().mean()


def perturb_columns_from(df, time_col, start, *columns):
    """Halve the values in ``columns`` for rows where ``time_col`` is at or after ``start``."""
    should_perturb = F.col(time_col) >= start
    return df.withColumns(
        {
            name: F.when(should_perturb, F.col(name) / 2).otherwise(F.col(name))
            for name in columns
        }
    )


def test_yield_prediction(spark, snapshot):
    result_df = queries.yield_prediction(spark, snapshot)
    predictions_pdf = to_pandas(result_df)
    farm_pdf = source(
        f"SELECT id, date_obs, rendement_estime_kg_ha::DOUBLE AS y FROM {FARM_TABLE}",
        snapshot,
    )
    is_holdout = farm_pdf.date_obs >= season.PLOT_MODELS_START
    assert sorted(predictions_pdf.id) == sorted(farm_pdf.id[is_holdout])
    assert predictions_pdf.predicted_yield.between(0, 1e9).all()
    labelled_pdf = predictions_pdf[predictions_pdf.actual_yield > 0]
    assert (
        compute_relative_mae(
            labelled_pdf.actual_yield,
            labelled_pdf.predicted_yield,
            farm_pdf.y[~is_holdout & (farm_pdf.y > 0)].mean(),
        )
        < 0.85
    )

    farm_df = read_table(spark, snapshot, FARM_TABLE)
    perturbed_df = perturb_columns_from(
        farm_df, "date_obs", season.PLOT_MODELS_START, "rendement_estime_kg_ha"
    )
    perturbed_result_df = plots.predict_yields(perturbed_df, season.PLOT_MODELS_START)
    assert_same_rows(
        perturbed_result_df.drop("actual_yield"), result_df.drop("actual_yield")
    )


def test_early_warning(spark, snapshot):
    result_df = queries.crop_risk_early_warning(spark, snapshot)
    latest_sql = f"FROM {FARM_TABLE} QUALIFY id = max(id) OVER (PARTITION BY parcelle_id, date_obs)"
    outcomes_sql = f"""
        SELECT now.parcelle_id, now.date_obs, later.statut_culture = 'critique' AS outcome
        FROM ({latest_sql}) now
        LEFT JOIN ({latest_sql}) later ON later.parcelle_id = now.parcelle_id AND later.date_obs = now.date_obs + 3
        WHERE now.date_obs >= DATE '{season.PLOT_MODELS_START}'
    """
    expected = [
        tuple(row.values()) for row in run_sql(outcomes_sql, snapshot).to_pylist()
    ]
    assert_same_rows(result_df.drop("risk_probability"), expected)
    scored_pdf = to_pandas(result_df)
    assert scored_pdf.risk_probability.between(0, 1).all()
    positive_scores, negative_scores = (
        scored_pdf.risk_probability[scored_pdf.outcome.eq(value)].to_numpy()
        for value in (True, False)
    )
    assert (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2 > 0.75

    next_day = season.PLOT_MODELS_START + timedelta(days=1)
    perturbed_df = perturb_columns_from(
        read_table(spark, snapshot, FARM_TABLE),
        "date_obs",
        next_day,
        "risque_maladie_score",
    )
    perturbed_result_df = plots.predict_critical_plot_risk(
        perturbed_df, season.PLOT_MODELS_START
    )
    assert_same_rows(
        perturbed_result_df.where(F.col("date_obs") < next_day),
        result_df.where(F.col("date_obs") < next_day),
        1e-6,
    )


def test_fault_classifier(spark, snapshot):
    predictions_pdf = to_pandas(queries.sensor_fault_classifier(spark, snapshot))
    holdout_sql = f"SELECT DISTINCT sequence_no, event_ts FROM sensor_readings WHERE event_ts >= '{season.FAULT_MODEL_START}'"
    assert (
        len(predictions_pdf) == len(source(holdout_sql, snapshot))
        and predictions_pdf.predicted_label.notna().all()
    )
    assert (predictions_pdf.actual_label == predictions_pdf.predicted_label).groupby(
        predictions_pdf.actual_label
    ).mean().mean() > 0.8


def load_finite_readings(snapshot, feature_cols):
    condition = " AND ".join(f"isfinite({name})" for name in feature_cols)
    return source(
        f"SELECT DISTINCT * EXCLUDE (anomaly_types) FROM sensor_readings WHERE {condition}",
        snapshot,
    )


def test_soil_profiles(spark, snapshot):
    feature_cols = list(sensors.SOIL_MEASURES)
    profiles_pdf = to_pandas(queries.soil_profile_clusters(spark, snapshot))
    soil_pdf = load_finite_readings(snapshot, feature_cols).merge(profiles_pdf, "outer")
    assert soil_pdf[[*feature_cols, "soil_profile"]].notna().all(axis=None)
    mean_ph = soil_pdf.groupby("soil_profile").ph_sol.mean()
    assert list(mean_ph.index) == [0, 1, 2, 3] and mean_ph.is_monotonic_increasing
    z_scores = (soil_pdf[feature_cols] - soil_pdf[feature_cols].mean()) / soil_pdf[
        feature_cols
    ].std()
    cluster_residuals = z_scores - z_scores.groupby(soil_pdf.soil_profile).transform(
        "mean"
    )
    assert (
        np.square(cluster_residuals.to_numpy()).sum()
        < 0.35 * np.square(z_scores.to_numpy()).sum()
    )


def test_outlier_scores_match_numpy(spark, snapshot):
    feature_cols = list(sensors.CONDITION_MEASURES)
    scores_pdf = to_pandas(queries.sensor_multivariate_outliers(spark, snapshot))
    readings_pdf = load_finite_readings(snapshot, feature_cols).dropna(subset="region")
    assert (
        len(readings_pdf) == len(scores_pdf)
        and (scores_pdf.is_outlier == (scores_pdf.outlier_score > 18.47)).all()
    )
    for _, region_pdf in readings_pdf.merge(scores_pdf, on=list(READING_KEY)).groupby(
        "region_key"
    ):
        if len(region_pdf) < 30:
            assert region_pdf.outlier_score.isna().all()
        else:
            deviations = (
                region_pdf[feature_cols] - region_pdf[feature_cols].mean()
            ).to_numpy()
            expected = (
                deviations * np.linalg.solve(np.cov(deviations.T), deviations.T).T
            ).sum(axis=1)
            np.testing.assert_allclose(region_pdf.outlier_score, expected, rtol=1e-8)


def test_outlier_scores_are_scale_invariant_and_null_for_singular_covariance(spark):
    points = np.random.default_rng(2).normal(size=(40, 4))
    points_by_region = {
        "plain": points,
        "rescaled": points * [1e-6, 1, 1e6, 1] + [0, 273, 0, 0],
        "constant": points * [1, 1, 1, 0] + 0.1,
        "dependent": points
        @ [[1, 0, 0, 0.3], [0, 1, 0, 0.7], [0, 0, 1, 0], [0, 0, 0, 0]],
    }
    rows = [
        reading(at(), region=name, **dict(zip(sensors.CONDITION_MEASURES, point)))
        for name, values in points_by_region.items()
        for point in values
    ]
    scored_pdf = to_pandas(
        sensors.score_multivariate_outliers(frame(spark, READINGS_SCHEMA, rows))
    ).sort_values("sequence_no")
    scores = dict(list(scored_pdf.groupby("region_key").outlier_score))
    np.testing.assert_allclose(
        scores["plain"], scores["rescaled"], rtol=1e-8, equal_nan=False
    )
    assert scores["constant"].isna().all() and scores["dependent"].isna().all()


def test_price_forecast(spark, snapshot):
    result_df = queries.market_price_forecast(spark, snapshot)
    prices_pdf = to_pandas(result_df)
    assert (
        prices_pdf.forecast_price.between(1e-9, 1e9).all()
        and (prices_pdf.groupby(["region", "culture"]).size() == 7).all()
    )
    assert (
        compute_relative_mae(
            prices_pdf.actual_price, prices_pdf.forecast_price, prices_pdf.last_price
        )
        < 0.95
    )

    start = season.PRICE_FORECAST_START
    perturbed_df = perturb_columns_from(
        read_table(spark, snapshot, MARKET_TABLE), "date_prix", start, "prix_kg_fcfa"
    )
    assert_same_rows(
        forecasts.forecast_prices(perturbed_df, start).drop("actual_price"),
        result_df.drop("actual_price"),
    )


def test_temperature_forecast(spark, snapshot):
    result_df = queries.temperature_forecast(spark, snapshot)
    start = season.TEMPERATURE_FORECAST_START
    baseline_sql = f"""
        SELECT lower(region) AS region_key, avg(temperature_air) AS mean FROM (SELECT DISTINCT * FROM sensor_readings)
        WHERE region IS NOT NULL AND NOT is_anomaly AND isfinite(temperature_air) AND event_ts < '{start}'
        GROUP BY ALL HAVING count(*) >= 24
    """
    hourly_pdf = to_pandas(result_df).merge(source(baseline_sql, snapshot), "outer")
    assert hourly_pdf[["mean", "forecast_temperature"]].notna().all(axis=None)
    assert (hourly_pdf.groupby("region_key").size() == 48).all()
    assert (
        compute_relative_mae(
            hourly_pdf.actual_temperature,
            hourly_pdf.forecast_temperature,
            hourly_pdf["mean"],
        )
        < 0.6
    )

    perturbed_df = perturb_columns_from(
        read_table(spark, snapshot, "sensor_readings"),
        "event_ts",
        start,
        "temperature_air",
    )
    perturbed_result_df = forecasts.forecast_temperatures(perturbed_df, start)
    assert_same_rows(
        perturbed_result_df.drop("actual_temperature"),
        result_df.drop("actual_temperature"),
    )


@pytest.mark.parametrize(("label", "probability"), [("normal", 0), ("critique", 1)])
def test_plot_models_train_on_single_row(spark, label, probability):
    rows = [
        farm_row(on=1, rendement_estime_kg_ha=2000),
        farm_row(on=4, statut_culture=label),
        farm_row("new", on=9),
    ]
    farm_df = frame(
        spark,
        FARM_SCHEMA,
        [*rows[:2], rows[2] | {"culture": "unseen", "risque_maladie_score": None}],
    )
    assert plots.predict_yields(
        farm_df, day(9)
    ).first().predicted_yield == pytest.approx(2000)
    assert plots.predict_critical_plot_risk(
        farm_df, day(9)
    ).first().risk_probability == pytest.approx(probability, abs=0.01)


def test_sensor_models_train_on_identical_readings(spark):
    soil_values = dict.fromkeys(sensors.SOIL_MEASURES, 1.0)
    readings_df = frame(
        spark,
        READINGS_SCHEMA,
        [
            reading(at(days=n), is_anomaly=False if n < 2 else None, **soil_values)
            for n in range(3)
        ],
    )
    predictions_df = sensors.classify_faults(readings_df, at(days=2))
    assert collect_tuples(predictions_df.select("actual_label", "predicted_label")) == [
        (None, "normal")
    ]
    assert (
        collect_tuples(
            sensors.cluster_soil_profiles(readings_df).select("soil_profile")
        )
        == [(0,)] * 3
    )


def test_fault_classifier_learns_rarest_of_many_classes(spark):
    def make_fault_readings(fault_type, count, event_ts=at(), temperature=20.0):
        return [
            reading(
                event_ts,
                is_anomaly=True,
                anomaly_types=[fault_type],
                temperature_air=temperature,
            )
            for _ in range(count)
        ]

    common_faults = [
        row for i in range(120) for row in make_fault_readings(f"kind {i}", 5)
    ]
    readings_df = frame(
        spark,
        READINGS_SCHEMA,
        common_faults
        + make_fault_readings("rarest", 4, temperature=90.0)
        + make_fault_readings("rarest", 1, at(days=3), 91.0),
    )
    assert collect_tuples(
        sensors.classify_faults(readings_df, at(days=2)).select("predicted_label")
    ) == [("rarest",)]
