"""Plot-level models for yield and the risk of reaching critical status."""

from __future__ import annotations

import sys
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.operators.keys import latest_per_key, join_per_key_aggregate
from sillon.plans.models.features import Scaler
from sillon.plans.quality.rules import FARM_SCORE_MAXIMA
from sillon.schemas import FARM_KEY
from sillon.sources.folders import materialize

_QUANTITIES = ("surface_ha", "biomasse_estimee", "besoin_eau_estime_mm")
_OBSERVATIONS = (*_QUANTITIES, *FARM_SCORE_MAXIMA)


def _with_validated_observations(farm: DataFrame) -> DataFrame:
    """Cast observations to double, replacing values that fail the quality rules with null."""
    range_checks = dict.fromkeys(_QUANTITIES, ">= 0") | {
        name: f"BETWEEN 0 AND {max_score}"
        for name, max_score in FARM_SCORE_MAXIMA.items()
    }
    return farm.withColumns(
        {
            name: F.expr(f"if({name} {condition}, double({name}), NULL)")
            for name, condition in range_checks.items()
        }
    )


def predict_yields(farm: DataFrame, cutoff: date, prior_weight: int = 10) -> DataFrame:
    """Train on farm rows before ``cutoff`` and predict the yield of every row on or after it.

    Log yield is modelled as linear in the plot's observations. Residuals are averaged per crop and then
    per region and crop, with each mean shrunk towards zero by ``prior_weight`` pseudo-observations.
    """
    df = _with_validated_observations(farm).withColumn(
        "actual_yield", F.col("rendement_estime_kg_ha").cast("double")
    )
    train_df = df.where((F.col("date_obs") < cutoff) & (F.col("actual_yield") > 0))
    train_df = train_df.withColumn("label", F.log("actual_yield"))
    test_df = df.where(F.col("date_obs") >= cutoff)
    scaler = Scaler.fit(train_df, _OBSERVATIONS)
    if not scaler.training_rows:
        return test_df.select(
            "id", "actual_yield", F.lit(0.0).alias("predicted_yield")
        ).limit(0)

    baseline = scaler.linear_score(
        LinearRegression(regParam=1e-4, solver="normal").fit(
            scaler.with_features(train_df)
        )
    )
    residuals = train_df.groupBy("region", "culture").agg(
        F.sum(F.col("label") - baseline).alias("residual"), F.count("*").alias("rows")
    )
    crop_effects = residuals.groupBy("culture").agg(
        (F.sum("residual") / (F.sum("rows") + prior_weight)).alias("crop_effect")
    )
    local_effect = (F.col("residual") - F.col("rows") * F.col("crop_effect")) / (
        F.col("rows") + prior_weight
    )
    region_effects = join_per_key_aggregate(
        residuals, crop_effects, ["culture"]
    ).select("region", "culture", local_effect.alias("local_effect"))

    log_yield = baseline + F.zeroifnull("crop_effect") + F.zeroifnull("local_effect")
    prediction = F.least(F.exp(log_yield), F.lit(sys.float_info.max)).alias(
        "predicted_yield"
    )
    with_effects = join_per_key_aggregate(
        join_per_key_aggregate(test_df, crop_effects, ["culture"]),
        region_effects,
        ["region", "culture"],
    )
    return with_effects.select("id", "actual_yield", prediction)


def predict_critical_plot_risk(
    farm: DataFrame, cutoff: date, horizon_days: int = 3
) -> DataFrame:
    """Predict the probability of critical status ``horizon_days`` ahead for each plot-day on or after ``cutoff``.

    The logistic regression uses the day's observations and status, plus 7-day rolling means, as features.
    To avoid label leakage, it is trained only on days whose outcome was known before ``cutoff``.
    """
    status_flags = {
        f"is_{status}": (F.col("statut_culture") == status).cast("double")
        for status in ("critique", "stress")
    }
    feature_cols = [*_OBSERVATIONS, *status_flags]
    observations = (
        _with_validated_observations(farm)
        .withColumns(status_flags)
        .select("id", *FARM_KEY, *feature_cols)
    )
    plot_window = Window.partitionBy("parcelle_id").orderBy("day")
    rolling_means = {
        f"{name}_week": F.avg(name).over(plot_window.rangeBetween(-6, 0))
        for name in (*FARM_SCORE_MAXIMA, "is_critique")
    }
    outcome = F.max("is_critique").over(
        plot_window.rangeBetween(horizon_days, horizon_days)
    )
    features_df = materialize(
        latest_per_key(observations, FARM_KEY)
        .withColumn("day", F.unix_date("date_obs"))
        .withColumns({**rolling_means, "label": outcome})
        .withColumns(
            {name: F.coalesce(name, f"{name}_week") for name in FARM_SCORE_MAXIMA}
        )
    )
    train_df = features_df.where(
        (F.col("date_obs") < cutoff - timedelta(days=horizon_days))
        & F.col("label").isNotNull()
    )
    test_df = features_df.where(F.col("date_obs") >= cutoff).withColumn(
        "outcome", F.col("label") == 1
    )
    scaler = Scaler.fit(train_df, [*feature_cols, *rolling_means])
    if not scaler.training_rows:
        return test_df.select(
            *FARM_KEY, "outcome", F.lit(0.0).alias("risk_probability")
        ).limit(0)

    model = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-3).fit(
        scaler.with_features(train_df)
    )
    probability = 1 / (1 + F.exp(-scaler.linear_score(model)))
    return test_df.select(*FARM_KEY, "outcome", probability.alias("risk_probability"))
