"""Alert threshold calibration: rule evaluation, threshold backtesting and baseline quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.functions.json_values import with_parsed_message
from sillon.functions.numbers import finite
from sillon.functions.regions import region_key
from sillon.plans.sensors.readings import deduplicate_readings, with_water_stress
from sillon.schemas import BOOLEAN, SENSOR_MESSAGE_SCHEMA
from sillon.streaming.rules import (
    SENSOR_DETECTOR,
    WATER_STRESS_THRESHOLD,
    Detector,
    apply_detector,
)


class Threshold(NamedTuple):
    """A candidate rule that fires when ``measure`` is strictly above ``value`` (below if ``above`` is false)."""

    measure: str
    value: float
    above: bool

    def fires(self) -> Column:
        return (
            F.col(self.measure) > self.value
            if self.above
            else F.col(self.measure) < self.value
        )


CANDIDATE_THRESHOLDS = (
    *(
        Threshold("temperature_air", degrees, above=True)
        for degrees in range(36, 45, 2)
    ),
    *(Threshold("humidite_sol", percent, above=False) for percent in range(10, 31, 5)),
)

DEFAULT_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def score_rules(records: DataFrame, detector: Detector = SENSOR_DETECTOR) -> DataFrame:
    """Compute the confusion matrix, precision and recall for each rule and for all rules combined (``any``).

    The ``is_anomaly`` flag reported by the stations is used as ground truth.
    """
    predictions = apply_detector(
        records.where(F.col("topic") == detector.source_topic),
        detector,
        is_anomaly=BOOLEAN,
    )
    outcomes = (
        predictions.where(F.col("problem").isNull())
        .groupBy("reasons", F.col("is_anomaly").alias("faulty"))
        .count()
    )
    actual = F.col("faulty")
    rule_flags = {
        label: F.array_contains("reasons", label) for label in detector.rules
    } | {"any": F.size("reasons") > 0}

    def confusion_matrix(name: str, predicted: Column) -> Column:
        cells = {
            "true_positives": predicted & actual,
            "false_positives": predicted & ~actual,
            "false_negatives": ~predicted & actual,
            "true_negatives": ~predicted & ~actual,
        }
        counts = (
            F.zeroifnull(F.sum(F.when(cond, F.col("count")))).alias(cell)
            for cell, cond in cells.items()
        )
        return F.struct(F.lit(name).alias("rule_name"), *counts)

    matrices = outcomes.agg(
        F.array(*map(confusion_matrix, rule_flags, rule_flags.values())).alias("rules")
    ).select(F.inline("rules"))
    return matrices.selectExpr(
        "*",
        "try_divide(true_positives, true_positives + false_positives) AS rule_precision",
        "try_divide(true_positives, true_positives + false_negatives) AS rule_recall",
    )


def check_station_estimates(records: DataFrame) -> DataFrame:
    """Compare station-reported water metrics with values recomputed from the raw measures, per region.

    One alert rule relies on the reported stress index. An alert is unsupported if the recomputed index does
    not exceed the threshold, and missed if it does while the reported index is null or does not exceed it.
    """
    renames = {
        "evapotranspiration": "sent_loss",
        "indice_stress_hydrique": "sent_stress",
    }
    messages = (
        with_parsed_message(records, "payload", SENSOR_MESSAGE_SCHEMA)
        .dropna(subset="message")
        .select("message.*")
    )
    residual = F.col("sent_loss") - F.col("evapotranspiration")
    alerted, should_alert = (
        F.col(name) > WATER_STRESS_THRESHOLD
        for name in ("sent_stress", "indice_stress_hydrique")
    )
    return (
        with_water_stress(messages.withColumnsRenamed(renames))
        .groupBy(region_key())
        .agg(
            F.count("*").alias("messages"),
            F.avg(residual).alias("evapotranspiration_bias"),
            F.avg(F.abs(residual)).alias("evapotranspiration_error"),
            F.count_if(alerted & ~should_alert).alias("unsupported_alerts"),
            F.count_if(should_alert & ~alerted.eqNullSafe(True)).alias("missed_alerts"),
        )
    )


def backtest(
    readings: DataFrame, thresholds: Sequence[Threshold] = CANDIDATE_THRESHOLDS
) -> DataFrame:
    """Count the alerts each threshold would have raised per region, in a single pass over historical readings."""
    measures = list(dict.fromkeys(rule.measure for rule in thresholds))
    daily_aggs = [F.count(name).alias(name) for name in measures]
    region_aggs = []
    for index, rule in enumerate(thresholds):
        alerts_column = f"alerts_{index}"
        confirmed_column = f"confirmed_{index}"
        daily_aggs += [
            F.count_if(rule.fires()).alias(alerts_column),
            F.count_if(rule.fires() & F.col("is_anomaly")).alias(confirmed_column),
        ]
        region_aggs.append(
            F.struct(
                F.lit(rule.measure).alias("measure"),
                F.lit(rule.value).alias("threshold"),
                F.sum(rule.measure).alias("readings"),
                F.sum(alerts_column).alias("alerts"),
                F.sum(confirmed_column).alias("confirmed_alerts"),
                F.count_if(F.col(alerts_column) > 0).alias("alert_days"),
            )
        )
    return (
        deduplicate_readings(
            readings.dropna(subset="region"), measures, region_key(), "is_anomaly"
        )
        .groupBy("region_key", F.to_date("event_ts"))
        .agg(*daily_aggs)
        .groupBy("region_key")
        .agg(F.array(*region_aggs).alias("rules"))
        .select("region_key", F.inline("rules"))
    )


def estimate_quantiles(
    readings: DataFrame,
    measures: Sequence[str] = ("temperature_air", "humidite_sol", "ph_sol"),
    quantiles: Mapping[str, float] = DEFAULT_QUANTILES,
    accuracy: int = 2000,
) -> DataFrame:
    """Estimate quantiles per region and measure using mergeable sketches with rank error ``1 / accuracy``."""
    measure_aggs = (
        F.struct(
            F.lit(name).alias("measure"),
            F.count(finite(name)).alias("value_count"),
            F.percentile_approx(finite(name), list(quantiles.values()), accuracy).alias(
                "estimates"
            ),
        )
        for name in measures
    )
    estimates = (
        F.get("estimates", index).alias(name) for index, name in enumerate(quantiles)
    )
    return (
        readings.dropna(subset="region")
        .groupBy(region_key())
        .agg(F.array(*measure_aggs).alias("measures"))
        .select("region_key", F.inline("measures"))
        .where(F.col("value_count") > 0)
        .select("region_key", "measure", "value_count", *estimates)
    )
