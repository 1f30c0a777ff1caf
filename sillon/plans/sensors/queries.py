"""Sensor reading reports for a snapshot directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from sillon.plans.sensors import calibration, readings
from sillon.sources.snapshot import read_table
from sillon.sources.topics import SENSOR_RAW
from sillon.streaming.rules import SENSOR_RULES, with_alert_reasons


def sensor_water_stress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive evapotranspiration and the water stress index for every reading."""
    enriched = readings.with_water_stress(
        read_table(spark, data_dir, "sensor_readings")
    )
    return enriched.select(
        "sequence_no",
        "event_ts",
        "region",
        "evapotranspiration",
        "indice_stress_hydrique",
    )


def sensor_anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the sensor rules to stored readings to backfill alerts for periods when no detector was running."""
    labelled = with_alert_reasons(
        readings.with_water_stress(read_table(spark, data_dir, "sensor_readings")),
        SENSOR_RULES,
    )
    return labelled.selectExpr(
        "sequence_no", "event_ts", "region", "array_join(reasons, ',') AS reasons"
    )


def recent_readings(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the latest ``count`` readings, numbered oldest first, flagging the most recent."""
    return readings.recent_history(
        read_table(spark, data_dir, "sensor_readings"), count
    )


def recent_readings_by_region(
    spark: SparkSession, data_dir: str, count: int = 10, region: str | None = None
) -> DataFrame:
    """Return the latest ``count`` readings per region, optionally filtered to one region (case-insensitive)."""
    return readings.recent_history_by_region(
        read_table(spark, data_dir, "sensor_readings"), count, region
    )


def sensor_buffer_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, anomaly count and latest sequence number of the latest 10,000 readings."""
    return readings.buffer_stats(read_table(spark, data_dir, "sensor_readings"))


def field_event_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each field event to its region's latest reading from the preceding six hours."""
    events = read_table(spark, data_dir, "field_events")
    return readings.weather_at_events(
        events, read_table(spark, data_dir, "sensor_readings")
    )


def sensor_rule_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the precision and recall of each sensor rule against station-reported anomalies."""
    return calibration.score_rules(read_table(spark, data_dir, "topic_records"))


def station_estimate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare station-reported water metrics with recomputed values, and count unsupported and missed alerts."""
    records = read_table(spark, data_dir, "topic_records")
    return calibration.check_station_estimates(
        records.where(records.topic == SENSOR_RAW)
    )


def sensor_threshold_backtest(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[calibration.Threshold] = calibration.CANDIDATE_THRESHOLDS,
) -> DataFrame:
    """Backtest candidate thresholds on historical readings and count the alerts per region."""
    return calibration.backtest(
        read_table(spark, data_dir, "sensor_readings"), thresholds
    )


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of temperature, soil moisture and pH per region."""
    return calibration.estimate_quantiles(
        read_table(spark, data_dir, "sensor_readings")
    )
