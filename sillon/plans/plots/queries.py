"""Plot-level queries over a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sillon.plans.plots import disease, water
from sillon.plans.plots.economics import season_economics
from sillon.plans.plots.identifiers import surrogate_plot_ids
from sillon.plans.plots.senders import find_frequent_plots
from sillon.schemas import FARM_TABLE
from sillon.sources.snapshot import read_table
from sillon.streaming.rules import FIELD_RULES, with_alert_reasons


def assign_plot_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate plot keys to farm rows, ordered by region, crop, date and id."""
    return surrogate_plot_ids(read_table(spark, data_dir, FARM_TABLE))


def plot_season_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each plot's costs and revenue, and rank it by net income within its region and crop."""
    return season_economics(read_table(spark, data_dir, FARM_TABLE))


def farm_days_with_field_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each plot-day's water requirement with its reported irrigation, fertiliser and disease."""
    return water.daily_activity(
        read_table(spark, data_dir, FARM_TABLE),
        read_table(spark, data_dir, "field_events"),
    )


def plot_water_deficit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each plot's cumulative water deficit by day, net of irrigation."""
    return water.water_deficit(
        read_table(spark, data_dir, FARM_TABLE),
        read_table(spark, data_dir, "field_events"),
    )


def field_anomaly_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the field rules to stored events, to backfill alerts for periods when no detector was running."""
    labelled = with_alert_reasons(
        read_table(spark, data_dir, "field_events"), FIELD_RULES
    )
    return labelled.selectExpr(
        "event_id", "event_ts", "parcelle_id", "array_join(reasons, ',') AS reasons"
    )


def disease_treatment_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between each disease report and the next treatment on its plot."""
    return disease.treatment_delays(read_table(spark, data_dir, "field_events"))


def disease_outbreak_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group plots into outbreaks by transitively linking matching reports at most a day apart."""
    return disease.outbreaks(read_table(spark, data_dir, "field_events"))


def sick_plots_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many plots reported disease in each region, per day and over the trailing week."""
    return disease.estimate_diseased_plot_counts(
        read_table(spark, data_dir, "field_events")
    )


def frequent_plots_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the plots that account for more than one percent of field events."""
    return find_frequent_plots(read_table(spark, data_dir, "field_events"))
