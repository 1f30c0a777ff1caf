"""Model training and scoring queries over a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sillon import season
from sillon.plans.models import forecasts, plots, sensors
from sillon.schemas import FARM_TABLE, MARKET_TABLE
from sillon.sources.snapshot import read_table


def yield_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a yield model on soil, water and health observations, and predict yields for the holdout period."""
    return plots.predict_yields(
        read_table(spark, data_dir, FARM_TABLE), season.PLOT_MODELS_START
    )


def crop_risk_early_warning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each holdout plot-day with the probability that the plot is critical three days later."""
    return plots.predict_critical_plot_risk(
        read_table(spark, data_dir, FARM_TABLE), season.PLOT_MODELS_START
    )


def sensor_fault_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fault classifier and label each holdout reading as normal or with a fault type."""
    return sensors.classify_faults(
        read_table(spark, data_dir, "sensor_readings"), season.FAULT_MODEL_START
    )


def soil_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster readings into four soil profiles by pH and nutrients, to guide fertiliser advice."""
    return sensors.cluster_soil_profiles(read_table(spark, data_dir, "sensor_readings"))


def sensor_multivariate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag readings that are multivariate outliers for their region, even if no measure breaches a threshold."""
    return sensors.score_multivariate_outliers(
        read_table(spark, data_dir, "sensor_readings")
    )


def market_price_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each market's price for the last seven days of the season from earlier quotes."""
    return forecasts.forecast_prices(
        read_table(spark, data_dir, MARKET_TABLE), season.PRICE_FORECAST_START
    )


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each region's hourly air temperature two days ahead, to anticipate heat stress."""
    readings = read_table(spark, data_dir, "sensor_readings")
    return forecasts.forecast_temperatures(readings, season.TEMPERATURE_FORECAST_START)
