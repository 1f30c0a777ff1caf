"""Market price queries over a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sillon import season
from sillon.plans.markets import prices
from sillon.plans.markets.comovement import comovement_groups
from sillon.schemas import MARKET_TABLE
from sillon.sources.snapshot import read_table


def market_calendar_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per market and day of the season, marking gaps and forward-filling prices."""
    return prices.price_calendar(
        read_table(spark, data_dir, MARKET_TABLE), season.FIRST_DAY, season.LAST_DAY
    )


def market_price_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 7-day rolling mean and standard deviation of each market's price, and flag spikes."""
    return prices.rolling_prices(read_table(spark, data_dir, MARKET_TABLE))


def market_price_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest- and highest-priced regions per crop and day, with total supply and demand."""
    return prices.regional_spread(read_table(spark, data_dir, MARKET_TABLE))


def market_comovement_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each crop's markets by price correlation, to show how far a shortage would spread."""
    return comovement_groups(read_table(spark, data_dir, MARKET_TABLE))
