"""Crop history reports that run against a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sillon.plans.crops import production, yields
from sillon.plans.crops.region_effects import region_effects
from sillon.plans.crops.scenario import project_yields, with_adaptive_capacity
from sillon.plans.lakehouse.direct import (
    snapshot_climate,
    snapshot_facts,
    snapshot_gold,
    snapshot_regional_tables,
)
from sillon.schemas import FARM_TABLE
from sillon.sources.snapshot import read_table


def crop_production_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-over-year production growth per region and crop, with the region's share of the crop."""
    return production.production_growth(snapshot_facts(spark, data_dir))


def production_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up area, production and yield by year, agro-ecological zone and region, with subtotals."""
    return production.zone_rollup(
        snapshot_facts(spark, data_dir), read_table(spark, data_dir, "regions")
    )


def top_crops_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three crops by production for each region and year."""
    return production.leading_crops(snapshot_facts(spark, data_dir))


def subsidy_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each region's yearly subsidies with its beneficiary count and production."""
    regions, subsidies = (
        read_table(spark, data_dir, name)
        for name in ("regions", "subventions_agricoles")
    )
    return production.subsidy_returns(
        snapshot_facts(spark, data_dir), regions, subsidies
    )


def crop_yield_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a yield trend for every region and crop, and forecast the next year."""
    return yields.yield_trends(snapshot_facts(spark, data_dir))


def yield_driver_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each crop's yield with rainfall, temperature, boreholes and subsidies."""
    return yields.yield_correlations(snapshot_gold(spark, data_dir))


def yield_against_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare this season's estimated yields with the historical mean for the same region and crop."""
    return yields.season_against_history(
        read_table(spark, data_dir, FARM_TABLE), snapshot_facts(spark, data_dir)
    )


def yield_region_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a yield index per region, controlling for crop mix and year effects."""
    return region_effects(snapshot_facts(spark, data_dir))


def yield_scenario_2050(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project yields and production losses per region and crop under 2050 temperature and rainfall."""
    projected = project_yields(
        snapshot_facts(spark, data_dir), snapshot_climate(spark, data_dir)
    )
    return with_adaptive_capacity(
        projected, *snapshot_regional_tables(spark, data_dir).values()
    )
