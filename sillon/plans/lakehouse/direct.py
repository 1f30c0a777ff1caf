"""Lakehouse datasets computed directly from snapshot sources, for reports that do not need materialized layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sillon.plans.lakehouse import climate, crop_sheets, layers
from sillon.plans.lakehouse.dimensions import REGIONAL_TABLES
from sillon.sources.snapshot import read_table


def snapshot_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the crop facts from the sheets stored in the ``crop_files`` table."""
    return crop_sheets.crop_facts(read_table(spark, data_dir, "crop_files"))


def snapshot_regional_tables(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Read the regions, infrastructure and subsidies tables, in that order."""
    return {name: read_table(spark, data_dir, name) for name in REGIONAL_TABLES}


def snapshot_climate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current climate measures for each region."""
    return climate.current_climate(read_table(spark, data_dir, "climate_responses"))


def snapshot_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Silver dataset."""
    return layers.enrich_facts(
        snapshot_facts(spark, data_dir),
        *snapshot_regional_tables(spark, data_dir).values(),
    )


def snapshot_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Gold detail dataset."""
    return layers.add_climate(
        snapshot_silver(spark, data_dir), snapshot_climate(spark, data_dir)
    )
