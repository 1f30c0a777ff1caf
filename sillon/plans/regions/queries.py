"""Region reports for a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sillon.plans.kpi.indicators import join_and_score
from sillon.plans.lakehouse.direct import (
    snapshot_climate,
    snapshot_facts,
    snapshot_regional_tables,
)
from sillon.plans.regions import overview
from sillon.schemas import FARM_TABLE, MARKET_TABLE
from sillon.sources.snapshot import read_daily, read_table


def region_year_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a region-year panel showing where crop, infrastructure or subsidy data is missing or duplicated."""
    regional_tables = snapshot_regional_tables(spark, data_dir).values()
    return overview.yearly_coverage(*regional_tables, snapshot_facts(spark, data_dir))


def region_name_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match region names in daily and streaming data to the regions table, exposing those an exact join would miss."""
    table_names = (FARM_TABLE, MARKET_TABLE, "sensor_readings", "field_events")
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return overview.reconcile_names(tables, read_table(spark, data_dir, "regions"))


def region_risk_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine climate risk, critical plot, sensor stress and disease metrics to identify at-risk regions."""
    return overview.risk_scorecard(
        read_table(spark, data_dir, "regions"),
        snapshot_climate(spark, data_dir),
        join_and_score(*read_daily(spark, data_dir)),
        read_table(spark, data_dir, "sensor_readings"),
        read_table(spark, data_dir, "field_events"),
    )
