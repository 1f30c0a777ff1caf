"""Readers for a snapshot: a directory that holds every source table as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sillon import schemas
from sillon.session import configure
from sillon.sources.tables import ParquetTable


def open_snapshot_table(spark: SparkSession, data_dir: str, name: str) -> ParquetTable:
    """Open a source table in the snapshot. Also applies the library's settings to the session."""
    return ParquetTable(
        configure(spark), f"{data_dir}/{name}.parquet", schemas.SOURCE_SCHEMAS[name]
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table from the snapshot."""
    return open_snapshot_table(spark, data_dir, name).read()


def open_daily_tables(
    spark: SparkSession, data_dir: str
) -> tuple[ParquetTable, ParquetTable]:
    """Open the farm and market tables."""
    farm_table = open_snapshot_table(spark, data_dir, schemas.FARM_TABLE)
    return farm_table, open_snapshot_table(spark, data_dir, schemas.MARKET_TABLE)


def read_daily(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the farm and market tables."""
    farm_table, market_table = open_daily_tables(spark, data_dir)
    return farm_table.read(), market_table.read()
