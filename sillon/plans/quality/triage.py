"""Row-level data quality triage: identify invalid rows, the checks they fail and their origin."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.operators.keys import join_per_key_aggregate, find_duplicate_keys
from sillon.plans.quality.checks import ERROR, WARNING, validate_rows
from sillon.plans.quality.rules import PRICE_JOIN_KEYS, ROW_LEVEL_CHECKS
from sillon.schemas import FARM_KEY, FARM_TABLE, MARKET_KEY, MARKET_TABLE
from sillon.sources.tables import store

BUSINESS_KEYS = {FARM_TABLE: FARM_KEY, MARKET_TABLE: MARKET_KEY}
DATE_COLUMNS = {FARM_TABLE: "date_obs", MARKET_TABLE: "date_prix"}


def validate_daily_rows(df: DataFrame, table: str) -> DataFrame:
    """Validate each row of the farm or market table against that table's row-level checks."""
    return validate_rows(
        df, [check for check in ROW_LEVEL_CHECKS if check.table == table]
    )


def drop_error_rows(df: DataFrame, table: str) -> DataFrame:
    """Drop rows that fail an error check so that the daily table passes the quality gate."""
    return (
        validate_daily_rows(df, table)
        .where(~F.col("severity").eqNullSafe(ERROR))
        .select(df.columns)
    )


def quarantine(df: DataFrame, table: str, path: str) -> tuple[DataFrame, DataFrame]:
    """Write rows to the ``verdict=clean`` and ``verdict=quarantine`` partitions in one pass, and return both."""
    verdict = F.when(F.col("severity").isNull(), "clean").otherwise("quarantine")
    validated_df = validate_daily_rows(df, table).withColumn("verdict", verdict)
    stored_df = store(validated_df, path, partition_by=("verdict",), gather=False)
    clean_df = stored_df.where(F.col("verdict") == "clean").select(df.columns)
    return clean_df, stored_df.where(F.col("verdict") == "quarantine").drop("verdict")


def quality_scores(df: DataFrame, table: str) -> DataFrame:
    """Compute the fraction of a daily table's rows that pass all checks, per day and region."""
    return (
        validate_daily_rows(df, table)
        .groupBy(
            F.lit(table).alias("source_table"),
            F.col(DATE_COLUMNS[table]).alias("data_date"),
            "region",
        )
        .agg(
            F.count("*").alias("total_rows"),
            F.count_if(F.col("severity") == ERROR).alias("error_rows"),
            F.count_if(F.col("severity") == WARNING).alias("warning_rows"),
        )
        .withColumn(
            "quality_score",
            F.expr("(total_rows - error_rows - warning_rows) / total_rows"),
        )
    )


def repeated_entries(df: DataFrame, table: str) -> DataFrame:
    """Return the duplicate business keys of a daily table.

    ``conflicting`` distinguishes corrections, whose values differ, from identical re-entries.
    Only the key columns are shuffled for the whole table; full rows are compared only for duplicate keys.
    """
    keys = BUSINESS_KEYS[table]
    payload = F.struct(
        *(name for name in df.columns if name not in ("id", "created_at", *keys))
    )
    return (
        join_per_key_aggregate(df, find_duplicate_keys(df, keys), keys, "left_semi")
        .groupBy(F.lit(table).alias("source_table"), *keys)
        .agg(
            F.count("*").alias("row_count"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            (F.min(payload) != F.max(payload)).alias("conflicting"),
        )
        .withColumnRenamed(DATE_COLUMNS[table], "key_date")
    )


def unpriced_rows(farm: DataFrame, market: DataFrame, today: date) -> DataFrame:
    """Return the farm rows that the KPI load drops because they have no matching market row."""
    price_keys = market.select(
        *(F.col(ref_key).alias(key) for key, ref_key in PRICE_JOIN_KEYS.items())
    )
    is_yesterday = F.col("date_obs") == today - timedelta(days=1)
    return join_per_key_aggregate(
        farm, price_keys.dropna().distinct(), list(PRICE_JOIN_KEYS), "left_anti"
    ).select(
        "id",
        "parcelle_id",
        "region",
        "culture",
        "date_obs",
        is_yesterday.alias("is_yesterday"),
    )
