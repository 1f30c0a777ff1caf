"""Enforce one row per business key in a KPI table by rejecting conflicting loads or merging corrections."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.functions.times import as_utc
from sillon.operators.keys import latest_per_key, join_per_key_aggregate
from sillon.operators.serial import with_serial_ids
from sillon.plans.kpi.indicators import (
    INDICATORS,
    KEY_FIELDS,
    KPI_KEY,
    PAIR_KEY,
    RiskModel,
    rename_farm_columns,
    rename_market_columns,
    with_indicators,
)
from sillon.schemas import (
    DOUBLE,
    FARM_KEY,
    LONG,
    MARKET_KEY,
    TEXT,
    TIMESTAMP,
    schema_of,
)
from sillon.sources.folders import materialize
from sillon.sources.tables import ParquetTable, Table

CURRENT_SCHEMA = schema_of(
    **KEY_FIELDS,
    farm_id=LONG,
    market_id=LONG,
    marge_estimee_fcfa=DOUBLE,
    risque_global_score=DOUBLE,
    priorite_intervention=TEXT,
    inserted_at=TIMESTAMP,
    changed_at=TIMESTAMP,
)
_VALUE_COLUMNS = ("farm_id", "market_id", *INDICATORS)


def find_key_conflicts(batch: DataFrame, target: DataFrame) -> DataFrame:
    """Return keys that are duplicated in ``batch`` or already exist in ``target``."""
    batch_counts = batch.groupBy(*KPI_KEY).agg(F.count("*").alias("batch_rows"))
    first_day = batch.agg(F.min("date_obs")).scalar()
    existing_keys = (
        target.where(F.col("date_obs") >= first_day)
        .select(*KPI_KEY, F.lit(True).alias("in_target"))
        .distinct()
    )
    return (
        batch_counts.join(existing_keys, list(KPI_KEY), "left")
        .withColumn("in_target", F.col("in_target").isNotNull())
        .where((F.col("batch_rows") > 1) | F.col("in_target"))
    )


def append_unless_conflicting(batch: DataFrame, target: Table) -> DataFrame:
    """Append ``batch`` only if it has no key conflicts. Return the conflicts; an empty result means it was loaded."""
    conflicts = materialize(find_key_conflicts(batch, target.read()))
    if conflicts.isEmpty():
        target.append(with_serial_ids(batch, target, KPI_KEY))
    return conflicts


def current_kpis(
    farm: DataFrame, market: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Compute one KPI row per key from the latest record for each plot-day and market-day."""
    quotes = rename_market_columns(
        latest_per_key(market.dropna(subset=list(MARKET_KEY)), MARKET_KEY)
    )
    pairs = join_per_key_aggregate(
        rename_farm_columns(latest_per_key(farm, FARM_KEY)), quotes, PAIR_KEY, "inner"
    )
    return with_indicators(pairs, model).select(*KPI_KEY, *_VALUE_COLUMNS)


def current_kpi_table(spark: SparkSession, path: str) -> ParquetTable:
    """Return the date-partitioned table maintained by ``merge_kpis``."""
    return ParquetTable(spark, path, CURRENT_SCHEMA, ("date_obs",))


def merge_kpis(
    farm: DataFrame,
    market: DataFrame,
    table: ParquetTable,
    run_ts: datetime,
    model: RiskModel = RiskModel(),
) -> None:
    """Sync ``table`` with the full sources: upsert new and changed keys, and delete keys no longer present.

    Only changed partitions are rewritten, so repeating a merge is a no-op.
    """
    merge_ts = F.lit(as_utc(run_ts))
    incoming = current_kpis(farm, market, model)
    if not table.days():
        table.replace_days(
            incoming.withColumns({"inserted_at": merge_ts, "changed_at": merge_ts})
        )
        return

    existing = table.read().select(
        *KPI_KEY, F.struct(*_VALUE_COLUMNS).alias("old"), "inserted_at"
    )
    audit_cols = F.coalesce("inserted_at", merge_ts).alias(
        "inserted_at"
    ), merge_ts.alias("changed_at")
    changes = materialize(
        incoming.select(*KPI_KEY, F.struct(*_VALUE_COLUMNS).alias("new"))
        .join(existing, list(KPI_KEY), "full")
        .where(~F.col("new").eqNullSafe(F.col("old")))
        .select(*KPI_KEY, "new.*", *audit_cols)
    )
    if changed_days := {
        day for (day,) in changes.select("date_obs").distinct().collect()
    }:
        unchanged = join_per_key_aggregate(
            table.read_days(changed_days.intersection(table.days())),
            changes,
            KPI_KEY,
            "left_anti",
        )
        # Materialize first, because the same partitions are read and overwritten.
        merged = materialize(unchanged).unionByName(
            changes.where(F.col("farm_id").isNotNull())
        )
        table.replace_days(merged, also_replace=changed_days)


def merge_action(run_ts: datetime) -> Column:
    """Label each row as ``inserted``, ``updated`` or ``kept`` by the merge at ``run_ts``."""
    run_ts = as_utc(run_ts)
    return (
        F.when(F.col("inserted_at") == run_ts, "inserted")
        .when(F.col("changed_at") == run_ts, "updated")
        .otherwise("kept")
    )
