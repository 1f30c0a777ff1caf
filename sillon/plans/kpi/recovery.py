"""Reconciliation of the KPI load outputs, and crash simulation to verify recovery."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.operators.layout import union_all
from sillon.plans.kpi.load import KpiTargets, LoadReport, run_daily_load
from sillon.plans.kpi.summary import read_summaries
from sillon.sources.tables import IncrementalSource, Table

_SUMMARY_KEY = ("date_obs", "region", "culture", "priorite_intervention")


def _read_output_rows(targets: KpiTargets) -> DataFrame:
    """Union the rows of all outputs across all runs, tagging each row with its ``output`` name."""
    outputs = {
        "lake": targets.lake.read().select(*_SUMMARY_KEY),
        "table": targets.table.read().select(
            *_SUMMARY_KEY, "marge_estimee_fcfa", "created_at"
        ),
        "set_aside": targets.set_aside.read().select(*_SUMMARY_KEY),
        "report": read_summaries(targets.lake.spark, targets.reports.path),
    }
    return union_all(
        (df.withColumn("output", F.lit(name)) for name, df in outputs.items()), pad=True
    )


def _row_counts() -> list[Column]:
    return [
        F.count_if(F.col("output") == name).alias(f"{name}_rows")
        for name in ("lake", "table", "set_aside")
    ]


def reconcile(targets: KpiTargets) -> DataFrame:
    """Return the daily row counts of each stored output.

    After any sequence of loads, reloads and retries, ``lake_rows = table_rows + set_aside_rows = summarized_rows``.
    """
    summarized_count = F.zeroifnull(F.sum("nb_parcelles")).alias("summarized_rows")
    return (
        _read_output_rows(targets)
        .groupBy("date_obs")
        .agg(*_row_counts(), summarized_count)
    )


def reconcile_summary_rows(targets: KpiTargets) -> DataFrame:
    """Like ``reconcile``, but per summary row, adding metrics and run timestamps from the report and KPI table."""
    grouped = _read_output_rows(targets).groupBy(*_SUMMARY_KEY)
    return grouped.agg(
        *_row_counts(),
        F.sum("marge_estimee_fcfa").alias("table_margin_fcfa"),
        F.max("created_at").alias("table_created_at"),
        F.zeroifnull(F.sum("nb_parcelles")).alias("nb_parcelles"),
        F.max("marge_moyenne_fcfa").alias("marge_moyenne_fcfa"),
        F.max("risque_moyen").alias("risque_moyen"),
        F.max(F.to_timestamp("run_stamp", "yyyyMMdd_HHmmss")).alias("summary_run_ts"),
    )


class SimulatedCrash(Exception):
    """Raised to simulate a crash partway through a run."""


@dataclass(frozen=True)
class _PartialAppendTable:
    """Table wrapper that appends only the latest date and then crashes, advancing the watermark past unwritten rows."""

    table: Table

    def __getattr__(self, name: str):
        return getattr(self.table, name)

    def append(self, df: DataFrame) -> None:
        (latest_date,) = df.agg(F.max("date_obs")).first()
        self.table.append(df.where(F.col("date_obs") == latest_date))
        raise SimulatedCrash


def rehearse_restart(
    farm: IncrementalSource,
    market: IncrementalSource,
    targets: KpiTargets,
    run_ts: datetime,
) -> LoadReport:
    """Simulate a crash that leaves the lake written and the KPI table incomplete, then retry the load."""
    try:
        return run_daily_load(
            farm,
            market,
            replace(targets, table=_PartialAppendTable(targets.table)),
            run_ts,
        )
    except SimulatedCrash:
        return run_daily_load(farm, market, targets, run_ts)
