"""KPI jobs and reports that run against a snapshot directory and write to a new work directory.

A snapshot holds the end-of-season state of the tables. Multi-run queries replay the mid-season load
against a point-in-time view of the rows entered by then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sillon import season
from sillon.operators.ordering import top_k
from sillon.operators.serial import with_serial_ids
from sillon.plans.kpi import coverage, merge, recovery, reports
from sillon.plans.kpi.indicators import INDICATORS, KPI_KEY, kpi_rows, join_and_score
from sillon.plans.kpi.load import (
    KpiTargets,
    LoadReport,
    backfill_lake,
    reload_outputs,
    run_daily_load,
)
from sillon.plans.kpi.summary import priority_summary, run_stamp, write_summary
from sillon.schemas import LONG, TEXT, TIMESTAMP, schema_of
from sillon.sources.folders import Location, create_work_dir
from sillon.sources.snapshot import open_daily_tables, read_daily
from sillon.sources.tables import PointInTimeSource, filter_after_watermark, report_rows


def _create_targets(spark: SparkSession) -> KpiTargets:
    return KpiTargets.under(spark, create_work_dir(spark, "kpi"))


def _mid_season_tables(spark: SparkSession, data_dir: str) -> list[PointInTimeSource]:
    return [
        PointInTimeSource(table, season.MID_SEASON_LOAD)
        for table in open_daily_tables(spark, data_dir)
    ]


def _load_mid_season(
    spark: SparkSession, data_dir: str, targets: KpiTargets
) -> LoadReport:
    return run_daily_load(
        *_mid_season_tables(spark, data_dir), targets, season.MID_SEASON_LOAD
    )


def daily_kpi_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly load on empty targets (lake, KPI table, report) and return the lake."""
    targets = _create_targets(spark)
    run_daily_load(*open_daily_tables(spark, data_dir), targets, season.LATEST_LOAD)
    return targets.lake.read()


def daily_kpi_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load, incrementally load the dates after its watermark, and return the KPI table."""
    targets = _create_targets(spark)
    _load_mid_season(spark, data_dir, targets)
    run_daily_load(*open_daily_tables(spark, data_dir), targets, season.LATEST_LOAD)
    return targets.table.read().drop("id")


def daily_kpi_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash between writes in the second load, retry it, and reconcile all outputs by date."""
    targets = _create_targets(spark)
    _load_mid_season(spark, data_dir, targets)
    recovery.rehearse_restart(
        *open_daily_tables(spark, data_dir), targets, season.LATEST_LOAD
    )
    return recovery.reconcile(targets)


def daily_load_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three loads, the last with no new data, and return each run's metrics and validation status."""
    targets = _create_targets(spark)
    runs = [_load_mid_season(spark, data_dir, targets)]
    for run_ts in (season.LATEST_LOAD, season.FOLLOW_UP_LOAD):
        runs.append(
            run_daily_load(*open_daily_tables(spark, data_dir), targets, run_ts)
        )
    count_cols = (
        "farm_candidates",
        "market_candidates",
        "rows_before",
        "rows_after",
        "loaded_today",
    )
    return report_rows(
        spark,
        [
            (
                run.run_ts,
                str(run.mark or "NULL"),
                *(getattr(run, name) for name in count_cols),
                run.status,
            )
            for run in runs
        ],
        schema_of(
            run_ts=TIMESTAMP,
            watermark=TEXT,
            **dict.fromkeys(count_cols, LONG),
            status=TEXT,
        ),
    )


def daily_kpi_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lake at mid-season, backfill it from an earlier watermark, and return the lake."""
    lake = _create_targets(spark).lake
    backfill_lake(
        *_mid_season_tables(spark, data_dir), lake, season.MID_SEASON_LOAD, mark=None
    )
    backfill_lake(
        *open_daily_tables(spark, data_dir),
        lake,
        season.LATEST_LOAD,
        mark=season.BACKFILL_WATERMARK,
    )
    return lake.read().select(*KPI_KEY, *INDICATORS, "created_at")


def daily_kpi_table_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load at mid-season, backfill all outputs from an earlier watermark, and reconcile them per summary row."""
    targets = _create_targets(spark)
    _load_mid_season(spark, data_dir, targets)
    reload_outputs(
        *open_daily_tables(spark, data_dir),
        targets,
        season.LATEST_LOAD,
        season.BACKFILL_WATERMARK,
    )
    return recovery.reconcile_summary_rows(targets)


def daily_kpi_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert late-arriving and corrected rows into a mid-season KPI table; return it with each key's merge action."""
    table = merge.current_kpi_table(spark, create_work_dir(spark, "kpi"))
    farm, market = (source.read() for source in _mid_season_tables(spark, data_dir))
    merge.merge_kpis(farm, market, table, season.MID_SEASON_LOAD)
    merge.merge_kpis(*read_daily(spark, data_dir), table, season.LATEST_LOAD)
    action = merge.merge_action(season.LATEST_LOAD)
    return (
        table.read()
        .withColumn("merge_action", action)
        .drop("inserted_at", "changed_at")
    )


def kpi_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Try to append an overlapping batch to a mid-season KPI table and return the conflicting keys."""
    table = _create_targets(spark).table
    mid_season_kpis = kpi_rows(
        *(source.read() for source in _mid_season_tables(spark, data_dir)),
        season.MID_SEASON_LOAD,
    )
    table.append(
        with_serial_ids(
            top_k(mid_season_kpis, 1, order=mid_season_kpis.columns, by=KPI_KEY),
            table,
            KPI_KEY,
        )
    )
    batch = filter_after_watermark(
        kpi_rows(*read_daily(spark, data_dir), season.LATEST_LOAD),
        season.OVERLAPPING_WATERMARK,
    )
    return merge.append_unless_conflicting(batch, table)


def daily_priority_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sorted CSV report of plots, margin and risk by day, region, crop and priority."""
    summary = priority_summary(join_and_score(*read_daily(spark, data_dir)))
    return write_summary(
        summary,
        Location(spark, create_work_dir(spark, "reports")),
        run_stamp(season.LATEST_LOAD),
    )


def late_rows_missed_by_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the KPI rows that the nightly load misses due to late-arriving source data, per day and region."""
    return coverage.late_pairs(*read_daily(spark, data_dir))


def kpi_last_known_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every farm row, falling back to a price up to a week old when there is no same-day price."""
    return coverage.score_with_last_price(*read_daily(spark, data_dir))


def plot_priority_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse daily priorities into date ranges showing how long each plot stayed at each priority."""
    return reports.priority_periods(join_and_score(*read_daily(spark, data_dir)))


def plot_intervention_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten critical plots that field teams should visit first, per day and region."""
    return reports.visit_worklist(join_and_score(*read_daily(spark, data_dir)))


def weekly_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the KPIs by week, region and crop, with subtotals for dashboards."""
    return reports.weekly_cube(join_and_score(*read_daily(spark, data_dir)))
