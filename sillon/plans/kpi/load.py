"""Nightly incremental KPI load: write dates after the watermark to the lake, the KPI table and a CSV report.

The sources are joined once and written to the lake; all other outputs are derived from the lake.

A run overwrites every date after its watermark (``mark``) in the lake, the KPI table and the quarantine
table (``set_aside``), and removes those dates from earlier reports. A run that fails at any point can
therefore be retried at any time, and a reload is just a run with an earlier watermark.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, replace
from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from sillon.functions.times import as_utc
from sillon.operators.keys import flag_duplicate_keys
from sillon.operators.serial import with_serial_ids
from sillon.plans.kpi.indicators import (
    KPI_KEY,
    LAKE_SCHEMA,
    TABLE_SCHEMA,
    RiskModel,
    kpi_rows,
)
from sillon.plans.kpi.journal import Journal, RunStart
from sillon.plans.kpi.summary import (
    priority_summary,
    run_stamp,
    withdraw_days,
    write_summary,
)
from sillon.schemas import FARM_TABLE, MARKET_TABLE
from sillon.session import run_concurrently
from sillon.sources.folders import Location, passing_work
from sillon.sources.tables import (
    IncrementalSource,
    ParquetTable,
    Table,
    require_sources,
)

log = logging.getLogger(__name__)

_DAY_KEY = ("date_obs",)


class LoadValidationError(ValueError):
    """Raised when a load reduces the KPI table's row count."""


@dataclass(frozen=True)
class KpiTargets:
    """Output tables and locations of a KPI load."""

    lake: ParquetTable
    table: Table
    set_aside: ParquetTable
    reports: Location
    journal: Journal

    @classmethod
    def under(
        cls, spark: SparkSession, root: str, table: Table | None = None
    ) -> KpiTargets:
        """Build the default layout under ``root``. Pass ``table`` to store the KPI table in a database or catalog."""
        folder = Location(spark, root)
        return cls(
            lake=ParquetTable(spark, (folder / "lake").path, LAKE_SCHEMA, _DAY_KEY),
            table=replace(
                table
                or ParquetTable(
                    spark, (folder / "table").path, TABLE_SCHEMA, gather=False
                ),
                partition_by=_DAY_KEY,
            ),
            set_aside=ParquetTable(
                spark, (folder / "set_aside").path, LAKE_SCHEMA, _DAY_KEY, gather=False
            ),
            reports=folder / "reports",
            journal=Journal(folder / "journal"),
        )

    def create_if_absent(self) -> None:
        for table in (self.lake, self.table, self.set_aside):
            table.create_if_absent()
        self.reports.make_folder()


@dataclass(frozen=True)
class LoadReport:
    """Input and output metrics for a single run."""

    run_ts: datetime
    mark: date | None
    farm_candidates: int
    market_candidates: int
    kpi_rows: int
    rows_before: int
    rows_after: int
    loaded_today: int

    @property
    def status(self) -> str:
        """``error`` if the table shrank; ``warning`` if both sources had new rows but it did not grow; else ``ok``."""
        row_delta = self.rows_after - self.rows_before
        if row_delta < 0:
            return "error"
        return (
            "warning"
            if row_delta == 0 and min(self.farm_candidates, self.market_candidates) > 0
            else "ok"
        )


def _publish_outputs(
    rows: DataFrame, existing_days: list[date], targets: KpiTargets, start: RunStart
) -> None:
    """Write a run's report and KPI table rows, overwriting the partitions in ``existing_days``.

    The table requires unique keys, so all rows with a duplicate key are quarantined. The remaining
    rows are rounded to two places by the table's decimal columns.
    """
    spark = rows.sparkSession
    stamp = run_stamp(start.run_ts)

    def write_rows(table: Table, new_rows: DataFrame) -> None:
        if existing_days:
            table.replace_days(new_rows, also_replace=existing_days)
        else:
            table.append(new_rows)

    def write_tables() -> None:
        flagged = flag_duplicate_keys(rows, KPI_KEY, "shared")
        run_concurrently(
            spark,
            lambda: write_rows(targets.set_aside, flagged.where("shared")),
            lambda: write_rows(
                targets.table,
                with_serial_ids(flagged.where("NOT shared"), targets.table, KPI_KEY),
            ),
        )

    def write_reports() -> None:
        write_summary(priority_summary(rows), targets.reports, stamp)
        for earlier_stamp in (
            targets.journal.stamps_reaching_past(start.mark) - {stamp}
            if existing_days
            else ()
        ):
            withdraw_days(targets.reports, earlier_stamp, start.mark)

    with passing_work(spark):
        run_concurrently(spark, write_tables, write_reports)


def _run_load(
    farm: IncrementalSource,
    market: IncrementalSource,
    targets: KpiTargets,
    start: RunStart,
    model: RiskModel,
) -> LoadReport:
    spark = targets.lake.spark
    lake = targets.lake
    mark = start.mark
    # The lake is written first and retains empty partitions, so it covers every date in the other outputs.
    existing_days = lake.days(after=mark)
    attempt = targets.journal.record_start(start) if existing_days else None
    new_farm = farm.read_after("date_obs", mark)
    new_market = market.read_after("date_prix", mark)
    _, *source_counts = run_concurrently(
        spark,
        lambda: lake.replace_days(
            kpi_rows(new_farm, new_market, start.run_ts, model),
            also_replace=existing_days,
        ),
        new_farm.count,
        new_market.count,
    )
    rows = lake.read_after("date_obs", mark)
    if days := lake.days(after=mark):
        attempt = attempt or targets.journal.record_start(start)
        _publish_outputs(rows, existing_days, targets, start)
        targets.journal.record_finish(attempt, days[-1])

    midnight = datetime.combine(start.run_ts, time(), UTC)
    row_count, *counts_after = run_concurrently(
        spark,
        rows.count,
        targets.table.count,
        lambda: targets.table.count(
            ("created_at", midnight, midnight + timedelta(days=1))
        ),
    )
    report = LoadReport(
        start.run_ts, mark, *source_counts, row_count, start.rows_before, *counts_after
    )
    log.log(
        logging.INFO if report.status == "ok" else logging.WARNING,
        "%s: %s",
        report.status,
        report,
    )
    return report


def _prepare_load(
    farm: IncrementalSource,
    market: IncrementalSource,
    targets: KpiTargets,
    run_ts: datetime,
) -> RunStart | None:
    require_sources({FARM_TABLE: farm, MARKET_TABLE: market})
    targets.create_if_absent()
    return targets.journal.start_to_resume(run_ts)


def _cap_watermark(start: RunStart, mark: date | None) -> RunStart:
    return replace(start, mark=start.mark and mark and min(start.mark, mark))


def run_daily_load(
    farm: IncrementalSource,
    market: IncrementalSource,
    targets: KpiTargets,
    run_ts: datetime,
    *,
    reload_after: date | None = None,
    model: RiskModel = RiskModel(),
) -> LoadReport:
    """Incrementally load data after the KPI table's latest date.

    If the previous run was interrupted, retry it with its original watermark and run timestamp. Late-arriving
    rows dated on or before the watermark are skipped unless ``reload_after`` rewinds it. No rows are
    written when the join is empty. A drop in the table's row count fails the run, except during a reload.
    """
    start = _prepare_load(farm, market, targets, run_ts)
    start = start or RunStart(
        as_utc(run_ts), targets.table.highest("date_obs"), targets.table.count()
    )
    report = _run_load(
        farm, market, targets, _cap_watermark(start, reload_after or start.mark), model
    )
    if report.status == "error" and not reload_after:
        raise LoadValidationError(
            f"the KPI table shrank from {report.rows_before} to {report.rows_after} rows"
        )
    return report


def reload_outputs(
    farm: IncrementalSource,
    market: IncrementalSource,
    targets: KpiTargets,
    run_ts: datetime,
    mark: date | None,
    model: RiskModel = RiskModel(),
) -> LoadReport:
    """Rebuild all outputs for dates after ``mark`` from the current source data.

    Keys that now have duplicates move from the KPI table to quarantine. Partitions up to the watermark
    keep their rows and IDs, unless an interrupted run had started writing them.
    """
    start = _prepare_load(farm, market, targets, run_ts) or RunStart(
        as_utc(run_ts), mark, targets.table.count()
    )
    return _run_load(farm, market, targets, _cap_watermark(start, mark), model)


def backfill_lake(
    farm: IncrementalSource,
    market: IncrementalSource,
    lake: ParquetTable,
    run_ts: datetime,
    mark: date | None,
    model: RiskModel = RiskModel(),
) -> None:
    """Rebuild a standalone lake's partitions after ``mark`` from the current source data.

    This picks up late-arriving farm rows and prices, and empties partitions that no longer have joined
    rows. Partitions up to the watermark are unchanged.
    """
    require_sources({FARM_TABLE: farm, MARKET_TABLE: market})
    rows = kpi_rows(
        farm.read_after("date_obs", mark),
        market.read_after("date_prix", mark),
        run_ts,
        model,
    )
    lake.replace_days(rows, also_replace=lake.days(after=mark))
