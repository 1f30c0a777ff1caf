"""Nightly data quality audit: run checks, persist the results, and enforce the quality gate."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.functions.times import as_utc
from sillon.operators.serial import last_id
from sillon.plans.quality.checks import ERROR, WARNING, Check, Tables, count_failures
from sillon.plans.quality.rules import build_nightly_checks
from sillon.schemas import FARM_TABLE, LONG, MARKET_TABLE, TEXT, TIMESTAMP, schema_of
from sillon.sources.folders import materialize
from sillon.sources.tables import Source, Table, require_sources

log = logging.getLogger(__name__)

AUDIT_SCHEMA = schema_of(
    id=LONG,
    run_id=TEXT,
    check_name=TEXT,
    severity=TEXT,
    status=TEXT,
    failed_rows=LONG,
    details=TEXT,
    created_at=TIMESTAMP,
)
RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"


class QualityGateError(ValueError):
    """Raised when at least one check with ``error`` severity fails."""


@dataclass(frozen=True)
class AuditResult:
    """Audit rows for one run, plus the failure count of each failed check, in check order."""

    report: DataFrame
    errors: dict[str, int]
    warnings: dict[str, int]

    @property
    def passed(self) -> bool:
        return not self.errors

    @property
    def error_summary(self) -> str:
        return ", ".join(f"{name}={count}" for name, count in self.errors.items())

    def enforce(self) -> None:
        if not self.passed:
            raise QualityGateError(
                f"blocking quality checks failed: {self.error_summary}"
            )


def build_quality_report(
    tables: Tables, checks: Sequence[Check], run_ts: datetime, id_offset: int = 0
) -> DataFrame:
    """Build the audit rows for one run, assigning ``id`` in check order starting at ``id_offset + 1``."""
    run_ts = as_utc(run_ts)
    audit_columns = {
        "id": F.col("check_no").cast("long") + id_offset + 1,
        "run_id": F.lit(run_ts.strftime(RUN_ID_FORMAT)),
        "status": F.when(F.col("failed_rows") == 0, "PASS").otherwise("FAIL"),
        "created_at": F.lit(run_ts),
    }
    return (
        count_failures(tables, checks)
        .withColumns(audit_columns)
        .select(AUDIT_SCHEMA.names)
    )


def audit(
    tables: Tables, checks: Sequence[Check], audit_table: Table, run_ts: datetime
) -> AuditResult:
    """Run the given checks and append one row per check to the audit table, creating it if needed."""
    audit_table.create_if_absent()
    report = materialize(
        build_quality_report(tables, checks, run_ts, last_id(audit_table)).hint(
            "rebalance"
        )
    )
    audit_table.append(report)
    failed = sorted(report.where(F.col("status") == "FAIL").take(len(checks)))
    errors, warnings = (
        {row.check_name: row.failed_rows for row in failed if row.severity == level}
        for level in (ERROR, WARNING)
    )
    log.info(
        "%d checks run; failed errors: %s; failed warnings: %s",
        len(checks),
        errors,
        warnings,
    )
    return AuditResult(report, errors, warnings)


def run_nightly_audit(
    farm: Source,
    market: Source,
    audit_table: Table,
    run_ts: datetime,
    *,
    fail_on_error: bool = True,
) -> AuditResult:
    """Audit both daily tables in full. All ten results are saved before the quality gate can raise."""
    sources = {FARM_TABLE: farm, MARKET_TABLE: market}
    require_sources(sources)
    tables = {name: source.read() for name, source in sources.items()}
    audit_result = audit(
        tables, build_nightly_checks(as_utc(run_ts).date()), audit_table, run_ts
    )
    if fail_on_error:
        audit_result.enforce()
    return audit_result


def compare_audit_runs(audit_df: DataFrame) -> DataFrame:
    """Add each check's failure count from its previous run, and an ``alert`` classifying the change.

    ``alert`` is ``new_failure``, ``worse``, ``recovered`` or null.
    """
    current = F.col("failed_rows")
    previous = F.zeroifnull("previous_failed_rows")
    alert = (
        F.when((previous == 0) & (current > 0), "new_failure")
        .when(current > previous, "worse")
        .when((previous > 0) & (current == 0), "recovered")
    )
    lagged_count = F.lag("failed_rows").over(
        Window.partitionBy("check_name").orderBy("run_id", "id")
    )
    return audit_df.withColumn("previous_failed_rows", lagged_count).withColumn(
        "alert", alert
    )
