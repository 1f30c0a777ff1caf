"""Data quality jobs and reports for a snapshot directory. Outputs are written to a new work directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon import season
from sillon.operators.layout import union_all
from sillon.plans.kpi.load import KpiTargets
from sillon.plans.quality import triage
from sillon.plans.quality.audit import (
    AUDIT_SCHEMA,
    audit,
    compare_audit_runs,
    run_nightly_audit,
)
from sillon.plans.quality.gate import run_gated_load
from sillon.plans.quality.rules import STREAM_CHECKS
from sillon.schemas import BOOLEAN, FARM_TABLE, INT, LONG, MARKET_TABLE, TEXT, schema_of
from sillon.session import run_concurrently
from sillon.sources.folders import create_work_dir
from sillon.sources.snapshot import open_daily_tables, read_daily, read_table
from sillon.sources.tables import PointInTimeSource, ParquetTable, Source, report_rows


def _new_audit_table(spark: SparkSession) -> ParquetTable:
    return ParquetTable(
        spark, f"{create_work_dir(spark, 'quality')}/audit", AUDIT_SCHEMA
    )


def quality_audit_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ten nightly checks, without failing on errors, and return the saved audit rows."""
    audit_table = _new_audit_table(spark)
    run_nightly_audit(
        *open_daily_tables(spark, data_dir),
        audit_table,
        season.QUALITY_RUN,
        fail_on_error=False,
    )
    return audit_table.read().drop("id", "created_at")


def quality_audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the last three nightly audits into one table and flag checks that start failing, worsen or recover."""
    sources = open_daily_tables(spark, data_dir)
    audit_table = _new_audit_table(spark)
    for run_ts in season.EARLIER_QUALITY_RUNS:
        run_nightly_audit(
            *(PointInTimeSource(source, run_ts) for source in sources),
            audit_table,
            run_ts,
            fail_on_error=False,
        )
    run_nightly_audit(*sources, audit_table, season.QUALITY_RUN, fail_on_error=False)
    return compare_audit_runs(audit_table.read()).drop("details", "created_at")


def custom_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit sensor readings and field events with custom row, unique key and SQL checks."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("sensor_readings", "field_events", FARM_TABLE)
    }
    audit_table = _new_audit_table(spark)
    audit(tables, STREAM_CHECKS, audit_table, season.QUALITY_RUN)
    return audit_table.read().select("check_name", "severity", "status", "failed_rows")


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gated load on the raw tables and on copies without error rows, and report both outcomes."""
    farm, market = open_daily_tables(spark, data_dir)

    def attempt_load(name: str, farm: Source, market: Source) -> tuple:
        targets = KpiTargets.under(spark, create_work_dir(spark, "gated"))
        result, report = run_gated_load(
            farm, market, _new_audit_table(spark), targets, season.LATEST_LOAD
        )
        return (
            name,
            result.passed,
            result.error_summary,
            len(result.warnings),
            report.kpi_rows if report else 0,
        )

    def write_clean_copy(source: ParquetTable, name: str) -> ParquetTable:
        clean_table = ParquetTable(
            spark, create_work_dir(spark, "cleaned"), source.schema
        )
        clean_table.append(triage.drop_error_rows(source.read(), name))
        return clean_table

    raw_attempt, *clean_tables = run_concurrently(
        spark,
        lambda: attempt_load("raw", farm, market),
        lambda: write_clean_copy(farm, FARM_TABLE),
        lambda: write_clean_copy(market, MARKET_TABLE),
    )
    schema = schema_of(
        attempt=TEXT,
        gate_passed=BOOLEAN,
        failed_errors=TEXT,
        failed_warnings=INT,
        rows_loaded=LONG,
    )
    return report_rows(
        spark, [raw_attempt, attempt_load("cleaned", *clean_tables)], schema
    )


def quality_row_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split both daily tables into clean and quarantined rows, and return the latter with their failed checks."""
    root = create_work_dir(spark, "quarantine")

    def quarantine_rows(table: str) -> DataFrame:
        _, quarantined_df = triage.quarantine(
            read_table(spark, data_dir, table), table, f"{root}/{table}"
        )
        return quarantined_df.select(
            F.lit(table).alias("source_table"), "id", "failed_checks", "severity"
        )

    return union_all(
        run_concurrently(
            spark,
            lambda: quarantine_rows(FARM_TABLE),
            lambda: quarantine_rows(MARKET_TABLE),
        )
    )


def daily_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score data quality per source table, day and region to show where invalid rows originate."""
    farm, market = read_daily(spark, data_dir)
    scores = run_concurrently(
        spark,
        lambda: triage.quality_scores(farm, FARM_TABLE),
        lambda: triage.quality_scores(market, MARKET_TABLE),
    )
    return union_all(scores)


def duplicate_business_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate farm and market business keys, flagging those with conflicting rows."""
    farm, market = read_daily(spark, data_dir)
    duplicates = triage.repeated_entries(farm, FARM_TABLE).unionByName(
        triage.repeated_entries(market, MARKET_TABLE), allowMissingColumns=True
    )
    keys = ["source_table", "parcelle_id", "region", "culture", "key_date"]
    return duplicates.select(*keys, "row_count", "first_id", "last_id", "conflicting")


def unpriced_farm_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List farm rows that the KPI load drops because they have no market price, flagging yesterday's rows."""
    return triage.unpriced_rows(*read_daily(spark, data_dir), season.TODAY)
