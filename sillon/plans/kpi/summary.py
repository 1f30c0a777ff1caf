"""The daily report: plot counts, mean margin and mean risk per day, region, crop and priority."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.functions.numbers import exact_mean
from sillon.functions.times import as_utc
from sillon.operators.ordering import SortedRows
from sillon.schemas import DATE, DOUBLE, LONG, TEXT, schema_of
from sillon.sources.csv_files import read_csv_files
from sillon.sources.folders import Location
from sillon.sources.text_files import concat_texts_to_file

SUMMARY_SCHEMA = schema_of(
    date_obs=DATE,
    region=TEXT,
    culture=TEXT,
    priorite_intervention=TEXT,
    nb_parcelles=LONG,
    marge_moyenne_fcfa=DOUBLE,
    risque_moyen=DOUBLE,
)

# Use standard CSV quoting. Preserve whitespace, since names that differ only in padding are distinct keys.
_CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def run_stamp(run_ts: datetime) -> str:
    """Format the run timestamp as ``yyyyMMdd_HHmmss`` in UTC, for use in output directory names."""
    return as_utc(run_ts).strftime("%Y%m%d_%H%M%S")


def report_order() -> list[Column]:
    """Return the report's sort order: date descending, then region, crop and priority."""
    return [
        F.desc("date_obs"),
        F.asc("region"),
        F.asc("culture"),
        F.asc("priorite_intervention"),
    ]


def priority_summary(kpi: DataFrame) -> DataFrame:
    """Aggregate KPI rows for the report. Counts rows, not distinct plots; means are exact to two decimal places."""
    return kpi.groupBy("date_obs", "region", "culture", "priorite_intervention").agg(
        F.count("*").alias("nb_parcelles"),
        exact_mean("marge_estimee_fcfa", known_places=2).alias("marge_moyenne_fcfa"),
        exact_mean("risque_global_score", known_places=6).alias("risque_moyen"),
    )


def _report_folder(reports_dir: Location, timestamp: str) -> Location:
    return reports_dir / f"daily_summary_{timestamp}"


def write_summary(
    summary: DataFrame, reports_dir: Location, timestamp: str
) -> DataFrame:
    """Write ``daily_summary_<timestamp>/summary.csv``, always as one sorted file; return its rows with ``line_no``.

    Rows are formatted and sorted once, in parallel. The final step only concatenates the serialized bytes.
    """
    csv_line = F.concat(
        F.to_csv(F.struct(*SUMMARY_SCHEMA.names), _CSV_OPTIONS), F.lit("\n")
    )
    sorted_rows = SortedRows.of(
        summary.select(*SUMMARY_SCHEMA.names, csv_line.alias("line")), report_order()
    )
    header = ",".join(SUMMARY_SCHEMA.names) + "\n"
    concat_texts_to_file(
        sorted_rows.files(),
        "line",
        _report_folder(reports_dir, timestamp),
        "summary.csv",
        header,
    )
    return sorted_rows.numbered("line_no").drop("line")


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    """Read all reports under ``path`` recursively, tagging each row with its report's ``run_stamp``."""
    summaries = read_csv_files(spark, path, SUMMARY_SCHEMA)
    timestamp = F.regexp_extract("file_path", r"daily_summary_(\d+_\d+)/[^/]+$", 1)
    # Only numeric columns can be null, so restore the empty strings that were read as null.
    return summaries.withColumn("run_stamp", timestamp).drop("file_path").fillna("")


def withdraw_days(
    reports_dir: Location, timestamp: str, watermark: date | None
) -> None:
    """Remove the dates after ``watermark`` from a report, if it exists, because a later run supersedes them."""
    run_dir = _report_folder(reports_dir, timestamp)
    if run_dir.names():
        summary = read_summaries(reports_dir.spark, run_dir.path)
        write_summary(
            summary.where(F.col("date_obs") <= F.lit(watermark).cast("date")),
            reports_dir,
            timestamp,
        )
