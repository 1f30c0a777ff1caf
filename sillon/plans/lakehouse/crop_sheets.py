"""Unpivot wide crop sheets (one file per crop, three columns per year) into long-format crop facts.

Column order varies between sheets. Spark's CSV reader maps columns by position for all files in a
scan and would silently swap measures. This module resolves columns from each file's own header, so
any number of layouts can be read in a single scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.functions.evaluation import with_column_evaluated_once
from sillon.functions.regions import repair_encoding
from sillon.operators.keys import join_per_key_aggregate
from sillon.operators.layout import for_each_period
from sillon.operators.ordering import top_k
from sillon.schemas import HISTORY_YEARS

SEPARATOR = ";"

# Maps each fact measure to the prefix of its yearly columns in a sheet.
MEASURE_PREFIXES = {
    "superficie_ha": "superf_ha",
    "rendement_kg_ha": "rdt_kg_ha",
    "production_tonnes": "prod_tonn",
}

FACT_COLUMNS = ("region", "culture", "annee", *MEASURE_PREFIXES)

# Matches an optional byte order mark and any leading blank lines.
_BEFORE_HEADER = r"\A\x{FEFF}?([ \r\n]*\n)?"
# A cast alone would also accept "NaN", "Infinity" and "12d" as numbers.
_NUMBER_PATTERN = r"^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d\d?)? *\z"


@dataclass(frozen=True)
class SheetFormat:
    """Sheet parsing options: the years covered and whether cells may be double-quoted (no multiline cells)."""

    years: range = HISTORY_YEARS
    quoted: bool = False

    def required_columns(self) -> Column:
        """Return an array of the required column names: ``region``, then the three measures for each year."""
        names = [
            "region",
            *(
                f"{prefix}_{year}"
                for year in self.years
                for prefix in MEASURE_PREFIXES.values()
            ),
        ]
        return F.split(F.lit(SEPARATOR.join(names)), SEPARATOR)

    def cells(self, line: Column | str) -> Column:
        line = F.rtrim(line, F.lit("\r"))
        if not self.quoted:
            return F.split(line, SEPARATOR)
        cell_pattern = F.lit(f'((?:"[^"]*+"|[^{SEPARATOR}])*+){SEPARATOR}')
        raw_cells = F.regexp_extract_all(F.concat(line, F.lit(SEPARATOR)), cell_pattern)
        return F.transform(
            raw_cells, lambda cell: F.regexp_replace(cell, '^"|"$|"(")', "$1")
        )


def _is_csv_file() -> Column:
    return F.col("file_name").endswith(".csv")


def _parse_sheet_headers(files: DataFrame, sheet_format: SheetFormat) -> DataFrame:
    """Return each CSV file with its ``text``, starting at the header line, and its parsed ``header``."""
    text = F.regexp_replace("file_text", _BEFORE_HEADER, "")
    header = sheet_format.cells(F.substring_index("text", "\n", 1))
    return with_column_evaluated_once(
        files.where(_is_csv_file()).withColumn("text", text), "header", header
    )


def find_incomplete_sheets(
    files: DataFrame, sheet_format: SheetFormat = SheetFormat()
) -> DataFrame:
    """Return the CSV files rejected for an incomplete header, with their ``missing_columns``."""
    missing_cols = F.array_except(sheet_format.required_columns(), "header")
    return (
        _parse_sheet_headers(files, sheet_format)
        .select("file_name", missing_cols.alias("missing_columns"))
        .where("size(missing_columns) > 0")
    )


def _extract_raw_facts(files: DataFrame, sheet_format: SheetFormat) -> DataFrame:
    """Unpivot sheets with a complete header to one row per data line and year, leaving measures as strings."""
    column_positions = F.transform(
        sheet_format.required_columns(),
        lambda name: F.array_position("header", name).cast("int"),
    )
    lines = (
        with_column_evaluated_once(
            _parse_sheet_headers(files, sheet_format), "places", column_positions
        )
        .where("NOT array_contains(places, 0)")
        .selectExpr(
            "file_name", "places", r"posexplode(split(text, '\n')) AS (line_no, line)"
        )
        .where(r"line_no > 0 AND btrim(line, ' \r') <> ''")
        .drop("line_no")
    )

    def get_cell(index_expr: str) -> Column:
        return F.expr(f"nullif(try_element_at(cells, places[{index_expr}]), '')")

    year_offset_expr = (
        f"1 + (annee - {sheet_format.years[0]}) * {len(MEASURE_PREFIXES)}"
    )
    return (
        with_column_evaluated_once(lines, "cells", sheet_format.cells("line"))
        .withColumns(
            {
                "region": repair_encoding(get_cell("0")),
                "culture": F.substring_index("file_name", "-", 1),
            }
        )
        .transform(
            for_each_period, "annee", sheet_format.years[0], sheet_format.years[-1]
        )
        .withColumns(
            {
                name: get_cell(f"{year_offset_expr} + {index}")
                for index, name in enumerate(MEASURE_PREFIXES)
            }
        )
        .select("file_name", *FACT_COLUMNS)
    )


def crop_facts(
    files: DataFrame, sheet_format: SheetFormat = SheetFormat()
) -> DataFrame:
    """Parse ``file_name, file_text`` rows into one fact per data line and year.

    The crop is the file name up to its first dash. Empty cells and measures that are not plain numbers
    become null. Years with no measures and duplicate lines are retained.
    """
    measure_casts = {
        name: F.expr(f"if({name} RLIKE r'{_NUMBER_PATTERN}', double({name}), NULL)")
        for name in MEASURE_PREFIXES
    }
    return (
        _extract_raw_facts(files, sheet_format)
        .withColumns(measure_casts)
        .drop("file_name")
    )


def audit_sheets(
    files: DataFrame, regions: DataFrame, sheet_format: SheetFormat = SheetFormat()
) -> DataFrame:
    """Return each file's load status and its counts of data lines, unmatched region lines and unparseable cells."""
    invalid_count_expr = " + ".join(
        f"count_if({name} NOT RLIKE r'{_NUMBER_PATTERN}')" for name in MEASURE_PREFIXES
    )
    is_first_year = F.col("annee") == sheet_format.years[0]
    known_regions = regions.selectExpr(
        "nom_region AS region", "true AS is_known"
    ).distinct()
    file_metrics = (
        join_per_key_aggregate(
            _extract_raw_facts(files, sheet_format), known_regions, ["region"]
        )
        .groupBy("file_name")
        .agg(
            F.count_if(is_first_year).alias("data_lines"),
            F.count_if(is_first_year & F.col("is_known").isNull()).alias(
                "unknown_region_lines"
            ),
            F.expr(invalid_count_expr).alias("unreadable_cells"),
        )
    )
    status = (
        F.when(~_is_csv_file(), "ignored")
        .when(F.col("missing_columns").isNull(), "loaded")
        .otherwise("incomplete")
    )
    return (
        files.join(find_incomplete_sheets(files, sheet_format), "file_name", "left")
        .select(
            "file_name",
            status.alias("status"),
            F.array_join("missing_columns", ",").alias("missing_columns"),
        )
        .join(file_metrics, "file_name", "left")
        .fillna(0)
    )


def with_production_gap(facts: DataFrame) -> DataFrame:
    """Add the expected production (area times yield, in tonnes) and its absolute difference from the reported value."""
    expected = F.col("superficie_ha") * F.col("rendement_kg_ha") / 1000
    return facts.withColumns(
        {
            "production_calculee": expected,
            "ecart": F.abs(F.col("production_tonnes") - expected),
        }
    )


def largest_gaps(facts: DataFrame, limit: int = 5) -> DataFrame:
    """Return the facts with the largest gap between reported and expected production, ranked in ``gap_rank``."""
    gaps = with_production_gap(facts)
    sort_order = [
        F.desc_nulls_last("ecart"),
        *(F.asc_nulls_last(name) for name in FACT_COLUMNS),
    ]
    return top_k(gaps, limit, order=sort_order, rank="gap_rank").select(
        "gap_rank", *gaps.columns
    )
