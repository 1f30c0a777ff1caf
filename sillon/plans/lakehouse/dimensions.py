"""Integrity checks for the three regional dimension tables, since file storage does not enforce constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.operators.layout import union_all
from sillon.plans.quality.checks import (
    ERROR,
    WARNING,
    Check,
    ReferentialCheck,
    RowCheck,
    Tables,
    UniqueKeyCheck,
    count_failures,
)
from sillon.schemas import HISTORY_YEARS

YEARLY_TABLES = ("infrastructures", "subventions_agricoles")
REGIONAL_TABLES = ("regions", *YEARLY_TABLES)


def constraint_checks(years: range = HISTORY_YEARS) -> list[Check]:
    """Build the not-null, uniqueness, foreign key and year range checks. A null ``region_id`` or year is allowed."""
    unique_columns = [(table, "id", "id") for table in REGIONAL_TABLES]
    unique_columns += [
        ("regions", "name", "nom_region"),
        ("regions", "code", "code_region"),
    ]
    checks: list[Check] = []
    for table, label, column in unique_columns:
        checks += [
            RowCheck(f"null_{label}", ERROR, table, f"{column} IS NULL"),
            UniqueKeyCheck(f"duplicate_{label}", ERROR, table, [column]),
        ]
    for table in YEARLY_TABLES:
        checks += [
            ReferentialCheck(
                "unknown_region",
                ERROR,
                table,
                "regions",
                {"region_id": "id"},
                "region_id IS NOT NULL",
            ),
            RowCheck(
                "year_out_of_range",
                ERROR,
                table,
                f"annee NOT BETWEEN {years[0]} AND {years[-1]}",
            ),
            UniqueKeyCheck(
                "duplicate_region_year", WARNING, table, ["region_id", "annee"]
            ),
        ]
    return checks


def audit_constraints(tables: Tables, years: range = HISTORY_YEARS) -> DataFrame:
    """Return the ``violations`` count for each constraint, along with its table's ``total_rows``."""
    row_counts = union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("total_rows"))
        for name, df in tables.items()
    )
    return (
        count_failures(tables, constraint_checks(years))
        .join(row_counts, "table_name")
        .select(
            "table_name",
            "check_name",
            F.col("failed_rows").alias("violations"),
            "total_rows",
        )
    )
