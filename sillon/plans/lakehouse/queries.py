"""Lakehouse steps that run against a snapshot directory and write to a new lake in a work directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sillon.plans.lakehouse import build, crop_sheets
from sillon.plans.lakehouse.dimensions import REGIONAL_TABLES, audit_constraints
from sillon.plans.lakehouse.direct import (
    snapshot_climate,
    snapshot_facts,
    snapshot_regional_tables,
    snapshot_silver,
)
from sillon.sources.folders import create_work_dir
from sillon.sources.snapshot import read_table, open_snapshot_table
from sillon.sources.text_files import TextFolder, unpack


def _sheet_folder(spark: SparkSession, data_dir: str) -> TextFolder:
    return unpack(
        read_table(spark, data_dir, "crop_files"), create_work_dir(spark, "sheets")
    )


def lakehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all three layers from sheets, regional tables and climate data; return performance per region."""
    report = build.build_lakehouse(
        _sheet_folder(spark, data_dir),
        {name: open_snapshot_table(spark, data_dir, name) for name in REGIONAL_TABLES},
        open_snapshot_table(spark, data_dir, "climate_responses"),
        create_work_dir(spark, "lake"),
    )
    return report.regional_performance


def crop_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load wide crop sheets into Bronze as one fact per line and year, repairing the encoding of region names."""
    return build.load_crop_facts(
        _sheet_folder(spark, data_dir).read(), create_work_dir(spark, "lake")
    )


def crop_sheet_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skipped crop sheets, and data quality issues in the loaded ones, for the data owners."""
    return crop_sheets.audit_sheets(
        read_table(spark, data_dir, "crop_files"),
        read_table(spark, data_dir, "regions"),
    )


def dimension_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the three regional tables to Bronze and audit their unique keys, foreign keys and year ranges."""
    bronze_tables = build.load_regional_tables(
        snapshot_regional_tables(spark, data_dir), create_work_dir(spark, "lake")
    )
    return audit_constraints(bronze_tables)


def climate_bronze_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved climate responses into Bronze as one typed row per response and region."""
    return build.load_climate(
        read_table(spark, data_dir, "climate_responses"), create_work_dir(spark, "lake")
    )


def silver_crop_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver: crop facts enriched with region, infrastructure and subsidy data, plus two ratios."""
    dimensions = snapshot_regional_tables(spark, data_dir)
    return build.load_silver(
        snapshot_facts(spark, data_dir), dimensions, create_work_dir(spark, "lake")
    )


def gold_climate_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Gold detail; return climate risk, adjusted yield and vulnerability with their input columns."""
    silver = snapshot_silver(spark, data_dir)
    climate = snapshot_climate(spark, data_dir)
    return build.load_gold_detail(
        silver, climate, create_work_dir(spark, "lake")
    ).select(
        "region",
        "culture",
        "annee",
        "infra_id",
        "subvention_id",
        "rendement_kg_ha",
        "production_tonnes",
        "nb_forages",
        "valeur_subvention_par_beneficiaire",
        "production_par_habitant_rural",
        "annual_avg_temp",
        "annual_avg_precip",
        "projected_precip_change_2050",
        "climate_risk_index",
        "climate_adjusted_yield",
        "economic_vulnerability_score",
    )


def production_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each fact's production from area and yield, and compare it with the reported value."""
    return crop_sheets.with_production_gap(snapshot_facts(spark, data_dir))


def top_production_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five crop facts whose reported production deviates most from area times yield."""
    return crop_sheets.largest_gaps(snapshot_facts(spark, data_dir))
