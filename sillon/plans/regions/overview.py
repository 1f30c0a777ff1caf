"""Cross-source views by region. Each source is aggregated by region before it is joined."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.functions.numbers import finite, fraction_where
from sillon.functions.regions import normalize_name, restore_accents
from sillon.operators.layout import for_each_period, union_all
from sillon.plans.kpi.indicators import CRITICAL
from sillon.plans.lakehouse.layers import climate_risk_index
from sillon.schemas import HISTORY_YEARS, READING_KEY
from sillon.streaming.rules import DRY_SOIL_THRESHOLD, HEAT_THRESHOLD


def yearly_coverage(
    regions: DataFrame,
    infrastructures: DataFrame,
    subsidies: DataFrame,
    facts: DataFrame,
    years: range = HISTORY_YEARS,
) -> DataFrame:
    """Count infrastructure rows, subsidy rows and reported crops for every region and year."""
    keys = ["region_id", "annee"]
    panel = for_each_period(
        regions.withColumnRenamed("id", "region_id"), "annee", years[0], years[-1]
    )
    crop_counts = (
        facts.dropna(subset="production_tonnes")
        .groupBy(F.col("region").alias("nom_region"), "annee")
        .agg(F.count_distinct("culture").alias("crops_reported"))
    )
    count_columns = ["infrastructure_rows", "subsidy_rows", "crops_reported"]
    return (
        panel.join(
            infrastructures.groupBy(keys).agg(
                F.count("*").alias("infrastructure_rows")
            ),
            keys,
            "left",
        )
        .join(
            subsidies.groupBy(keys).agg(F.count("*").alias("subsidy_rows")),
            keys,
            "left",
        )
        .join(crop_counts, ["nom_region", "annee"], "left")
        .select(*keys, "nom_region", *count_columns)
        .fillna(0, count_columns)
    )


def with_region_match(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Add ``match_kind, region_id, nom_region`` by matching ``region`` on exact name, then on normalized name."""
    first_region = F.min(F.struct(F.col("id").alias("region_id"), "nom_region"))
    by_name = regions.groupBy(F.col("nom_region").alias("region")).agg(
        first_region.alias("exact")
    )
    by_normalized = regions.groupBy(normalize_name("nom_region").alias("folded")).agg(
        first_region.alias("normalized")
    )
    kind = F.coalesce(
        *(F.when(F.col(name).isNotNull(), name) for name in ("exact", "normalized")),
        F.lit("none"),
    )
    return (
        df.join(by_name, "region", "left")
        .withColumn("folded", normalize_name("region"))
        .join(by_normalized, "folded", "left")
        .withColumn("matched", F.coalesce("exact", "normalized"))
        .select(*df.columns, kind.alias("match_kind"), "matched.*")
    )


def reconcile_names(tables: Mapping[str, DataFrame], regions: DataFrame) -> DataFrame:
    """Return each distinct ``region`` value per table, with its row count and matched region."""
    name_counts = union_all(
        df.groupBy(F.lit(name).alias("source_table"), "region").agg(
            F.count("*").alias("row_count")
        )
        for name, df in tables.items()
    )
    return with_region_match(name_counts, regions)


def risk_scorecard(
    regions: DataFrame,
    climate: DataFrame,
    kpi: DataFrame,
    readings: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Compute each region's climate risk and its shares of critical plot-days, hot or dry readings and disease events."""

    def aggregate_by_region(df: DataFrame, metric: Column) -> DataFrame:
        return df.groupBy(restore_accents(F.col("region")).alias("nom_region")).agg(
            metric
        )

    hot_or_dry = (finite("temperature_air") > HEAT_THRESHOLD) | (
        finite("humidite_sol") < DRY_SOIL_THRESHOLD
    )
    stress_df = readings.select(
        *READING_KEY, "region", hot_or_dry.alias("stressed")
    ).distinct()
    disease_df = events.select("event_id", "region", "presence_maladie").distinct()
    metrics = {
        "climate_risk_index": (climate, F.avg(climate_risk_index())),
        "critical_share": (
            kpi,
            fraction_where(F.col("priorite_intervention") == CRITICAL),
        ),
        "hot_or_dry_share": (stress_df, fraction_where(F.col("stressed"))),
        "sick_share": (disease_df, fraction_where(F.col("presence_maladie"))),
    }
    scorecard = regions
    for name, (df, metric) in metrics.items():
        scorecard = scorecard.join(
            aggregate_by_region(df, metric.alias(name)), "nom_region", "left"
        )
    return scorecard.select(F.col("id").alias("region_id"), "nom_region", *metrics)
