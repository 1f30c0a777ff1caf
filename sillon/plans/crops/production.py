"""Production totals. Facts are pre-aggregated, so windows and joins process one row per region, crop and year."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.operators.ordering import top_k


def _yearly_production(facts: DataFrame) -> DataFrame:
    per_year = facts.dropna(subset="region").groupBy("region", "culture", "annee")
    return per_year.agg(F.sum("production_tonnes").alias("production_tonnes"))


def production_growth(facts: DataFrame) -> DataFrame:
    """Compute production, year-over-year growth factor and regional share per region, crop and year."""
    previous_year_window = (
        Window.partitionBy("region", "culture").orderBy("annee").rangeBetween(-1, -1)
    )
    crop_year_total = F.sum("production_tonnes").over(
        Window.partitionBy("culture", "annee")
    )
    return (
        _yearly_production(facts)
        .withColumn(
            "previous_tonnes", F.max("production_tonnes").over(previous_year_window)
        )
        .withColumn(
            "growth_factor", F.try_divide("production_tonnes", "previous_tonnes")
        )
        .withColumn("crop_share", F.try_divide("production_tonnes", crop_year_total))
    )


def leading_crops(facts: DataFrame, count: int = 3) -> DataFrame:
    """Return the top crops per region and year, ranked by production rounded to the kilogram, then by name."""
    totals = (
        _yearly_production(facts)
        .dropna()
        .withColumn("production_tonnes", F.round("production_tonnes", 3))
    )
    order = [F.desc("production_tonnes"), "culture"]
    top_crops = top_k(
        totals, count, order=order, by=["region", "annee"], rank="crop_rank"
    )
    return top_crops.select(
        "region", "annee", "crop_rank", "culture", "production_tonnes"
    )


def zone_rollup(facts: DataFrame, regions: DataFrame) -> DataFrame:
    """Roll up area, production and area-weighted yield by year, zone and region, with subtotals."""
    area = F.col("superficie_ha")
    crop_yield = F.col("rendement_kg_ha")
    weight = F.when((area > 0) & crop_yield.isNotNull(), area)
    measures = {
        "fact_count": F.lit(1),
        "superficie_ha": area,
        "production_tonnes": F.col("production_tonnes"),
        "weight": weight,
        "weighted_yield": weight * crop_yield,
    }
    zones = regions.select(F.col("nom_region").alias("region"), "zone_agro_ecologique")
    levels = ("annee", "zone_agro_ecologique", "region")
    level_name = F.get(
        F.lit(["region", "zone", "year", "total"]), F.bit_count(F.grouping_id())
    )
    return (
        facts.groupBy("annee", "region")
        .agg(*(F.sum(value).alias(name) for name, value in measures.items()))
        .join(zones, "region", "left")
        .rollup(*levels)
        .agg(
            level_name.alias("rollup_level"),
            *(F.sum(name).alias(name) for name in measures),
        )
        .withColumn("rendement_kg_ha", F.try_divide("weighted_yield", "weight"))
        .select(
            "rollup_level",
            *levels,
            "fact_count",
            "superficie_ha",
            "production_tonnes",
            "rendement_kg_ha",
        )
    )


def subsidy_returns(
    facts: DataFrame, regions: DataFrame, subsidies: DataFrame
) -> DataFrame:
    """Compute subsidy per beneficiary and production per million FCFA for each region and year.

    Both sides are aggregated before the join to avoid double-counting subsidies or production.
    """
    subsidy_totals = (
        subsidies.dropna(subset="annee")
        .groupBy("region_id", "annee")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("montant_total_fcfa", "nb_beneficiaires")
            )
        )
    )
    production_totals = facts.groupBy(F.col("region").alias("nom_region"), "annee").agg(
        F.sum("production_tonnes").alias("production_tonnes")
    )
    return (
        subsidy_totals.join(
            regions.select(F.col("id").alias("region_id"), "nom_region"), "region_id"
        )
        .join(production_totals, ["nom_region", "annee"], "left")
        .selectExpr(
            "region_id",
            "annee",
            "nom_region",
            "montant_total_fcfa",
            "nb_beneficiaires",
            "production_tonnes",
            "try_divide(montant_total_fcfa, nb_beneficiaires) AS fcfa_per_beneficiary",
            "try_divide(production_tonnes, montant_total_fcfa / 1000000) AS tonnes_per_million_fcfa",
        )
    )
