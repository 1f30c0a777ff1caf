"""Silver and Gold transformations: enrich crop facts with regional and climate data.

All joins are left joins, so no facts are dropped. There are no join hints: Spark broadcasts a
regional table when its measured size is small enough, and uses a shuffle join otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.schemas import CLIMATE_MEASURES

# Climate risk index terms: seasonal rainfall shortfall, temperature, and projected rainfall change by 2050.
FULL_SEASON_RAIN_MM = 1000
RAIN_SHORTFALL_WEIGHT = 0.3
TEMPERATURE_WEIGHT = 2
RAIN_CHANGE_WEIGHT = 5

# Yields are adjusted to this mean temperature, in degrees Celsius.
NEUTRAL_TEMPERATURE = 25


def enrich_facts(
    facts: DataFrame,
    regions: DataFrame,
    infrastructures: DataFrame,
    subsidies: DataFrame,
) -> DataFrame:
    """Build Silver: join each fact to its region and that year's infrastructure and subsidies, and add two ratios.

    A region-year with multiple infrastructure or subsidy rows fans out to one row per combination.
    """
    regions = regions.withColumnRenamed("id", "region_id")
    infrastructures = infrastructures.withColumnRenamed("id", "infra_id")
    subsidies = subsidies.withColumnRenamed("id", "subvention_id")
    columns = dict.fromkeys(
        [*facts.columns, *regions.columns, *infrastructures.columns, *subsidies.columns]
    )
    return (
        facts.join(regions, F.col("region") == F.col("nom_region"), "left")
        .join(infrastructures, ["region_id", "annee"], "left")
        .join(subsidies, ["region_id", "annee"], "left")
        .select(
            *columns,
            F.try_divide("montant_total_fcfa", "nb_beneficiaires").alias(
                "valeur_subvention_par_beneficiaire"
            ),
            F.try_divide("production_tonnes", "population_rurale").alias(
                "production_par_habitant_rural"
            ),
        )
    )


def climate_risk_index() -> Column:
    """Score climate risk: higher for hot, dry regions with projected rainfall change. Very wet regions can score below zero."""
    return (
        (FULL_SEASON_RAIN_MM - F.col("annual_avg_precip")) * RAIN_SHORTFALL_WEIGHT
        + F.col("annual_avg_temp") * TEMPERATURE_WEIGHT
        + F.abs("projected_precip_change_2050") * RAIN_CHANGE_WEIGHT
    )


def add_climate(silver: DataFrame, climate: DataFrame) -> DataFrame:
    """Build Gold detail: join Silver to regional climate data (the same for every year) and add three indicators."""
    temperature_ratio = F.col("annual_avg_temp") / NEUTRAL_TEMPERATURE
    return silver.join(
        climate.select("region", *CLIMATE_MEASURES), "region", "left"
    ).withColumns(
        {
            "climate_risk_index": climate_risk_index(),
            "climate_adjusted_yield": F.try_divide(
                "rendement_kg_ha", temperature_ratio
            ),
            "economic_vulnerability_score": F.try_divide(
                "production_par_habitant_rural", "annual_avg_precip"
            )
            * 100,
        }
    )


def regional_performance(gold: DataFrame) -> DataFrame:
    """Return the unweighted means of production, climate risk and subsidy per beneficiary for each region."""
    avg_cols = {
        "avg_production": "production_tonnes",
        "avg_climate_risk": "climate_risk_index",
        "avg_subvention_efficiency": "valeur_subvention_par_beneficiaire",
    }
    return gold.groupBy("region").agg(
        *(F.avg(source_col).alias(name) for name, source_col in avg_cols.items())
    )
