"""Yield statistics. All fits use incremental aggregates, so a group's rows are never collected."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.functions.regions import restore_accents
from sillon.schemas import HISTORY_YEARS

YIELD_FACTORS = (
    "annual_avg_precip",
    "annual_avg_temp",
    "nb_forages",
    "valeur_subvention_par_beneficiaire",
)


def observed_yields(facts: DataFrame) -> DataFrame:
    """Filter to facts with a non-null region and a positive yield."""
    return facts.where(F.col("region").isNotNull() & (F.col("rendement_kg_ha") > 0))


def yield_trends(
    facts: DataFrame, years: range = HISTORY_YEARS, min_years: int = 5
) -> DataFrame:
    """Fit a least-squares yield trend per region and crop, evaluated at the first year and the year after the last."""
    year_offset = F.col("annee") - years[0]
    # Use collect_set to avoid the extra shuffle of a distinct count.
    distinct_years = F.size(F.collect_set("annee"))
    intercept = F.regr_intercept("rendement_kg_ha", year_offset)
    slope = F.regr_slope("rendement_kg_ha", year_offset)
    return (
        observed_yields(facts)
        .groupBy("region", "culture")
        .agg(
            F.count("*").alias("observations"),
            F.avg("rendement_kg_ha").alias("mean_yield"),
            intercept.alias(f"fitted_{years[0]}"),
            (intercept + slope * len(years)).alias(f"forecast_{years.stop}"),
            distinct_years.alias("years_seen"),
        )
        .where(F.col("years_seen") >= min_years)
        .drop("years_seen")
    )


def yield_correlations(
    gold: DataFrame, factors: Sequence[str] = YIELD_FACTORS
) -> DataFrame:
    """Compute each factor's Pearson correlation with yield per crop; null for under three rows or zero variance."""

    def correlate_with_yield(factor: str) -> Column:
        both_non_null = F.col("rendement_kg_ha").isNotNull() & F.col(factor).isNotNull()
        x = F.when(both_non_null, F.col(factor))
        y = F.when(both_non_null, F.col("rendement_kg_ha"))
        is_defined = (F.count(x) >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        # The built-in ``corr`` raises on a constant column.
        pearson = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
        return F.struct(
            F.lit(factor).alias("driver"),
            F.count(x).alias("observations"),
            F.when(is_defined, pearson).alias("correlation"),
        )

    per_crop = gold.groupBy("culture").agg(
        F.array(*map(correlate_with_yield, factors)).alias("factors")
    )
    return per_crop.select("culture", F.inline("factors"))


def season_against_history(farm: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare this season's mean estimated yield with the historical mean per region and crop."""
    season = (
        farm.where(F.col("rendement_estime_kg_ha") > 0)
        .groupBy(restore_accents(F.col("region")).alias("region"), "culture")
        .agg(
            F.count("*").alias("farm_rows"),
            F.avg(F.col("rendement_estime_kg_ha").cast("double")).alias("season_yield"),
        )
    )
    history = (
        observed_yields(facts)
        .groupBy("region", "culture")
        .agg(
            F.count("*").alias("history_rows"),
            F.avg("rendement_kg_ha").alias("history_yield"),
        )
    )
    comparison = season.join(history, ["region", "culture"], "left").fillna(
        0, "history_rows"
    )
    return comparison.withColumn(
        "yield_ratio", F.try_divide("season_yield", "history_yield")
    )
