"""Projected impact of the 2050 climate on each region's crops.

Climate data is per region rather than per year, so its effect is estimated cross-sectionally from regions
that grow the same crop: log yield is regressed on temperature and log rainfall. The result is an association
under current practices, suitable for ranking regions and crops by exposure; it is not a crop growth model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.functions.regions import normalize_name
from sillon.operators.keys import join_per_key_aggregate
from sillon.plans.crops.yields import observed_yields
from sillon.sources.folders import materialize

# Prior strength (ridge penalty) as sums of squares: equivalent to ten regions that deviate from
# the mean by one degree in temperature and about a third in rainfall.
PRIOR_HEAT_SQUARES = 10.0
PRIOR_RAIN_SQUARES = 1.0

_CROSS_PRODUCTS = (
    ("heat", "heat"),
    ("heat", "rain"),
    ("rain", "rain"),
    ("heat", "harvest"),
    ("rain", "harvest"),
)


def _ridge_coefficients(prior_temp: Column, prior_rain: Column) -> list[Column]:
    """Solve a two-feature ridge regression from sums of cross products, shrinking towards a prior."""
    s_tt = F.col("heat_heat") + PRIOR_HEAT_SQUARES
    s_tr = F.col("heat_rain")
    s_rr = F.col("rain_rain") + PRIOR_RAIN_SQUARES
    s_ty = F.col("heat_harvest") + PRIOR_HEAT_SQUARES * prior_temp
    s_ry = F.col("rain_harvest") + PRIOR_RAIN_SQUARES * prior_rain
    determinant = s_tt * s_rr - s_tr * s_tr
    return [
        ((s_ty * s_rr - s_ry * s_tr) / determinant).alias("heat_response"),
        ((s_ry * s_tt - s_ty * s_tr) / determinant).alias("rain_response"),
    ]


def _match_region_climate(regions: DataFrame, climate: DataFrame) -> DataFrame:
    """Look up each region's climate by exact name, falling back to a match that ignores case, padding and accents."""
    names = regions.select(
        "region", normalize_name("region").alias("folded")
    ).distinct()
    measures = F.struct(
        F.col("region").alias("name"),
        *(name for name in climate.columns if name != "region"),
    )
    candidates = climate.select(
        normalize_name("region").alias("folded"), measures.alias("found")
    )
    best_match = F.min_by(
        "found", F.struct(F.col("found.name") != F.col("region"), "found")
    ).alias("found")
    matched = (
        names.join(candidates, "folded", "left")
        .groupBy("region")
        .agg(best_match)
        .select("region", "found.*")
    )
    return matched.select(
        "region",
        F.col("name").isNotNull().alias("has_climate"),
        F.col("annual_avg_temp").alias("heat"),
        F.log("annual_avg_precip").alias("rain"),
        (F.col("projected_temp_2050") - F.col("annual_avg_temp")).alias("warming"),
        F.col("projected_precip_change_2050").alias("rain_change_pct"),
    )


def project_yields(facts: DataFrame, climate: DataFrame) -> DataFrame:
    """Project 2050 yield and production loss from the baseline means of each region and crop with a yield.

    ``heat_response`` is the change in log yield per degree and ``rain_response`` is the rainfall elasticity.
    For crops grown in few regions, both shrink towards the pooled estimate across all crops. The projected rainfall
    change is treated as a percentage, and area is held constant. ``reason`` explains any null projection.
    """
    baselines = materialize(
        observed_yields(facts)
        .groupBy("region", "culture")
        .agg(
            F.avg("rendement_kg_ha").alias("baseline_yield"),
            F.avg("production_tonnes").alias("baseline_tonnes"),
        )
    )
    with_climate = join_per_key_aggregate(
        baselines, materialize(_match_region_climate(baselines, climate)), ["region"]
    )
    has_features = F.col("heat").isNotNull() & F.col("rain").isNotNull()
    training_data = with_climate.where(has_features).withColumn(
        "harvest", F.log("baseline_yield")
    )

    moment_cols = [f"{a}_{b}" for a, b in _CROSS_PRODUCTS]
    moments = training_data.groupBy("culture").agg(
        *(F.regr_sxy(a, b).alias(f"{a}_{b}") for a, b in _CROSS_PRODUCTS)
    )
    pooled_moments = moments.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in moment_cols)
    )
    pooled_coefficients = pooled_moments.select(
        F.struct(*_ridge_coefficients(F.lit(0.0), F.lit(0.0)))
    ).scalar()
    with_coefficients = (
        join_per_key_aggregate(with_climate, moments, ["culture"])
        .fillna(0, moment_cols)
        .withColumn("pooled", pooled_coefficients)
        .select(
            *with_climate.columns,
            *_ridge_coefficients(
                F.col("pooled.heat_response"), F.col("pooled.rain_response")
            ),
        )
    )

    reason = (
        F.when(~F.col("has_climate"), "no climate for the region")
        .when(~has_features, "no temperature or no rain today")
        .when(
            F.col("warming").isNull() | F.col("rain_change_pct").isNull(),
            "no projection for 2050",
        )
        .when(F.col("rain_change_pct") <= -100, "no rain in 2050")
    )
    raw_factor = F.expr(
        "exp(heat_response * warming + rain_response * log1p(rain_change_pct / 100))"
    )
    yield_factor = F.when(reason.isNull(), raw_factor)
    return with_coefficients.select(
        "region",
        "culture",
        "warming",
        "rain_change_pct",
        "heat_response",
        "rain_response",
        "baseline_yield",
        (F.col("baseline_yield") * yield_factor).alias("projected_yield"),
        "baseline_tonnes",
        (F.col("baseline_tonnes") * (1 - yield_factor)).alias("lost_tonnes"),
        reason.alias("reason"),
    )


def with_adaptive_capacity(
    projected: DataFrame,
    regions: DataFrame,
    infrastructures: DataFrame,
    subsidies: DataFrame,
) -> DataFrame:
    """Add each region's adaptive capacity indicators: latest borehole count and subsidy per recipient."""
    infra_by_region = infrastructures.dropna(subset=["annee", "nb_forages"]).groupBy(
        "region_id"
    )
    boreholes = infra_by_region.agg(
        F.max_by("nb_forages", F.struct("annee", "id")).alias("nb_forages")
    )
    subsidies_by_region = subsidies.dropna(
        subset=["montant_total_fcfa", "nb_beneficiaires"]
    ).groupBy("region_id")
    subsidy_rates = subsidies_by_region.agg(
        F.try_divide(F.sum("montant_total_fcfa"), F.sum("nb_beneficiaires")).alias(
            "subsidy_per_recipient"
        )
    )
    region_ids = regions.groupBy(normalize_name("nom_region").alias("folded")).agg(
        F.min("id").alias("region_id")
    )
    capacity = region_ids.join(boreholes, "region_id", "left").join(
        subsidy_rates, "region_id", "left"
    )
    return join_per_key_aggregate(
        projected.withColumn("folded", normalize_name("region")), capacity, ["folded"]
    ).drop("folded")
