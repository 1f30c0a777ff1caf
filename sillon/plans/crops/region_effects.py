"""Fixed-effects model of regional yields, controlling for crop mix and year effects.

Log yield is fitted by least squares as a region effect plus a crop-year effect. The crop-year effects,
whose number grows with the data, are eliminated exactly. This leaves one equation per region,
``L x = b``: ``b`` sums a region's deviations from the crop-year means, and ``L x`` does the same for
the effects themselves. Effects are identified only up to a constant within each connected component of
regions linked by shared crop-years; the minimum-norm solution, which sums to zero per component, is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.operators.components import connected_components
from sillon.operators.keys import join_per_key_aggregate
from sillon.operators.linear import conjugate_gradient
from sillon.plans.crops.yields import observed_yields
from sillon.session import run_concurrently
from sillon.sources.folders import materialize

_CROP_YEAR = ("culture", "annee")


def region_effects(facts: DataFrame) -> DataFrame:
    """Return each region's fact count and ``yield_index``, where 1.1 is 10% above the typical region.

    The solver is matrix-free: each iteration is one pass over the (region, crop-year) cells.
    """
    cells = materialize(
        observed_yields(facts)
        .groupBy(*_CROP_YEAR, "region")
        .agg(
            F.count("*").alias("facts"), F.avg(F.log("rendement_kg_ha")).alias("value")
        )
    )
    counts = cells.groupBy("region").agg(F.sum("facts").alias("fact_count"))
    equations = _sum_deviations(cells).join(
        counts.withColumnRenamed("fact_count", "scale"), "region"
    )
    first_regions = cells.groupBy(*_CROP_YEAR).agg(
        F.min("region").alias("first_region")
    )

    def multiply(vector: DataFrame) -> DataFrame:
        return _sum_deviations(cells.drop("value").join(vector, "region"))

    effects, components = run_concurrently(
        facts.sparkSession,
        lambda: conjugate_gradient(multiply, equations, key="region"),
        lambda: connected_components(
            join_per_key_aggregate(cells, first_regions, _CROP_YEAR).select(
                "region", "first_region"
            )
        ),
    )
    with_components = counts.join(effects, "region").join(
        components.withColumnRenamed("node", "region"), "region", "left"
    )
    centred = F.col("value") - F.avg("value").over(
        Window.partitionBy(F.coalesce("component", "region"))
    )
    return with_components.select(
        "region", "fact_count", F.exp(centred).alias("yield_index")
    )


def _sum_deviations(cells: DataFrame) -> DataFrame:
    """Sum each region's deviations from the crop-year means, weighted by fact count."""
    fact_count, value = F.col("facts"), F.col("value")
    means = cells.groupBy(*_CROP_YEAR).agg(
        (F.sum(fact_count * value) / F.sum(fact_count)).alias("mean")
    )
    per_region = join_per_key_aggregate(cells, means, _CROP_YEAR, "inner").groupBy(
        "region"
    )
    return per_region.agg(F.sum(fact_count * (value - F.col("mean"))).alias("value"))
