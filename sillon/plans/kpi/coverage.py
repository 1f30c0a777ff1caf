"""Coverage gaps in the nightly load: late-arriving rows and plots with no same-day market price."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.operators.keys import latest_per_key, join_per_key_aggregate
from sillon.plans.kpi.indicators import (
    PAIR_KEY,
    rename_farm_columns,
    rename_market_columns,
    join_market_prices,
    with_indicators,
)
from sillon.schemas import MARKET_KEY


def late_pairs(
    farm: DataFrame, market: DataFrame, load_time: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Count farm-market pairs per day and region with a row created after the next day's load (``load_time`` UTC)."""
    cutoff = F.col("date_obs").cast("timestamp") + (timedelta(days=1) + load_time)
    is_farm_late, is_price_late = (
        F.coalesce(F.col(name) > cutoff, F.lit(False))
        for name in ("farm_created_at", "market_created_at")
    )
    return (
        join_market_prices(farm, market)
        .groupBy("date_obs", "region")
        .agg(
            F.count("*").alias("pairs"),
            F.count_if(is_farm_late).alias("late_farm_pairs"),
            F.count_if(is_price_late & ~is_farm_late).alias("late_price_pairs"),
            (F.count_if(is_farm_late | is_price_late) / F.count("*")).alias(
                "missed_share"
            ),
            F.max(F.greatest("farm_created_at", "market_created_at")).alias(
                "last_arrival"
            ),
        )
    )


def score_with_last_price(
    farm: DataFrame, market: DataFrame, max_age_days: int = 7
) -> DataFrame:
    """Compute indicators for every farm row using its market's latest quote, up to ``max_age_days`` old.

    Each quote is forward-filled until the next one, so the large farm table can use an equi-join
    and never needs to be sorted by market.
    """
    next_quote_date = F.lead("date_obs").over(
        Window.partitionBy("region", "culture").orderBy("date_obs")
    )
    quotes = (
        rename_market_columns(
            latest_per_key(market.dropna(subset=list(MARKET_KEY)), MARKET_KEY)
        )
        .withColumn(
            "last_age",
            F.least(F.datediff(next_quote_date, "date_obs") - 1, F.lit(max_age_days)),
        )
        .withColumn("price_age_days", F.explode(F.sequence(F.lit(0), "last_age")))
        .withColumn("date_obs", F.date_add("date_obs", F.col("price_age_days")))
    )
    return with_indicators(
        join_per_key_aggregate(rename_farm_columns(farm), quotes, PAIR_KEY)
    ).select(
        "farm_id",
        "parcelle_id",
        "date_obs",
        "market_id",
        "price_age_days",
        "marge_estimee_fcfa",
        "risque_global_score",
        F.when(F.col("market_id").isNotNull(), F.col("priorite_intervention")).alias(
            "priorite_intervention"
        ),
    )
