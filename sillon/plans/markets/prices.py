"""Price time series. Quotes are first deduplicated by market and day, bounding each window to one row per day."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.operators.keys import latest_per_key
from sillon.schemas import MARKET_KEY

MARKET = ("region", "culture")


def latest_valid_quotes(market: DataFrame) -> DataFrame:
    """Return the latest quote with a positive price for each market and day."""
    return latest_per_key(market.where(F.col("prix_kg_fcfa") > 0), MARKET_KEY)


def price_calendar(market: DataFrame, first_day: date, last_day: date) -> DataFrame:
    """Return one row per market and day in the date range, forward-filling missing prices.

    Each quote date is exploded into the days up to the next quote, which avoids a calendar join.
    """
    price = F.col("prix_kg_fcfa")
    quote_date = F.col("date_prix")
    daily_quotes = market.groupBy(*MARKET_KEY).agg(
        F.count("*").alias("quote_rows"),
        F.max_by(price, F.when(price.isNotNull(), F.col("id"))).alias("prix_kg_fcfa"),
    )
    window = Window.partitionBy(*MARKET).orderBy(quote_date)
    intervals = daily_quotes.withColumns(
        {
            "known": F.last(
                F.when(price.isNotNull(), F.struct(price, quote_date)), ignorenulls=True
            ).over(window),
            "since": F.greatest(
                F.when(F.lag(quote_date).over(window).isNotNull(), quote_date),
                F.lit(first_day),
            ),
            "until": F.least(
                F.date_sub(F.lead(quote_date).over(window), 1), F.lit(last_day)
            ),
        }
    ).where("since <= until")
    calendar_date = F.col("shown")
    return intervals.withColumn(
        "shown", F.explode(F.sequence("since", "until"))
    ).select(
        *MARKET,
        calendar_date.alias("date_prix"),
        F.when(calendar_date == quote_date, F.col("quote_rows"))
        .otherwise(0)
        .alias("quote_rows"),
        F.when(calendar_date >= quote_date, F.col("known.prix_kg_fcfa")).alias(
            "prix_kg_fcfa"
        ),
        F.when(calendar_date >= quote_date, F.col("known.date_prix")).alias(
            "price_date"
        ),
    )


def rolling_prices(
    market: DataFrame, spike_ratio: Decimal = Decimal("1.25"), min_prior_days: int = 3
) -> DataFrame:
    """Compute each quote's 7-day rolling mean and standard deviation, and flag spikes above the prior days' mean."""
    price = F.col("prix_kg_fcfa")
    window_7d = (
        Window.partitionBy(*MARKET)
        .orderBy(F.unix_date("date_prix"))
        .rangeBetween(-6, 0)
    )
    rolling_stats = (
        latest_valid_quotes(market)
        .select(*MARKET_KEY, price, (price * 100).cast("long").alias("cents"))
        .withColumns(
            {
                "days_quoted": F.count("*").over(window_7d).cast("int"),
                "week_cents": F.sum("cents").over(window_7d),
                "spread_cents": F.stddev_samp("cents").over(window_7d),
            }
        )
    )
    prior_days = F.col("days_quoted") - 1
    prior_cents = F.col("week_cents") - F.col("cents")
    return rolling_stats.select(
        *MARKET_KEY,
        price,
        "days_quoted",
        (F.col("week_cents") / (100 * F.col("days_quoted"))).alias("mean_7d"),
        (F.col("spread_cents") / 100).alias("stddev_7d"),
        (
            (prior_days >= min_prior_days)
            & (F.col("cents") * prior_days > prior_cents * spike_ratio)
        ).alias("is_spike"),
    )


def regional_spread(market: DataFrame) -> DataFrame:
    """Summarise prices, supply and demand across regions per crop and day. The median uses one price per region."""
    price = F.col("prix_kg_fcfa")
    return (
        latest_valid_quotes(market)
        .groupBy("culture", "date_prix")
        .agg(
            F.count("*").alias("region_count"),
            F.min(price).alias("min_price"),
            F.max(price).alias("max_price"),
            F.min_by("region", F.struct(price, "region")).alias("cheapest_region"),
            F.min_by("region", F.struct(-price, "region")).alias("dearest_region"),
            F.median(price).alias("median_price"),
            F.sum("offre_disponible_tonnes").alias("total_supply"),
            F.sum("demande_locale").alias("total_demand"),
        )
    )
