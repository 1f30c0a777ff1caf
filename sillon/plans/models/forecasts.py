"""Forecasts for many short time series, with shared parameters estimated by pooling all series."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.functions.regions import region_key
from sillon.functions.times import as_utc, time_bucket_start
from sillon.operators.keys import join_per_key_aggregate
from sillon.operators.layout import for_each_period
from sillon.plans.markets.prices import MARKET, latest_valid_quotes
from sillon.plans.sensors.readings import deduplicate_readings
from sillon.schemas import MARKET_KEY
from sillon.sources.folders import materialize

_HOUR = timedelta(hours=1)


def forecast_prices(
    market: DataFrame,
    start: date,
    horizon_days: int = 7,
    min_history: int = 14,
    ewma_decay: float = 0.5,
) -> DataFrame:
    """Forecast each market's price for ``horizon_days`` from ``start``, alongside the last and actual prices.

    Log price is modelled as a market level plus a weekday effect plus an AR(1) deviation. The current
    deviation is an exponentially weighted moving average, with each day weighted ``ewma_decay`` times
    as much as the next. The AR coefficient is the ratio of the lag-2 to the lag-1 autocovariance,
    which is unaffected by uncorrelated daily noise.
    """
    day = F.col("date_prix")
    quotes = latest_valid_quotes(market).select(
        *MARKET_KEY, F.col("prix_kg_fcfa").cast("double").alias("price")
    )
    market_window = Window.partitionBy(*MARKET)
    ordered_window = market_window.orderBy(F.unix_date(day))
    history = materialize(
        quotes.where(day < start)
        .withColumn("swing", F.log("price") - F.avg(F.log("price")).over(market_window))
        .withColumns(
            {
                f"swing_{lag}": F.max("swing").over(
                    ordered_window.rangeBetween(-lag, -lag)
                )
                for lag in (1, 2)
            }
        )
    )
    weekday = F.weekday(day)
    deviation = F.col("swing")
    autocov_lag1, autocov_lag2, *weekday_effects = history.agg(
        *(F.zeroifnull(F.avg(deviation * F.col(f"swing_{lag}"))) for lag in (1, 2)),
        *(
            F.zeroifnull(F.avg(F.when(weekday == day_of_week, deviation)))
            for day_of_week in range(7)
        ),
    ).first()
    ar_coef = (
        min(max(autocov_lag2 / autocov_lag1, 0.0), 1.0) if autocov_lag1 > 0 else 0.0
    )
    weekday_effect = F.get(F.lit(weekday_effects), weekday)

    days_ahead = F.datediff(day, F.lit(start)) + 1
    weight = (1 - ewma_decay) * F.pow(F.lit(ewma_decay), -days_ahead)
    market_stats = (
        history.groupBy(*MARKET)
        .agg(
            F.count("*").alias("history_days"),
            F.avg(F.log("price")).alias("level"),
            F.sum(weight * (deviation - weekday_effect)).alias("current_swing"),
            F.max_by("price", day).alias("last_price"),
        )
        .where(F.col("history_days") >= min_history)
    )
    forecast = F.exp(
        F.col("level")
        + weekday_effect
        + F.col("current_swing") * F.pow(F.lit(ar_coef), days_ahead)
    )
    return (
        for_each_period(
            market_stats, "date_prix", start, start + timedelta(days=horizon_days - 1)
        )
        .join(quotes.where(day >= start), list(MARKET_KEY), "left")
        .select(
            *MARKET_KEY,
            "last_price",
            F.col("price").alias("actual_price"),
            forecast.alias("forecast_price"),
        )
    )


def forecast_temperatures(
    readings: DataFrame, start: datetime, horizon_hours: int = 48, min_history: int = 24
) -> DataFrame:
    """Forecast each region's hourly air temperature from ``start``, alongside the actual hourly mean.

    The forecast is a daily seasonal component shared by all regions, plus the region's mean offset
    from it. Readings where ``is_anomaly`` is true or null are excluded.
    """
    start = as_utc(start)
    valid_df = deduplicate_readings(
        readings.where(~F.col("is_anomaly")), ["temperature_air"], region_key()
    ).dropna()
    hourly = materialize(
        valid_df.groupBy(
            "region_key", time_bucket_start("event_ts", _HOUR).alias("hour_start")
        ).agg(
            F.count("*").alias("readings"),
            F.avg("temperature_air").alias("actual_temperature"),
        )
    )
    history = hourly.where(F.col("hour_start") < start)
    temperature = F.col("actual_temperature")
    hour = F.hour("hour_start")

    def weighted_mean(value):
        return F.sum(F.col("readings") * value) / F.sum("readings")

    region_means = history.groupBy("region_key").agg(
        weighted_mean(temperature).alias("level")
    )
    by_hour = join_per_key_aggregate(history, region_means, ["region_key"]).groupBy(
        hour
    )
    hour_effects = dict(
        by_hour.agg(weighted_mean(temperature - F.col("level"))).take(24)
    )
    seasonality = F.get(
        F.lit([hour_effects.get(hour_of_day, 0.0) for hour_of_day in range(24)]), hour
    )

    region_stats = history.groupBy("region_key").agg(
        F.sum("readings").alias("history"),
        weighted_mean(temperature - seasonality).alias("level"),
    )
    horizon = F.sequence(
        F.lit(start), F.lit(start + (horizon_hours - 1) * _HOUR), F.lit(_HOUR)
    )
    return (
        region_stats.where(F.col("history") >= min_history)
        .withColumn("hour_start", F.explode(horizon))
        .join(hourly, ["region_key", "hour_start"], "left")
        .select(
            "region_key",
            "hour_start",
            temperature,
            (F.col("level") + seasonality).alias("forecast_temperature"),
        )
    )
