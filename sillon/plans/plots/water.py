"""Join the daily farm table with field events to compare water requirements against irrigation."""

from __future__ import annotations

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from sillon.functions.numbers import finite
from sillon.operators.keys import latest_per_key
from sillon.schemas import FARM_KEY

_MILLIMETRE_TYPE = "decimal(18,2)"


def _group_by_plot_day(events: DataFrame, *columns: str) -> GroupedData:
    plot_events = events.dropna(subset="parcelle_id").select(
        "event_id", "parcelle_id", F.to_date("event_ts").alias("date_obs"), *columns
    )
    return plot_events.distinct().groupBy(*FARM_KEY)


def daily_activity(farm: DataFrame, events: DataFrame) -> DataFrame:
    """Full outer join the latest farm estimates with aggregated field events on plot and day."""
    estimate_cols = ("besoin_eau_estime_mm", "risque_maladie_score")
    event_totals = _group_by_plot_day(
        events, "presence_maladie", "dose_irrigation_mm", "engrais_applique_kg"
    ).agg(
        F.count("*").alias("event_count"),
        F.count_if("presence_maladie").alias("sick_events"),
        F.sum(finite("dose_irrigation_mm")).alias("irrigation_mm"),
        F.sum(finite("engrais_applique_kg")).alias("fertiliser_kg"),
    )
    source = (
        F.when(F.col("id").isNull(), "field")
        .when(F.col("event_count").isNull(), "farm")
        .otherwise("both")
    )
    return (
        latest_per_key(farm, FARM_KEY)
        .join(event_totals, list(FARM_KEY), "full")
        .select(
            "parcelle_id",
            F.col("date_obs").alias("activity_date"),
            source.alias("found_in"),
            *estimate_cols,
            *(
                F.zeroifnull(name).alias(name)
                for name in event_totals.columns
                if name not in FARM_KEY
            ),
        )
    )


def water_deficit(farm: DataFrame, events: DataFrame) -> DataFrame:
    """Compute each plot's cumulative water deficit by day over the date range of the field events.

    Surplus water does not carry over, so the deficit is a running sum clamped at zero. This equals the
    unclamped running sum minus its running minimum (capped at zero), so no iteration is needed. A daily
    irrigation total that overflows its decimal type is returned as null and resets the deficit to zero.
    """
    day = F.col("date_obs")
    dose = finite("dose_irrigation_mm")
    date_range = events.agg(
        F.array(F.to_date(F.min("event_ts")), F.to_date(F.max("event_ts")))
    ).scalar()
    requirements = latest_per_key(
        farm.where(day.between(date_range[0], date_range[1])), FARM_KEY
    )
    irrigation = _group_by_plot_day(events, "dose_irrigation_mm").agg(
        F.sum(
            F.when(dose > 0, F.coalesce(dose.try_cast(_MILLIMETRE_TYPE), F.lit(10**16)))
        ).alias("given")
    )
    daily_df = requirements.join(irrigation, list(FARM_KEY), "full").select(
        "parcelle_id",
        day.alias("balance_date"),
        F.greatest("besoin_eau_estime_mm", F.lit(0))
        .cast(_MILLIMETRE_TYPE)
        .alias("need_mm"),
        F.zeroifnull("given").alias("irrigation_mm"),
    )
    running_window = Window.partitionBy("parcelle_id").orderBy("balance_date")
    running_min = F.least(F.min("balance").over(running_window), F.lit(0))
    balances = daily_df.withColumn(
        "balance", F.sum(F.col("need_mm") - F.col("irrigation_mm")).over(running_window)
    )
    deficits = balances.select(
        *daily_df.columns,
        (F.col("balance") - running_min).cast(_MILLIMETRE_TYPE).alias("deficit_mm"),
    )
    return deficits.withColumn(
        "irrigation_mm", F.col("irrigation_mm").try_cast(_MILLIMETRE_TYPE)
    )
