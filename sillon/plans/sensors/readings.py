"""Derived measures, latest readings, and weather enrichment for field events."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.functions.numbers import clip_lower, finite
from sillon.functions.regions import region_key
from sillon.operators.keys import join_per_key_aggregate
from sillon.operators.ordering import top_k
from sillon.operators.running import as_of_join
from sillon.schemas import READING_KEY, SENSOR_MEASURES
from sillon.sources.folders import materialize

# Evapotranspiration in millimetres per degree of air temperature and per unit of solar radiation.
EVAPOTRANSPIRATION_TEMP_COEFF = Decimal("0.1")
EVAPOTRANSPIRATION_SOLAR_COEFF = Decimal("0.05")
# Water stress points per millimetre of evapotranspiration in excess of rainfall.
STRESS_PER_MM = Decimal("0.1")

_OUTPUT_COLUMNS = (*READING_KEY, "region", *SENSOR_MEASURES, "is_anomaly")


def deduplicate_readings(
    readings: DataFrame, measures: Sequence[str], *extra_columns: Column | str
) -> DataFrame:
    """Return distinct rows of the reading key, ``extra_columns`` and ``measures``, nulling non-finite measures."""
    return readings.select(
        *READING_KEY, *extra_columns, *(finite(name).alias(name) for name in measures)
    ).distinct()


def with_water_stress(readings: DataFrame) -> DataFrame:
    """Add ``evapotranspiration`` and ``indice_stress_hydrique`` to a batch or streaming DataFrame.

    Both are rounded to two places using decimal arithmetic, so rounding ties are exact. The index is
    computed from the rounded evapotranspiration. Values that overflow the decimal type fall back to
    double, since hundredths are negligible at that magnitude.
    """

    def derive(input_type: str, loss_type: str) -> tuple[Column, Column]:
        temp, solar, rain = (
            finite(name).try_cast(input_type)
            for name in ("temperature_air", "rayonnement_solaire", "pluviometrie")
        )
        water_loss = F.round(
            temp * EVAPOTRANSPIRATION_TEMP_COEFF
            + solar * EVAPOTRANSPIRATION_SOLAR_COEFF,
            2,
        ).cast(loss_type)
        return water_loss.cast("double"), F.round(
            (water_loss - rain) * STRESS_PER_MM, 2
        ).cast("double")

    water_loss, stress = map(
        F.coalesce,
        derive("decimal(33,20)", "decimal(15,2)"),
        derive("double", "double"),
    )
    enriched = readings.withColumns(
        {"evapotranspiration": water_loss, "indice_stress_hydrique": stress}
    )
    return enriched.withColumn(
        "indice_stress_hydrique", clip_lower(F.col("indice_stress_hydrique"), 0.0)
    )


def get_latest_readings(
    readings: DataFrame, count: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the latest ``count`` distinct readings, per ``by`` group if given. ``age`` is 1 for the most recent.

    Deduplicating the full history would shuffle all of it, so timestamps are first hashed into buckets to
    find a cutoff. The maximum timestamps of ``count`` buckets belong to ``count`` distinct readings, so
    older rows can be pruned, leaving only slightly more than ``count`` readings to deduplicate.
    """
    bucket = F.pmod(F.xxhash64("event_ts"), F.lit(4 * max(count, 1)))
    bucket_maxima = top_k(
        readings.groupBy(*by, bucket).agg(F.max("event_ts").alias("top")),
        count,
        order=[F.desc("top")],
        by=by,
    )
    cutoffs = bucket_maxima.where(F.col("rank") == count).select(
        *by, F.col("top").alias("cutoff")
    )
    # Materialize the cutoffs so Spark knows their size up front and can avoid shuffling the readings.
    with_cutoff = (
        join_per_key_aggregate(readings, materialize(cutoffs), by)
        if by
        else readings.withColumn("cutoff", cutoffs.scalar())
    )
    candidates = (
        with_cutoff.where("(event_ts < cutoff) IS NOT TRUE").drop("cutoff").distinct()
    )
    return top_k(
        candidates,
        count,
        order=[F.desc("event_ts"), F.desc("sequence_no")],
        by=by,
        rank="age",
    )


def recent_history(readings: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest ``count`` readings, numbered oldest first. Use ``count=1`` for only the most recent."""
    latest = get_latest_readings(readings.select(*_OUTPUT_COLUMNS), count)
    ranked = top_k(latest, count, order=[F.desc("age")], rank="reading_no")
    return ranked.select(
        "reading_no", (F.col("age") == 1).alias("is_latest"), *_OUTPUT_COLUMNS
    )


def filter_by_region(readings: DataFrame, region: str) -> DataFrame:
    """Filter readings to one region. Matching ignores case, but not accents or whitespace."""
    return readings.where(F.lower("region") == F.lower(F.lit(region)))


def recent_history_by_region(
    readings: DataFrame, count: int = 10, region: str | None = None
) -> DataFrame:
    """Return the latest ``count`` readings per region, or for ``region`` only, numbered oldest first."""
    filtered = (
        readings.dropna(subset="region")
        if region is None
        else filter_by_region(readings, region)
    )
    latest = get_latest_readings(
        filtered.select(region_key(), *_OUTPUT_COLUMNS), count, ["region_key"]
    )
    ranked = top_k(
        latest, count, order=[F.desc("age")], by=["region_key"], rank="reading_no"
    )
    return ranked.select("region_key", "reading_no", *_OUTPUT_COLUMNS)


def buffer_stats(readings: DataFrame, buffer_size: int = 10_000) -> DataFrame:
    """Summarize the latest ``buffer_size`` readings: row count, anomaly count and latest sequence number."""
    return get_latest_readings(
        readings.select(*READING_KEY, "is_anomaly"), buffer_size
    ).agg(
        F.count("*").alias("total_generated_in_buffer"),
        F.count_if("is_anomaly").alias("anomaly_count_in_buffer"),
        F.zeroifnull(F.min_by("sequence_no", "age")).alias("latest_sequence"),
    )


def weather_at_events(
    events: DataFrame, readings: DataFrame, max_age: timedelta = timedelta(hours=6)
) -> DataFrame:
    """As-of join each field event to its region's latest reading, nulling readings older than ``max_age``."""
    event_columns = ("event_id", "parcelle_id", "region", "event_ts")
    measures = ("temperature_air", "humidite_sol", "pluviometrie")
    weather_df = deduplicate_readings(readings, measures, region_key()).select(
        "region_key", F.col("event_ts").alias("reading_ts"), "sequence_no", *measures
    )
    distinct_events = events.select(*event_columns).distinct().select("*", region_key())
    joined = as_of_join(
        distinct_events,
        weather_df,
        on=["region_key"],
        left_time="event_ts",
        right_time="reading_ts",
        name="last",
    )
    fresh_reading = F.when(
        F.col("last.reading_ts") >= F.col("event_ts") - max_age, F.col("last")
    )
    return joined.withColumn("last", fresh_reading).select(*event_columns, "last.*")
