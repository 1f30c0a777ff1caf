"""Live views of the sensor stream. State is keyed by region and time window to limit skew from high-volume regions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.functions.numbers import finite
from sillon.functions.regions import region_key, restore_accents
from sillon.operators.episodes import bucket_bounds, with_episode_start
from sillon.schemas import READING_KEY, TEXT
from sillon.streaming.jobs import StreamJob
from sillon.streaming.rules import HEAT_THRESHOLD, SENSOR_DETECTOR, apply_detector
from sillon.streaming.views import (
    LiveView,
    event_window,
    start_live_view,
    deduplicate_stream,
)

_REGION_WINDOW_KEY = ("region_key", "window")


def hourly_conditions(readings: DataFrame, job: StreamJob) -> LiveView:
    """Aggregate weather and soil metrics by region and hour."""
    measures = (
        finite(name).alias(name)
        for name in ("temperature_air", "humidite_sol", "pluviometrie")
    )
    hourly_df = (
        deduplicate_stream(
            readings.select(*READING_KEY, region_key(), "is_anomaly", *measures),
            READING_KEY,
            job,
        )
        .groupBy("region_key", event_window(timedelta(hours=1)))
        .agg(
            F.col("window.start").alias("hour_start"),
            F.count("*").alias("readings"),
            F.count_if("is_anomaly").alias("flagged_readings"),
            F.avg("temperature_air").alias("mean_temperature"),
            F.max("temperature_air").alias("max_temperature"),
            F.min("humidite_sol").alias("min_soil_moisture"),
            F.avg("pluviometrie").alias("mean_rain"),
        )
    )
    return start_live_view(hourly_df.drop("window"), ["region_key", "hour_start"], job)


def heat_episodes(
    readings: DataFrame,
    job: StreamJob,
    above: float = HEAT_THRESHOLD,
    gap: timedelta = timedelta(minutes=60),
) -> LiveView:
    """Sessionize each region's high-temperature readings into episodes with at most ``gap`` between readings.

    The stream stores one aggregate per time bucket, and buckets are merged into episodes at read
    time. A late reading can therefore merge two episodes without requiring a retraction.
    """
    high_temp_df = readings.where(
        (finite("temperature_air") > above) & F.col("region").isNotNull()
    )
    buckets_df = (
        deduplicate_stream(
            high_temp_df.select(*READING_KEY, region_key(), "temperature_air"),
            READING_KEY,
            job,
        )
        .groupBy("region_key", event_window(gap))
        .agg(
            *bucket_bounds("event_ts"),
            F.count("*").alias("readings"),
            F.max("temperature_air").alias("peak"),
        )
    )

    def build_episodes(stored_df: DataFrame) -> DataFrame:
        return (
            with_episode_start(stored_df, by=["region_key"], gap=gap)
            .groupBy("region_key", F.col("episode_start").alias("started_at"))
            .agg(
                F.max("last_ts").alias("ended_at"),
                F.sum("readings").alias("hot_readings"),
                F.max("peak").alias("peak_temperature"),
            )
        )

    return start_live_view(buckets_df, _REGION_WINDOW_KEY, job, build_episodes)


def silences(
    readings: DataFrame, job: StreamJob, longer_than: timedelta = timedelta(hours=2)
) -> LiveView:
    """Detect gaps in each region's readings that exceed ``longer_than``.

    An ongoing gap is measured against the latest reading across all regions and has a null end.
    No such gap fits inside a bucket of size ``longer_than``, so only each bucket's first and last
    timestamps are stored.
    """
    buckets_df = (
        job.with_watermark(readings.where(F.col("region").isNotNull()), "event_ts")
        .groupBy(region_key(F.trim("region")), event_window(longer_than))
        .agg(*bucket_bounds("event_ts"))
    )

    def find_gaps(stored_df: DataFrame) -> DataFrame:
        latest_ts = stored_df.agg(F.max("last_ts")).scalar()
        next_ts = F.lead("first_ts").over(
            Window.partitionBy("region_key").orderBy("first_ts")
        )
        gaps_df = stored_df.select(
            "region_key",
            F.col("last_ts").alias("silent_from"),
            next_ts.alias("silent_until"),
        )
        return gaps_df.where(
            F.coalesce("silent_until", latest_ts) > F.col("silent_from") + longer_than
        )

    return start_live_view(buckets_df, _REGION_WINDOW_KEY, job, find_gaps)


def zone_alert_counts(
    records: DataFrame, regions: DataFrame, job: StreamJob
) -> LiveView:
    """Count alerts from the raw sensor topic by agro-ecological zone, day and rule. Unknown regions get a null zone."""
    evaluated_df = apply_detector(records, SENSOR_DETECTOR, region=TEXT)
    alerts_df = evaluated_df.select(
        "record_ts", "region", F.explode("reasons").alias("reason")
    )
    counts_df = (
        job.with_watermark(alerts_df, "record_ts")
        .withColumn("nom_region", restore_accents(F.col("region")))
        .join(
            regions.select("nom_region", "zone_agro_ecologique"), "nom_region", "left"
        )
        .groupBy(
            "zone_agro_ecologique",
            event_window(timedelta(days=1), time="record_ts"),
            "reason",
        )
        .agg(F.count("*").alias("alerts"), F.max("record_ts").alias("last_record_ts"))
        .withColumn("window", F.to_date("window.start"))
        .withColumnRenamed("window", "alert_date")
    )
    return start_live_view(
        counts_df, ["zone_agro_ecologique", "alert_date", "reason"], job
    )
