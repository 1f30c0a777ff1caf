"""Disease report analytics: treatment delays, outbreak clusters and affected plot counts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.functions.regions import region_key
from sillon.functions.times import time_bucket_start
from sillon.operators.components import connected_components
from sillon.operators.episodes import bucket_bounds, with_episode_start
from sillon.operators.keys import join_per_key_aggregate
from sillon.operators.running import as_of_join
from sillon.sources.folders import materialize

TREATMENTS = ("traitement_fongicide", "traitement_biologique")

_DISEASE_GROUP_KEY = ("region", "culture", "type_maladie")


def treatment_delays(events: DataFrame) -> DataFrame:
    """Join each disease report to the first treatment on its plot at or after the report time, if any."""
    plot_events = events.dropna(subset="parcelle_id")
    report_cols = ("event_id", "parcelle_id", "type_maladie")
    reports = plot_events.where("presence_maladie").select(
        *report_cols, F.col("event_ts").alias("reported_at")
    )
    treatments = plot_events.where(
        F.col("intervention_humaine").isin(*TREATMENTS)
    ).select("parcelle_id", "event_ts")
    joined_df = as_of_join(
        reports.distinct(),
        treatments.distinct(),
        on=["parcelle_id"],
        left_time="reported_at",
        right_time="event_ts",
        name="treatment",
        forward=True,
    )
    return joined_df.selectExpr(
        *reports.columns,
        "treatment.event_ts AS treated_at",
        "(unix_micros(treatment.event_ts) - unix_micros(reported_at)) div 1000000 AS delay_seconds",
    )


def outbreaks(events: DataFrame, max_gap: timedelta = timedelta(hours=24)) -> DataFrame:
    """Group plots transitively linked by reports of the same disease, crop and region at most ``max_gap`` apart.

    Reports are sessionised into episodes, and all plots in an episode belong to the same connected
    component. Each plot therefore needs only an edge to the episode's hub plot, avoiding pairwise edges.
    """
    reports = (
        events.where("presence_maladie")
        .select("event_id", "parcelle_id", *_DISEASE_GROUP_KEY, "event_ts")
        .dropna()
    )
    bucket_key = [*_DISEASE_GROUP_KEY, "slot"]
    plot_buckets = materialize(
        reports.distinct()
        .groupBy(
            "parcelle_id",
            *_DISEASE_GROUP_KEY,
            time_bucket_start("event_ts", max_gap).alias("slot"),
        )
        .agg(*bucket_bounds("event_ts"), F.count("*").alias("reports"))
    )
    buckets = plot_buckets.groupBy(bucket_key).agg(
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.min("parcelle_id").alias("hub"),
    )
    hubs = with_episode_start(buckets, by=_DISEASE_GROUP_KEY, gap=max_gap).select(
        *bucket_key,
        F.min("hub")
        .over(Window.partitionBy(*_DISEASE_GROUP_KEY, "episode_start"))
        .alias("hub"),
    )
    components = connected_components(
        join_per_key_aggregate(plot_buckets, hubs, bucket_key, "inner").select(
            "parcelle_id", "hub"
        )
    )

    plots = (
        plot_buckets.groupBy("parcelle_id")
        .agg(
            F.min("first_ts").alias("first_ts"), F.sum("reports").alias("report_count")
        )
        .join(components, F.col("parcelle_id") == F.col("node"), "left")
        .withColumn("outbreak_id", F.coalesce("component", "parcelle_id"))
    )
    outbreak_stats = plots.groupBy("outbreak_id").agg(
        F.count("*").alias("outbreak_plots"), F.min("first_ts").alias("outbreak_start")
    )
    return join_per_key_aggregate(plots, outbreak_stats, ["outbreak_id"]).select(
        "parcelle_id", *outbreak_stats.columns, "report_count"
    )


def estimate_diseased_plot_counts(
    events: DataFrame, window_days: int = 7, sketch_bits: int = 15
) -> DataFrame:
    """Estimate the distinct count of diseased plots per region, daily and over the trailing ``window_days``.

    Each region-day is one HyperLogLog sketch, with a standard error near 0.6% at 15 bits. The rolling
    count merges daily sketches, so reports are scanned once and plot IDs are never shuffled.
    """
    daily_sketches = (
        events.where("presence_maladie")
        .dropna(subset=["region", "parcelle_id"])
        .groupBy(region_key(), F.to_date("event_ts").alias("report_date"))
        .agg(
            F.count("*").alias("report_rows"),
            F.hll_sketch_agg(F.xxhash64("parcelle_id"), sketch_bits).alias("plots"),
        )
    )
    window = (
        Window.partitionBy("region_key")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return daily_sketches.withColumns(
        {
            "plots_day": F.hll_sketch_estimate("plots"),
            "plots_week": F.hll_sketch_estimate(F.hll_union_agg("plots").over(window)),
        }
    ).drop("plots")
