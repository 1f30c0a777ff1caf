"""Season costs, revenue and peer ranking for each plot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.operators.keys import latest_per_key, join_per_key_aggregate
from sillon.operators.running import with_running_aggregates
from sillon.schemas import FARM_KEY
from sillon.sources.folders import materialize

_PEER_GROUP_KEY = ("region", "culture")


def season_economics(farm: DataFrame, bucket_width_fcfa: int = 10_000) -> DataFrame:
    """Sum costs and revenue per plot, region and crop, and rank plots by net income within each region and crop.

    Only the latest record per plot-day is used, and only if both amounts are non-null and non-negative.
    One crop can dominate a region and skew a partition, so ranks are computed over distinct net values
    in buckets of ``bucket_width_fcfa``.
    """
    cost = F.col("cout_journalier_fcfa")
    revenue = F.col("revenu_estime_fcfa")
    plot_totals = materialize(
        latest_per_key(farm, FARM_KEY)
        .where((cost >= 0) & (revenue >= 0))
        .groupBy("parcelle_id", *_PEER_GROUP_KEY)
        .agg(
            F.count("*").alias("day_count"),
            F.min("date_obs").alias("first_day"),
            F.max("date_obs").alias("last_day"),
            F.sum(cost).alias("total_cost"),
            F.sum(revenue).alias("total_revenue"),
            (F.sum(revenue) - F.sum(cost)).cast("decimal(22,2)").alias("net_fcfa"),
        )
    )
    rank_offsets = with_running_aggregates(
        plot_totals.groupBy(*_PEER_GROUP_KEY, "net_fcfa").count(),
        {"ahead": (F.sum, F.col("count"))},
        by=_PEER_GROUP_KEY,
        block=F.floor(-F.col("net_fcfa") / bucket_width_fcfa).cast("long"),
        order=[F.desc("net_fcfa")],
        include_own_row=False,
    )
    peer_counts = plot_totals.groupBy(*_PEER_GROUP_KEY).agg(
        F.count("*").alias("peer_count")
    )
    ranked = join_per_key_aggregate(
        join_per_key_aggregate(
            plot_totals, rank_offsets, [*_PEER_GROUP_KEY, "net_fcfa"]
        ),
        peer_counts,
        _PEER_GROUP_KEY,
    )
    return ranked.select(
        *plot_totals.columns,
        "peer_count",
        (F.zeroifnull("ahead") + 1).alias("peer_rank"),
    )
