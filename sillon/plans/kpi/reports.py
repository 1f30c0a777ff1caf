"""KPI reports for field teams and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.operators.keys import join_per_key_aggregate
from sillon.operators.ordering import top_k
from sillon.plans.kpi.indicators import CRITICAL, PRIORITIES


def priority_periods(kpi: DataFrame) -> DataFrame:
    """Return the periods of consecutive days over which a plot's most severe daily priority is unchanged.

    Rows are first aggregated to one per plot and day, so window partitions are bounded by the number of days.
    """
    priorities_by_severity = F.lit(list(PRIORITIES))
    daily_levels = kpi.groupBy("parcelle_id", "date_obs").agg(
        F.min(F.array_position(priorities_by_severity, F.col("priorite_intervention")))
        .cast("int")
        .alias("level")
    )
    # Gaps and islands: date minus row number is constant across consecutive days at the same level.
    row_number = F.row_number().over(
        Window.partitionBy("parcelle_id").orderBy("level", "date_obs")
    )
    periods = (
        daily_levels.withColumn("run", F.unix_date("date_obs") - row_number)
        .groupBy("parcelle_id", "level", "run")
        .agg(F.min("date_obs").alias("start_date"), F.max("date_obs").alias("end_date"))
        .withColumn(
            "priorite_intervention",
            F.element_at(priorities_by_severity, F.col("level")),
        )
    )
    plot_window = Window.partitionBy("parcelle_id").orderBy("start_date")
    return periods.select(
        "parcelle_id",
        "start_date",
        "end_date",
        "priorite_intervention",
        (F.datediff("end_date", "start_date") + 1).alias("day_count"),
        F.lag("priorite_intervention").over(plot_window).alias("previous_priority"),
        F.lead("start_date").over(plot_window).isNull().alias("is_latest"),
    )


def visit_worklist(kpi: DataFrame, max_visits: int = 10) -> DataFrame:
    """Return the top critical plots to visit per day and region, ranked by highest risk, then lowest margin."""
    group_keys = ["date_obs", "region"]
    risk = F.col("risque_global_score")
    margin = F.col("marge_estimee_fcfa")
    nulls_last_sentinel = F.lit(float("inf"))
    # Structs compare field by field, so the minimum is the most urgent row.
    urgency = F.struct(
        F.coalesce(-risk, nulls_last_sentinel).alias("risk_order"),
        F.coalesce(margin, nulls_last_sentinel).alias("margin_order"),
        "parcelle_id",
        "culture",
        risk,
        margin,
    )
    critical_rows = kpi.where(F.col("priorite_intervention") == CRITICAL)
    plots = critical_rows.groupBy(*group_keys, "parcelle_id").agg(
        F.min(urgency).alias("urgency")
    )
    plot_counts = plots.groupBy(*group_keys).agg(
        F.count("urgency").alias("critical_plots")
    )
    top_plots = top_k(
        plots, max_visits, order=["urgency"], by=group_keys, rank="visit_rank"
    )
    output_fields = (
        "parcelle_id",
        "culture",
        "risque_global_score",
        "marge_estimee_fcfa",
    )
    return join_per_key_aggregate(top_plots, plot_counts, group_keys).select(
        *group_keys,
        "visit_rank",
        *(f"urgency.{name}" for name in output_fields),
        "critical_plots",
    )


def weekly_cube(kpi: DataFrame) -> DataFrame:
    """Aggregate weekly KPIs by region and crop, with all subtotals and exact distinct plot counts.

    Daily rows are pre-aggregated by plot and week before the grouping sets expand them. The plot ID stays in
    the grouping key until the final aggregation, so a large region's distinct counts are distributed across tasks.
    """
    partial_aggs = {
        "rows": F.count("*"),
        "critical_rows": F.count_if(F.col("priorite_intervention") == CRITICAL),
        "margin": F.sum("marge_estimee_fcfa"),
        "margins": F.count("marge_estimee_fcfa"),
        "risk": F.sum("risque_global_score"),
        "risks": F.count("risque_global_score"),
    }
    plot_week_keys = ["week_start", "parcelle_id"]
    weekly_plot_totals = (
        kpi.withColumn("week_start", F.trunc("date_obs", "week"))
        .groupBy(*plot_week_keys, "region", "culture")
        .agg(*(expr.alias(name) for name, expr in partial_aggs.items()))
    )
    grouping_sets = {
        "region_culture": ["region", "culture"],
        "region": ["region"],
        "culture": ["culture"],
        "all": [],
    }
    plot_cube = weekly_plot_totals.groupingSets(
        [plot_week_keys + columns for columns in grouping_sets.values()],
        *plot_week_keys,
        "region",
        "culture",
    ).agg(
        F.grouping_id().cast("int").alias("level"),
        *(F.sum(name).alias(name) for name in partial_aggs),
    )
    cube_level = F.get(F.lit(list(grouping_sets)), F.col("level")).alias("cube_level")
    return plot_cube.groupBy("week_start", cube_level, "region", "culture").agg(
        F.sum("rows").alias("kpi_rows"),
        F.count("parcelle_id").alias("plot_count"),
        F.count_if(F.col("critical_rows") > 0).alias("critical_plots"),
        F.try_divide(F.sum("margin"), F.sum("margins")).alias("mean_margin"),
        F.try_divide(F.sum("risk"), F.sum("risks")).alias("mean_risk"),
    )
