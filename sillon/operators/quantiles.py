"""Exact quantiles of groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.functions.numbers import any_of
from sillon.operators.keys import join_per_key_aggregate
from sillon.operators.running import block_index


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    percentiles: Mapping[str, int],
    *,
    by: Sequence[str],
    bin_width: int,
) -> DataFrame:
    """Compute exact nearest-rank percentiles of the integer column ``value_col`` for each group.

    ``percentiles`` maps output column names to percentiles from 1 to 100. A histogram locates the bin
    containing each target rank, and only values in those bins are ranked; a bin has at most ``bin_width``
    distinct values. Nulls are ignored, and groups with only nulls are omitted.
    """
    values = df.where(F.col(value_col).isNotNull()).select(
        *by, value_col, block_index(value_col, bin_width).alias("bin")
    )

    def reaches_percentile(count_col: str, percentile: int):
        return F.col(count_col) * 100 >= F.col("total") * percentile

    group_window = Window.partitionBy(*by)
    cumulative_count = F.sum("count").over(group_window.orderBy("bin"))
    bins = (
        values.groupBy(*by, "bin")
        .count()
        .withColumns(
            {"total": F.sum("count").over(group_window), "through": cumulative_count}
        )
        .withColumn("below", F.col("through") - F.col("count"))
    )
    target_bins = bins.where(
        any_of(
            reaches_percentile("through", p) & ~reaches_percentile("below", p)
            for p in percentiles.values()
        )
    )

    rank_in_bin = F.sum("count").over(Window.partitionBy(*by, "bin").orderBy(value_col))
    ranked = (
        join_per_key_aggregate(
            values,
            target_bins.select(*by, "bin", "total", "below"),
            [*by, "bin"],
            "inner",
        )
        .groupBy(*by, "bin", "total", "below", value_col)
        .count()
        .withColumn("rank", F.col("below") + rank_in_bin)
    )
    return ranked.groupBy(*by).agg(
        *(
            F.min(F.when(reaches_percentile("rank", p), F.col(value_col))).alias(name)
            for name, p in percentiles.items()
        )
    )
