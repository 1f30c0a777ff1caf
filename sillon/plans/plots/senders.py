"""Heavy-hitter detection for plots in the field event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_frequent_plots(events: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Return the plots whose share of events with a non-null plot ID exceeds ``min_support``.

    A frequent-items summary (Karp, Shenker and Papadimitriou) yields at most ``2 / min_support`` candidates
    with no false negatives. A second scan counts only those candidates, which avoids shuffling all plot IDs.
    """
    plot_ids = events.select("parcelle_id").dropna()
    (candidates,) = plot_ids.freqItems(["parcelle_id"], support=min_support / 2).first()
    plot_id = F.col("parcelle_id")
    # Non-candidate plots are grouped under a null key, which only contributes to the total.
    counts = plot_ids.groupBy(
        F.when(plot_id.isin(candidates), plot_id).alias("parcelle_id")
    ).agg(F.count("*").alias("estimated_rows"))
    with_total = counts.withColumn(
        "total_rows", F.sum("estimated_rows").over(Window.partitionBy())
    )
    return with_total.where(
        plot_id.isNotNull()
        & (F.col("estimated_rows") > min_support * F.col("total_rows"))
    )
