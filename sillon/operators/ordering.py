"""Top-k and row numbering without moving a whole table or a large group into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.sources.folders import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame, k: int, *, order: Order, by: Sequence[str] = (), rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows in ``order``, per ``by`` group if given, with a 1-based ``rank`` column.

    Each input partition emits at most ``k`` rows per group. Returns no rows if ``k <= 0``.
    """

    def rank_and_limit(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order)
        )
        return candidates.withColumn(rank, row_number).where(F.col(rank) <= k)

    if not by:
        return rank_and_limit(df.orderBy(*order).limit(max(k, 0)))
    # Up to this threshold, Spark automatically applies the limit to each partition before the shuffle.
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = rank_and_limit(
            df.withColumn("_part", F.spark_partition_id()), "_part", *by
        ).drop("_part")
    return rank_and_limit(df, *by)


@dataclass(frozen=True)
class SortedRows:
    """Range-partitioned, sorted and materialized rows, with each partition's files written by one task.

    Range boundaries are sampled, so the rows must be materialized to stay consistent across reads.
    """

    placed: DataFrame

    @classmethod
    def of(cls, df: DataFrame, order: Order) -> SortedRows:
        sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
        position_cols = {
            "_range": F.spark_partition_id(),
            "_place": F.monotonically_increasing_id(),
        }
        return cls(materialize(sorted_df.withColumns(position_cols)))

    def files(self) -> list[str]:
        """Return the Parquet file URIs in row order."""
        uris = map(unquote, self.placed.inputFiles())
        return sorted(
            uris,
            key=lambda uri: (int(uri.rpartition("/")[2].split("-")[1]), len(uri), uri),
        )

    def numbered(self, output_col: str) -> DataFrame:
        """Add a global 1-based row number: the position within the partition plus the sizes of preceding partitions."""
        # One row per shuffle partition, regardless of data size.
        ranges = self.placed.groupBy("_range").agg(
            F.count("*").alias("size"), F.min("_place").alias("first_place")
        )
        rows_before = F.sum("size").over(Window.orderBy("_range")) - F.col("size")
        offsets = ranges.select(
            "_range", (rows_before + 1 - F.col("first_place")).alias("_shift")
        )
        numbered = self.placed.join(F.broadcast(offsets), "_range").withColumn(
            output_col, F.col("_place") + F.col("_shift")
        )
        return numbered.drop("_range", "_place", "_shift")


def with_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add consecutive 1-based row numbers following ``order``, which must have no ties."""
    return SortedRows.of(df, order).numbered(output_col)
