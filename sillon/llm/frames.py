"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

DOC_ID = ("doc_id",)

_BUCKETS_PER_HALVING = 16


def sanitize_text(column: str | Column = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    text = F.col(column) if isinstance(column, str) else column
    return F.make_valid_utf8(F.coalesce(text.cast("string"), F.lit("")))


def pack_columns(names: Sequence[str], alias: str = "carried") -> Column:
    """Pack columns into a struct to avoid name collisions with an operator's own columns."""
    return F.struct(
        *(F.col("`" + name.replace("`", "``") + "`") for name in names)
    ).alias(alias)


def unpack_columns(df: DataFrame, *result_cols: str) -> DataFrame:
    """Select the packed columns followed by ``result_cols``, which replace packed columns of the same name."""
    reserved = {name.lower() for name in result_cols}
    names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in reserved
    ]
    return df.select(
        *(F.col("carried")[name].alias(name) for name in names), *result_cols
    )


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would re-evaluate it per element in array functions."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def index_range(count: Column) -> Column:
    """Return the array 0, 1, ... ``count`` - 1, or an empty array if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), (count - 1).cast("int"))).otherwise(
        F.array().cast("array<int>")
    )


def group_count(df: DataFrame, size: Column, group_size: int) -> int:
    """Return the number of groups of about ``group_size`` needed for the rows, with at least one per core."""
    total = df.agg(F.sum(size)).first()[0] or 0
    return max(-(-total // group_size), df.sparkSession.sparkContext.defaultParallelism)


def group_one_per_partition(
    df: DataFrame, group_col: str, num_groups: int
) -> GroupedData:
    """Group by an integer ``group_col`` below ``num_groups``, one group per partition to avoid hash partition skew."""
    return df.repartitionById(num_groups, F.col(group_col)).groupBy(group_col)


def bounded_sample(
    df: DataFrame,
    key: Column,
    size: Column,
    max_size: int,
    by: str | None = None,
    max_groups: int = 1,
) -> DataFrame:
    """Sample training rows whose total ``size`` is at most ``max_size``, per value of ``by`` if given.

    All rows are kept if they fit. Otherwise they are hashed by ``key`` into buckets, each about 4% larger than
    the previous one, and buckets are selected until the next would exceed the limit. The sample is independent
    of row order and partitioning. Rows larger than ``max_size`` are always excluded. Raises ``ValueError`` if
    ``by`` has more than ``max_groups`` values.
    """
    bucket = F.floor(
        F.log2(F.shiftrightunsigned(F.xxhash64(key), 11) + 1) * _BUCKETS_PER_HALVING
    )
    group = F.col(by) if by else F.lit("all")
    eligible_df = df.where(group.isNotNull() & (size <= max_size))
    buckets_df = eligible_df.groupBy(group.alias("group"), bucket.alias("lot")).agg(
        F.sum(size).alias("size")
    )
    cumulative_df = buckets_df.withColumn(
        "total", F.sum("size").over(Window.partitionBy("group").orderBy("lot"))
    )
    cutoffs_df = (
        cumulative_df.where(F.col("total") <= max_size)
        .groupBy("group")
        .agg(F.max("lot"))
        .orderBy("group")
    )
    cutoffs = cutoffs_df.take(max_groups + 1)
    if len(cutoffs) > max_groups:
        raise ValueError(f"{by} has more than {max_groups} values")
    if not cutoffs:
        return df.limit(0)
    return eligible_df.where(
        bucket
        <= F.create_map(*(F.lit(value) for pair in cutoffs for value in pair))[group]
    )
