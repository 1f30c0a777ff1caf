"""Operators for duplicate keys. All use partial aggregation before the shuffle to tolerate key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.sources.folders import materialize


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_col: str = "id"
) -> DataFrame:
    """Return the row with the highest ``version_col`` for each key. Versions must be unique within a key."""
    value_cols = [name for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(
        *(
            F.expr(f"max_by(`{name}`, `{version_col}`) AS `{name}`")
            for name in value_cols
        )
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``row_count``. Nulls are grouped together."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def join_per_key_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key. Null keys match, as they do in ``groupBy``.

    Use this instead of a window partitioned by the key, which would send all of a key's rows to one task.
    A plain equi-join has the same skew because it reuses the aggregate's partitioning. The null-safe
    condition forces a separate shuffle, whose skewed partitions adaptive query execution can split.
    """
    key_aliases = {key: f"_key_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(agg_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )


def flag_duplicate_keys(df: DataFrame, keys: Sequence[str], flag_col: str) -> DataFrame:
    """Add the boolean column ``flag_col``, true for every row whose key occurs more than once.

    The duplicate keys are materialized first, so Spark can broadcast them if small and avoid shuffling ``df``.
    """
    duplicates = materialize(
        find_duplicate_keys(df, keys).select(*keys, F.lit(True).alias(flag_col))
    )
    return join_per_key_aggregate(df, duplicates, keys).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )
