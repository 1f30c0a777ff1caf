"""Union DataFrames and expand rows over calendar periods."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame], *, pad: bool = False) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. With ``pad``, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=pad), dfs)


def for_each_period(
    members: DataFrame, name: str, first: int | date, last: int | date
) -> DataFrame:
    """Explode each row into one row per year or day from ``first`` to ``last``, inclusive."""
    if first > last:
        raise ValueError(f"the period starts at {first}, after its end at {last}")
    return members.withColumn(name, F.explode(F.sequence(F.lit(first), F.lit(last))))
