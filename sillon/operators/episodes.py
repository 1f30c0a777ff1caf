"""Sessionize events into episodes, in which consecutive events are at most a given gap apart.

Time is split into buckets as wide as the gap. Events in the same bucket always share an episode,
so only each bucket's first and last timestamps matter. The window therefore processes at most one
row per time bucket, regardless of how many events a group has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.functions.times import to_microseconds


def bucket_bounds(time_col: str) -> list[Column]:
    """Return aggregate expressions for a bucket's ``first_ts`` and ``last_ts``."""
    return [F.min(time_col).alias("first_ts"), F.max(time_col).alias("last_ts")]


def with_episode_start(
    buckets: DataFrame, *, by: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``episode_start``. Buckets must have the ``bucket_bounds`` columns and be no wider than ``gap``."""
    window = Window.partitionBy(*by).orderBy("first_ts")
    idle_micros = F.unix_micros("first_ts") - F.unix_micros(
        F.lag("last_ts").over(window)
    )
    is_new_episode = F.coalesce(idle_micros > to_microseconds(gap), F.lit(True))
    return buckets.withColumn(
        "episode_start", F.when(is_new_episode, F.col("first_ts"))
    ).withColumn("episode_start", F.max("episode_start").over(window))
