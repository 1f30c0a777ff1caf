"""Running aggregates and as-of joins over groups of any size.

A window partitioned by region or plot sends all rows of a hot key to a single task. These operators
split each group into ordered blocks. Each block is aggregated before the shuffle, a window over those
results gives each block its prefix aggregate, and the blocks are then scanned independently.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.functions.times import to_microseconds
from sillon.operators.keys import join_per_key_aggregate

RunningAggregate = tuple[Callable[[str], Column], Column]


def block_index(position: Column | str, block_size: int) -> Column:
    """Return the index of the block of width ``block_size`` that contains an integer position."""
    return F.call_function("div", position, F.lit(block_size))


def with_running_aggregates(
    df: DataFrame,
    aggs: Mapping[str, RunningAggregate],
    *,
    by: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    include_own_row: bool = True,
) -> DataFrame:
    """Add one running aggregate per entry in ``aggs``, within each ``by`` group.

    Each entry is ``(F.sum | F.max | F.min, value)``; nulls are ignored. The running ``max`` of a struct
    that starts with the sort columns gives the latest value so far. ``block`` must be non-decreasing in
    ``order``. ``df`` is evaluated twice, so materialize it first if it is expensive to compute.
    """
    df = df.withColumns(
        {"_block": block, **{name: value for name, (_, value) in aggs.items()}}
    )
    block_aggs = df.groupBy(*by, "_block").agg(
        *(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items())
    )
    prefix_window = (
        Window.partitionBy(*by)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = block_aggs.withColumns(
        {name: agg_fn(name).over(prefix_window) for name, (agg_fn, _) in aggs.items()}
    )

    # Seed each block with an extra row holding the aggregates of all preceding blocks.
    seeded = df.withColumn("_is_data", F.lit(True)).unionByName(
        seed_rows.withColumn("_is_data", F.lit(False)), allowMissingColumns=True
    )
    running_window = (
        Window.partitionBy(*by, "_block")
        .orderBy("_is_data", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_own_row else -1)
    )
    result = seeded.withColumns(
        {name: agg_fn(name).over(running_window) for name, (agg_fn, _) in aggs.items()}
    )
    return result.where("_is_data").drop("_block", "_is_data")


def _aggregate_as_of_probes(
    probes: DataFrame,
    events: DataFrame,
    aggs: Mapping[str, RunningAggregate],
    on: Sequence[str],
    block: timedelta,
) -> DataFrame:
    """For each probe row, compute ``aggs`` over the events with the same key at or before its ``_at``."""
    combined = probes.withColumn("_is_probe", F.lit(True)).unionByName(
        events.dropna(subset=[*on, "_at"]).withColumn("_is_probe", F.lit(False)),
        allowMissingColumns=True,
    )
    event_aggs = {
        name: (agg_fn, F.when(~F.col("_is_probe"), value))
        for name, (agg_fn, value) in aggs.items()
    }
    result = with_running_aggregates(
        combined,
        event_aggs,
        by=on,
        block=block_index("_at", to_microseconds(block)),
        order=["_at", "_is_probe"],
    )
    return result.where("_is_probe")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    *,
    on: Sequence[str],
    left_time: str,
    right_time: str,
    name: str,
    forward: bool = False,
    block: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Join each left row to the latest right row at or before its timestamp, as the struct column ``name``.

    With ``forward``, match the earliest right row at or after that timestamp. Null keys never match.
    Timestamp ties are broken by taking the greatest right row, compared in column order.

    Avoids a range join by unioning both sides in time order and forward-filling the nearest right row.
    Each distinct key and timestamp is looked up once, so repeated left timestamps do not skew a block.
    """
    direction = -1 if forward else 1
    right_struct = F.struct(*(column for column in right.columns if column not in on))
    probes = (
        left.select(*on, left_time)
        .distinct()
        .withColumn("_at", direction * F.unix_micros(left_time))
    )
    candidates = right.select(
        *on,
        (direction * F.unix_micros(right_time)).alias("_at"),
        right_struct.alias("_offer"),
    )
    matches = _aggregate_as_of_probes(
        probes, candidates, {"_nearest": (F.max, F.struct("_at", "_offer"))}, on, block
    )
    return join_per_key_aggregate(
        left,
        matches.select(*on, left_time, F.col("_nearest._offer").alias(name)),
        [*on, left_time],
    )


def trailing_count(
    left: DataFrame,
    right: DataFrame,
    *,
    on: Sequence[str],
    time: str,
    span: timedelta,
    block: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """For each left row, count the matching right rows in the inclusive window ``[time - span, time]``.

    Adds ``match_count`` and ``last_match_at``. The count is the difference between the running totals at the
    window boundaries, so its cost does not grow with the number of matches. Null keys never match.
    """
    ts_micros = F.unix_micros(time)
    window_bounds = F.array(
        F.struct(ts_micros.alias("_at"), F.lit(1).alias("_sign")),
        F.struct(
            (ts_micros - to_microseconds(span) - 1).alias("_at"),
            F.lit(-1).alias("_sign"),
        ),
    )
    probes = left.select(*on, time).distinct().select("*", F.inline(window_bounds))
    aggs = {"_seen": (F.sum, F.lit(1)), "_last": (F.max, F.col("_at"))}
    totals = _aggregate_as_of_probes(
        probes, right.select(*on, ts_micros.alias("_at")), aggs, on, block
    )
    match_count = F.zeroifnull(F.sum(F.col("_sign") * F.col("_seen")))
    counts = totals.groupBy(*on, time).agg(
        match_count.alias("match_count"),
        F.when(match_count > 0, F.timestamp_micros(F.max("_last"))).alias(
            "last_match_at"
        ),
    )
    return join_per_key_aggregate(left, counts, [*on, time])
