"""Event throttling: enforce a minimum interval between emitted events."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.operators.keys import join_per_key_aggregate
from sillon.operators.running import as_of_join
from sillon.sources.folders import materialize


def throttle(
    events: DataFrame, *, key: str, time: str, event_id: str, wait: timedelta
) -> DataFrame:
    """Emit the first event per key, then each event at least ``wait`` after the last emitted one.

    Events must be distinct and are ordered by ``time``, then ``event_id``. Returns the emitted events
    with ``held_back``, the number of events each one suppresses.

    The rule is sequential, but pointer doubling distributes even a single hot key across the cluster.
    """
    if wait <= timedelta(0):
        raise ValueError("the wait must be positive")
    # Wrap the key in a struct to make joins null-safe.
    instants = materialize(
        events.groupBy(F.struct(key).alias("key"), F.col(time).alias("at")).agg(
            F.min(event_id).alias("id"), F.count("*").alias("events")
        )
    )
    assigned = as_of_join(
        instants,
        _select_unthrottled_instants(instants, wait),
        on=["key"],
        left_time="at",
        right_time="at",
        name="owner",
    )
    by_window = assigned.groupBy(
        F.col("key")[key].alias(key), F.col("owner.at").alias(time)
    )
    emitted = by_window.agg(
        F.min_by("id", "at").alias(event_id), (F.sum("events") - 1).alias("held_back")
    )
    return emitted.select(event_id, key, time, "held_back")


def _select_unthrottled_instants(instants: DataFrame, wait: timedelta) -> DataFrame:
    """Link each timestamp to the first one at least ``wait`` later; return the chain from each key's earliest.

    Each iteration doubles both the pointer distance and the resolved prefix of each chain.
    """
    timestamps = instants.select("key", "at")
    window_ends = timestamps.withColumn("due", F.col("at") + wait)
    successors = as_of_join(
        window_ends,
        timestamps,
        on=["key"],
        left_time="due",
        right_time="at",
        name="next",
        forward=True,
    )
    pointers = materialize(
        successors.select("key", "at", F.col("next.at").alias("target")).dropna(
            subset="target"
        )
    )
    emitted = timestamps.groupBy("key").agg(F.min("at").alias("at"))
    while True:
        reached = materialize(
            join_per_key_aggregate(
                pointers, emitted, ["key", "at"], "left_semi"
            ).selectExpr("key", "target AS at")
        )
        if reached.isEmpty():
            return emitted
        emitted = emitted.unionByName(reached)
        next_hops = pointers.selectExpr("key", "at AS target", "target AS beyond")
        doubled = join_per_key_aggregate(
            pointers, next_hops, ["key", "target"], "inner"
        )
        pointers = materialize(doubled.selectExpr("key", "at", "beyond AS target"))
