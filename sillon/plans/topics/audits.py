"""Producer audits over topic records: sequence gaps, late data and schema drift.

Payloads are parsed once and projected to the few values each audit needs. A single partition can hold a
large share of a topic, so running aggregates are computed in blocks of offsets.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.functions.json_values import (
    json_type,
    with_json_members,
    with_parsed_message,
)
from sillon.functions.times import to_microseconds, parse_iso
from sillon.operators.keys import join_per_key_aggregate
from sillon.operators.quantiles import exact_percentiles
from sillon.operators.running import block_index, with_running_aggregates
from sillon.schemas import LONG, TEXT, schema_of
from sillon.sources.folders import materialize

_PARTITION_KEY = ("topic", "partition_id")
OFFSETS_PER_BLOCK = 4096
_DELAY_BIN = timedelta(milliseconds=20)


def sequence_breaks(
    records: DataFrame, block_size: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Return records whose ``sequence`` is not one greater than the previous record's in the same partition."""
    parsed = with_parsed_message(records, "payload", schema_of(sequence=LONG))
    sequences = materialize(
        parsed.selectExpr(
            *_PARTITION_KEY, "record_offset", "message.sequence AS sequence_no"
        )
    )
    with_previous = with_running_aggregates(
        sequences.dropna(subset="sequence_no"),
        {"before": (F.max, F.struct("record_offset", "sequence_no"))},
        by=_PARTITION_KEY,
        block=block_index("record_offset", block_size),
        order=["record_offset"],
        include_own_row=False,
    )
    previous_sequence = F.col("before.sequence_no")
    delta = F.col("sequence_no").cast("decimal(20,0)") - previous_sequence
    return with_previous.where(delta != 1).select(
        *_PARTITION_KEY,
        "record_offset",
        "sequence_no",
        previous_sequence.alias("previous_sequence"),
        F.when(delta > 1, "gap")
        .when(delta == 0, "repeat")
        .otherwise("backward")
        .alias("break_kind"),
        F.greatest(delta - 1, F.lit(0)).try_cast("long").alias("skipped_numbers"),
    )


def compute_lateness_stats(
    records: DataFrame,
    tolerance: timedelta = timedelta(minutes=10),
    block_size: int = OFFSETS_PER_BLOCK,
) -> DataFrame:
    """Compute exact delivery delay percentiles and count the records a watermark would drop, per partition.

    A record is late if its event time is more than ``tolerance`` behind that of an earlier record.
    """
    event_times = materialize(
        with_parsed_message(records, "payload", schema_of(timestamp=TEXT))
        .withColumn("event_us", F.unix_micros(parse_iso(F.col("message.timestamp"))))
        .withColumn("delay_us", F.unix_micros("record_ts") - F.col("event_us"))
        .select(*_PARTITION_KEY, "record_offset", "event_us", "delay_us")
    )
    with_max_event_time = with_running_aggregates(
        event_times,
        {"newest_us": (F.max, F.col("event_us"))},
        by=_PARTITION_KEY,
        block=block_index("record_offset", block_size),
        order=["record_offset"],
    )
    counts = with_max_event_time.groupBy(*_PARTITION_KEY).agg(
        F.count("*").alias("record_count"),
        F.count("event_us").alias("timed_records"),
        F.count_if(
            F.col("newest_us") - F.col("event_us") > to_microseconds(tolerance)
        ).alias("late_records"),
        F.max("delay_us").alias("max_delay_us"),
    )
    percentiles = {"median_delay_us": 50, "p99_delay_us": 99}
    delays = exact_percentiles(
        event_times,
        "delay_us",
        percentiles,
        by=_PARTITION_KEY,
        bin_width=to_microseconds(_DELAY_BIN),
    )
    return counts.join(delays, list(_PARTITION_KEY), "left").select(
        *_PARTITION_KEY,
        "record_count",
        "timed_records",
        "late_records",
        *percentiles,
        "max_delay_us",
    )


def member_profile(records: DataFrame) -> DataFrame:
    """Report the frequency and first and last occurrence of each top-level field and JSON type, per topic."""
    # Append one null sentinel entry per object so the same aggregation also yields each topic's record count.
    entries = F.array_append(F.map_entries("members"), F.lit(None))
    counts = materialize(
        with_json_members(records, "payload")
        .select("topic", "record_ts", F.inline(entries))
        .groupBy(
            "topic",
            F.col("key").alias("member_name"),
            json_type("value").alias("json_type"),
        )
        .agg(
            F.count("*").alias("record_count"),
            F.min("record_ts").alias("first_seen"),
            F.max("record_ts").alias("last_seen"),
        )
    )
    is_total = F.col("member_name").isNull()
    totals = counts.where(is_total).select(
        "topic", F.col("record_count").alias("records")
    )
    share = (F.col("record_count") / F.col("records")).alias("record_share")
    return join_per_key_aggregate(counts.where(~is_total), totals, ["topic"]).select(
        "topic",
        "member_name",
        "json_type",
        "record_count",
        share,
        "first_seen",
        "last_seen",
    )
