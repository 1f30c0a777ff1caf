"""Live aggregate views of the field event stream. Results do not depend on arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.functions.json_values import with_parsed_message
from sillon.functions.numbers import fraction_where
from sillon.functions.regions import region_key
from sillon.schemas import LONG, TEXT, TIMESTAMP, schema_of
from sillon.session import cached, run_concurrently
from sillon.sources.segments import MergeOnReadTable, SegmentLog
from sillon.streaming.field_logs import EVENT_ID_SCHEMA
from sillon.streaming.jobs import StreamJob
from sillon.streaming.views import (
    LiveView,
    event_window,
    start_live_view,
    deduplicate_stream,
)

_RECORD_FIELDS = dict(
    partition_id=LONG, record_offset=LONG, record_ts=TIMESTAMP, payload=TEXT
)


def disease_pressure(
    events: DataFrame,
    job: StreamJob,
    length: timedelta = timedelta(hours=24),
    every: timedelta = timedelta(hours=6),
) -> LiveView:
    """Track the share of each region's reports that show disease, over sliding windows."""
    has_disease = F.col("presence_maladie")
    is_severe = (has_disease & (F.col("niveau_infestation") == "fort")).alias("severe")
    region_events = events.where(F.col("region").isNotNull()).select(
        "event_id", "event_ts", region_key(), has_disease, is_severe
    )
    window_stats = (
        deduplicate_stream(region_events, ["event_id", "event_ts"], job)
        .groupBy("region_key", event_window(length, every))
        .agg(
            F.col("window.start").alias("window_start"),
            F.count("*").alias("event_count"),
            F.count_if(has_disease).alias("sick_events"),
            F.count_if("severe").alias("severe_events"),
            fraction_where(has_disease).alias("sick_share"),
        )
    )
    return start_live_view(
        window_stats.drop("window"), ["region_key", "window_start"], job
    )


def plot_states(events: DataFrame, job: StreamJob) -> LiveView:
    """Track each plot's latest event and last irrigation and disease times. Late events never overwrite newer ones."""
    attribute_columns = ("region", "culture", "stade_croissance", "presence_maladie")
    states = (
        events.where(F.col("parcelle_id").isNotNull())
        .groupBy("parcelle_id")
        .agg(
            F.max(F.struct("event_ts", "event_id", *attribute_columns)).alias("latest"),
            F.max(F.when(F.col("irrigation_active"), F.col("event_ts"))).alias(
                "last_irrigated_at"
            ),
            F.max(F.when(F.col("presence_maladie"), F.col("event_ts"))).alias(
                "last_sick_at"
            ),
        )
    )
    latest_columns = (
        f"latest.{name}" for name in ("event_id", "event_ts", *attribute_columns)
    )
    return start_live_view(
        states.select(
            "parcelle_id", *latest_columns, "last_irrigated_at", "last_sick_at"
        ),
        ["parcelle_id"],
        job,
    )


def open_missing_id_log(job: StreamJob) -> SegmentLog:
    """Return the dead-letter log of records that ``unique_events`` rejected for a missing event id."""
    return SegmentLog(job.folder / "unusable", schema_of(**_RECORD_FIELDS))


def _deduplicate_by_event_id(counted: DataFrame) -> DataFrame:
    """Keep the earliest record per event id and sum its ``copies``."""
    first_record = F.min(
        F.struct("record_ts", "partition_id", "record_offset", "payload", "segment")
    ).alias("first")
    aggregated = counted.groupBy("event_id").agg(
        first_record, F.sum("copies").alias("copies")
    )
    return aggregated.select(
        "event_id",
        *(f"first.{name}" for name in _RECORD_FIELDS),
        "copies",
        "first.segment",
    )


def unique_events(records: DataFrame, job: StreamJob) -> LiveView:
    """Deduplicate the raw field topic by event id, keeping the earliest record and counting its ``copies``.

    The stream is stateless: each batch is deduplicated on its own, and the table merges batches on read.
    """
    event_id = F.col("event_id")
    parsed = with_parsed_message(records, "payload", EVENT_ID_SCHEMA).selectExpr(
        "*", "nullif(message.event_id, '') AS event_id"
    )
    segment_log = SegmentLog(
        job.folder / "table", schema_of(event_id=TEXT, **_RECORD_FIELDS, copies=LONG)
    )
    table = MergeOnReadTable(segment_log, _deduplicate_by_event_id)

    def process_batch(batch: DataFrame, token: str) -> None:
        with cached(batch):
            counted = batch.where(event_id.isNotNull()).withColumns(
                {"copies": F.lit(1), "segment": F.lit(0)}
            )
            run_concurrently(
                batch.sparkSession,
                lambda: table.merge(_deduplicate_by_event_id(counted), token),
                lambda: open_missing_id_log(job).append(
                    batch.where(event_id.isNull()).hint("rebalance"), token
                ),
            )

    return LiveView(
        job.start(parsed.select("event_id", *_RECORD_FIELDS), process_batch), table
    )
