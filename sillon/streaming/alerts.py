"""Detector jobs that publish and archive one alert for each raw message that violates a rule.

An alert is the JSON object ``{source_topic, detected_at, reasons, payload}``. Detection is
stateless, so a resent message triggers another alert.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sillon.functions.json_values import with_parsed_message
from sillon.functions.times import iso_text
from sillon.schemas import LONG, TEXT, TEXT_LIST, TOPIC_RECORDS_SCHEMA, schema_of
from sillon.session import cached, run_concurrently
from sillon.sources.segments import SegmentLog
from sillon.sources.text_files import TextFolder
from sillon.sources.topics import (
    Broker,
    TopicSource,
    header,
    build_headers,
    message_dedup_key,
    read_deduplicated,
)
from sillon.streaming.archive import Archive
from sillon.streaming.field_logs import start_field_log_ingest
from sillon.streaming.jobs import StreamJob
from sillon.streaming.rules import (
    FIELD_DETECTOR,
    SENSOR_DETECTOR,
    Detector,
    apply_detector,
)

# The JSON fields that identify a sensor reading or a field event.
_MESSAGE_ID_SCHEMA = schema_of(
    region=TEXT, parcelle_id=TEXT, event_id=TEXT, timestamp=TEXT, sequence=LONG
)

_REJECTED_SCHEMA = schema_of(
    **{field.name: field.dataType for field in TOPIC_RECORDS_SCHEMA}, problem=TEXT
)
_COUNT_COLUMNS = ("messages_read", "rejected", "alerts_published")
_COUNTS_SCHEMA = schema_of(
    topic=TEXT,
    partition_id=LONG,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    last_offset=LONG,
)


def _is_alert() -> Column:
    return F.size("reasons") > 0


def build_alert_messages(evaluated_df: DataFrame) -> DataFrame:
    """Wrap each violating record in an alert. The payload is embedded verbatim, preserving nulls and unknown fields.

    The alert inherits the record's headers, plus its partition and offset. Its origin is derived from the record's,
    so a message resent by its producer yields the same alert.
    """
    alert_metadata = F.struct(
        F.col("topic").alias("source_topic"),
        iso_text(F.current_timestamp()).alias("detected_at"),
        "reasons",
    )
    envelope = F.concat(
        F.rtrim(F.to_json(alert_metadata), F.lit("}")),
        F.lit(',"payload":'),
        "payload",
        F.lit("}"),
    )
    header_columns = {
        "origin": F.concat_ws("/", message_dedup_key(header("origin")), "reasons"),
        "is_object": F.lit(True),
    }
    override_keys = ("partition_id", "record_offset", *header_columns)
    inherited_headers = F.map_filter(
        F.coalesce("headers", build_headers()), lambda key, _: ~key.isin(*override_keys)
    )
    headers = F.map_concat(inherited_headers, build_headers(*override_keys))
    return (
        evaluated_df.where(_is_alert())
        .withColumns(header_columns)
        .select(envelope.alias("payload"), headers.alias("headers"))
    )


def read_alerts(
    source: TopicSource, topic: str, payload_schema: StructType = _MESSAGE_ID_SCHEMA
) -> DataFrame:
    """Read an alert topic. The original message is returned parsed in ``payload`` and as JSON in ``payload_text``."""
    envelope_schema = schema_of(
        source_topic=TEXT, detected_at=TEXT, reasons=TEXT_LIST, payload=payload_schema
    )
    # Envelopes from other producers may have a different layout; their payload is re-serialized instead.
    raw_payload = F.regexp_extract(
        "payload", r'(?s)^\{"source_topic":.*?"\],"payload":(.*)\}\z', 1
    )
    payload_text = F.coalesce(
        F.nullif(raw_payload, F.lit("")), F.get_json_object("payload", "$.payload")
    )
    return with_parsed_message(
        read_deduplicated(source, topic), "payload", envelope_schema
    ).select(
        F.col("topic").alias("alert_topic"),
        "headers",
        "message.*",
        payload_text.alias("payload_text"),
    )


def explode_alert_reasons(alerts_df: DataFrame) -> DataFrame:
    """Explode parsed alerts into one row per reason, with the message's identifying fields, for monitoring."""
    return (
        alerts_df.selectExpr("*", "posexplode(reasons) AS (place, reason)")
        .selectExpr(
            "alert_topic",
            "source_topic",
            "reason",
            "place + 1 AS reason_no",
            "payload.*",
        )
        .withColumnsRenamed({"timestamp": "event_time", "sequence": "sequence_no"})
    )


def open_rejected_records_log(job: StreamJob) -> SegmentLog:
    """Open the dead-letter log of records that a detector could not evaluate, with the reason in ``problem``."""
    return SegmentLog(job.folder / "rejected", _REJECTED_SCHEMA)


def _open_batch_counts_log(job: StreamJob) -> SegmentLog:
    return SegmentLog(job.folder / "counts", _COUNTS_SCHEMA)


def detector_counts(job: StreamJob) -> DataFrame:
    """Return a detector's read, rejected and published counts per partition, accumulated across restarts."""
    per_partition = _open_batch_counts_log(job).read().groupBy("topic", "partition_id")
    return per_partition.agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("last_offset").alias("last_offset"),
    )


def start_detector(
    detector: Detector, source: TopicSource, broker: Broker, job: StreamJob
) -> StreamingQuery:
    """Start a query on the detector's source topic. Each message is parsed once for alerts, rejects and counts."""

    def process_batch(batch_df: DataFrame, token: str) -> None:
        is_rejected = F.col("problem").isNotNull()
        retained_payload = F.when(_is_alert() | is_rejected, F.col("payload"))
        with cached(
            apply_detector(batch_df, detector).withColumn("payload", retained_payload)
        ) as evaluated_df:
            counts_df = evaluated_df.groupBy("topic", "partition_id").agg(
                F.count("*").alias("messages_read"),
                F.count("problem").alias("rejected"),
                F.count_if(_is_alert()).alias("alerts_published"),
                F.max("record_offset").alias("last_offset"),
            )
            run_concurrently(
                batch_df.sparkSession,
                lambda: broker.publish(
                    build_alert_messages(evaluated_df), detector.alert_topic, token
                ),
                lambda: open_rejected_records_log(job).append(
                    evaluated_df.where(is_rejected).hint("rebalance"), token
                ),
                lambda: _open_batch_counts_log(job).append(counts_df, token),
            )

    return job.start(source.stream(detector.source_topic), process_batch)


def run_sensor_alerts(
    source: TopicSource,
    broker: Broker,
    archive: Archive,
    job: StreamJob,
    detector: Detector = SENSOR_DETECTOR,
) -> None:
    """Publish and archive alerts for the raw sensor topic. Blocks until the job ends."""
    job.run(
        lambda: start_detector(detector, source, broker, job.step("detector")),
        lambda: archive.start(broker, [detector.alert_topic], job.step("archiver")),
    )


def run_field_alerts(
    logs: TextFolder,
    broker: Broker,
    archive: Archive,
    job: StreamJob,
    detector: Detector = FIELD_DETECTOR,
    *,
    closed: bool = False,
) -> None:
    """Ingest field logs into the raw topic, publish alerts and archive both topics. Blocks until the job ends."""
    job.run(
        lambda: start_field_log_ingest(
            logs, broker, job.step("ingest"), detector.source_topic, closed=closed
        ),
        lambda: start_detector(detector, broker, broker, job.step("detector")),
        lambda: archive.start(
            broker, [detector.source_topic, detector.alert_topic], job.step("archiver")
        ),
    )
