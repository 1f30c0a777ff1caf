"""Sensor producer that publishes station readings to the raw topic as JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sillon.functions.json_values import is_json_object
from sillon.functions.numbers import finite
from sillon.functions.times import iso_text
from sillon.sources.text_files import TextFolder
from sillon.sources.topics import SENSOR_RAW, Broker, build_headers
from sillon.streaming.jobs import StreamJob

# Maps column names to JSON field names where they differ.
JSON_FIELD_NAMES = {"sequence_no": "sequence", "event_ts": "timestamp"}


def stream_landing_messages(landing: TextFolder) -> DataFrame:
    """Stream line-delimited sensor service responses from a landing folder, adding ``ingested_at`` to each object.

    The rest of the text is unchanged. Malformed lines pass through as is, for consumers to quarantine.
    """
    lines_df = landing.stream_lines().where(F.col("text").rlike(r"\S"))
    separator = F.when(F.col("text").rlike(r"^\s*\{\s*\}"), "").otherwise(",")
    ingested_at_suffix = F.format_string(
        '"ingested_at":"%s"}', iso_text(F.current_timestamp())
    )
    timestamped_json = F.concat(
        F.regexp_replace("text", r"\}\s*\z", ""), separator, ingested_at_suffix
    )
    payload = F.when(is_json_object("text"), timestamped_json).otherwise(F.col("text"))
    return lines_df.select(payload.alias("payload"))


def build_sensor_messages(readings: DataFrame, *, stamp: bool = True) -> DataFrame:
    """Serialize each row as a JSON message with one field per column, plus ``ingested_at`` if ``stamp`` is set.

    Nulls are written as JSON null, as are NaN and infinities, which JSON cannot represent.
    """
    encoders = {"double": finite, "timestamp": iso_text}
    fields = [
        encoders.get(dtype, F.col)(name).alias(JSON_FIELD_NAMES.get(name, name))
        for name, dtype in readings.dtypes
    ]
    if stamp:
        fields.append(iso_text(F.current_timestamp()).alias("ingested_at"))
    payload = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return readings.select(payload.alias("payload"))


def start_sensor_feed(
    messages: DataFrame, broker: Broker, job: StreamJob, topic: str = SENSOR_RAW
) -> StreamingQuery:
    """Publish a stream from ``build_sensor_messages`` or ``stream_landing_messages``, including duplicate readings."""

    def publish_batch(batch_df: DataFrame, token: str) -> None:
        # Include the payload hash so messages cannot swap origins if a retried batch is partitioned differently.
        origin = F.concat_ws(
            "/", F.lit(token), F.monotonically_increasing_id(), F.xxhash64("payload")
        )
        broker.publish(
            batch_df.withColumn("origin", origin).select(
                "payload", build_headers("origin")
            ),
            topic,
            token,
        )

    return job.start(messages, publish_batch)
