"""Topics of JSON messages, backed by Kafka or by files. Jobs work with either backend.

Reads return ``topic, partition_id, record_offset, record_ts, payload, headers``. Publishing takes
``payload`` and ``headers``, a string map of lineage metadata; messages have no key.

Two headers are reserved. ``origin`` uniquely identifies a message and stays the same when its producer resends
it after a restart. ``is_object`` is the producer's guarantee that the payload is exactly one JSON object.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from sillon.functions.times import as_utc
from sillon.operators.keys import join_per_key_aggregate
from sillon.operators.layout import union_all
from sillon.schemas import LONG, TEXT, TIMESTAMP, schema_of
from sillon.sources.folders import Location
from sillon.sources.segments import SegmentLog
from sillon.sources.tables import ParquetTable

SENSOR_RAW = "sensor.raw"
SENSOR_ALERTS = "sensor.anomalies"
FIELD_RAW = "field.raw"
FIELD_ALERTS = "field.anomalies"

# The starting offset for each partition. Without offsets, reads start from the earliest record.
PartitionOffsets = Mapping[int, int]


class TopicSource(Protocol):
    """Topics that support batch and streaming reads. An unknown topic has no records."""

    # False for at-least-once delivery, where an interrupted batch is republished in full.
    delivers_once: bool

    def read(self, topic: str, start: PartitionOffsets | None = None) -> DataFrame: ...

    def stream(self, *topics: str) -> DataFrame: ...


class Broker(TopicSource, Protocol):
    """Topics that also support publishing. ``token`` identifies a batch so that replays can be detected."""

    def publish(self, messages_df: DataFrame, topic: str, token: str) -> None: ...


def build_headers(*columns: str) -> Column:
    """Build a message headers map from the given columns, cast to strings."""
    keys_and_values = (
        expr for name in columns for expr in (F.lit(name), F.col(name).cast("string"))
    )
    return F.create_map(*keys_and_values).cast("map<string,string>").alias("headers")


def header(name: str, data_type: str = "string") -> Column:
    """Extract a record header as a column of the same name; null if it is missing."""
    return F.try_element_at("headers", F.lit(name)).try_cast(data_type).alias(name)


def message_dedup_key(origin: Column) -> Column:
    """Build a record's deduplication key: its topic plus its origin or, if that is null, its partition and offset."""
    return F.concat_ws(
        "/",
        "topic",
        F.coalesce(origin, F.concat_ws("@", "partition_id", "record_offset")),
    )


def deduplicate_records(records_df: DataFrame, origin: Column) -> DataFrame:
    """Keep the earliest record for each ``message_dedup_key``."""
    earliest_record = F.min_by(
        F.struct(*records_df.columns),
        F.struct("record_ts", "partition_id", "record_offset"),
    )
    return (
        records_df.groupBy(message_dedup_key(origin))
        .agg(earliest_record.alias("first"))
        .select("first.*")
    )


def read_deduplicated(source: TopicSource, topic: str) -> DataFrame:
    """Read a topic, dropping duplicates that a producer resent after a restart."""
    records_df = source.read(topic)
    return (
        records_df
        if source.delivers_once
        else deduplicate_records(records_df, header("origin"))
    )


def get_next_offsets(records_df: DataFrame) -> dict[int, int]:
    """Return the next offset for each partition after the given records of a single topic."""
    return dict(
        records_df.groupBy("partition_id").agg(F.max("record_offset") + 1).collect()
    )


def get_end_offsets(source: TopicSource, topic: str) -> dict[int, int]:
    """Return a topic's end offsets. Reading from them returns only records published later."""
    return get_next_offsets(source.read(topic))


def _filter_from_offsets(
    records_df: DataFrame, start: PartitionOffsets | None
) -> DataFrame:
    if not start:
        return records_df
    start_offsets = F.create_map(
        *(F.lit(value).cast("long") for pair in start.items() for value in pair)
    )
    return records_df.where(
        F.coalesce(
            F.col("record_offset") >= start_offsets[F.col("partition_id")], F.lit(True)
        )
    )


@dataclass(frozen=True)
class RecordLog:
    """A broker's log exported to a single table of records. It can be read and replayed, but not published to.

    With ``as_of``, batch reads are point-in-time: each partition is read up to its last record from before that time.
    """

    table: ParquetTable
    stream_options: Mapping[str, str] = field(default_factory=dict)
    as_of: datetime | None = None

    delivers_once = True

    def topics(self) -> list[str]:
        return sorted(
            topic for (topic,) in self.table.read().select("topic").distinct().collect()
        )

    def read(self, topic: str, start: PartitionOffsets | None = None) -> DataFrame:
        records_df = self.table.read().where(F.col("topic") == topic)
        if self.as_of:
            before_cutoff_df = records_df.where(F.col("record_ts") < as_utc(self.as_of))
            last_offsets_df = before_cutoff_df.groupBy("partition_id").agg(
                F.max("record_offset").alias("last")
            )
            records_df = (
                join_per_key_aggregate(
                    records_df, last_offsets_df, ["partition_id"], "inner"
                )
                .where("record_offset <= last")
                .drop("last")
            )
        return _filter_from_offsets(records_df, start).select("*", build_headers())

    def stream(self, *topics: str) -> DataFrame:
        return (
            self.table.stream(**self.stream_options)
            .where(F.col("topic").isin(*topics))
            .select("*", build_headers())
        )


@dataclass(frozen=True)
class FolderTopics:
    """Topics stored as directories of Parquet segments. Each batch is published atomically and exactly once."""

    spark: SparkSession = field(repr=False)
    root: str
    stream_options: Mapping[str, str] = field(default_factory=dict)

    delivers_once = True

    _STORED = schema_of(
        position=LONG, record_ts=TIMESTAMP, payload=TEXT, headers=MapType(TEXT, TEXT)
    )
    # ``monotonically_increasing_id`` stores the row number in this many low bits, and the partition ID above them.
    _ROW_BITS = 33

    def _log(self, topic: str) -> SegmentLog:
        return SegmentLog(Location(self.spark, self.root) / topic, self._STORED)

    def _records(self, stored_df: DataFrame, topic: str) -> DataFrame:
        row_number = F.col("position").bitwiseAND(2**self._ROW_BITS - 1)
        return stored_df.select(
            F.lit(topic).alias("topic"),
            F.shiftright("position", self._ROW_BITS).alias("partition_id"),
            (F.shiftleft("segment", self._ROW_BITS) + row_number).alias(
                "record_offset"
            ),
            "record_ts",
            "payload",
            "headers",
        )

    def read(self, topic: str, start: PartitionOffsets | None = None) -> DataFrame:
        return _filter_from_offsets(
            self._records(self._log(topic).read(), topic), start
        )

    def stream(self, *topics: str) -> DataFrame:
        return union_all(
            self._records(self._log(topic).stream(**self.stream_options), topic)
            for topic in topics
        )

    def publish(self, messages_df: DataFrame, topic: str, token: str) -> None:
        metadata_columns = {
            "position": F.monotonically_increasing_id(),
            "record_ts": F.current_timestamp(),
        }
        self._log(topic).append(messages_df.withColumns(metadata_columns), token)


def from_kafka(records_df: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to this module's record schema."""
    pairs = F.transform(
        "headers",
        lambda entry: F.struct(
            entry["key"].alias("key"), entry["value"].cast("string")
        ),
    )
    # Kafka allows duplicate header keys; keep the first occurrence.
    unique_pairs = F.filter(
        pairs,
        lambda pair, i: F.array_position(F.col("headers.key"), pair["key"]) == i + 1,
    )
    return records_df.select(
        "topic",
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("value").cast("string").alias("payload"),
        F.map_from_entries(unique_pairs).alias("headers"),
    )


def to_kafka(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema that Spark's Kafka sink expects."""
    headers = F.map_entries("headers").cast("array<struct<key:string,value:binary>>")
    return messages_df.select(
        F.col("payload").cast("binary").alias("value"), headers.alias("headers")
    )


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka topics, accessed through Spark's ``spark-sql-kafka`` package. ``options`` are passed to the connector.

    Spark's Kafka sink delivers at least once: an interrupted batch is resent. Duplicates share
    the same ``origin``, which ``read_deduplicated`` and the archive's compaction use to drop them.
    """

    spark: SparkSession = field(repr=False)
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connector: str = "kafka"

    delivers_once = False

    def _options(self, **extra_options: str) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **extra_options,
            **self.options,
        }

    def _subscription(self, topics: tuple[str, ...], start: str) -> dict[str, str]:
        # A pattern, unlike a list of names, matches nothing instead of failing when a topic is unknown.
        pattern = "|".join(topic.replace(".", r"\.") for topic in topics)
        # ``minPartitions`` splits a high-volume Kafka partition across several tasks.
        min_partitions = str(self.spark.sparkContext.defaultParallelism)
        return self._options(
            subscribePattern=pattern,
            startingOffsets=start,
            includeHeaders="true",
            minPartitions=min_partitions,
        )

    def read(self, topic: str, start: PartitionOffsets | None = None) -> DataFrame:
        """Read a topic in batch. If given, ``start`` must include an offset for every partition of the topic."""
        options = self._subscription(
            (topic,), json.dumps({topic: dict(start)}) if start else "earliest"
        )
        return from_kafka(
            self.spark.read.format(self.connector).options(**options).load()
        )

    def stream(self, *topics: str) -> DataFrame:
        options = self._subscription(topics, "earliest")
        return from_kafka(
            self.spark.readStream.format(self.connector).options(**options).load()
        )

    def publish(self, messages_df: DataFrame, topic: str, token: str) -> None:
        to_kafka(messages_df).write.format(self.connector).options(
            **self._options(topic=topic)
        ).mode("append").save()
