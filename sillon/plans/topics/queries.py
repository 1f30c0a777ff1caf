"""Batch reads and audits of the topics and field logs in a snapshot directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon import season
from sillon.operators.layout import union_all
from sillon.plans.topics import audits, consumers
from sillon.schemas import SENSOR_MESSAGE_SCHEMA
from sillon.sources.folders import Location, create_work_dir
from sillon.sources.log_files import read_packed_lines
from sillon.sources.snapshot import read_table, open_snapshot_table
from sillon.sources.topics import SENSOR_RAW, RecordLog
from sillon.streaming.field_logs import read_log_head_or_tail


def sensor_topic_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw sensor topic from the beginning, keeping each message's partition and offset."""
    log = RecordLog(open_snapshot_table(spark, data_dir, "topic_records"))
    return consumers.flatten_sensor_messages(
        consumers.consume(log, SENSOR_RAW, SENSOR_MESSAGE_SCHEMA)
    ).drop("topic")


def topic_consume_from_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume all topics in two incremental batches with one consumer group, tagging records by batch number."""
    table = open_snapshot_table(spark, data_dir, "topic_records")
    batches = []
    group = consumers.ConsumerGroup(
        Location(spark, create_work_dir(spark, "groups")), "audit"
    )
    topics = RecordLog(table).topics()
    for as_of in (season.FIRST_TOPIC_READ, None):
        group.read(RecordLog(table, as_of=as_of), topics, batches.append)
    records = union_all(
        batch.withColumn("read_no", F.lit(read_no))
        for read_no, batch in enumerate(batches, start=1)
    )
    return records.select(
        "topic",
        "partition_id",
        "record_offset",
        "read_no",
        "record_ts",
        "payload",
        "decoded",
    )


def topic_bounded_replay(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Replay the first messages of each topic for inspection."""
    return consumers.first_records(read_table(spark, data_dir, "topic_records"), limit)


def field_log_head_tail(
    spark: SparkSession, data_dir: str, limit: int = 50
) -> DataFrame:
    """Read the events in the first and last ``limit`` lines of each field log."""
    lines = read_packed_lines(read_table(spark, data_dir, "field_log_files"))
    return union_all(
        read_log_head_or_tail(lines, limit, from_start=from_start)
        for from_start in (True, False)
    )


def sensor_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and out-of-order readings, and counter resets, in the raw sensor topic."""
    records = read_table(spark, data_dir, "topic_records").where(
        F.col("topic") == SENSOR_RAW
    )
    return audits.sequence_breaks(records).drop("topic")


def topic_lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure delivery delay and out-of-order arrival per partition, to help tune streaming watermarks."""
    return audits.compute_lateness_stats(read_table(spark, data_dir, "topic_records"))


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in each topic to detect new fields and type mismatches."""
    return audits.member_profile(read_table(spark, data_dir, "topic_records"))
