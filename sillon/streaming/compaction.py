"""Compaction of the JSON archive into a Parquet table partitioned by topic and date."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sillon.schemas import DATE, TOPIC_RECORDS_SCHEMA
from sillon.sources.folders import materialize, passing_work
from sillon.sources.tables import ParquetTable, empty_dataframe
from sillon.sources.topics import message_dedup_key, deduplicate_records
from sillon.streaming.archive import ARCHIVE_SCHEMA, Archive
from sillon.streaming.jobs import StreamJob

_COMPACTED_SCHEMA = StructType([*ARCHIVE_SCHEMA, StructField("record_date", DATE)])
_PARTITION_COLUMNS = ("topic", "record_date")


class CompactionError(RuntimeError):
    """The records written to the compacted table do not match the archive's new records."""


def _read_partitions(table: ParquetTable, partitions: set[tuple]) -> DataFrame:
    folders = (
        table.location / f"topic={topic}/record_date={day}" for topic, day in partitions
    )
    if not (paths := [folder.path for folder in folders if folder.exists()]):
        return empty_dataframe(table.spark, table.schema)
    return (
        table.spark.read.schema(table.schema)
        .option("basePath", table.path)
        .parquet(*paths)
    )


def _fingerprint() -> list[Column]:
    return [F.count("*"), F.bit_xor(F.xxhash64(*TOPIC_RECORDS_SCHEMA.names))]


def _append_new_records(
    batch: DataFrame, table: ParquetTable, dedup_window_days: int
) -> None:
    """Append records not yet in the table, then verify that each is stored exactly once."""
    records = materialize(
        deduplicate_records(batch, F.col("origin")).withColumn(
            "record_date", F.to_date("record_ts")
        )
    )
    affected_partitions = set(
        map(tuple, records.select(*_PARTITION_COLUMNS).distinct().collect())
    )
    day_offsets = [
        timedelta(days) for days in range(-dedup_window_days, dedup_window_days + 1)
    ]
    lookup_partitions = {
        (topic, day + offset)
        for topic, day in affected_partitions
        for offset in day_offsets
    }
    dedup_key = message_dedup_key(F.col("origin")).alias("identity")
    existing_keys = _read_partitions(table, lookup_partitions).select(dedup_key)
    new_records = materialize(
        records.select("*", dedup_key).join(existing_keys, "identity", "left_anti")
    )
    table.append(new_records)
    stored = (
        _read_partitions(table, affected_partitions)
        .select("*", dedup_key)
        .join(new_records, "identity", "left_semi")
    )
    if (actual := stored.agg(*_fingerprint()).first()) != (
        expected := new_records.agg(*_fingerprint()).first()
    ):
        raise CompactionError(
            f"count and checksum are {expected[:]} in the archive, but {actual[:]} in {table.path}"
        )


def compact(archive: Archive, path: str, dedup_window_days: int = 7) -> DataFrame:
    """Append new archive files to a Parquet table partitioned by topic and date, verifying count and checksum.

    Each JSON file is read once and can be expired afterwards. The table is append-only, and partitions
    without new records are left unchanged. Records that were archived twice, or resent by their producer
    within ``dedup_window_days``, are deduplicated.
    """
    table = ParquetTable(
        archive.root.spark, path, _COMPACTED_SCHEMA, _PARTITION_COLUMNS
    )
    table.create_if_absent()

    def process_batch(batch: DataFrame, _: str) -> None:
        with passing_work(table.spark):
            _append_new_records(batch, table, dedup_window_days)

    job = StreamJob(table.location / "_compaction", interval=None)
    job.run(lambda: job.start(archive.stream(), process_batch))
    return table.read().drop("origin")


def compute_daily_volumes(compacted: DataFrame) -> DataFrame:
    """Return the record count, partition count, payload size and time range per topic and day."""
    return compacted.groupBy(*_PARTITION_COLUMNS).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("partition_id").alias("partition_count"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
        F.min("record_ts").alias("first_ts"),
        F.max("record_ts").alias("last_ts"),
    )
