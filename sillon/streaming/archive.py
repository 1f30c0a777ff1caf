"""Archive topic records as JSON files."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from sillon.functions.json_values import is_json_object
from sillon.functions.times import ISO_MICROSECONDS
from sillon.operators.layout import union_all
from sillon.schemas import TEXT, TOPIC_RECORDS_SCHEMA
from sillon.session import cached, run_concurrently
from sillon.sources.folders import Location, create_file_stream_reader
from sillon.sources.segments import SegmentLog
from sillon.sources.tables import conform_to_schema, empty_dataframe
from sillon.sources.topics import (
    FIELD_ALERTS,
    FIELD_RAW,
    SENSOR_ALERTS,
    SENSOR_RAW,
    TopicSource,
    header,
)
from sillon.streaming.jobs import StreamJob

ARCHIVE_SCHEMA = StructType([*TOPIC_RECORDS_SCHEMA, StructField("origin", TEXT)])

_PARTITION_COLUMNS = ("topic", "partition_id")
_READ_OPTIONS = {"timestampFormat": ISO_MICROSECONDS, "mode": "FAILFAST"}


class TopicArchiveConfig(NamedTuple):
    """The archive path prefix and maximum records per file for a topic."""

    prefix: str
    records_per_file: int


# Where each topic is archived, and how many records a file holds by default.
TOPIC_ARCHIVE_CONFIGS = {
    SENSOR_RAW: TopicArchiveConfig("topics", 10),
    SENSOR_ALERTS: TopicArchiveConfig("anomalies", 5),
    FIELD_RAW: TopicArchiveConfig("field/raw", 10),
    FIELD_ALERTS: TopicArchiveConfig("field/anomalies", 5),
}


@dataclass(frozen=True)
class Archive:
    """JSON Lines files under ``<root>/<prefix>/topic=.../partition_id=.../batch=...``, with payloads unchanged.

    A replayed batch overwrites its own partitions, so writes are idempotent. The default file
    sizes suit low message volumes; set ``records_per_file`` for production workloads.
    """

    root: Location
    records_per_file: int | None = None
    shelves: Mapping[str, TopicArchiveConfig] = field(
        default_factory=lambda: TOPIC_ARCHIVE_CONFIGS
    )

    def rejected(self, job: StreamJob) -> SegmentLog:
        """Open an archiving job's dead-letter log of records whose payload is not a single JSON object."""
        return SegmentLog(job.folder / "rejected", TOPIC_RECORDS_SCHEMA)

    def _write(self, records_df: DataFrame, topic: str, token: str) -> None:
        config = self.shelves[topic]
        writer = (
            records_df.where(F.col("topic") == topic)
            .withColumn("batch", F.lit(token))
            .write
        )
        writer.partitionBy(*_PARTITION_COLUMNS, "batch").mode("overwrite").options(
            partitionOverwriteMode="dynamic",
            maxRecordsPerFile=self.records_per_file or config.records_per_file,
        ).json((self.root / config.prefix).path, timestampFormat=ISO_MICROSECONDS)

    def start(
        self, source: TopicSource, topics: Sequence[str], job: StreamJob
    ) -> StreamingQuery:
        """Start archiving ``topics``, flushing at the job's trigger interval."""

        def process_batch(batch_df: DataFrame, token: str) -> None:
            is_valid = F.coalesce(
                header("is_object", "boolean"), is_json_object("payload")
            ).alias("valid")
            with cached(
                batch_df.select(*TOPIC_RECORDS_SCHEMA.names, header("origin"), is_valid)
            ) as records_df:
                valid_df = records_df.where("valid").drop("valid")
                run_concurrently(
                    batch_df.sparkSession,
                    lambda: self.rejected(job).append(
                        records_df.where("NOT valid").hint("rebalance"), token
                    ),
                    *(partial(self._write, valid_df, topic, token) for topic in topics),
                )

        return job.start(source.stream(*topics), process_batch)

    def read(self) -> DataFrame:
        """Read all archived records, each with the path ``prefix`` it is stored under."""
        spark = self.root.spark

        def read_prefix(prefix: str) -> DataFrame:
            folder = self.root / prefix
            reader = spark.read.schema(TOPIC_RECORDS_SCHEMA).options(**_READ_OPTIONS)
            records_df = (
                reader.json(folder.path)
                if folder.names()
                else empty_dataframe(spark, TOPIC_RECORDS_SCHEMA)
            )
            return records_df.select(
                F.lit(prefix).alias("prefix"), *TOPIC_RECORDS_SCHEMA.names
            )

        return union_all(
            map(
                read_prefix,
                dict.fromkeys(config.prefix for config in self.shelves.values()),
            )
        )

    def stream(self) -> DataFrame:
        """Stream records with ``ARCHIVE_SCHEMA`` as files arrive under any archive prefix."""
        self.root.make_folder()
        file_schema = StructType(
            [
                column
                for column in ARCHIVE_SCHEMA
                if column.name not in _PARTITION_COLUMNS
            ]
        )
        reader = (
            create_file_stream_reader(self.root.spark, {})
            .schema(file_schema)
            .options(**_READ_OPTIONS)
        )
        records_df = reader.json(
            self.root.path, recursiveFileLookup=True, pathGlobFilter="*.json"
        )
        partition_values = {
            name: F.regexp_extract("_metadata.file_path", f".*/{name}=([^/]+)/", 1)
            for name in _PARTITION_COLUMNS
        }
        return conform_to_schema(
            records_df.withColumns(partition_values), ARCHIVE_SCHEMA
        )
