"""Tests for ``KafkaTopics`` using a fake file-backed connector with Kafka's schema and options."""

import json
import pickle
import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceWriter,
    WriterCommitMessage,
)

from sillon.plans.topics.consumers import consume
from sillon.schemas import TEXT, TOPIC_RECORDS_SCHEMA, schema_of
from sillon.sources.folders import Location
from sillon.sources.topics import (
    SENSOR_ALERTS,
    SENSOR_RAW,
    KafkaTopics,
    RecordLog,
    get_end_offsets,
    header,
    build_headers,
)
from sillon.streaming.alerts import read_alerts, start_detector
from sillon.streaming.archive import Archive
from sillon.streaming.compaction import compact
from sillon.streaming.rules import SENSOR_DETECTOR
from tests.builders import frame, append_to_table, topic_records
from tests.comparison import collect_tuples
from tests.streaming.helpers import CrashingJob, create_job, staged_crash


def create_fake_connector():
    """Return a fake Kafka data source class.

    The classes are defined locally so that they are pickled by value and workers do not need to import them.
    """

    class FakeKafkaReaderWriter(DataSourceReader, DataSourceWriter):
        def __init__(self, options):
            self.options = options
            self.file = Path(options["kafka.bootstrap.servers"])

        def records(self):
            return pickle.loads(self.file.read_bytes()) if self.file.exists() else []

        def write(self, rows):
            new_records = [
                (self.options["topic"], row.value, list(map(tuple, row.headers)))
                for row in rows
            ]
            self.file.write_bytes(pickle.dumps(self.records() + new_records))
            return WriterCommitMessage()

        def read(self, partition):
            assert self.options["includeHeaders"] == "true"
            starting_offsets = self.options["startingOffsets"]
            for offset, (topic, value, headers) in enumerate(self.records()):
                topic_match = re.fullmatch(self.options["subscribePattern"], topic)
                if topic_match and (
                    starting_offsets == "earliest"
                    or offset >= json.loads(starting_offsets)[topic]["0"]
                ):
                    yield value, topic, 0, offset, datetime(2025, 8, 1), headers

    class StandIn(DataSource):
        def schema(self):
            metadata_ddl = (
                "topic string, partition int, offset long, timestamp timestamp"
            )
            return f"value binary, {metadata_ddl}, headers array<struct<key: string, value: binary>>"

        def reader(self, schema):
            return FakeKafkaReaderWriter(self.options)

        def writer(self, schema, overwrite):
            return FakeKafkaReaderWriter(self.options)

    return StandIn


def test_publish_then_read_from_earliest_or_given_offsets(spark, tmp_path):
    spark.dataSource.register(create_fake_connector())
    broker = KafkaTopics(spark, str(tmp_path / "log"), connector="StandIn")

    def publish(topic, region, line):
        message_df = frame(
            spark, "payload string, line int", [(f'{{"region": "{region}"}}', line)]
        )
        broker.publish(
            message_df.select("payload", build_headers("line")), topic, f"job-{line}"
        )

    publish("sensor.raw", "Thiès", 1)
    publish("sensor-raw", "elsewhere", 2)
    offsets = get_end_offsets(broker, "sensor.raw")
    publish("sensor.raw", "Sédhiou", 3)

    assert collect_tuples(broker.read("sensor.raw").select(header("line", "int"))) == [
        (1,),
        (3,),
    ]
    assert collect_tuples(
        consume(broker, "sensor.raw", schema_of(region=TEXT), offsets).select("region")
    ) == [("Sédhiou",)]


def test_republished_batch_is_deduplicated_on_read_and_compaction(spark, tmp_path):
    class ActiveSessionKafkaBroker(KafkaTopics):
        """Set the calling thread's active session before publishing, as Spark resolves Python data sources from it."""

        def publish(self, messages, topic, token):
            spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)
            super().publish(messages, topic, token)

    spark.dataSource.register(create_fake_connector())
    broker = ActiveSessionKafkaBroker(spark, str(tmp_path / "log"), connector="StandIn")
    raw_log = RecordLog(
        append_to_table(
            spark,
            tmp_path / "raw",
            TOPIC_RECORDS_SCHEMA,
            topic_records(SENSOR_RAW, ['{"ph_sol": 9}'] * 2),
        )
    )
    with staged_crash():
        start_detector(
            SENSOR_DETECTOR, raw_log, broker, create_job(spark, tmp_path, CrashingJob)
        ).awaitTermination()
    start_detector(
        SENSOR_DETECTOR, raw_log, broker, create_job(spark, tmp_path)
    ).awaitTermination()
    assert sorted(
        collect_tuples(
            read_alerts(broker, SENSOR_ALERTS).select(header("record_offset", "int"))
        )
    ) == [(0,), (1,)]

    # The fake connector does not support streaming, so feed its records to the archive through a Parquet file stream.
    sent_df = broker.read(SENSOR_ALERTS)
    archive = Archive(Location(spark, f"{tmp_path}/archive"))
    sent_df.write.parquet(f"{tmp_path}/sent")
    file_source = SimpleNamespace(
        stream=lambda *_: spark.readStream.schema(sent_df.schema).parquet(
            f"{tmp_path}/sent"
        )
    )
    archive.start(
        file_source, [SENSOR_ALERTS], create_job(spark, tmp_path / "archiver")
    ).awaitTermination()
    assert (
        archive.read().count(),
        compact(archive, f"{tmp_path}/compacted").count(),
    ) == (4, 2)
