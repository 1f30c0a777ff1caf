"""Streaming jobs that run on a snapshot folder. Each reads its tables as streams and stops once it has caught up.

Topics, archives and checkpoints are written to fresh work directories, and results are read back from there.
"""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon import season
from sillon.operators.layout import union_all
from sillon.plans.topics.consumers import consume, flatten_sensor_messages
from sillon.schemas import SENSOR_MEASURES, SENSOR_MESSAGE_SCHEMA
from sillon.session import run_concurrently
from sillon.sources.folders import Location, create_work_dir
from sillon.sources.snapshot import read_table, open_snapshot_table
from sillon.sources.text_files import TextFolder, unpack
from sillon.sources.topics import (
    FIELD_ALERTS,
    FIELD_RAW,
    SENSOR_ALERTS,
    SENSOR_RAW,
    FolderTopics,
    RecordLog,
    header,
)
from sillon.streaming import (
    alerts,
    field_logs,
    field_views,
    notifications,
    sensor_views,
)
from sillon.streaming.archive import TOPIC_ARCHIVE_CONFIGS, Archive
from sillon.streaming.compaction import compact, compute_daily_volumes
from sillon.streaming.jobs import CrashBeforeCommitJob, StreamJob
from sillon.streaming.message_lake import MessageLake
from sillon.streaming.rules import FIELD_DETECTOR, SENSOR_DETECTOR
from sillon.streaming.sensor_feed import build_sensor_messages, start_sensor_feed

_DETECTORS = (SENSOR_DETECTOR, FIELD_DETECTOR)
_BACKLOG_RECORDS_PER_FILE = 500_000


def _new_job(spark: SparkSession) -> StreamJob:
    return StreamJob(Location(spark, create_work_dir(spark, "job")), interval=None)


def _new_broker(spark: SparkSession) -> FolderTopics:
    return FolderTopics(spark, create_work_dir(spark, "topics"))


def _new_archive(spark: SparkSession) -> Archive:
    return Archive(
        Location(spark, create_work_dir(spark, "archive")), _BACKLOG_RECORDS_PER_FILE
    )


def _open_record_log(spark: SparkSession, data_dir: str) -> RecordLog:
    return RecordLog(open_snapshot_table(spark, data_dir, "topic_records"))


def _unpack_field_logs(spark: SparkSession, data_dir: str) -> TextFolder:
    return unpack(
        read_table(spark, data_dir, "field_log_files"), create_work_dir(spark, "logs")
    )


def _stream_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_snapshot_table(spark, data_dir, "sensor_readings").stream()


def _stream_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_snapshot_table(spark, data_dir, "field_events").stream()


def _read_published_alerts(
    broker: FolderTopics, topic: str, **header_types: str
) -> DataFrame:
    return alerts.read_alerts(broker, topic).select(
        *(header(name, data_type) for name, data_type in header_types.items()),
        "source_topic",
        F.array_join("reasons", ",").alias("reasons"),
        F.col("payload_text").alias("payload"),
        "detected_at",
    )


def _run_both_detectors(
    source: RecordLog, broker: FolderTopics, job: StreamJob
) -> None:
    stages = [
        partial(alerts.start_detector, d, source, broker, job.step(d.source_topic))
        for d in _DETECTORS
    ]
    run_concurrently(broker.spark, *(partial(job.run, stage) for stage in stages))


def _archive_all_topics(spark: SparkSession, data_dir: str) -> Archive:
    archive = _new_archive(spark)
    archive.start(
        _open_record_log(spark, data_dir), list(TOPIC_ARCHIVE_CONFIGS), _new_job(spark)
    ).awaitTermination()
    return archive


def sensor_feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every reading as a timestamped JSON message, then return the decoded messages."""
    broker = _new_broker(spark)
    start_sensor_feed(
        build_sensor_messages(_stream_readings(spark, data_dir)),
        broker,
        _new_job(spark),
    ).awaitTermination()
    return flatten_sensor_messages(
        consume(broker, SENSOR_RAW, SENSOR_MESSAGE_SCHEMA)
    ).select(
        "topic",
        "sequence_no",
        "event_time",
        "region",
        *SENSOR_MEASURES,
        "is_anomaly",
        "anomaly_types",
        "ingested_at",
    )


def sensor_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the four sensor rules to the raw topic; publish, archive and return one alert per matching message."""
    broker = _new_broker(spark)
    alerts.run_sensor_alerts(
        _open_record_log(spark, data_dir), broker, _new_archive(spark), _new_job(spark)
    )
    return _read_published_alerts(
        broker, SENSOR_ALERTS, partition_id="long", record_offset="long"
    )


def field_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the events in a folder of field logs; return both published and rejected lines."""
    broker, job = _new_broker(spark), _new_job(spark)
    field_logs.start_field_log_ingest(
        _unpack_field_logs(spark, data_dir), broker, job, closed=True
    ).awaitTermination()
    return field_logs.read_delivered_lines(broker, job).drop("run_no")


def field_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest field logs into the raw topic, apply the six field rules, and return the published alerts."""
    broker = _new_broker(spark)
    alerts.run_field_alerts(
        _unpack_field_logs(spark, data_dir),
        broker,
        _new_archive(spark),
        _new_job(spark),
        closed=True,
    )
    return _read_published_alerts(
        broker, FIELD_ALERTS, file_name="string", line_no="long"
    )


def alert_topics_consume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run both detectors, then explode both alert topics into one row per alert and reason."""
    broker = _new_broker(spark)
    _run_both_detectors(_open_record_log(spark, data_dir), broker, _new_job(spark))
    return alerts.explode_alert_reasons(
        union_all(alerts.read_alerts(broker, d.alert_topic) for d in _DETECTORS)
    )


def detector_restart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crash both detectors before they commit the log's first file, restart them, and return their message counts."""
    log = _open_record_log(spark, data_dir)
    broker = _new_broker(spark)
    job = _new_job(spark)
    rate_limited_log = replace(log, stream_options={"maxFilesPerTrigger": "1"})
    _run_both_detectors(
        rate_limited_log, broker, CrashBeforeCommitJob(job.folder, job.interval)
    )
    _run_both_detectors(log, broker, job)
    return union_all(
        alerts.detector_counts(job.step(detector.source_topic))
        for detector in _DETECTORS
    )


def topic_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the four topics as JSON files by topic and partition, and read the archive back."""
    return _archive_all_topics(spark, data_dir).read()


def archive_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the JSON archive into Parquet partitioned by topic and date, and return its daily volumes."""
    return compute_daily_volumes(
        compact(
            _archive_all_topics(spark, data_dir),
            f"{create_work_dir(spark, 'compacted')}/records",
        )
    )


def stream_lakehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both raw topics into Bronze and Silver in two runs, and return the daily Gold indicators per region."""
    log = _open_record_log(spark, data_dir)
    regions = read_table(spark, data_dir, "regions")
    lake = MessageLake(Location(spark, create_work_dir(spark, "lake")))
    for source in (replace(log, as_of=season.FIRST_TOPIC_READ), log):
        lake.update(source, regions)
    return lake.read()


def sensor_hourly_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain hourly weather and soil metrics per region from the sensor stream."""
    return sensor_views.hourly_conditions(
        _stream_readings(spark, data_dir), _new_job(spark)
    ).final()


def heat_episode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each region's high-temperature readings into heat episodes, with a maximum gap of one hour."""
    return sensor_views.heat_episodes(
        _stream_readings(spark, data_dir), _new_job(spark)
    ).final()


def sensor_silence_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps of more than two hours in each region's sensor readings."""
    return sensor_views.silences(
        _stream_readings(spark, data_dir), _new_job(spark)
    ).final()


def zone_alert_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensor alerts per farming zone, day and rule as they arrive."""
    records = _open_record_log(spark, data_dir).stream(SENSOR_RAW)
    return sensor_views.zone_alert_counts(
        records, read_table(spark, data_dir, "regions"), _new_job(spark)
    ).final()


def disease_pressure_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the share of each region's field reports that show disease, in sliding 24-hour windows."""
    return field_views.disease_pressure(
        _stream_events(spark, data_dir), _new_job(spark)
    ).final()


def plot_state_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of every plot's current state from the field event stream."""
    return field_views.plot_states(
        _stream_events(spark, data_dir), _new_job(spark)
    ).final()


def field_event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate field events across the entire raw topic, regardless of how far apart duplicates arrive."""
    return field_views.unique_events(
        _open_record_log(spark, data_dir).stream(FIELD_RAW), _new_job(spark)
    ).final()


def alert_cooldown_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Throttle disease alerts to one notification per plot per 24 hours, counting the suppressed alerts."""
    return notifications.disease_notifications(
        _stream_events(spark, data_dir), _new_job(spark)
    ).final()


def dry_plot_confirmation_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirm possible water stress on young, unirrigated plots using dry-soil readings from their region."""
    events = _stream_events(spark, data_dir)
    readings = _stream_readings(spark, data_dir)
    return notifications.confirmed_water_stress(
        events, readings, _new_job(spark)
    ).final()
