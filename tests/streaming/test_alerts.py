"""Tests for alert rules, producers, detectors and the archive. Malformed messages and logs are synthetic."""

import json
import shutil
import time
from datetime import timedelta
from functools import partial

from pyspark.sql import functions as F

from sillon.schemas import READINGS_SCHEMA, TOPIC_RECORDS_SCHEMA
from sillon.sources.folders import Location
from sillon.sources.text_files import TextFolder
from sillon.sources.topics import (
    FIELD_ALERTS,
    SENSOR_ALERTS,
    SENSOR_RAW,
    FolderTopics,
    RecordLog,
    header,
)
from sillon.streaming import alerts, field_logs
from sillon.streaming.archive import TOPIC_ARCHIVE_CONFIGS, Archive
from sillon.streaming.compaction import compact
from sillon.streaming.rules import (
    FIELD_DETECTOR,
    FIELD_RULES,
    SENSOR_DETECTOR,
    SENSOR_RULES,
    apply_detector,
    reasons,
)
from sillon.streaming.sensor_feed import (
    stream_landing_messages,
    build_sensor_messages,
    start_sensor_feed,
)
from tests.builders import at, frame, reading, append_to_table, topic_records
from tests.comparison import assert_same_rows, collect_tuples
from tests.streaming.helpers import CrashingJob, create_job, staged_crash

HIGH_TEMPERATURE_PAYLOAD = '{"temperature_air": 41.50, "ph_sol": null,\n "appareil": {"note": "é \\"],\\"payload\\":"}} '
REJECTED = None


def assert_detection_results(spark, detector, cases):
    records_df = frame(
        spark,
        TOPIC_RECORDS_SCHEMA,
        topic_records(
            detector.source_topic, [json.dumps(payload) for payload, _ in cases]
        ),
    )
    actual = [
        REJECTED if row.problem else row.reasons
        for row in apply_detector(records_df, detector).collect()
    ]
    assert actual == [expected for _, expected in cases]


def test_sensor_rules(spark):
    field_names = SENSOR_DETECTOR.members.names
    cases = [
        ({}, []),
        (dict(zip(field_names, (38, 20, 1.8, 7.8))), []),
        (dict(zip(field_names, (38.01, 19.99, 1.81, 5.49))), list(SENSOR_RULES)),
        (
            {
                "temperature_air": None,
                "ph_sol": 5.5,
                "is_anomaly": True,
                "azote": "high",
            },
            [],
        ),
        ({"ph_sol": 7.9}, ["ph_sol_out_of_range"]),
        ({"temperature_air": "41.5", "humidite_sol": 3}, REJECTED),
        ([{"temperature_air": 50}], REJECTED),
    ]
    assert_detection_results(spark, SENSOR_DETECTOR, cases)


def test_field_rules(spark):
    severe_rule, missing_intervention_rule, untreated_rule, *practice_rules = (
        FIELD_RULES
    )
    disease_event = {"presence_maladie": True}
    cases = [
        ({}, []),
        (disease_event, [missing_intervention_rule]),
        (disease_event | {"intervention_humaine": ""}, [missing_intervention_rule]),
        (
            disease_event | {"intervention_humaine": " ", "niveau_infestation": "Fort"},
            [],
        ),
        (
            disease_event
            | {"niveau_infestation": "fort", "intervention_humaine": "aucune"},
            [severe_rule, untreated_rule],
        ),
        ({"dose_irrigation_mm": 25, "engrais_applique_kg": 22}, []),
        (
            {
                "dose_irrigation_mm": 25.01,
                "engrais_applique_kg": 22.01,
                "stade_croissance": "semis",
            },
            practice_rules,
        ),
        ({"stade_croissance": "floraison", "irrigation_active": False}, []),
        ({"stade_croissance": "semis", "irrigation_active": "oui"}, REJECTED),
        (disease_event | {"intervention_humaine": 0}, REJECTED),
    ]
    assert_detection_results(spark, FIELD_DETECTOR, cases)


def test_rules_accept_column_expressions(spark):
    labelled_df = spark.range(3).select(
        reasons({"odd": F.col("id") == 1, "positive": "id > 0"})
    )
    assert collect_tuples(labelled_df) == [
        ([],),
        (["odd", "positive"],),
        (["positive"],),
    ]


def test_sensor_feed_publishes_each_row_exactly_once_as_valid_json(spark, tmp_path):
    row = reading(
        at(microseconds=5),
        sequence_no=1,
        temperature_air=float("nan"),
        ph_sol=0.1 + 0.2,
        anomaly_types=[],
    )
    messages_df = build_sensor_messages(
        append_to_table(spark, tmp_path / "feed", READINGS_SCHEMA, [row, row]).stream()
    )
    broker = FolderTopics(spark, f"{tmp_path}/topics")
    with staged_crash():
        start_sensor_feed(
            messages_df, broker, create_job(spark, tmp_path, CrashingJob)
        ).awaitTermination()
    start_sensor_feed(
        messages_df, broker, create_job(spark, tmp_path)
    ).awaitTermination()

    first, second = (
        json.loads(payload)
        for (payload,) in collect_tuples(broker.read(SENSOR_RAW).select("payload"))
    )
    assert first == second and len(first) == len(READINGS_SCHEMA) + 1
    assert (first["sequence"], first["timestamp"]) == (
        1,
        "2025-08-01T00:00:00.000005+00:00",
    )
    assert (first["temperature_air"], first["azote"], first["ph_sol"]) == (
        None,
        None,
        0.1 + 0.2,
    )


def test_landing_stream_adds_ingestion_timestamp_and_preserves_payloads(
    spark, tmp_path
):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "answers").write_text(
        '{"ph_sol": "7,0", "appareil": {}} \n\n{ }\n{"cut": \n'
    )
    broker = FolderTopics(spark, f"{tmp_path}/topics")
    messages_df = stream_landing_messages(TextFolder(spark, f"{tmp_path}/landing"))
    start_sensor_feed(
        messages_df, broker, create_job(spark, tmp_path)
    ).awaitTermination()
    populated, empty, malformed = (
        row.payload
        for row in broker.read(SENSOR_RAW).orderBy("record_offset").collect()
    )
    assert list(json.loads(empty)) == ["ingested_at"] and malformed == '{"cut": '
    assert json.loads(populated) == {"ph_sol": "7,0", "appareil": {}} | json.loads(
        empty
    )


def test_detector_processes_each_message_exactly_once_after_crash(spark, tmp_path):
    log = RecordLog(
        append_to_table(
            spark,
            tmp_path / "log",
            TOPIC_RECORDS_SCHEMA,
            topic_records(SENSOR_RAW, [HIGH_TEMPERATURE_PAYLOAD, "{}", None]),
        )
    )
    broker = FolderTopics(spark, f"{tmp_path}/topics")
    job = create_job(spark, tmp_path)
    with staged_crash():
        alerts.start_detector(
            SENSOR_DETECTOR, log, broker, create_job(spark, tmp_path, CrashingJob)
        ).awaitTermination()
    append_to_table(
        spark,
        tmp_path / "log",
        TOPIC_RECORDS_SCHEMA,
        topic_records(
            SENSOR_RAW, [HIGH_TEMPERATURE_PAYLOAD, '{"ph_sol": []}'], first_offset=7
        ),
    )
    alerts.start_detector(SENSOR_DETECTOR, log, broker, job).awaitTermination()

    published_df = alerts.read_alerts(broker, SENSOR_ALERTS).select(
        header("record_offset", "long"), "payload_text"
    )
    assert_same_rows(
        published_df, [(0, HIGH_TEMPERATURE_PAYLOAD), (7, HIGH_TEMPERATURE_PAYLOAD)]
    )
    envelope = json.loads(broker.read(SENSOR_ALERTS).first().payload)
    assert list(envelope) == ["source_topic", "detected_at", "reasons", "payload"]
    assert (envelope["reasons"], envelope["payload"]) == (
        ["temperature_air_gt_38"],
        json.loads(HIGH_TEMPERATURE_PAYLOAD),
    )
    assert_same_rows(
        alerts.open_rejected_records_log(job).read().select("payload"),
        [(None,), ('{"ph_sol": []}',)],
    )
    assert collect_tuples(alerts.detector_counts(job)) == [(SENSOR_RAW, 0, 5, 2, 2, 8)]


def test_running_detector_processes_new_messages(spark, tmp_path):
    log = RecordLog(
        append_to_table(
            spark,
            tmp_path / "log",
            TOPIC_RECORDS_SCHEMA,
            topic_records(SENSOR_RAW, [HIGH_TEMPERATURE_PAYLOAD]),
        )
    )
    broker = FolderTopics(spark, f"{tmp_path}/topics")
    job = create_job(spark, tmp_path, interval=timedelta(seconds=0.2))
    query = alerts.start_detector(SENSOR_DETECTOR, log, broker, job)
    try:
        query.processAllAvailable()
        log.table.append(
            frame(
                spark,
                TOPIC_RECORDS_SCHEMA,
                topic_records(SENSOR_RAW, [HIGH_TEMPERATURE_PAYLOAD], first_offset=1),
            )
        )
        deadline = time.monotonic() + 60
        while broker.read(SENSOR_ALERTS).count() < 2 and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert broker.read(SENSOR_ALERTS).count() == 2


def test_stage_failure_stops_all_streaming_queries(spark, tmp_path):
    log = RecordLog(
        append_to_table(
            spark,
            tmp_path / "log",
            TOPIC_RECORDS_SCHEMA,
            topic_records(SENSOR_RAW, [HIGH_TEMPERATURE_PAYLOAD]),
        )
    )
    job = create_job(spark, tmp_path, interval=timedelta(seconds=0.2))
    failing_job = create_job(
        spark, tmp_path / "failing", CrashingJob, interval=job.interval
    )
    with staged_crash():
        job.run(
            *(
                partial(stage.start, log.stream(SENSOR_RAW), lambda *_: None)
                for stage in (job, failing_job)
            )
        )
    assert not spark.streams.active


def test_field_logs_are_archived_exactly_once_after_crash(spark, tmp_path):
    logs = TextFolder(spark, f"{tmp_path}/logs")
    broker = FolderTopics(spark, f"{tmp_path}/topics")
    archive = Archive(Location(spark, f"{tmp_path}/archive"))
    job = create_job(spark, tmp_path)
    alerts.run_field_alerts(logs, broker, archive, job)
    assert archive.read().isEmpty()

    disease_payload = '{"presence_maladie": true}'
    files = {
        "new": f"\r\n {disease_payload}\t\r\n\nbroken\n{{}}",
        "old": f"{{}}\\n{disease_payload}\\n",
        "mixed": f"{disease_payload}\\n{disease_payload}\n",
        "empty": "",
    }
    (tmp_path / "logs").mkdir()
    for name, text in files.items():
        (tmp_path / "logs" / name).write_bytes(text.encode())
    with staged_crash():
        alerts.run_field_alerts(
            logs, broker, archive, create_job(spark, tmp_path, CrashingJob), closed=True
        )
    alerts.run_field_alerts(logs, broker, archive, job, closed=True)

    lineage_columns = header("file_name"), header("line_no", "int")
    alerts_df = alerts.read_alerts(broker, FIELD_ALERTS).select(
        *lineage_columns, "payload_text"
    )
    assert_same_rows(
        alerts_df, [("new", 1, disease_payload), ("old", 2, disease_payload)]
    )
    bad_lines_df = (
        field_logs.bad_lines(job.step("ingest")).read().select("file_name", "line_no")
    )
    assert_same_rows(bad_lines_df, [("new", 2), ("mixed", 1)])
    assert_same_rows(
        archive.read().groupBy("prefix").count(),
        [("field/raw", 4), ("field/anomalies", 2)],
    )


def test_archive_limits_records_per_file_and_compaction_deduplicates_replays(
    spark, tmp_path
):
    expected_records = topic_records(
        SENSOR_RAW, [HIGH_TEMPERATURE_PAYLOAD] * 25, partition=3
    ) + topic_records(FIELD_ALERTS, ["{}"] * 6)
    excluded_records = topic_records(SENSOR_RAW, [None, "[]"]) + topic_records(
        "other", ["{}"]
    )
    log = RecordLog(
        append_to_table(
            spark,
            tmp_path / "log",
            TOPIC_RECORDS_SCHEMA,
            expected_records + excluded_records,
        )
    )
    archive = Archive(Location(spark, f"{tmp_path}/archive"))
    job = create_job(spark, tmp_path)
    with staged_crash():
        archive.start(
            log, list(TOPIC_ARCHIVE_CONFIGS), create_job(spark, tmp_path, CrashingJob)
        ).awaitTermination()
    archive.start(log, list(TOPIC_ARCHIVE_CONFIGS), job).awaitTermination()

    def count_records_per_file(folder):
        return sorted(
            len(path.read_bytes().splitlines())
            for path in (tmp_path / "archive" / folder).rglob("*.json")
        )

    assert_same_rows(archive.read().drop("prefix"), expected_records)
    assert count_records_per_file("topics/topic=sensor.raw/partition_id=3") == [
        5,
        10,
        10,
    ]
    assert count_records_per_file("field/anomalies") == [1, 5]
    assert archive.rejected(job).read().count() == 2

    archive.start(
        log, [SENSOR_RAW], create_job(spark, tmp_path / "replay")
    ).awaitTermination()
    for _ in range(2):
        assert_same_rows(
            compact(archive, f"{tmp_path}/compacted").drop("record_date"),
            expected_records,
        )
    assert len(list((tmp_path / "compacted").rglob("*.parquet"))) == 2


def test_compaction_preserves_existing_files_after_source_json_is_deleted(
    spark, tmp_path
):
    archive = Archive(Location(spark, f"{tmp_path}/archive"))
    records = []

    def archive_and_compact(*day_offsets):
        new_records = [
            (SENSOR_RAW, 0, len(records) + i, at(days=day_offset), "{}")
            for i, day_offset in enumerate(day_offsets)
        ]
        records.extend(new_records)
        log = RecordLog(
            append_to_table(spark, tmp_path / "log", TOPIC_RECORDS_SCHEMA, new_records)
        )
        archive.start(log, [SENSOR_RAW], create_job(spark, tmp_path)).awaitTermination()
        assert_same_rows(
            compact(archive, f"{tmp_path}/compacted").drop("record_date"), records
        )
        return set((tmp_path / "compacted").rglob("*.parquet"))

    initial_files = archive_and_compact(0, 1)
    shutil.rmtree(tmp_path / "archive")
    final_files = archive_and_compact(1, 2)
    assert initial_files < final_files == archive_and_compact()
    assert {path.parent.name for path in final_files - initial_files} == {
        "record_date=2025-08-02",
        "record_date=2025-08-03",
    }
