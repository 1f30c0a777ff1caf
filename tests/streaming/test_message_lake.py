"""Tests for the data lake built from raw topics. All messages, including malformed ones, are synthetic."""

import json

import pytest

from sillon.schemas import REGIONS_SCHEMA, TOPIC_RECORDS_SCHEMA
from sillon.sources.folders import Location
from sillon.sources.topics import FIELD_RAW, SENSOR_RAW, RecordLog
from sillon.streaming import message_lake
from tests.builders import day, frame, append_to_table, topic_records
from tests.comparison import assert_same_rows


def message(timestamp_suffix, **fields):
    return json.dumps(
        {"region": "Thies", "timestamp": f"2025-08-{timestamp_suffix}", **fields},
        indent=1,
    )


def test_late_and_duplicate_messages_rewrite_only_affected_partitions_after_crash(
    spark, tmp_path, monkeypatch
):
    lake = message_lake.MessageLake(Location(spark, f"{tmp_path}/lake"))
    regions_df = frame(spark, REGIONS_SCHEMA, [(7, "Thiès", "TH", None, None, None)])

    def update_lake(*records):
        lake.update(
            RecordLog(
                append_to_table(
                    spark, tmp_path / "log", TOPIC_RECORDS_SCHEMA, list(records)
                )
            ),
            regions_df,
        )

    high_temperature_payload = message(
        "01T23:00:00+00:00", temperature_air=40, appareil={"note": "kept"}
    )
    update_lake(
        *topic_records(
            SENSOR_RAW,
            [
                high_temperature_payload,
                message("02T10:00:00Z", region=None),
                "{}",
                "{",
                None,
            ],
        )
    )
    second_day_row = (None, day(2), 1, 0, None, None, 0, 0, 0, None)
    initial_rows = [(7, day(1), 1, 1, 40.0, None, 0, 0, 0, None), second_day_row]
    second_day_files = {
        path
        for path in lake.read(message_lake.READINGS.silver).inputFiles()
        if str(day(2)) in path
    }

    duplicate_payload = message(
        "02T01:00:00+02:00", temperature_air=40.0, ingested_at="later"
    )
    readings = topic_records(
        SENSOR_RAW,
        [duplicate_payload, message("01T08:00:00Z", temperature_air=20)],
        first_offset=9,
    )
    events = topic_records(
        FIELD_RAW,
        [message("01T08:00:00Z", presence_maladie=True, dose_irrigation_mm=3)] * 2,
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(message_lake, "daily_indicators", lambda *_: 1 / 0)
        update_lake(*readings, *events)
    assert_same_rows(lake.read(), initial_rows)

    update_lake()
    assert_same_rows(
        lake.read(), [(7, day(1), 2, 1, 30.0, None, 1, 1, 1, 3.0), second_day_row]
    )
    assert second_day_files and second_day_files <= set(
        lake.read(message_lake.READINGS.silver).inputFiles()
    )
    bronze_files = [
        path
        for run in lake.finished_runs()
        for path in (tmp_path / "lake/bronze").glob(f"*/run={run}/*/part-*")
    ]
    archived_messages = [
        json.loads(line)
        for path in bronze_files
        for line in path.read_text().splitlines()
    ]
    assert (
        len(archived_messages) == 7
        and json.loads(high_temperature_payload) in archived_messages
    )
    rejected_counts = [
        spark.read.parquet(f"{tmp_path}/lake/rejected/{reason}").count()
        for reason in ("broken", "untimed")
    ]
    assert rejected_counts == [2, 1]
