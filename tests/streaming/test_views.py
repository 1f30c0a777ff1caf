"""Tests that streaming views return the same results regardless of row order, batching or restarts."""

from datetime import timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from sillon.schemas import (
    FIELD_EVENTS_SCHEMA,
    READINGS_SCHEMA,
    SOURCE_SCHEMAS,
    TOPIC_RECORDS_SCHEMA,
)
from sillon.sources.snapshot import read_table
from sillon.sources.tables import ParquetTable
from sillon.sources.topics import FIELD_RAW
from sillon.sql_definitions import build_sql_definition
from sillon.streaming import field_views, notifications, sensor_views
from tests.builders import (
    add_file,
    at,
    field_event,
    reading,
    append_to_table,
    topic_records,
)
from tests.comparison import assert_matches_sql, assert_same_rows, collect_tuples
from tests.streaming.helpers import CrashingJob, create_job, staged_crash


@pytest.mark.parametrize(
    ("definition", "tables", "view"),
    [
        ("hourly_conditions", ["sensor_readings"], sensor_views.hourly_conditions),
        ("heat_episodes", ["sensor_readings"], sensor_views.heat_episodes),
        ("sensor_silences", ["sensor_readings"], sensor_views.silences),
        ("zone_alert_counts", ["topic_records"], sensor_views.zone_alert_counts),
        ("disease_pressure", ["field_events"], field_views.disease_pressure),
        ("plot_states", ["field_events"], field_views.plot_states),
        ("unique_field_events", ["topic_records"], field_views.unique_events),
        (
            "disease_notifications",
            ["field_events"],
            notifications.disease_notifications,
        ),
        (
            "confirmed_water_stress",
            ["field_events", "sensor_readings"],
            notifications.confirmed_water_stress,
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_view_matches_sql_after_out_of_order_batches_and_crash(
    spark, snapshot, tmp_path, definition, tables, view
):
    def write_batch(batch_index):
        for name in tables:
            source_table = pq.read_table(f"{snapshot}/{name}.parquet")
            add_file(
                tmp_path / name,
                source_table.take(
                    np.random.default_rng(1).permutation(len(source_table))[
                        batch_index::2
                    ]
                ),
            )

    input_dfs = [
        ParquetTable(spark, f"{tmp_path}/{name}", SOURCE_SCHEMAS[name]).stream()
        for name in tables
    ]
    if view is sensor_views.zone_alert_counts:
        input_dfs.append(read_table(spark, snapshot, "regions"))

    write_batch(0)
    view(*input_dfs, create_job(spark, tmp_path)).final()
    write_batch(1)
    with staged_crash():
        view(*input_dfs, create_job(spark, tmp_path, CrashingJob)).final()
    assert_matches_sql(
        view(*input_dfs, create_job(spark, tmp_path)).final(),
        build_sql_definition(definition),
        snapshot,
    )


def run_streaming_view(spark, base_dir, schema, rows, view, **job_options):
    return view(
        append_to_table(spark, base_dir / "rows", schema, rows).stream(),
        create_job(spark, base_dir, **job_options),
    ).final()


def test_late_reading_merges_two_heat_episodes(spark, tmp_path):
    def run_heat_episodes(*time_offsets):
        rows = [reading(at(**offset), temperature_air=40.0) for offset in time_offsets]
        result_df = run_streaming_view(
            spark, tmp_path, READINGS_SCHEMA, rows * 2, sensor_views.heat_episodes
        )
        return result_df.select("started_at", "hot_readings")

    separate_episode = (at(hours=3, microseconds=1), 1)
    initial_df = run_heat_episodes(
        {"hours": 0}, {"hours": 2}, {"hours": 3, "microseconds": 1}
    )
    assert_same_rows(initial_df, [(at(), 1), (at(hours=2), 1), separate_episode])
    assert_same_rows(run_heat_episodes({"hours": 1}), [(at(), 3), separate_episode])


def test_late_alert_recomputes_notification_cooldowns(spark, tmp_path):
    def run_notifications(*hours):
        rows = [field_event(at(hours=hour), presence_maladie=True) for hour in hours]
        result_df = run_streaming_view(
            spark,
            tmp_path,
            FIELD_EVENTS_SCHEMA,
            rows * 2,
            notifications.disease_notifications,
        )
        return result_df.select("event_ts", "held_back")

    assert_same_rows(
        run_notifications(10, 24, 40, 100),
        [(at(hours=10), 1), (at(hours=40), 0), (at(hours=100), 0)],
    )
    assert_same_rows(
        run_notifications(0), [(at(), 1), (at(hours=24), 1), (at(hours=100), 0)]
    )
    assert_same_rows(
        run_notifications(110, 124),
        [(at(), 1), (at(hours=24), 1), (at(hours=100), 1), (at(hours=124), 0)],
    )


def test_rows_exceeding_max_lateness_are_dropped(spark, tmp_path):
    for hours in ([10], [1, 9.5]):
        rows = [reading(at(hours=hour)) for hour in hours]
        max_lateness = timedelta(hours=2)
        result_df = run_streaming_view(
            spark,
            tmp_path,
            READINGS_SCHEMA,
            rows,
            sensor_views.hourly_conditions,
            max_lateness=max_lateness,
        )
    assert_same_rows(result_df.select("hour_start"), [(at(hours=9),), (at(hours=10),)])


def test_records_without_event_id_are_quarantined(spark, tmp_path):
    # The invalid payloads are synthetic.
    payloads = [
        '{"event_id": "a"}',
        '{"event_id": ""}',
        '{"event_id": 1}',
        None,
        None,
        '{"event_id": "a", "x": 1}',
    ]
    records = topic_records(FIELD_RAW, payloads)
    deduplicated_df = run_streaming_view(
        spark, tmp_path, TOPIC_RECORDS_SCHEMA, records, field_views.unique_events
    )
    assert collect_tuples(deduplicated_df.select("payload", "copies")) == [
        (payloads[0], 2)
    ]
    quarantined_df = field_views.open_missing_id_log(create_job(spark, tmp_path)).read()
    assert_same_rows(quarantined_df.select("record_offset"), [(1,), (2,), (3,), (4,)])
