"""Tests for derived sensor measures, recent readings, calibration and topic audits."""

import numpy as np
import pytest

from sillon.plans.sensors import calibration, queries, readings
from sillon.plans.topics import audits
from sillon.plans.topics.consumers import first_records
from sillon.schemas import FIELD_EVENTS_SCHEMA, READINGS_SCHEMA, TOPIC_RECORDS_SCHEMA
from sillon.sources.snapshot import read_table
from sillon.sql_definitions import build_sql_definition
from tests.builders import at, field_event, frame, reading, topic_records
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    records,
    run_sql,
    collect_tuples,
)

NAN = float("nan")


def test_water_stress_is_exact_and_preserves_nulls(spark):
    cases = [
        ((25.94, 15.24, 10.17), (3.36, 0.0)),
        ((26.75, 0.0, 2.63), (2.68, 0.01)),
        ((-26.75, 0.0, -30.0), (-2.68, 2.73)),
        ((30.0, 20.0, None), (4.0, None)),
        ((30.0, 20.0, float("inf")), (4.0, None)),
        ((NAN, 20.0, 1.0), (None, None)),
        ((1e20, 0.0, 0.0), (1e19, 1e18)),
    ]
    rows = [
        reading(at(), temperature_air=t, rayonnement_solaire=s, pluviometrie=r)
        for (t, s, r), _ in cases
    ]
    result_df = readings.with_water_stress(frame(spark, READINGS_SCHEMA, rows))
    assert collect_tuples(result_df.select(result_df.columns[-2:])) == [
        expected for _, expected in cases
    ]


@pytest.fixture
def history(spark):
    """Return readings where the latest one resets the sequence number and has many duplicates."""
    rows = [
        reading(at(seconds=1), sequence_no=7, region="THIÈS", is_anomaly=True),
        reading(at(seconds=5), sequence_no=9, region="Thies", is_anomaly=True),
        reading(at(seconds=5), sequence_no=8, region=None),
        *[reading(at(seconds=5.5), sequence_no=1, region="Thiès", ph_sol=NAN)] * 50,
    ]
    return frame(spark, READINGS_SCHEMA, rows)


def test_recent_history_deduplicates_resent_readings(history):
    def get_recent_readings(count):
        return readings.recent_history(history, count).select(
            "reading_no", "is_latest", "sequence_no"
        )

    assert_same_rows(
        get_recent_readings(3), [(1, False, 8), (2, False, 9), (3, True, 1)]
    )
    assert_same_rows(get_recent_readings(1), [(1, True, 1)])
    assert get_recent_readings(0).isEmpty() and get_recent_readings(-1).isEmpty()


def test_region_filter_is_case_insensitive_and_accent_sensitive(history):
    result_df = readings.recent_history_by_region(history, region="thiÈs")
    assert_same_rows(
        result_df.select("region_key", "reading_no", "region"),
        [("thiès", 1, "THIÈS"), ("thiès", 2, "Thiès")],
    )


def test_buffer_stats(history):
    assert collect_tuples(readings.buffer_stats(history, 3)) == [(3, 1, 1)]
    assert collect_tuples(readings.buffer_stats(history.limit(0))) == [(0, 0, 0)]


def test_weather_asof_join_has_inclusive_six_hour_tolerance(spark):
    timestamps = [at(microseconds=-1), at(), at(hours=6), at(hours=6, microseconds=1)]
    events_df = frame(
        spark,
        FIELD_EVENTS_SCHEMA,
        [field_event(ts, region="NORD") for ts in timestamps],
    )
    tied_readings = [
        reading(at(), sequence_no=1, temperature_air=20.0),
        reading(at(), sequence_no=2, temperature_air=NAN),
    ]
    joined_df = readings.weather_at_events(
        events_df, frame(spark, READINGS_SCHEMA, tied_readings)
    ).orderBy("event_ts")
    assert collect_tuples(joined_df.select("sequence_no", "temperature_air")) == [
        (n, None) for n in (None, 2, 2, None)
    ]


def test_backtest_with_custom_thresholds(spark):
    ph_values = [8.0, 8.0, 8.0, 7.5, NAN, None]
    rows = [
        reading(at(days=n // 2), ph_sol=ph, is_anomaly=n == 0)
        for n, ph in enumerate(ph_values)
    ]
    thresholds = [
        calibration.Threshold("ph_sol", 7.5, above=True),
        calibration.Threshold("azote", 5.0, above=False),
    ]
    result_df = calibration.backtest(
        frame(spark, READINGS_SCHEMA, rows * 2), thresholds
    )
    assert_same_rows(
        result_df,
        [("nord", "ph_sol", 7.5, 4, 3, 1, 2), ("nord", "azote", 5.0, 0, 0, 0, 0)],
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, snapshot):
    sql = """
        SELECT lower(region) AS region, measure, list(value) AS values
        FROM (UNPIVOT sensor_readings ON temperature_air, humidite_sol, ph_sol INTO NAME measure VALUE value)
        WHERE region IS NOT NULL AND isfinite(value) GROUP BY ALL
    """
    groups = {
        (row["region"], row["measure"]): np.array(row["values"])
        for row in run_sql(sql, snapshot).to_pylist()
    }
    for row in records(queries.sensor_quantiles_approx(spark, snapshot)):
        values = groups.pop((row["region_key"], row["measure"]))
        assert row["value_count"] == len(values)
        for name, q in calibration.DEFAULT_QUANTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (q + 0.005) * len(values) + 1
            assert (values <= row[name]).sum() >= (q - 0.005) * len(values) - 1
    assert not groups


def test_topic_audits_do_not_depend_on_block_size(spark, snapshot):
    records_df = read_table(spark, snapshot, "topic_records")
    breaks_df = audits.sequence_breaks(
        records_df.where("topic = 'sensor.raw'"), block_size=3
    ).drop("topic")
    assert_matches_sql(breaks_df, build_sql_definition("sequence_breaks"), snapshot)
    assert_matches_sql(
        audits.compute_lateness_stats(records_df, block_size=3),
        build_sql_definition("partition_lateness"),
        snapshot,
    )


def test_replay_limit_counts_undecodable_records(spark):
    records_df = frame(
        spark,
        TOPIC_RECORDS_SCHEMA,
        topic_records("t", ["{}"], partition=1)
        + topic_records("t", [None, "{}"], 0, 5),
    )
    replayed_df = first_records(records_df, 2).select(
        "replay_no", "record_offset", "decoded"
    )
    assert_same_rows(replayed_df, [(1, 5, False), (2, 6, True)])
    assert first_records(records_df, 0).isEmpty()
