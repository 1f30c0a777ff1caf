"""Tests for the number, time and region helpers. The misspelled names and malformed timestamps are synthetic."""

from datetime import UTC, datetime, timedelta, timezone

from pyspark.sql import functions as F

from sillon.functions.numbers import exact_mean, finite
from sillon.functions.regions import normalize_name, repair_encoding, restore_accents
from sillon.functions.times import as_utc, iso_text, parse_iso, time_bucket_start
from tests.builders import at, frame
from tests.comparison import collect_tuples


def evaluate_column(spark, dtype, values, column):
    return [
        value
        for (value,) in collect_tuples(
            frame(spark, f"v {dtype}", [(v,) for v in values]).select(column)
        )
    ]


def test_finite_replaces_nan_and_infinities_with_null(spark):
    values = [1.5, float("nan"), float("inf"), float("-inf"), None]
    assert evaluate_column(spark, "double", values, finite("v")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]


def test_exact_mean_rounds_half_away_from_zero(spark):
    groups = {"tie": [1.0, 1.01], "negative": [-1.0, -1.01], "third": [0.01, 0.0, 0.0]}
    groups |= {"none": [None], "sum": [0.1 + 0.2]}
    df = frame(
        spark,
        "name string, v double",
        [(name, v) for name, values in groups.items() for v in values],
    )
    means = dict(
        collect_tuples(df.groupBy("name").agg(exact_mean("v", known_places=2)))
    )
    assert means == {
        "tie": 1.01,
        "negative": -1.01,
        "third": 0.0,
        "none": None,
        "sum": 0.3,
    }


def test_region_names_are_replaced_only_on_exact_match(spark):
    garbled = ["SŽdhiou", "Thi\u008fs", "KŽdougou", "This", "SŽdhiou ", None]
    repaired = ["Sédhiou", "Thiès", "Kédougou", "This", "SŽdhiou ", None]
    assert (
        evaluate_column(spark, "string", garbled, repair_encoding(F.col("v")))
        == repaired
    )
    assert evaluate_column(
        spark, "string", ["Thies", "thies"], restore_accents(F.col("v"))
    ) == ["Thiès", "thies"]


def test_normalize_name_trims_lowercases_and_strips_precomposed_and_combining_accents(
    spark,
):
    names = [" THIÈS ", "Thie\N{COMBINING GRAVE ACCENT}s", "Việt", "Søre"]
    assert evaluate_column(spark, "string", names, normalize_name("v")) == [
        "thies",
        "thies",
        "viet",
        "søre",
    ]


def test_iso_timestamps_require_offset_and_preserve_microseconds(spark):
    valid = [
        "2025-08-01T00:00:00.000007+00:00",
        "2025-08-01T02:00:00+02:00",
        "2025-08-01T00:00:00Z",
    ]
    invalid = [
        "2025-08-01T00:00:00",
        "2025-08-01",
        "2025-13-01T00:00:00Z",
        "clock lost",
        None,
    ]
    parsed = evaluate_column(spark, "string", valid + invalid, parse_iso(F.col("v")))
    assert parsed == [at(microseconds=7), at(), at()] + [None] * 5
    assert (
        evaluate_column(spark, "timestamp", [at(microseconds=7)], iso_text("v"))
        == valid[:1]
    )


def test_time_bucket_start_rounds_down_before_and_after_epoch(spark):
    timestamps = [at(minutes=59), datetime(1969, 12, 31, 23, 30, tzinfo=UTC)]
    bucket_starts = evaluate_column(
        spark, "timestamp", timestamps, time_bucket_start("v", timedelta(hours=1))
    )
    assert bucket_starts == [at(), datetime(1969, 12, 31, 23, tzinfo=UTC)]


def test_as_utc_treats_naive_datetime_as_utc():
    assert as_utc(datetime(2025, 8, 1)) == at()
    assert (
        as_utc(datetime(2025, 8, 1, 2, tzinfo=timezone(timedelta(hours=2)))).hour == 0
    )
