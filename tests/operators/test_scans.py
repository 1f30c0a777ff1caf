"""Test block-partitioned operators against brute-force results, with a skewed key, null keys and many timestamp ties."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from sillon.operators.quantiles import exact_percentiles
from sillon.operators.running import (
    as_of_join,
    block_index,
    with_running_aggregates,
    trailing_count,
)
from sillon.operators.throttle import throttle
from tests.builders import at, frame
from tests.comparison import assert_same_rows

TIMESTAMPED_SCHEMA = "k string, t timestamp, id int"


def generate_timestamped_rows(
    seed, num_rows, keys=("busy", "busy", "busy", "a", "b", None)
):
    rng = random.Random(seed)
    return [
        (rng.choice(keys), at(minutes=rng.randrange(300)), i) for i in range(num_rows)
    ]


@pytest.mark.parametrize("own", [True, False])
def test_running_aggregates(spark, own):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "a", "b", None]), i, rng.choice([None, *range(9)]))
        for i in range(-150, 150)
    ]
    aggregates = {"total": (F.sum, F.col("v")), "top": (F.max, F.col("v"))}
    df = frame(spark, "k string, i int, v int", rows)
    result_df = with_running_aggregates(
        df,
        aggregates,
        by=["k"],
        block=block_index("i", 7),
        order=["i"],
        include_own_row=own,
    )
    expected = []
    for key, i, value in rows:
        window_values = [
            v for k, j, v in rows if k == key and j < i + own and v is not None
        ]
        expected.append(
            (
                key,
                i,
                value,
                sum(window_values) if window_values else None,
                max(window_values, default=None),
            )
        )
    assert_same_rows(result_df, expected)


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join(spark, forward):
    left = generate_timestamped_rows(4, 200)
    right = generate_timestamped_rows(5, 150, ("busy", "busy", "a", None))
    joined_df = as_of_join(
        frame(spark, TIMESTAMPED_SCHEMA, left),
        frame(spark, TIMESTAMPED_SCHEMA, right),
        on=["k"],
        left_time="t",
        right_time="t",
        name="match",
        forward=forward,
    )
    sign = -1 if forward else 1
    expected = []
    for key, time, row_id in left:
        candidates = [
            (sign * (t - time), i) for k, t, i in right if key is not None and k == key
        ]
        expected.append(
            (
                row_id,
                max(
                    (c for c in candidates if c[0] <= timedelta(0)),
                    default=(None, None),
                )[1],
            )
        )
    assert_same_rows(joined_df.select("id", F.col("match.id").alias("match")), expected)


def test_trailing_count_window_bounds_are_inclusive(spark):
    left = generate_timestamped_rows(6, 200)
    right = generate_timestamped_rows(7, 150, ("busy", "busy", "a", None))
    span = timedelta(minutes=12)
    counts_df = trailing_count(
        frame(spark, TIMESTAMPED_SCHEMA, left),
        frame(spark, TIMESTAMPED_SCHEMA, right),
        on=["k"],
        time="t",
        span=span,
    )
    expected = []
    for key, time, row_id in left:
        matches = [
            t
            for k, t, _ in right
            if key is not None and k == key and time - span <= t <= time
        ]
        expected.append((key, time, row_id, len(matches), max(matches, default=None)))
    assert_same_rows(counts_df, expected)


def test_throttle(spark):
    rows = generate_timestamped_rows(8, 400)
    cooldown = timedelta(minutes=45)
    emitted_df = throttle(
        frame(spark, TIMESTAMPED_SCHEMA, rows),
        key="k",
        time="t",
        event_id="id",
        wait=cooldown,
    )
    expected, last_emitted = [], {}
    for key, time, row_id in sorted(rows, key=lambda row: row[1:]):
        if key in last_emitted and time < last_emitted[key][2] + cooldown:
            last_emitted[key][3] += 1
        else:
            last_emitted[key] = [row_id, key, time, 0]
            expected.append(last_emitted[key])
    assert_same_rows(emitted_df, list(map(tuple, expected)))


def test_exact_percentiles(spark):
    rng = random.Random(9)
    groups = {
        "busy": [rng.randint(-500, 500) for _ in range(700)],
        "equal": [4] * 50,
        "one": [9],
        None: [1, 2],
    }
    rows = [(k, v) for k, values in groups.items() for v in values] + [
        ("busy", None),
        ("empty", None),
    ]
    percentiles = {"p1": 1, "p50": 50, "p99": 99, "p100": 100}
    result_df = exact_percentiles(
        frame(spark, "k string, v long", rows), "v", percentiles, by=["k"], bin_width=30
    )
    expected = [
        (k, *(sorted(v)[-(-len(v) * p // 100) - 1] for p in percentiles.values()))
        for k, v in groups.items()
    ]
    assert_same_rows(result_df, expected)
