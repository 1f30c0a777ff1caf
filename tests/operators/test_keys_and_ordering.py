"""Tests for duplicate key handling, top-k selection and row numbering."""

import random

import pytest
from pyspark.sql import functions as F

from sillon.operators.keys import (
    flag_duplicate_keys,
    latest_per_key,
    join_per_key_aggregate,
    find_duplicate_keys,
)
from sillon.operators.layout import for_each_period
from sillon.operators.ordering import top_k, with_row_number
from tests.builders import day, frame
from tests.comparison import assert_same_rows, plan_text


def test_latest_per_key_preserves_nulls(spark):
    df = frame(
        spark,
        "k string, id int, v int",
        [("a", 1, 5), ("a", 2, None), (None, 3, 7), (None, 4, 8)],
    )
    assert_same_rows(latest_per_key(df, ["k"]), [("a", 2, None), (None, 4, 8)])


def test_detects_duplicate_null_keys(spark):
    df = frame(spark, "k string", [("a",), (None,), (None,)])
    assert_same_rows(find_duplicate_keys(df, ["k"]), [(None, 2)])
    assert_same_rows(
        flag_duplicate_keys(df, ["k"], "again"),
        [("a", False), (None, True), (None, True)],
    )


def test_join_per_key_aggregate_allows_aqe_skew_join(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    set_conf("spark.sql.shuffle.partitions", "40")
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    skewed_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS k"
    )
    joined_df = join_per_key_aggregate(skewed_df, skewed_df.groupBy("k").count(), ["k"])
    assert joined_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan_text(joined_df)


@pytest.mark.parametrize("k", [-1, 0, 3, 1500])
def test_top_k_matches_full_sort(spark, k):
    df = spark.range(4000, numPartitions=3).selectExpr("sign(id % 100) AS g", "id")
    ids = list(range(3999, -1, -1))

    def expected_top_k(candidates):
        return [
            (float(i % 100 > 0), i, rank)
            for rank, i in enumerate(candidates[: max(k, 0)], start=1)
        ]

    assert_same_rows(top_k(df, k, order=[F.desc("id")]), expected_top_k(ids))
    expected_per_group = expected_top_k([i for i in ids if i % 100]) + expected_top_k(
        [i for i in ids if not i % 100]
    )
    assert_same_rows(top_k(df, k, order=[F.desc("id")], by=["g"]), expected_per_group)


def test_row_numbers_are_consecutive_across_range_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "7")
    rng = random.Random(2)
    rows = [(rng.choice(["busy"] * 3 + ["Z", "é", " a"]), i) for i in range(900)]
    numbered_df = with_row_number(
        frame(spark, "k string, id int", rows).repartition(5), ["k", "id"], "n"
    )
    assert_same_rows(
        numbered_df, [(*row, n) for n, row in enumerate(sorted(rows), start=1)]
    )


def test_period_bounds_are_inclusive(spark):
    keys_df = frame(spark, "k string", [("a",)])
    assert_same_rows(
        for_each_period(keys_df, "d", day(1), day(2)), [("a", day(1)), ("a", day(2))]
    )
    with pytest.raises(ValueError):
        for_each_period(keys_df, "year", 2005, 2004)
