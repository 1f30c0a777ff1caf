import pytest
from pyspark.sql import functions as F

from sillon.llm.frames import (
    bounded_sample,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from tests.comparison import collect_tuples


def test_bounded_sample_approaches_group_limit_regardless_of_partitioning(spark):
    df = spark.range(20_000).selectExpr("id", "if(id < 50, 'rare', 'common') AS kind")

    def collect_sample(num_partitions):
        return set(
            collect_tuples(
                bounded_sample(
                    df.repartition(num_partitions),
                    F.col("id"),
                    F.lit(3),
                    3000,
                    "kind",
                    2,
                )
            )
        )

    sample = collect_sample(1)
    assert sum(kind == "rare" for _, kind in sample) == 50
    assert 900 < sum(kind == "common" for _, kind in sample) <= 1000
    assert sample == collect_sample(7)
    with pytest.raises(ValueError, match="more than 1"):
        bounded_sample(df, F.col("id"), F.lit(1), 10, "kind")


def test_result_column_replaces_passthrough_column_with_same_name(spark):
    df = spark.sql("SELECT 1 AS `a.b`, 2 AS Score, 3 AS carried")
    result_df = unpack_columns(
        df.select(pack_columns(df.columns), F.lit(9).alias("score")), "score"
    )
    assert (result_df.columns, collect_tuples(result_df)) == (
        ["a.b", "carried", "score"],
        [(1, 3, 9)],
    )


def test_sanitize_text_replaces_invalid_utf8(spark):
    # Synthetic text with a deliberately invalid UTF-8 byte.
    assert collect_tuples(
        spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text").select(sanitize_text())
    ) == [("a\ufffdb",)]


def test_sanitize_text_converts_non_string_null_to_empty_string(spark):
    assert collect_tuples(
        spark.sql("SELECT int(NULL) AS text").select(sanitize_text())
    ) == [("",)]
