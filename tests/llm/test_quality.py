import numpy as np
import pytest

from sillon.llm import queries
from sillon.llm.quality import evaluate_quality
from sillon.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_distance,
)
from sillon.llm.text_statistics import text_statistics
from tests.builders import frame
from tests.comparison import assert_same_rows, records, collect_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    run_sql_definition,
    runs_python,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def make_tabular_text(seed):
    return prose(seed).replace(" ", " | ")


def test_text_statistics_match_hand_computed_values(spark):
    stats_df = documents(spark, ["a b c d\n \n#é 1\na b c d\n \nx x x x"]).select(
        text_statistics().alias("counts")
    )
    expected = dict(n_words=14, n_lines=4, word_chars=15, n_symbols=1, n_non_letters=2)
    expected |= dict(n_dup_lines=1, n_repeat_words=12)
    assert records(stats_df) == [{"counts": expected}] and not runs_python(stats_df)


def test_base_rules_on_edge_case_long_and_boundary_texts(spark):
    def make_distinct_words(count):
        return " ".join(f"w{number}" for number in range(count))

    boundary_texts = [
        make_distinct_words(49),
        make_distinct_words(50),
        make_distinct_words(30) + " x" * 30,
        make_distinct_words(30) + " x" * 31,
    ]
    docs_df = documents(
        spark,
        [
            *boundary_texts,
            *EDGE_CASE_TEXTS,
            "a\r\na\na",
            "ab c d a bc d",
            prose(1, 150_000),
            "z " * 50_000,
        ],
    )
    verdicts_df = evaluate_quality(docs_df)
    assert_same_rows(
        verdicts_df.select(BASE_COLUMNS),
        run_sql_definition("base_text_statistics", documents=docs_df),
    )
    assert [row.kept for row in verdicts_df.orderBy("doc_id").take(7)] == [
        False,
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert not runs_python(verdicts_df)


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).count() == 0


def test_chi_square_quantiles():
    assert [
        chi_square_quantile(*case) for case in ((0.95, 1), (0.975, 5))
    ] == pytest.approx([3.84146, 12.8325], 1e-5)


def test_robust_covariance_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    true_covariance = np.array([[400, 360, 0], [360, 400, -40], [0, -40, 100]])
    clean = rng.multivariate_normal([100, -50, 0], true_covariance, 4000)
    contaminated = np.vstack((clean, rng.normal([150, -100, 0], 3, (2000, 3))))
    rows = [
        (name, list(map(float, row)))
        for name, samples in (("clean", clean), ("mixed", contaminated))
        for row in samples
    ]
    vectors_df = frame(
        spark,
        "group string, vector array<double>",
        [*rows, ("single", [1.0, 2.0, 3.0])],
    )
    estimates_df = fit_robust_covariance(vectors_df, 3, tolerance=1e-3)
    means, covariances = {}, {}
    for group, mean, cholesky_rows in collect_tuples(estimates_df):
        cholesky = np.array([row + [0] * (3 - len(row)) for row in cholesky_rows])
        means[group], covariances[group] = np.array(mean), cholesky @ cholesky.T
    assert covariances["clean"] == pytest.approx(true_covariance, abs=45)
    assert (
        means["mixed"] == pytest.approx([100, -50, 0], abs=2)
        and covariances["mixed"][0, 1] > 300
    )
    assert covariances["single"] == pytest.approx(np.eye(3))
    distances_df = vectors_df.join(estimates_df, "group").select(
        "group", "vector", squared_distance(3)
    )
    for group, vector, distance in collect_tuples(distances_df):
        centred = vector - means[group]
        assert distance == pytest.approx(
            centred @ np.linalg.solve(covariances[group], centred), abs=1e-9
        )


def test_outliers_are_relative_to_language_and_source(spark):
    cases = {
        "prose": ([(prose(n), "xx", "web") for n in range(60)], True),
        "a table among prose, in many copies": (
            [(make_tabular_text(1), "xx", "web")] * 200,
            False,
        ),
        "very long prose": ([(prose(2, 50_000), "xx", "web")], True),
        "tables without a source": (
            [(make_tabular_text(n), "xx", None) for n in range(35)],
            True,
        ),
        "prose among tables": ([(prose(3), "xx", None)], False),
        "tables of a small source": (
            [(make_tabular_text(n), "xx", "small") for n in range(3)],
            False,
        ),
        "prose of a small source": ([(prose(4), "xx", "small")], True),
        "prose of a small language": (
            [(prose(n), None, "web") for n in range(20)],
            True,
        ),
    }
    rows = [
        (case_id, *row)
        for case_id, (case_rows, _) in enumerate(cases.values())
        for row in case_rows
    ]
    expected = [
        (case_id, should_keep)
        for case_id, (case_rows, should_keep) in enumerate(cases.values())
        for _ in case_rows
    ]
    assert_same_rows(
        evaluate_quality(documents(spark, rows)).select("doc_id", "kept"), expected
    )


def test_snapshot_quality_verdicts_match_labels(spark, snapshot):
    verdicts_df = queries.quality_verdicts(spark, snapshot)
    docs_df = queries.read_corpus_table(spark, snapshot, "documents")
    assert_same_rows(
        verdicts_df.select(BASE_COLUMNS),
        run_sql_definition("base_text_statistics", documents=docs_df),
    )
    labelled_df = verdicts_df.where("NOT base_failed").join(
        queries.read_corpus_table(spark, snapshot, "labels"), "doc_id"
    )
    retention_rates = dict(
        collect_tuples(
            labelled_df.selectExpr("quality", "int(kept) AS kept")
            .groupBy("quality")
            .avg("kept")
        )
    )
    assert retention_rates[1] > 0.99 and retention_rates[0] < 0.05
