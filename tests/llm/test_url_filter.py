"""Tests for URL filtering. All URLs are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from sillon.llm import queries
from sillon.llm.url_filter import (
    filter_urls,
    lexical_features,
    train_url_model,
    generate_weak_labels,
)
from tests.builders import frame
from tests.comparison import assert_same_rows, records, collect_tuples
from tests.llm.corpus import run_sql_definition, with_conflicting_columns


def pages(spark, urls):
    return with_conflicting_columns(
        frame(spark, "page_id long, url string", list(enumerate(urls)))
    )


def make_labelled_df(spark, rows):
    return with_conflicting_columns(frame(spark, "url string, blocked boolean", rows))


def generate_urls(seed, count):
    """Yield ``(url, blocked)`` pairs. Blocked URLs have a digit-heavy host, many parameters, or an .exe extension."""
    rng = random.Random(seed)
    for _ in range(count):
        block_reason = rng.choice(
            ["digits", "parameters", "extension", None, None, None]
        )
        host = "".join(
            rng.choices(
                "0123456789ab" if block_reason == "digits" else "aeilnorst",
                k=rng.randint(6, 12),
            )
        )
        num_params = (
            rng.randint(4, 7) if block_reason == "parameters" else rng.randint(0, 1)
        )
        query = "&".join(f"p{n}=1" for n in range(num_params))
        extension = "exe" if block_reason == "extension" else rng.choice(["php", "htm"])
        yield f"https://{host}.example/{'docs/' * rng.randint(0, 4)}page.{extension}?{query}", block_reason is not None


@pytest.fixture(scope="module")
def model(spark):
    rows = [*generate_urls(1, 900), (None, True), ("http://a.example/", None)]
    return train_url_model(
        make_labelled_df(spark, rows), max_training_urls=600, trees=5
    )


def test_lexical_features_match_hand_computed_values(spark):
    parsed_df = spark.sql(
        "SELECT 'ab://a-1.b/1/b?a=1&b' AS url, 'a1a.' AS host, '/1/b' AS path"
    )
    (actual,) = records(
        parsed_df.select(
            *(column.alias(name) for name, column in lexical_features().items())
        )
    )
    expected = dict(
        url_length=20,
        host_length=4,
        path_length=4,
        query_length=5,
        host_depth=1,
        path_depth=2,
    )
    expected |= dict(
        host_hyphens=0,
        url_digit_ratio=0.15,
        host_digit_ratio=0.25,
        host_entropy=1.5,
        parameters=2,
    )
    assert actual == pytest.approx(expected | {"url_entropy": 3.04644}, abs=1e-5)


def test_classifies_held_out_urls_by_lexical_features(spark, model):
    urls, labels = zip(*generate_urls(2, 400))
    verdicts = dict(
        collect_tuples(
            filter_urls(pages(spark, urls), {}, model).select("page_id", "verdict")
        )
    )
    assert (
        sum((verdicts[n] == "block") == label for n, label in enumerate(labels)) >= 390
    )
    assert 500 < model.total <= 600


def test_parsing_and_rules_on_edge_case_long_and_duplicate_urls(spark, model):
    cases = [
        (None, "", "", None),
        ("", "", "", None),
        ("example.net/en/", "", "", None),
        ("HTTP://WWW.Éx.NET/Up?x#y", "www.Éx.net", "/Up", "net/"),
        ("http://a.example.net/en/1", "a.example.net", "/en/1", "example.net/en/"),
        ("http://a.example.net/en/1", "a.example.net", "/en/1", "example.net/en/"),
        ("http://example.net/en", "example.net", "/en", "net/"),
        ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
        ("http://example.net", "example.net", "", None),
        ("http://example.net:80/", "example.net:80", "/", None),
        ("http://example.org?to=http://a.net/", "example.org", "", None),
        ("://net/\nx#/y", "net", "/\nx", "net/"),
        ("x://a.org/fr/" + "y" * 200_000, "a.org", "/fr/" + "y" * 200_000, "org/fr/"),
    ]
    actual = sorted(
        collect_tuples(
            filter_urls(
                pages(spark, [case[0] for case in cases]), queries.URL_RULES, model
            )
        )
    )
    assert [row[1:4] for row in actual] == [case[1:] for case in cases]
    for *_, rule, verdict, score in actual:
        assert (
            verdict == queries.URL_RULES.get(rule, "block" if score >= 0.5 else "allow")
            and 0 <= score <= 1
        )


def test_block_rule_takes_precedence_over_equal_length_allow_rule(spark, model):
    verdicts_df = filter_urls(
        pages(spark, ["http://a.org/b/"]), {"a.org/": "allow", "org/b/": "block"}, model
    )
    assert collect_tuples(verdicts_df.select("rule", "verdict")) == [
        ("org/b/", "block")
    ]


@pytest.mark.parametrize(
    ("rows", "verdict"),
    [([], "allow"), ([("a://b/", True), ("a://b/", False)], "block")],
)
def test_insufficient_labels_give_constant_verdict(spark, rows, verdict):
    verdicts_df = filter_urls(
        pages(spark, ["http://a.example/"]),
        {},
        train_url_model(make_labelled_df(spark, rows)),
    )
    assert verdicts_df.first().verdict == verdict


def test_empty_input_returns_no_rows(spark, model):
    assert filter_urls(pages(spark, []), queries.URL_RULES, model).count() == 0


def test_weak_labels_prioritize_rules_over_spam_words(spark):
    labels = {
        "a://casino.org/fr/": False,
        "a://b.net/": True,
        "a://my-casino.test/": True,
        "a://roads.test/": False,
    }
    assert (
        dict(
            collect_tuples(
                generate_weak_labels(pages(spark, [*labels, None]), queries.URL_RULES)
            )
        )
        == labels
    )


def test_snapshot_rule_verdicts_match_sql_definition(spark, snapshot):
    verdicts_df = queries.url_verdicts(spark, snapshot)
    rule_verdicts_df = verdicts_df.withColumn(
        "verdict", F.when(F.col("rule").isNotNull(), F.col("verdict"))
    ).drop("score")
    pages_df = queries.read_corpus_table(spark, snapshot, "pages")
    assert_same_rows(
        rule_verdicts_df, run_sql_definition("url_rule_matches", pages=pages_df)
    )
