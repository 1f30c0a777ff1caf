"""Tests for toxicity scoring, using made-up nonsense words as insults."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from sillon.llm import queries
from sillon.llm.toxicity import score_toxicity, train_toxicity_model
from tests.builders import frame
from tests.comparison import records, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

INSULTS = ["zorgwump", "vlixquat", "jarfwhiz"]


def generate_text(seed, toxic):
    rng = random.Random(seed)
    words = prose(seed, 60).split(" ")
    for _ in range(3 * toxic):
        words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
    return " ".join(words)


TRAINING_ROWS = [(generate_text(n, n % 5 == 0), n % 5 == 0) for n in range(300)]


def labels(spark, rows):
    return frame(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    docs_df = documents(
        spark, [*(text for text, _ in TRAINING_ROWS), "unlabelled words", "null label"]
    )
    label_rows = [
        *((n, int(toxic)) for n, (_, toxic) in enumerate(TRAINING_ROWS)),
        (0, 0),
        (301, None),
        (None, 1),
    ]
    return train_toxicity_model(docs_df, labels(spark, label_rows))


def reference_bigrams(text):
    words = [word.encode() for word in re.findall(r"\w+", text.lower())]
    tokens = [
        word[start : start + 4] for word in words for start in range(0, len(word), 4)
    ]
    return list(zip([b"", *tokens], tokens))


def plain_log_ratio(text):
    """Compute the model's mean log-likelihood ratio in pure Python as a reference."""
    bigram_counts = [
        Counter(
            bigram
            for t, toxic in TRAINING_ROWS
            if toxic == label
            for bigram in reference_bigrams(t)
        )
        for label in (0, 1)
    ]
    continuation_counts = [
        Counter(token for _, token in bigrams) for bigrams in bigram_counts
    ]
    discounts = [
        Counter({token: min(n, 2) for token, n in counts.items()})
        for counts in continuation_counts
    ]
    pooled_discounts = discounts[0] + discounts[1]

    def probability(label, context, token):
        backoff = (pooled_discounts[token] + 1e-3) / (
            pooled_discounts.total() + 1e-3 * (len(pooled_discounts) + 1)
        )
        lower_order_prob = (
            max(continuation_counts[label][token] - 2, 0)
            + discounts[label].total() * backoff
        ) / continuation_counts[label].total()
        context_counts = [
            n for (first, _), n in bigram_counts[label].items() if first == context
        ]
        discounted_count = max(bigram_counts[label][context, token] - 2, 0)
        return (
            (
                discounted_count
                + sum(min(n, 2) for n in context_counts) * lower_order_prob
            )
            / sum(context_counts)
            if context_counts
            else lower_order_prob
        )

    probabilities = [
        (probability(0, *bigram), probability(1, *bigram))
        for bigram in reference_bigrams(text)
    ]
    return sum(
        math.log((0.005 * p_toxic + 0.995 * p_non_toxic) / p_non_toxic)
        for p_non_toxic, p_toxic in probabilities
    ) / len(probabilities)


def test_log_ratios_match_reference(spark, model):
    texts = [
        generate_text(1000, True),
        generate_text(1001, False),
        "Wholly “unknown” words",
        "ZORGWUMP!",
    ]
    scored_rows = sorted(collect_tuples(score_toxicity(documents(spark, texts), model)))
    assert [ratio for _, ratio, _ in scored_rows] == pytest.approx(
        list(map(plain_log_ratio, texts))
    )


def test_token_probabilities_sum_to_one_for_both_classes(model):
    tokens = np.append(model.pair.continuations.keys, 1)
    for context in (0, int.from_bytes(b"zorg"), int.from_bytes("éña".encode()[:4]), 1):
        assert model.pair.probabilities(np.int64(context) << 32 | tokens).sum(
            axis=0
        ) == pytest.approx([1, 1])


def test_classifies_held_out_texts(spark, model):
    scored_rows = collect_tuples(
        score_toxicity(
            documents(spark, [generate_text(500 + n, n % 2) for n in range(200)]), model
        )
    )
    assert sum((score >= 0.5) == doc_id % 2 for doc_id, _, score in scored_rows) >= 198


def test_scores_edge_case_long_and_duplicate_rows(spark, model):
    text_with_toxic_suffix = prose(1, 20_000) + " ".join(
        generate_text(n, True) for n in range(2000)
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, text_with_toxic_suffix),
        (51, "x" * 500_000),
        (None, "zorgwump"),
        (None, "zorgwump"),
    ]
    scored_rows = records(score_toxicity(documents(spark, rows), model))
    assert {
        row["doc_id"]: row["score"] for row in scored_rows if row["log_ratio"] is None
    } == {0: 0, 1: 0, 2: 0}
    assert Counter(row["doc_id"] for row in scored_rows if row["score"] >= 0.5) == {
        50: 1,
        None: 2,
    }
    assert (
        len(scored_rows) == len(rows)
        and score_toxicity(documents(spark, []), model).count() == 0
    )


@pytest.mark.parametrize("rows", [[], [(0, 1)]])
def test_scores_are_zero_when_training_data_lacks_a_class(spark, rows):
    docs_df = documents(spark, ["zorgwump", None])
    assert collect_tuples(
        score_toxicity(
            docs_df, train_toxicity_model(docs_df, labels(spark, rows))
        ).select("score")
    ) == [(0,), (0,)]


def test_snapshot_held_out_accuracy(spark, snapshot):
    labels_df = queries.read_corpus_table(spark, snapshot, "labels")
    held_out_df = (
        queries.toxicity_scores(spark, snapshot)
        .join(labels_df, "doc_id")
        .where("held_out")
    )
    positive_rates = dict(collect_tuples(held_out_df.groupBy("toxic").avg("predicted")))
    assert positive_rates[1] > 0.6 and positive_rates[0] < 0.05
