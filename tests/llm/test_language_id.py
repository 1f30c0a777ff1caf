import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from sillon.llm import queries
from sillon.llm.language_id import identify_languages, train_language_model
from sillon.llm.lattice import Lattice, PieceTrie
from tests.comparison import collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose

PIECES = [b"a", b"b", b"c", b"ab", b"bc", b"aa", b"abca", b"cab"]
WORDS = [b"abcab", b"a", b"aaaa", b"cabcabca", b"bc"]
# The first two synthetic languages use the same letters in different combinations.
SYLLABLES = {
    "aa": ["ka", "lo", "mi"],
    "bb": ["ki", "la", "mo"],
    "cc": ["жи", "ло", "та"],
}
VOCABULARY = [
    syllable.encode() for syllables in SYLLABLES.values() for syllable in syllables
]


def segmentations(word):
    if not word:
        return [[]]
    prefix_ids = [n for n, piece in enumerate(PIECES) if word.startswith(piece)]
    return [
        [n, *rest] for n in prefix_ids for rest in segmentations(word[len(PIECES[n]) :])
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, prose(n, 80, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(40)
    ]
    invalid_rows = [
        (None, "kaka", "aa"),
        (1, "kiki", None),
        (2, None, "dd"),
        (3, "...", "dd"),
    ]
    return train_language_model(
        documents(spark, rows + invalid_rows), VOCABULARY, max_bytes_per_language=10_000
    )


def test_lattice_sums_over_all_segmentations():
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(PIECES)), 2).T
    weights = np.array([1, 2, 3, 4, 5])
    lattice = Lattice(pa.array(WORDS), PieceTrie(PIECES))
    likelihoods = np.array(
        [
            sum(
                probabilities[piece_ids].prod(axis=0)
                for piece_ids in segmentations(word)
            )
            for word in WORDS
        ]
    )
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(likelihoods)
    )
    counts = np.zeros(len(PIECES))
    for word, weight, likelihood in zip(WORDS, weights, likelihoods[:, 0]):
        for piece_ids in segmentations(word):
            np.add.at(
                counts,
                piece_ids,
                weight * math.prod(probabilities[piece_ids, 0]) / likelihood,
            )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), weights
    ) == pytest.approx(counts)


def test_classifies_short_unseen_texts_without_using_labels(spark, model):
    rows = [
        (n, prose(100 + n, 3, SYLLABLES[lang]).upper(), "cc")
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    predictions = sorted(
        collect_tuples(identify_languages(documents(spark, rows), model))
    )
    assert [lang for _, lang, _ in predictions] == [*SYLLABLES] * 20
    assert model.languages == [*SYLLABLES] and np.exp(model.log_probabilities).sum(
        axis=0
    ) == pytest.approx(1, 1e-4)


def test_handles_edge_case_long_and_duplicate_rows(spark, model):
    mostly_bb_text = (
        prose(1, 20_000, SYLLABLES["aa"]) + " " + prose(2, 100_000, SYLLABLES["bb"])
    )
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (50, mostly_bb_text),
        (51, "kalomi" * 100_000),
        (51, "kalo"),
        (None, "жило"),
    ]
    predictions = collect_tuples(identify_languages(documents(spark, rows), model))
    assert {doc_id: score for doc_id, lang, score in predictions if lang == "und"} == {
        0: 0,
        1: 0,
        2: 0,
        5: 0,
    }
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for _, _, score in predictions
    )
    assert Counter(row[:2] for row in predictions) >= Counter(
        [(50, "bb"), (51, "aa"), (51, "aa"), (None, "cc")]
    )


def test_tie_resolves_to_first_language_alphabetically(spark):
    tied_model = train_language_model(
        documents(spark, [(1, "kalo", "zz"), (2, "kalo", "yy")]), VOCABULARY, passes=1
    )
    assert collect_tuples(
        identify_languages(documents(spark, ["kalo"]), tied_model)
    ) == [(0, "yy", 0.5)]


def test_handles_empty_tables(spark, model):
    assert identify_languages(documents(spark, []), model).count() == 0
    empty_model = train_language_model(documents(spark, []), VOCABULARY)
    assert collect_tuples(
        identify_languages(documents(spark, ["kalo"]), empty_model)
    ) == [(0, "und", 0.0)]


def test_held_out_accuracy_on_snapshot(spark, snapshot):
    docs_df = queries.read_corpus_table(spark, snapshot, "documents")
    held_out_df = (
        queries.predicted_languages(spark, snapshot)
        .join(docs_df, "doc_id")
        .where("held_out")
    )
    count, accuracy = held_out_df.selectExpr(
        "count(*)", "avg(int(lang = lang_pred))"
    ).first()
    assert 200 < count < 300 and accuracy > 0.98
