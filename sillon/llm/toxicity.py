"""Toxicity classification with class-conditional Kneser-Ney language models.

One interpolated bigram model is trained on toxic texts and one on non-toxic texts. Words are split into subword
tokens of four bytes, so that inflections and compounds share statistics. Each model discounts its bigram counts
in favour of its continuation counts, and those in favour of backoff counts that both classes share: a rare
expression is then about equally likely in both and barely affects the score. Since most of a toxic text is
ordinary language, the toxic model is interpolated with the non-toxic one.

A text's raw score is its log-likelihood ratio per token. Logistic regression calibrates that into a probability;
it is fitted on out-of-fold scores of the training texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm.batches import (
    split_spans,
    map_batches,
    pack_byte_ngrams,
    extract_normalized_words,
    run_start_mask,
    iter_slices,
)
from sillon.llm.frames import DOC_ID, bounded_sample, sanitize_text
from sillon.operators.layout import union_all
from sillon.shipping import ship_library
from sillon.sources.folders import materialize

_PIECE_BYTES = 4
_FOLDS = 3
_SLICE_BYTES = 2**20
_MIN_EXAMPLE_BYTES = 256
_UNSEEN_COUNT = 1e-3


def piece_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's text index and packed bigram: the previous token in the high half, this one in the low."""
    data, text_indices, starts, ends = extract_normalized_words(texts)
    word_indices, starts, lengths = split_spans(starts, ends, _PIECE_BYTES)
    tokens = pack_byte_ngrams(data, _PIECE_BYTES)[starts] >> 8 * (
        _PIECE_BYTES - lengths
    )
    text_indices = text_indices[word_indices]
    return (
        text_indices,
        np.where(run_start_mask(text_indices), 0, np.roll(tokens, 1)) << 32 | tokens,
    )


class _LookupTable:
    """A vectorized key-value lookup. Unknown keys map to an extra row of zeros at the end of ``values``."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys = pd.Index(keys)
        self.values = np.concatenate(
            (values, np.zeros((1, *values.shape[1:]), values.dtype))
        )

    def rows(self, keys: np.ndarray) -> np.ndarray:
        return self.keys.get_indexer(keys)

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values.take(self.rows(keys), axis=0)


@dataclass(frozen=True)
class KneserNeyPair:
    """The two language models. Every table has one column for the non-toxic class and one for the toxic class."""

    # Discounted bigram counts; bigrams discounted to zero need no row.
    kept: _LookupTable
    # Per context token: its total bigram count, and the mass that discounting reserves for backoff.
    totals: _LookupTable
    freed: _LookupTable
    # Per token: the number of distinct tokens that precede it.
    continuations: _LookupTable
    discount: int
    toxic_share: float

    @cached_property
    def _unigrams(self) -> np.ndarray:
        counts = self.continuations.values
        discount_mass = np.minimum(counts, self.discount)
        backoff = discount_mass.sum(axis=1, keepdims=True) + _UNSEEN_COUNT
        smoothed = (
            counts
            - discount_mass
            + np.maximum(discount_mass.sum(axis=0), 1) * backoff / backoff.sum()
        )
        return smoothed / smoothed.sum(axis=0)

    def probabilities(self, bigrams: np.ndarray) -> np.ndarray:
        """Return the conditional probability of each bigram's second token given its first, per class."""
        contexts = bigrams >> 32
        unigram_probs = self._unigrams.take(
            self.continuations.rows(bigrams & 0xFFFFFFFF), axis=0
        )
        totals = self.totals[contexts]
        return np.divide(
            self.kept[bigrams] + self.freed[contexts] * unigram_probs,
            totals,
            out=unigram_probs,
            where=totals > 0,
        )

    def log_ratios(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxic to non-toxic log-likelihood ratio per token, or NaN if it has no tokens."""
        text_indices, bigrams = piece_bigrams(texts)
        non_toxic_probs, toxic_probs = self.probabilities(bigrams).T
        sums = np.bincount(
            text_indices,
            np.log1p(self.toxic_share * (toxic_probs / non_toxic_probs - 1)),
            len(texts),
        )
        token_counts = np.bincount(text_indices, minlength=len(texts))
        return np.divide(
            sums, token_counts, out=np.full(len(texts), np.nan), where=token_counts > 0
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The two language models, and the logistic calibration from their log-likelihood ratio to a probability."""

    pair: KneserNeyPair
    slope: float
    intercept: float

    def scores(self, log_ratios: np.ndarray) -> np.ndarray:
        logits = (
            self.slope * np.arcsinh(log_ratios / self.pair.toxic_share) + self.intercept
        )
        return np.nan_to_num(_logistic(logits))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic_regression(
    feature: np.ndarray, is_toxic: np.ndarray
) -> tuple[float, float]:
    """Fit the slope and intercept with light L2 regularization; the fit always predicts 0 if a class is missing."""
    if is_toxic.all() or not is_toxic.any():
        return 0.0, -np.inf
    design = np.column_stack((feature, np.ones_like(feature)))
    ridge = 0.05
    weights = np.zeros(2)
    for _ in range(100):
        fitted = _logistic(design @ weights)
        hessian = (design.T * fitted * (1 - fitted)) @ design + ridge * np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (is_toxic - fitted) - ridge * weights
        )
        weights += step / max(1, np.abs(step).max())
    return (
        tuple(weights)
        if weights[0] > 0
        else (0.0, np.log(is_toxic.sum() / (~is_toxic).sum()))
    )


def _count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fold_label_keys = batch["cell"].to_numpy()
        for key in np.unique(fold_label_keys):
            texts = batch["text"].filter(fold_label_keys == key)
            for chunk in iter_slices(texts, 4 * _SLICE_BYTES):
                bigrams, counts = np.unique(
                    piece_bigrams(texts[chunk])[1], return_counts=True
                )
                yield pa.record_batch(
                    [np.full(len(counts), key), bigrams, counts],
                    ["cell", "bigram", "count"],
                )


def _fit_model_pairs(
    examples: DataFrame, discount: int, toxic_share: float
) -> list[KneserNeyPair]:
    """Fit one model pair per held-out fold, followed by a pair on all folds, counting the bigrams only once."""
    fold_label_key = (F.col("fold") * 2 + F.col("toxic").cast("int")).alias("cell")
    partial_counts = examples.select(fold_label_key, "text").mapInArrow(
        _count_bigrams, "cell long, bigram long, count long"
    )
    count_cols = {
        (held_out, label): f"n{held_out}_{label}"
        for held_out in range(_FOLDS + 1)
        for label in (0, 1)
    }
    sums = (
        F.expr(
            f"sum(if(cell div 2 != {held_out} AND cell % 2 = {label}, count, 0)) AS {name}"
        )
        for (held_out, label), name in count_cols.items()
    )
    bigrams = materialize(partial_counts.groupBy("bigram").agg(*sums))

    def aggregate_counts(
        name: str, df: DataFrame, key_expr: str, template: str
    ) -> DataFrame:
        agg_exprs = (
            F.expr(f"int(sum({template.format(column)})) AS {column}")
            for column in count_cols.values()
        )
        return df.groupBy(F.expr(key_expr).alias("key")).agg(
            F.lit(name).alias("table"), *agg_exprs
        )

    frequent = bigrams.where(
        F.greatest(count_cols[_FOLDS, 0], count_cols[_FOLDS, 1]) > discount
    )
    table_specs = {
        "kept": (frequent, "bigram", f"greatest({{}} - {discount}, 0)"),
        "totals": (bigrams, "bigram >> 32", "{}"),
        "freed": (bigrams, "bigram >> 32", f"least({{}}, {discount})"),
        "continuations": (bigrams, f"bigram & {0xFFFFFFFF}", "least({}, 1)"),
    }
    collected = union_all(
        aggregate_counts(name, *spec) for name, spec in table_specs.items()
    ).toArrow()
    tables = {
        name: collected.filter(pc.equal(collected["table"], name))
        for name in table_specs
    }

    def build_pair(held_out: int) -> KneserNeyPair:
        def build_lookup(table: pa.Table) -> _LookupTable:
            return _LookupTable(
                table["key"].to_numpy(),
                np.column_stack(
                    [table[count_cols[held_out, label]] for label in (0, 1)]
                ),
            )

        lookups = {name: build_lookup(table) for name, table in tables.items()}
        return KneserNeyPair(**lookups, discount=discount, toxic_share=toxic_share)

    return [build_pair(held_out) for held_out in range(_FOLDS + 1)]


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_bytes: int
) -> DataFrame:
    """Sample labelled documents as ``text, toxic, fold``. Sampling shuffles only ids and sizes, not the texts."""
    doc_labels = (
        labels.groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("boolean")).alias("toxic"))
        .dropna()
    )
    texts = docs.select("doc_id", sanitize_text().alias("text"))
    size = F.greatest(F.octet_length("text"), F.lit(_MIN_EXAMPLE_BYTES)).alias("size")
    candidates = materialize(texts.select("doc_id", size).join(doc_labels, "doc_id"))
    sampled = bounded_sample(
        candidates, F.col("doc_id"), F.col("size"), max_bytes
    ).select("doc_id", "toxic")
    # The minimum example size bounds the number of broadcast ids. Duplicate texts go to the same fold.
    examples = texts.join(F.broadcast(sampled.distinct()), "doc_id")
    return materialize(
        examples.select(
            "text", "toxic", F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).alias("fold")
        )
    )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_bytes: int = 64 * 2**20,
    discount: int = 2,
    toxic_share: float = 0.005,
) -> ToxicityModel:
    """Train a model on the rows of ``doc_id, text`` that have a label in ``labels`` (``doc_id, toxic``).

    Training uses a sample of whole labelled texts totalling at most ``max_training_bytes``, each counted as at least
    256 bytes. This also bounds the model size, as its tables have fewer rows than the sample has tokens.
    ``discount`` is subtracted from every count, and ``toxic_share`` is the interpolation weight of the toxic model
    in a toxic text.

    Null ids and labels are skipped, and conflicting labels resolve to toxic. If either class has no text
    containing words, the classes cannot be distinguished and the model scores everything 0.
    """
    ship_library(docs.sparkSession)
    examples = _sample_training_examples(docs, labels, max_training_bytes)
    *fold_pairs, full_pair = _fit_model_pairs(examples, discount, toxic_share)
    broadcast_pairs = docs.sparkSession.sparkContext.broadcast(fold_pairs)

    def score_out_of_fold(texts: pa.Array, folds: pa.Array) -> list[np.ndarray]:
        ratios = np.zeros(len(texts))
        for fold, pair in enumerate(broadcast_pairs.value):
            in_fold = folds.to_numpy() == fold
            ratios[in_fold] = pair.log_ratios(texts.filter(in_fold))
        return [ratios]

    inputs = [F.col("text"), F.col("fold")]
    oof_scores = (
        map_batches(
            examples, inputs, score_out_of_fold, "ratio double", ["toxic"], _SLICE_BYTES
        )
        .dropna()
        .toArrow()
    )
    broadcast_pairs.unpersist()
    feature = np.arcsinh(oof_scores["ratio"].to_numpy() / toxic_share)
    return ToxicityModel(
        full_pair, *_fit_logistic_regression(feature, oof_scores["toxic"].to_numpy())
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, *, carry: Sequence[str] = DOC_ID
) -> DataFrame:
    """Compute the per-token log-likelihood ratio (``log_ratio``) and toxicity probability (``score``) of each ``text``.

    A text that is null or has no words gets a null ratio and a score of 0. Texts are never truncated, and equal
    texts get equal scores regardless of length. Returns one row per input row, duplicates included, with no shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> list:
        ratios = broadcast_model.value.pair.log_ratios(texts)
        return [
            pa.array(ratios, mask=np.isnan(ratios)),
            broadcast_model.value.scores(ratios),
        ]

    return map_batches(
        docs,
        [sanitize_text()],
        score_batch,
        "log_ratio double, score double",
        carry,
        _SLICE_BYTES,
    )
