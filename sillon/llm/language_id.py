"""Language identification by segmentation-marginalised unigram models.

Each language has its own token probabilities over a shared public byte-level vocabulary. The forward algorithm
sums a text's likelihood over all its segmentations, and the probabilities are learned by expectation-maximisation
(EM) over the same sums (Kudo, "Subword regularization", 2018). Tokens do not cross word boundaries, so the sum
factorises by word and each distinct word in a batch is scored once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm.batches import (
    to_binary_array,
    split_spans,
    map_batches,
    extract_normalized_words,
    iter_slices,
)
from sillon.llm.frames import DOC_ID, bounded_sample, sanitize_text
from sillon.llm.lattice import MAX_WORD_BYTES, Lattice, PieceTrie
from sillon.shipping import ship_library
from sillon.sources.folders import materialize

UNDETERMINED = "und"

_TEXT_SLICE_BYTES = 8 * 2**20
_LATTICE_BYTES = 2**18
_LANGUAGES_PER_PASS = 16
# Total smoothing pseudocount per language: half follows the mean distribution across languages, half is uniform.
_PRIOR_PIECES = 500


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. ``log_probabilities`` has one row per trie token and one column per language."""

    languages: Sequence[str]
    trie: PieceTrie
    log_probabilities: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihoods with one row per text and one column per language."""
        text_indices, words = _split_words(texts)
        unique_words = words.dictionary
        word_indices = words.indices.to_numpy()
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(self.languages), _LANGUAGES_PER_PASS):
            log_probs = np.ascontiguousarray(
                self.log_probabilities[:, start : start + _LANGUAGES_PER_PASS]
            )
            word_scores = np.zeros((log_probs.shape[1], len(unique_words)))
            for chunk in iter_slices(unique_words, _LATTICE_BYTES):
                word_scores[:, chunk] = (
                    Lattice(unique_words[chunk], self.trie).log_likelihoods(log_probs).T
                )
            for lang_id, scores in enumerate(word_scores, start):
                totals[:, lang_id] = np.bincount(
                    text_indices, scores[word_indices], len(texts)
                )
        return totals


def _split_words(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    """Return each word's text index and the words with a leading space. Overlong words are split into chunks."""
    data, text_indices, starts, ends = extract_normalized_words(texts)
    span_indices, starts, lengths = split_spans(starts - 1, ends, MAX_WORD_BYTES)
    with_gaps = to_binary_array(
        data, np.append(0, np.column_stack((starts, starts + lengths)))
    )
    return (
        text_indices[span_indices],
        with_gaps.take(np.arange(1, len(with_gaps), 2)).dictionary_encode(),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices(batch["text"], _TEXT_SLICE_BYTES):
            text_indices, words = _split_words(batch["text"][chunk])
            languages = batch["lang"][chunk].dictionary_encode()
            pairs = (
                languages.indices.to_numpy().astype(np.int64)[text_indices] << 32
                | words.indices.to_numpy()
            )
            pairs, counts = np.unique(pairs, return_counts=True)
            columns = [
                languages.dictionary.take(pairs >> 32),
                words.dictionary.take(pairs % 2**32),
                counts,
            ]
            yield pa.record_batch(columns, ["lang", "word", "count"])


def _run_em_step(model: LanguageModel, words_df: DataFrame) -> LanguageModel:
    """Run one EM iteration: an E-step over the materialized word counts, then a smoothed M-step."""
    broadcast_model = words_df.sparkSession.sparkContext.broadcast(model)

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = broadcast_model.value
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            for index, name in enumerate(languages.dictionary.to_pylist()):
                rows, lang_id = batch.filter(
                    languages.indices.to_numpy() == index
                ), current.languages.index(name)
                log_probs = current.log_probabilities[:, lang_id].astype(float)
                counts = sum(
                    Lattice(rows["word"][chunk], current.trie).expected_counts(
                        log_probs, rows["count"][chunk].to_numpy()
                    )
                    for chunk in iter_slices(rows["word"], _LATTICE_BYTES)
                )
                tokens = np.flatnonzero(counts)
                yield pa.record_batch(
                    [tokens * len(current.languages) + lang_id, counts[tokens]],
                    ["cell", "count"],
                )

    cell_counts = (
        words_df.mapInArrow(run_e_step, "cell long, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    broadcast_model.unpersist()
    counts = np.zeros(model.log_probabilities.shape)
    counts.flat[cell_counts[0].to_numpy()] = cell_counts[1].to_numpy()
    mean_probs = (counts / counts.sum(axis=0)).mean(axis=1, keepdims=True)
    counts += _PRIOR_PIECES * (mean_probs + 1 / len(counts)) / 2
    return replace(
        model, log_probabilities=np.log(counts / counts.sum(axis=0)).astype(np.float32)
    )


def train_language_model(
    labelled_df: DataFrame,
    vocabulary: Iterable[bytes],
    *,
    max_bytes_per_language: int = 16 * 2**20,
    max_languages: int = 512,
    passes: int = 3,
) -> LanguageModel:
    """Fit token probabilities to rows of ``doc_id, text, lang`` using ``passes`` EM iterations.

    Each language is fitted on whole texts sampled by id, up to ``max_bytes_per_language`` in total. Rows with a
    null language or no words are ignored; duplicate rows count each time. The model has one parameter per token
    and language, regardless of corpus size. Raises ``ValueError`` for more than ``max_languages`` languages.
    """
    ship_library(labelled_df.sparkSession)
    train_df = labelled_df.select(
        "doc_id",
        F.col("lang").cast("string").alias("lang"),
        sanitize_text().alias("text"),
    )
    size = F.octet_length("text")
    sample_df = bounded_sample(
        train_df, F.col("doc_id"), size, max_bytes_per_language, "lang", max_languages
    )
    counts_df = sample_df.mapInArrow(
        _count_words, "lang string, word binary, count long"
    )
    words_df = materialize(
        counts_df.groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("lang")
    )
    languages = sorted(row.lang for row in words_df.select("lang").distinct().collect())
    trie = PieceTrie(
        sorted({*filter(None, vocabulary), *(bytes([byte]) for byte in range(256))})
    )
    # Initialise every token to the probability of a random byte, so short tokens also receive probability mass.
    model = LanguageModel(
        languages, trie, np.full((trie.size, len(languages)), -np.log(256), np.float32)
    )
    for _ in range(passes if languages else 0):
        model = _run_em_step(model, words_df)
    return model


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, carry: Sequence[str] = DOC_ID
) -> DataFrame:
    """Predict the language of each full ``text`` as ``lang_pred``, with its posterior probability as ``score``.

    Uses a uniform prior over languages and breaks ties alphabetically. Returns ``und`` with score 0 if the text
    is null or contains no letters, or if the model has no languages. Produces one result per input row,
    including duplicates, without a shuffle.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array, has_letter: pa.Array) -> list:
        labels = pa.array([*broadcast_model.value.languages, UNDETERMINED])
        predictions = np.full(len(texts), len(labels) - 1)
        scores = np.zeros(len(texts))
        if broadcast_model.value.languages:
            is_scorable = has_letter.to_numpy(zero_copy_only=False)
            log_likelihoods = broadcast_model.value.log_likelihoods(texts)[is_scorable]
            predictions[is_scorable] = log_likelihoods.argmax(axis=1)
            scores[is_scorable] = 1 / np.exp(
                log_likelihoods - log_likelihoods.max(axis=1, keepdims=True)
            ).sum(axis=1)
        return [labels.take(predictions), scores]

    inputs = [sanitize_text(), sanitize_text().rlike(r"\p{L}")]
    return map_batches(
        docs,
        inputs,
        predict,
        "lang_pred string, score double",
        carry,
        _TEXT_SLICE_BYTES,
    )
