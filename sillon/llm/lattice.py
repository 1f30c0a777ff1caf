"""Subword segmentation lattices and the forward-backward algorithm."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa

from sillon.llm.batches import expand_counts, to_flat_bytes, run_start_mask

MAX_WORD_BYTES = 48


class PieceTrie:
    """A trie of vocabulary tokens that supports vectorised traversal. Node 0 is the root."""

    def __init__(self, tokens: Sequence[bytes]):
        prefixes = sorted(
            {token[:end] for token in tokens for end in range(len(token) + 1)}
        )
        nodes = {prefix: node for node, prefix in enumerate(prefixes)}
        self.size = len(tokens)
        self.steps = pd.Index(
            [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[token] for token in tokens]] = np.arange(len(tokens))

    def descend(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        """Return the child node for each (node, byte) pair, or 0 if there is no such transition."""
        return self.steps.get_indexer(nodes << 8 | data) + 1


class Lattice:
    """A segmentation lattice for a batch of words, with a node per byte boundary and an arc per matching token.

    Arcs are grouped by position and length. Each group has at most one arc per word, so its update is vectorised.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie):
        data, offsets = to_flat_bytes(words)
        byte_to_word, positions = expand_counts(np.diff(offsets))
        self.points = len(data) + len(words)
        self.entries = offsets[:-1] + np.arange(len(words))
        self.exits = offsets[1:] + np.arange(len(words))
        starts = np.argsort(positions.astype(np.uint8), kind="stable")
        max_lengths = offsets[1:][byte_to_word[starts]] - starts
        nodes = np.zeros_like(starts)
        length = 0
        groups = {}
        while len(starts):
            nodes = trie.descend(nodes, data[starts + length])
            length += 1
            tokens = trie.piece_at[nodes]
            matches = starts[tokens >= 0]
            tokens = tokens[tokens >= 0]
            for lo, hi in pairwise(
                [*np.flatnonzero(run_start_mask(positions[matches])), len(matches)]
            ):
                word_ids = byte_to_word[matches[lo:hi]]
                groups[positions[matches[lo]], length] = (
                    word_ids,
                    matches[lo:hi] + word_ids,
                    length,
                    tokens[lo:hi],
                )
            is_active = (nodes > 0) & (max_lengths > length)
            starts = starts[is_active]
            max_lengths = max_lengths[is_active]
            nodes = nodes[is_active]
        self.groups = [groups[key] for key in sorted(groups)]

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full(
            (self.points, *log_probabilities.shape[1:]),
            -np.inf,
            log_probabilities.dtype,
        )
        forward[self.entries] = 0
        for _, sources, length, tokens in self.groups:
            path_scores = forward.take(sources, axis=0) + log_probabilities.take(
                tokens, axis=0
            )
            forward[sources + length] = np.logaddexp(
                forward.take(sources + length, axis=0), path_scores
            )
        return forward

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return (words, models) log-likelihoods over all segmentations, given (tokens, models) log-probabilities."""
        return self._forward(log_probabilities)[self.exits]

    def expected_counts(
        self, log_probabilities: np.ndarray, weights: np.ndarray
    ) -> np.ndarray:
        """Return each token's expected count under a single model, using ``weights`` as word frequencies."""
        forward = self._forward(log_probabilities)
        totals = forward[self.exits]
        backward = np.full(self.points, -np.inf)
        backward[self.exits] = 0
        counts = np.zeros(len(log_probabilities))
        for word_ids, sources, length, tokens in reversed(self.groups):
            suffix_scores = log_probabilities[tokens] + backward[sources + length]
            backward[sources] = np.logaddexp(backward[sources], suffix_scores)
            np.add.at(
                counts,
                tokens,
                weights[word_ids]
                * np.exp(forward[sources] + suffix_scores - totals[word_ids]),
            )
        return counts
