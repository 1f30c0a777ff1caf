"""Content-defined anchors (minimizers): one short substring selected from each sliding window of bytes.

Identical windows have the same anchor, and adjacent windows usually share one (Schleimer, Wilkerson and Aiken,
"Winnowing", 2003). Anchors therefore identify candidate matches using far fewer than one record per byte.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from sillon.llm.batches import split_spans, pack_byte_ngrams, run_start_mask

MAX_WINDOW = 2**14

_POSITION_BITS = 16
_POSITION_MASK = np.uint32(2**_POSITION_BITS - 1)
_ODD_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an anchor, plus the anchors that repeat consecutively in periodic text."""

    anchors: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    periodic: np.ndarray


def max_run_length(window_size: int) -> int:
    """Return the number of candidate anchor positions in a window."""
    return window_size - max(8, min(32, window_size // 2)) + 1


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values ^= values >> np.uint64(32)
    values *= _ODD_MULTIPLIERS[0]
    values ^= values >> np.uint64(29)
    return values


def substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute a 64-bit hash of every substring of ``length`` bytes. ``length`` must be at least 8."""
    ngram_hashes = _mix_bits(pack_byte_ngrams(data, 8)[:-7].astype(np.uint64))
    return _widen_windows(
        ngram_hashes,
        8,
        length,
        lambda left, right: _mix_bits(left * _ODD_MULTIPLIERS[1] + right),
    )


def _find_anchor_changes(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window indices where the anchor moves, and those anchors' hashes. ``data`` must not exceed 64 KiB."""
    num_candidates = max_run_length(window_size)
    hashes = substring_hashes(data, window_size - num_candidates + 1)
    ranks = hashes.astype(np.uint32) & ~_POSITION_MASK | np.arange(
        len(hashes), dtype=np.uint32
    )
    min_ranks = _widen_windows(ranks, 1, num_candidates, np.minimum)
    change_indices = np.flatnonzero(run_start_mask(min_ranks))
    return change_indices, hashes[min_ranks[change_indices] & _POSITION_MASK]


def find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> AnchorRuns:
    """Group windows into ordered runs of at most ``max_run_length``, excluding windows that cross text boundaries."""
    changes = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    periodic_anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(
        0, len(data) - window_size + 1, 2**_POSITION_BITS - window_size
    ):
        chunk_changes, hashes = _find_anchor_changes(
            data[chunk_start : chunk_start + 2**_POSITION_BITS], window_size
        )
        is_new = run_start_mask(hashes)
        periodic_anchors.append(np.unique(hashes[~is_new]))
        # Chunks overlap by one window, so skip the first window of every chunk after the first.
        is_new[0] = chunk_start == 0
        changes.append(chunk_start + chunk_changes[is_new])
        anchors.append(hashes[is_new])
    changes = np.concatenate(changes)
    bounds = np.sort(
        np.concatenate(
            (changes, offsets, np.maximum(offsets[1:] - window_size + 1, offsets[:-1]))
        )
    )
    bounds = bounds[run_start_mask(bounds)]
    fits_in_text = (
        bounds[:-1] + window_size
        <= offsets[np.searchsorted(offsets, bounds[:-1], "right")]
    )
    _, run_starts, run_lengths = split_spans(
        bounds[:-1][fits_in_text], bounds[1:][fits_in_text], max_run_length(window_size)
    )
    run_anchors = np.concatenate(anchors)[
        np.searchsorted(changes, run_starts, "right") - 1
    ]
    return AnchorRuns(
        run_anchors, run_starts, run_lengths, np.concatenate(periodic_anchors)
    )
