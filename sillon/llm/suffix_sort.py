"""Suffix sorting by bucket-pointer refinement.

Schürmann and Stoye, "An incomplex algorithm for fast suffix array construction", 2007. Suffixes are initially
bucketed by their first q bytes, and each has a pointer to its bucket. A bucket with a common prefix of h bytes is
refined by sorting its members on the pointers of the suffixes h bytes later. Pointers are updated in place, so
later refinements use more precise sort keys. The recursion runs level by level, batching many buckets per call.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from sillon.llm.batches import pack_byte_ngrams, run_start_mask

_Q = 8
_SUFFIXES_PER_CALL = 2**15


def run_aligned_slices(values: np.ndarray, size: int) -> list[slice]:
    """Return slices of about ``size`` sorted values that never split a run of equal values."""
    bounds = np.append(np.unique(np.searchsorted(values, values[::size])), len(values))
    return [slice(start, end) for start, end in pairwise(bounds)]


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data``, sorted by at least the first ``depth`` bytes of each suffix."""
    order = np.arange(len(data))
    # A pointer is the 1-based index of the first slot in the suffix's bucket; 0 marks the end of the data.
    pointers = np.zeros(len(data) + 1, np.int64)

    def refine(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Sort whole buckets by their keys, and return the slots that still share a bucket."""
        key_order = np.argsort(keys)
        suffixes = order[slots][key_order]
        is_bucket_start = run_start_mask(keys[key_order])
        order[slots] = suffixes
        pointers[suffixes] = np.maximum.accumulate(slots * is_bucket_start) + 1
        return slots[~(is_bucket_start & np.append(is_bucket_start[1:], True))]

    tied = refine(np.arange(len(data)), pack_byte_ngrams(data, _Q).astype(np.uint64))
    prefix_length = _Q
    while len(tied) and prefix_length < depth:
        still_tied = []
        for chunk in run_aligned_slices(pointers[order[tied]], _SUFFIXES_PER_CALL):
            suffixes = order[tied[chunk]]
            next_pointers = pointers[np.minimum(suffixes + prefix_length, len(data))]
            still_tied.append(
                refine(tied[chunk], pointers[suffixes] << 32 | next_pointers)
            )
        tied = np.concatenate(still_tied)
        prefix_length *= 2
    return order


def find_later_occurrences(
    data: np.ndarray, is_start: np.ndarray, length: int
) -> np.ndarray:
    """Return the marked positions whose ``length`` bytes (8 or more) also occur at an earlier marked position.

    Equal substrings are adjacent in the suffix array, so only adjacent entries are compared, byte for byte.
    """
    order = suffix_array(data, length)
    order = order[is_start[order]]
    ngrams = pack_byte_ngrams(data, _Q)
    matches = np.arange(1, len(order))
    for offset in (length - _Q, *range(0, length - _Q, _Q)):
        matches = matches[
            ngrams[order[matches] + offset] == ngrams[order[matches - 1] + offset]
        ]
    is_run_start = np.ones(len(order), bool)
    is_run_start[matches] = False
    first_positions = np.minimum.reduceat(order, np.flatnonzero(is_run_start))
    return np.sort(order[order != first_positions[np.cumsum(is_run_start) - 1]])
