"""Vocabulary loading for public tokenizers, and batch text encoding with a word-level cache."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from sillon.llm.batches import to_binary_array, to_flat_bytes

# Pre-tokenization regex used by byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table for the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IN_WIDE_SPACE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def vocabulary_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {filename}")
    return os.path.join(directory, filename)


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-id mapping from a rank file with one base64 token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the byte offsets where ``SPLIT_PATTERN`` always splits, regardless of context.

    A pre-token never spans from a visible character to ASCII whitespace, or from an ASCII letter to an
    ASCII non-letter.
    """
    is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
    is_space = (data == 0x20) | (data - np.uint8(0x09) < 5)
    ends_visible = data > 0x20
    before_non_ascii = np.flatnonzero(data[1:] >= 0x80)
    ends_visible[before_non_ascii[_IN_WIDE_SPACE[data[before_non_ascii]]] + 1] = False
    mask = np.zeros(len(data) + 1, bool)
    mask[1:-1] = (ends_visible[:-1] & is_space[1:]) | (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    )
    return mask


class WordEncoder:
    """Text encoder that caches token ids per word, for tokenizers that split on ``SPLIT_PATTERN``.

    Texts are split at guaranteed pre-token boundaries, and only cache misses are passed to ``encode_words``.
    The cache is cleared after any batch that takes it over ``memory_bytes``.
    """

    def __init__(
        self,
        encode_words: Callable[[pa.Array], pa.ListArray],
        memory_bytes: int = 16 * 2**20,
    ):
        self.encode_words = encode_words
        self.memory_bytes = memory_bytes
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = to_flat_bytes(texts)
        split_mask = safe_split_mask(data)
        split_mask[offsets] = True
        word_offsets = np.flatnonzero(split_mask)
        num_cached = len(self.words)
        # Dictionary indices are assigned in order of first occurrence, so cached words keep their indices.
        words = pa.concat_arrays(
            [self.words, to_binary_array(data, word_offsets)]
        ).dictionary_encode()
        self.ids = pa.concat_arrays(
            [
                self.ids,
                self.encode_words(words.dictionary[num_cached:].cast(pa.string())),
            ]
        )
        self.words = words.dictionary
        encoded = concat_lists(
            self.ids.take(words.indices[num_cached:]),
            np.searchsorted(word_offsets, offsets),
        )
        if self.words.nbytes + self.ids.nbytes > self.memory_bytes:
            self._forget()
        return encoded


def concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``bounds``."""
    return pa.ListArray.from_arrays(lists.offsets.to_numpy()[bounds], lists.values)
