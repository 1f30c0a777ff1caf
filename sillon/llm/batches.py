"""Working on many texts at once inside a task, as flat NumPy buffers."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from sillon.llm.frames import pack_columns, unpack_columns
from sillon.shipping import ship_library

_SPACE = 0x20


def map_batches(
    rows: DataFrame,
    inputs: Sequence[Column],
    kernel: Callable[..., Sequence],
    results: str,
    carry: Sequence[str],
    slice_bytes: int = 4 * 2**20,
) -> DataFrame:
    """One result row per input row: the ``carry`` columns, then ``results``, a DDL list.

    ``kernel`` takes an Arrow array for each input and returns an array for each result. It is given about
    ``slice_bytes`` of the first input at a time, which bounds its working memory.
    """
    ship_library(rows.sparkSession)
    fields = StructType.fromDDL(results)
    names = ["carried", *fields.names]
    narrow = rows.select(
        pack_columns(carry),
        *(column.alias(f"input_{n}") for n, column in enumerate(inputs)),
    )

    def apply_kernel(batches):
        for batch in batches:
            for part in iter_slices(batch[1], slice_bytes):
                carried, *arguments = batch[part].columns
                yield pa.record_batch([carried, *kernel(*arguments)], names)

    return unpack_columns(
        narrow.mapInArrow(apply_kernel, StructType([narrow.schema[0], *fields])),
        *fields.names,
    )


def iter_slices(values: pa.Array, slice_bytes: int) -> Iterator[slice]:
    """Consecutive ranges of texts, or of lists of 32-bit numbers, that hold about ``slice_bytes`` each."""
    is_list = pa.types.is_list(values.type)
    sizes = (
        4 * values.value_lengths().to_numpy()
        if is_list
        else pc.binary_length(values).to_numpy()
    )
    before = np.cumsum(sizes, dtype=np.int64) - sizes
    bounds = np.append(
        np.flatnonzero(run_start_mask(before // slice_bytes)), len(values)
    )
    return (slice(first, last) for first, last in pairwise(bounds.tolist()))


def to_flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, without a copy, and their offsets: text i is ``data[offsets[i]:offsets[i + 1]]``."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive items of these lengths start, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return starts


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ``counts[i]`` items of each owner i: the owner of every item, and its place among that owner's."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return owners, np.arange(len(owners)) - lengths_to_offsets(counts)[owners]


def split_spans(
    starts: np.ndarray, ends: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut spans into parts of at most ``size``. Returns each part's span, start and length."""
    spans, places = expand_counts((ends - starts + size - 1) // size)
    part_starts = starts[spans] + places * size
    return spans, part_starts, np.minimum(ends[spans] - part_starts, size)


def pack_byte_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """The ``width`` (4 or 8) bytes from every position as a big-endian number; zeros follow the end."""
    padded = np.concatenate((data, np.zeros(width, np.uint8)))
    return np.ndarray(len(data), f">u{width}", padded, strides=(1,))


def extract_normalized_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The lower-cased runs of letters and digits: their bytes, and each word's text number, start and end.

    In those bytes every word comes after a space.
    """
    spaced = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]+", " ")
    data, offsets = to_flat_bytes(pc.binary_replace_slice(spaced, 0, 0, " "))
    edges = np.flatnonzero(np.diff(data != _SPACE, append=False)) + 1
    starts, ends = edges[::2], edges[1::2]
    return (
        data,
        np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))),
        starts,
        ends,
    )
