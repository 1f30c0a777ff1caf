"""Build training sequences by power-of-two decomposition.

Pouransari et al., "Dataset Decomposition", 2024. Each document is split according to the binary representation
of its length, and the chunks are bucketed by length. Each chunk is its own sequence, so sequences never cross
document boundaries and a batch drawn from one bucket needs no padding.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Sequence
from functools import cached_property
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sillon.llm.batches import (
    to_binary_array,
    to_flat_bytes,
    map_batches,
    lengths_to_offsets,
    iter_slices,
)
from sillon.llm.frames import (
    DOC_ID,
    pack_columns,
    index_range,
    let,
    unpack_columns,
    sanitize_text,
)
from sillon.llm.vocabulary import WordEncoder, safe_split_mask
from sillon.sources.folders import materialize

_ID_BYTES = 4
_WORDS_PER_TEXT = 256
_BYTES_PER_CALL = 2**13


class _ByteLevelTokenizer:
    """Wrapper around a ``tokenizers`` definition that is parsed once per worker."""

    def __init__(self, path: str):
        self.definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard_byte_level = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        alters_text = config["normalizer"] or not all(
            token["special"] for token in config["added_tokens"]
        )
        if (
            alters_text
            or not is_standard_byte_level
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                f"{path} is not a byte-level tokenizer with the usual split pattern"
            )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        """Token lengths in bytes, indexed by id. Byte-level tokens use one character per byte."""
        vocab = self._tokenizer.get_vocab()
        lengths = np.zeros(max(vocab.values()) + 1, np.int64)
        lengths[list(vocab.values())] = list(map(len, vocab))
        return lengths

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode each word as a list of token ids.

        The tokenizer is fastest on long texts without offset tracking, so words are concatenated wherever it
        is guaranteed to split them again. Word boundaries are then recovered from the token lengths.
        """
        data, offsets = to_flat_bytes(words)
        is_boundary = ~safe_split_mask(data)[offsets] | (
            np.arange(len(offsets)) % _WORDS_PER_TEXT == 0
        )
        texts = to_binary_array(data, offsets[is_boundary]).cast(pa.string())
        ids = array("i")
        for chunk in iter_slices(texts, _BYTES_PER_CALL):
            batch = [texts[chunk].to_pylist()]
            (encoding,) = self._tokenizer.encode_batch_fast(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
        ids = np.array(ids, np.int32)
        return pa.ListArray.from_arrays(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets), ids
        )


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, *, carry: Sequence[str] = DOC_ID
) -> DataFrame:
    """Tokenize each full ``text`` into ``ids`` followed by ``end_id``, packed as little-endian 32-bit integers.

    ``tokenizer_path`` is the JSON file of a byte-level tokenizer. Null or empty text yields only ``end_id``.
    Special-token strings are encoded as ordinary text.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(
        WordEncoder(_ByteLevelTokenizer(tokenizer_path).encode_words)
    )

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        token_lists = encoder.value.encode(texts)
        offsets = token_lists.offsets.to_numpy()
        ids = np.insert(token_lists.values.to_numpy(), offsets[1:], end_id).astype(
            "<i4", copy=False
        )
        return [
            to_binary_array(
                ids.view(np.uint8), (offsets + np.arange(len(offsets))) * _ID_BYTES
            )
        ]

    return map_batches(docs, [sanitize_text()], encode_batch, "ids binary", carry)


def _split_into_chunks(ids: Column, max_length: int) -> Column:
    """Split ``ids`` into chunks of ``max_length``, then one chunk per set bit of the remainder, longest first."""
    count = F.floor(F.length(ids) / _ID_BYTES)

    def build_chunk(start: Column, length: int) -> Column:
        chunk_ids = F.substring(
            ids, (start * _ID_BYTES + 1).cast("int"), length * _ID_BYTES
        )
        return F.struct(
            start.alias("start"),
            F.lit(length).cast("long").alias("length"),
            chunk_ids.alias("ids"),
        )

    full = F.transform(
        index_range(F.floor(count / max_length)),
        lambda n: build_chunk(n.cast("long") * max_length, max_length),
    )
    tail_sizes = [max_length >> shift for shift in range(1, max_length.bit_length())]
    tail = (
        F.when(
            count.bitwiseAND(size) != 0, build_chunk(count - count % (2 * size), size)
        )
        for size in tail_sizes
    )
    return F.array_compact(F.concat(full, F.array(*tail)))


def pack_sequences(
    tokenized_df: DataFrame, max_length: int = 2048, *, carry: Sequence[str] = DOC_ID
) -> DataFrame:
    """Split each row's packed ``ids`` into sequences whose lengths are powers of two up to ``max_length``.

    Returns one row per sequence with ``start`` (token offset in the document), ``length``, ``ids``, ``doc_tokens``
    and ``sequence_id``. Sequence ids are contiguous from 0, ordered by descending length and then by input order,
    so a batch is a range of ids. Every token belongs to exactly one sequence, regardless of document length.
    Duplicate rows are packed separately; null or empty ``ids`` produce no sequences.

    Each task numbers and materializes its own chunks. Only the counts are shuffled for aggregation.
    """
    if max_length < 1 or max_length.bit_count() != 1:
        raise ValueError("max_length must be a power of two")
    chunks_df = tokenized_df.select(
        pack_columns(carry),
        F.floor(F.length("ids") / _ID_BYTES).alias("doc_tokens"),
        F.inline(let(F.col("ids"), lambda ids: _split_into_chunks(ids, max_length))),
    )
    indexed_df = materialize(
        chunks_df.withColumn("place", F.monotonically_increasing_id())
        .sortWithinPartitions("length", "place")
        .withColumns(
            {"part": F.spark_partition_id(), "place": F.monotonically_increasing_id()}
        )
    )
    buckets = sorted(indexed_df.groupBy("length").count().collect(), reverse=True)
    first_id = F.lit(0)
    for (length, _), bucket_offset in zip(
        buckets, accumulate((size for _, size in buckets), initial=0)
    ):
        first_id = F.when(F.col("length") == length, bucket_offset).otherwise(first_id)

    stats_df = indexed_df.groupBy("length", "part").agg(
        F.count("*").alias("size"), F.min("place").alias("first_place")
    )
    partition_offset = F.sum("size").over(
        Window.partitionBy("length").orderBy("part")
    ) - F.col("size")
    offsets_df = stats_df.select(
        "length",
        "part",
        (first_id + partition_offset - F.col("first_place")).alias("shift"),
    )
    result_df = indexed_df.join(materialize(offsets_df), ["length", "part"]).withColumn(
        "sequence_id", F.expr("place + shift")
    )
    return unpack_columns(
        result_df, "start", "length", "ids", "doc_tokens", "sequence_id"
    )
