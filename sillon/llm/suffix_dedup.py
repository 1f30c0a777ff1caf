"""Exact substring deduplication, with one suffix array per shard of the corpus's substrings.

A *window* is a substring of ``min_bytes`` bytes. Equal windows have equal anchors, so the suffix array of the
corpus can be partitioned by anchor into shards that are sorted independently:

1. Documents are partitioned into blocks, and each block emits its anchors with their counts.
2. The counts are summed. Windows whose anchor occurs only once cannot repeat and are filtered out.
3. Each block extracts the text around its remaining anchors. Byte-identical excerpts are deduplicated before
   the shuffle, and those of hot anchors are split into individual windows to avoid skew.
4. Each shard sorts the suffixes of its excerpts by bucket-pointer refinement and emits the later occurrences.
5. The blocks remove those occurrences.

Hashes are only used for partitioning; removal is decided by exact byte comparison. Records are shuffled in packed
form, one row per source and destination. Every step is a pure function of its group, so Spark can retry any task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sillon.llm.anchors import (
    MAX_WINDOW,
    find_anchor_runs,
    max_run_length,
    substring_hashes,
)
from sillon.llm.batches import (
    to_binary_array,
    expand_counts,
    to_flat_bytes,
    lengths_to_offsets,
    run_start_mask,
)
from sillon.llm.frames import (
    DOC_ID,
    pack_columns,
    group_count,
    group_one_per_partition,
    unpack_columns,
    sanitize_text,
)
from sillon.llm.suffix_sort import find_later_occurrences, run_aligned_slices
from sillon.shipping import ship_library

_PACKED_SCHEMA = "receiver int, records binary"
_RESULT_SCHEMA = "n_bytes long, spans array<struct<start: long, end: long>>, kept binary, kept_text string"

# An address holds a block number in its high bits and a byte offset within that block in its low bits.
_OFFSET_BITS = 36
_ANCHOR_COUNT_DTYPE = np.dtype([("anchor", "u8"), ("count", "u4"), ("block", "u4")])
_REPEATED_ANCHOR_DTYPE = np.dtype([("anchor", "u8"), ("is_hot", "?")])
_REPEAT_DTYPE = np.dtype([("address", "i8"), ("windows", "i4")])

_ROW_OVERHEAD_BYTES = 64
_EXCERPTS_PER_SORT = 1024
_MAX_ID = 2**63 - 1
_BUCKET_BITS = 31


def _records(dtype: np.dtype, *fields: np.ndarray) -> np.ndarray:
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def _pack_records(partition_ids: np.ndarray, records: np.ndarray) -> pa.Table:
    order = np.argsort(partition_ids, kind="stable")
    partition_ids = partition_ids[order].astype(np.int32)
    starts = np.flatnonzero(run_start_mask(partition_ids))
    packed = to_binary_array(
        records.take(order).view(np.uint8),
        np.append(starts, len(order)) * records.itemsize,
    )
    return pa.table({"receiver": partition_ids[starts], "records": packed})


def _unpack_records(packed: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(to_flat_bytes(packed["records"].combine_chunks())[0], dtype)


def _merge_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping and adjacent ranges."""
    starts, ends = np.sort(starts), np.sort(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = starts[1:] > ends[:-1]
    return starts[is_range_start], ends[np.roll(is_range_start, -1)]


def _build_repeat_records(
    addresses: np.ndarray, window_counts: np.ndarray | int
) -> np.ndarray:
    starts, ends = _merge_ranges(addresses, addresses + window_counts)
    return _records(_REPEAT_DTYPE, starts, ends - starts)


def _deduplicate_excerpts(excerpts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first of each set of byte-identical excerpts, and repeat records for the duplicates."""
    content = excerpts.view(np.uint8).reshape(-1, excerpts.itemsize)[
        :, excerpts.dtype.fields["windows"][1] :
    ]
    is_first = np.zeros(len(excerpts), bool)
    is_first[
        np.unique(
            np.ascontiguousarray(content).view(f"V{content.shape[1]}"),
            return_index=True,
        )[1]
    ] = True
    return excerpts[is_first], _build_repeat_records(
        excerpts["address"][~is_first], excerpts["windows"][~is_first]
    )


class _Block:
    """The documents of one block, sorted in the order that determines which occurrence comes first."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by(
            [(name, "ascending") for name in ("doc_id", "lot", "text")]
        )
        self.number = rows["block"][0].as_py()
        self.base = self.number << _OFFSET_BITS
        self.data, self.offsets = to_flat_bytes(self.rows["text"].combine_chunks())

    def owners(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def without(
        self, starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray
    ) -> pa.Array:
        """Return every text with the given sorted ranges of the block's bytes removed."""
        starts = np.maximum(starts, np.append(0, ends)[:-1])
        lengths = np.diff(
            np.column_stack((starts, ends)).ravel(), prepend=0, append=len(self.data)
        )
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        removed_counts = np.bincount(doc_indices, ends - starts, len(self.rows)).astype(
            np.int64
        )
        return to_binary_array(
            self.data[keep_mask], self.offsets - lengths_to_offsets(removed_counts)
        )

    def character_edges(self, positions: np.ndarray, step: int) -> np.ndarray:
        """Align positions to UTF-8 character boundaries, moving backward or forward according to ``step``."""
        for _ in range(3):
            is_continuation = (positions < len(self.data)) & (
                self.data.take(positions, mode="clip") >> 6 == 2
            )
            positions = positions + step * is_continuation
        return positions


@dataclass(frozen=True)
class _DedupSteps:
    """The five deduplication steps, each applied to one group of rows."""

    window: int
    hot_count: int
    counters: int
    shards: int

    @property
    def excerpt_layout(self) -> np.dtype:
        text_field = ("text", "u1", (max_run_length(self.window) + self.window - 1,))
        return np.dtype(
            [
                ("route", "u8"),
                ("doc_id", "i8"),
                ("address", "i8"),
                ("windows", "i2"),
                text_field,
            ]
        )

    def count_anchors(self, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        runs = find_anchor_runs(block.data, block.offsets, self.window)
        anchors, counts = np.unique(
            np.concatenate((runs.anchors, runs.periodic)), return_counts=True
        )
        return _pack_records(
            anchors % self.counters,
            _records(_ANCHOR_COUNT_DTYPE, anchors, counts, block.number),
        )

    def find_repeated_anchors(self, packed: pa.Table) -> pa.Table:
        anchor_counts = _unpack_records(packed, _ANCHOR_COUNT_DTYPE)
        anchor_indices = np.unique(anchor_counts["anchor"], return_inverse=True)[1]
        totals = np.bincount(anchor_indices, anchor_counts["count"])[anchor_indices]
        repeated = anchor_counts[totals > 1]
        is_hot = totals[totals > 1] > self.hot_count
        return _pack_records(
            repeated["block"],
            _records(_REPEATED_ANCHOR_DTYPE, repeated["anchor"], is_hot),
        )

    def _excerpts(
        self,
        block: _Block,
        shard_keys: np.ndarray,
        starts: np.ndarray,
        window_counts: np.ndarray,
    ) -> np.ndarray:
        """Build an excerpt record for each run of windows, with its bytes zero-padded to a fixed width."""
        (width,) = self.excerpt_layout["text"].shape
        text = sliding_window_view(
            np.append(block.data, np.zeros(width, np.uint8)), width
        )[starts]
        text *= np.arange(width) < window_counts[:, None] + self.window - 1
        doc_ids = block.rows["doc_id"].to_numpy()[block.owners(starts)]
        return _records(
            self.excerpt_layout,
            shard_keys,
            doc_ids,
            block.base + starts,
            window_counts,
            text,
        )

    def _single_windows(self, block: _Block, excerpts: np.ndarray) -> np.ndarray:
        """Split excerpts into one per window, keyed by a hash of the whole window instead of its anchor."""
        indices, offsets = expand_counts(excerpts["windows"])
        text = excerpts["text"]
        shard_keys = substring_hashes(text.ravel(), self.window)[
            indices * text.shape[1] + offsets
        ]
        return self._excerpts(
            block,
            shard_keys,
            excerpts["address"][indices] - block.base + offsets,
            np.ones_like(offsets),
        )

    def cut_excerpts(self, rows: pa.Table, packed: pa.Table) -> pa.Table:
        block = _Block(rows)
        repeated = _unpack_records(packed, _REPEATED_ANCHOR_DTYPE)
        runs = find_anchor_runs(block.data, block.offsets, self.window)
        is_match = np.isin(runs.anchors, repeated["anchor"])
        unique, duplicates = _deduplicate_excerpts(
            self._excerpts(
                block,
                runs.anchors[is_match],
                runs.starts[is_match],
                runs.windows[is_match],
            )
        )
        is_hot = np.isin(unique["route"], repeated["anchor"][repeated["is_hot"]])
        hot = unique[is_hot]
        chunks = [(unique[~is_hot], duplicates)]
        for start in range(0, len(hot), _EXCERPTS_PER_SORT):
            chunks.append(
                _deduplicate_excerpts(
                    self._single_windows(block, hot[start : start + _EXCERPTS_PER_SORT])
                )
            )
        excerpts, repeats = map(np.concatenate, zip(*chunks))
        # Repeats already resolved locally pass through an arbitrary shard, which returns them to this block.
        tables = _pack_records(
            excerpts["route"] % self.shards, excerpts
        ), _pack_records(np.full(len(repeats), block.number), repeats)
        is_resolved = np.repeat([False, True], [len(table) for table in tables])
        return pa.concat_tables(tables).append_column(
            "is_settled", pa.array(is_resolved)
        )

    def _later_windows(self, excerpts: np.ndarray) -> np.ndarray:
        columns = np.arange(excerpts["text"].shape[1])
        window_counts = excerpts["windows"][:, None]
        is_content = columns < window_counts + self.window - 1
        positions = find_later_occurrences(
            excerpts["text"][is_content],
            (columns < window_counts)[is_content],
            self.window,
        )
        offsets = lengths_to_offsets(excerpts["windows"] + self.window - 1)
        indices = np.searchsorted(offsets, positions, "right") - 1
        return _build_repeat_records(
            excerpts["address"][indices] + positions - offsets[indices], 1
        )

    def sort_shard(self, packed: pa.Table) -> pa.Table:
        is_resolved = packed["is_settled"].to_numpy()
        repeat_chunks = [_unpack_records(packed.filter(is_resolved), _REPEAT_DTYPE)]
        excerpts = _unpack_records(packed.filter(~is_resolved), self.excerpt_layout)
        order = np.lexsort((excerpts["address"], excerpts["doc_id"], excerpts["route"]))
        for chunk in run_aligned_slices(excerpts["route"][order], _EXCERPTS_PER_SORT):
            unique, duplicates = _deduplicate_excerpts(excerpts.take(order[chunk]))
            repeat_chunks += [duplicates, self._later_windows(unique)]
        repeats = np.concatenate(repeat_chunks)
        return _pack_records(repeats["address"] >> _OFFSET_BITS, repeats)

    def remove_repeats(self, rows: pa.Table, packed: pa.Table) -> pa.Table:
        block = _Block(rows)
        repeats = _unpack_records(packed, _REPEAT_DTYPE)
        starts = repeats["address"] - block.base
        ends = starts + repeats["windows"] + self.window - 1
        # Prefix each range with its document index so that ranges cannot merge across documents.
        prefixes = block.owners(starts) << _OFFSET_BITS
        starts, ends = _merge_ranges(prefixes + starts, prefixes + ends)
        (doc_indices, starts), ends = (
            np.divmod(starts, 2**_OFFSET_BITS),
            ends % 2**_OFFSET_BITS,
        )
        doc_starts = block.offsets[doc_indices]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        valid_utf8 = block.without(
            block.character_edges(starts, -1),
            block.character_edges(ends, 1),
            doc_indices,
        )
        return pa.table(
            {
                "carried": block.rows["carried"],
                "n_bytes": np.diff(block.offsets),
                "spans": pa.ListArray.from_arrays(
                    np.searchsorted(doc_indices, np.arange(len(rows) + 1)), spans
                ),
                "kept": block.without(starts, ends, doc_indices),
                "kept_text": valid_utf8.cast(pa.string()),
            }
        )


def _assign_blocks(docs: DataFrame, num_blocks: int, carry: Sequence[str]) -> DataFrame:
    """Assign each row a hash bucket of its id and text (``lot``) and a ``block``, which is a range of buckets.

    This distributes texts that share an id, and keeps their addresses in bucket order for any number of blocks.
    """
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    return (
        docs.select(
            doc_id.alias("doc_id"), sanitize_text().alias("text"), pack_columns(carry)
        )
        .withColumn(
            "lot", F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - _BUCKET_BITS)
        )
        .withColumn(
            "block", F.shiftright(F.col("lot") * num_blocks, _BUCKET_BITS).cast("int")
        )
    )


def remove_repeated_passages(
    docs: DataFrame,
    min_bytes: int = 100,
    *,
    block_bytes: int = 8 * 2**20,
    hot_anchor_count: int = 10_000,
    carry: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Remove from each ``text`` every byte covered by a substring of ``min_bytes`` that also occurs earlier.

    An earlier occurrence starts in a document with a smaller ``doc_id``, or at a smaller offset in the same one.
    Occurrences may overlap, never cross documents, and are matched against the original input. For every row,
    returns ``n_bytes``, the merged removed ``spans`` (UTF-8 byte offsets, end exclusive), the remaining bytes as
    ``kept``, and ``kept_text``, which also drops partial characters at span boundaries.

    A null text is treated as empty, and a text shorter than ``min_bytes`` is unchanged. Rows that share an id are
    ordered by a hash of id and text, and a duplicate row counts as a later occurrence; null ids sort last.
    A very long text, or duplicate rows with the same id and text, skew the block size. ``block_bytes`` and
    ``hot_anchor_count`` only affect task sizing, not the result.
    """
    if not 8 <= min_bytes <= MAX_WINDOW:
        raise ValueError(f"min_bytes must be from 8 to {MAX_WINDOW}")
    ship_library(docs.sparkSession)
    num_blocks = group_count(
        docs, F.octet_length(sanitize_text()) + _ROW_OVERHEAD_BYTES, block_bytes
    )
    steps = _DedupSteps(
        min_bytes, hot_anchor_count, counters=-(-num_blocks // 2), shards=num_blocks
    )
    rows = _assign_blocks(docs, num_blocks, carry)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)

    # Spark shuffles the documents once and reuses that exchange in all three steps that need them.
    blocks = group_one_per_partition(rows, "block", num_blocks)
    anchor_counts = blocks.applyInArrow(
        lambda group: steps.count_anchors(group), _PACKED_SCHEMA
    )
    grouped_counts = group_one_per_partition(anchor_counts, "receiver", steps.counters)
    anchors = grouped_counts.applyInArrow(
        lambda packed: steps.find_repeated_anchors(packed), _PACKED_SCHEMA
    )
    excerpts = blocks.cogroup(
        group_one_per_partition(anchors, "receiver", num_blocks)
    ).applyInArrow(
        lambda group, packed: steps.cut_excerpts(group, packed),
        f"{_PACKED_SCHEMA}, is_settled boolean",
    )
    shards = group_one_per_partition(excerpts, "receiver", steps.shards)
    repeats = shards.applyInArrow(
        lambda packed: steps.sort_shard(packed), _PACKED_SCHEMA
    )
    deduplicated = blocks.cogroup(
        group_one_per_partition(repeats, "receiver", num_blocks)
    ).applyInArrow(
        lambda group, packed: steps.remove_repeats(group, packed),
        StructType([rows.schema["carried"], *result_schema]),
    )
    return unpack_columns(deduplicated, *result_schema.names)
