"""Byte-level BPE encoding and decoding with a two-tier lookup.

Pre-tokens already in the vocabulary are resolved by a minimal perfect hash. The rest are split into a linked
list of bytes, and adjacent pairs are merged in rank order using a min-heap, so a pre-token of n bytes takes
O(n log n) time. Both encoding and decoding make a single pass over the rows, without a shuffle.
"""

from __future__ import annotations

from array import array
from collections.abc import Mapping, Sequence
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.llm.batches import map_batches, lengths_to_offsets
from sillon.llm.frames import DOC_ID, sanitize_text
from sillon.llm.perfect_hash import PerfectHash
from sillon.llm.vocabulary import SPLIT_PATTERN, WordEncoder, concat_lists

_REMOVED = -1


class ByteBpe:
    """Byte-level BPE codec for a vocabulary in which each token's id is also its merge rank."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.byte_ids = [ranks.get(bytes([byte])) for byte in range(256)]
        if None in self.byte_ids:
            raise ValueError("a byte-level vocabulary must hold every single byte")
        self.whole_tokens = PerfectHash(list(ranks))
        self.slot_ids = np.array(
            [ranks[token] for token in self.whole_tokens.keys.to_pylist()], np.int32
        )
        # ``merges[left][right]`` is the merged token id for a pair. The last entry, indexed by ``_REMOVED``, stays empty.
        self.merges = [{} for _ in range(max(ranks.values()) + 2)]
        for token, rank in ranks.items():
            for split_pos in range(1, len(token)):
                if token[:split_pos] in ranks and token[split_pos:] in ranks:
                    self.merges[ranks[token[:split_pos]]][
                        ranks[token[split_pos:]]
                    ] = rank

    def merge(self, pre_token: bytes) -> bytes:
        """Encode a pre-token as packed token ids, merging the lowest-ranked pair first and the leftmost on ties."""
        # The trailing sentinel terminates both ends of the linked list, since it is also at index -1.
        ids = [*map(self.byte_ids.__getitem__, pre_token), _REMOVED]
        merges = self.merges
        size = len(ids)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))
        # Each heap entry packs (rank, position) into a single integer.
        heap = [
            rank * size + pos
            for pos in range(size - 2)
            if (rank := merges[ids[pos]].get(ids[pos + 1])) is not None
        ]
        heapify(heap)
        while heap:
            rank, pos = divmod(heappop(heap), size)
            right = next_pos[pos]
            if merges[ids[pos]].get(ids[right]) != rank:
                continue
            ids[pos], ids[right] = rank, _REMOVED
            left, right = prev_pos[pos], next_pos[right]
            next_pos[pos], prev_pos[right] = right, pos
            if (pair_rank := merges[ids[left]].get(rank)) is not None:
                heappush(heap, pair_rank * size + left)
            if (pair_rank := merges[rank].get(ids[right])) is not None:
                heappush(heap, pair_rank * size + pos)
        return array(
            "i", [token_id for token_id in ids if token_id != _REMOVED]
        ).tobytes()

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        matches = list(
            map(
                tuple,
                map(
                    regex.compile(SPLIT_PATTERN).findall,
                    words.to_numpy(zero_copy_only=False),
                ),
            )
        )
        pre_tokens = list(map(str.encode, chain.from_iterable(matches)))
        slots = self.whole_tokens.find(pre_tokens)
        oov_indices = np.flatnonzero(slots < 0)
        encoded_oov = [self.merge(pre_tokens[i]) for i in oov_indices.tolist()]
        # Assign out-of-vocabulary pre-tokens to slots after the vocabulary's own.
        slots[oov_indices] = len(self.slot_ids) + np.arange(len(oov_indices))
        lengths = np.append(
            np.ones_like(self.slot_ids), np.fromiter(map(len, encoded_oov), int) // 4
        )
        ids = np.append(self.slot_ids, np.frombuffer(b"".join(encoded_oov), np.int32))
        ids_by_pre_token = pa.ListArray.from_arrays(
            lengths_to_offsets(lengths), ids
        ).take(slots)
        return concat_lists(
            ids_by_pre_token, lengths_to_offsets(np.fromiter(map(len, matches), int))
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        tokens = self.whole_tokens.keys.take(
            pc.index_in(ids.flatten(), pa.array(self.slot_ids))
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(
                lengths_to_offsets(ids.value_lengths().to_numpy()), tokens
            ),
            b"",
        )


def encode_texts(
    docs: DataFrame, codec: ByteBpe, *, carry: Sequence[str] = DOC_ID
) -> DataFrame:
    """Encode each full ``text`` as token ``ids``, returning one row per input row, including duplicates.

    Null and empty texts produce empty arrays. Special-token strings are encoded as ordinary text. The
    broadcast lookup tables scale with the vocabulary size, not the corpus size.
    """
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(
        WordEncoder(codec.encode_words)
    )
    return map_batches(
        docs,
        [sanitize_text()],
        lambda texts: [broadcast_encoder.value.encode(texts)],
        "ids array<int>",
        carry,
    )


def decode_ids(
    encoded_df: DataFrame, codec: ByteBpe, *, carry: Sequence[str] = DOC_ID
) -> DataFrame:
    """Decode each row's token ``ids`` into the binary column ``decoded``.

    A null array is treated as empty. An array containing a null or unknown id decodes to null.
    """
    broadcast_codec = encoded_df.sparkSession.sparkContext.broadcast(codec)
    ids = F.coalesce(F.col("ids"), F.array()).cast("array<int>")
    return map_batches(
        encoded_df,
        [ids],
        lambda id_lists: [broadcast_codec.value.decode(id_lists)],
        "decoded binary",
        carry,
    )
