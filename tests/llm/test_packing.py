import struct
import zlib

import pytest
from tokenizers import Tokenizer

from sillon.llm import queries
from sillon.llm.packing import pack_sequences, tokenize
from sillon.llm.vocabulary import vocabulary_path
from tests.builders import frame
from tests.comparison import assert_same_rows, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_snapshot_texts


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def reference_chunks(rows):
    """Tokenize whole texts with ``tokenizers`` and yield greedy chunks as ``doc_id, start, length, ids, doc_tokens``."""
    tokenizer = Tokenizer.from_file(vocabulary_path("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        start = 0
        while start < len(ids):
            length = min(2048, 1 << (len(ids) - start).bit_length() - 1)
            yield doc_id, start, length, pack_token_ids(
                ids[start : start + length]
            ), len(ids)
            start += length


def test_chunk_lengths_are_binary_decomposition_of_token_count(spark):
    rows = [
        (1, pack_token_ids(range(21))),
        (2, pack_token_ids(range(8))),
        (3, pack_token_ids(range(3))),
        (4, b""),
        (5, None),
    ]
    tokenized_df = frame(spark, "doc_id long, ids binary", rows)
    chunks_df = (
        pack_sequences(tokenized_df, 8)
        .orderBy("sequence_id")
        .select("sequence_id", "doc_id", "start", "length")
    )
    expected = [
        (1, 0, 8),
        (1, 8, 8),
        (2, 0, 8),
        (1, 16, 4),
        (3, 0, 2),
        (1, 20, 1),
        (3, 2, 1),
    ]
    assert collect_tuples(chunks_df) == [
        (sequence_id, *chunk) for sequence_id, chunk in enumerate(expected)
    ]
    assert pack_sequences(tokenized_df, 1).count() == 32
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(tokenized_df, 12)


def test_packs_edge_case_long_and_duplicate_rows(spark):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000), " a" * 2047, " a" * 2048]),
        (3, "one"),
        (None, "no id"),
    ]
    chunks_df = pack_sequences(
        tokenize(
            documents(spark, rows).repartition(3),
            vocabulary_path("byte_bpe_50k.json"),
            1,
        )
    )
    assert_same_rows(chunks_df.drop("sequence_id"), list(reference_chunks(rows)))
    sequence_ids, lengths = zip(
        *sorted(collect_tuples(chunks_df.select("sequence_id", "length")))
    )
    assert sequence_ids == tuple(range(len(sequence_ids))) and list(lengths) == sorted(
        lengths, reverse=True
    )


def test_empty_input_returns_no_rows(spark):
    assert queries.training_sequences(documents(spark, [])).count() == 0


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize(documents(spark, []), vocabulary_path("word_bpe_49k.json"), 1)


def test_snapshot_sequence_layout_matches_reference(spark, tiny_snapshot):
    chunks = reference_chunks(read_snapshot_texts(tiny_snapshot))
    expected = [
        (doc_id, start, length, zlib.crc32(ids), doc_tokens, 0)
        for doc_id, start, length, ids, doc_tokens in chunks
    ]
    assert_same_rows(
        queries.sequence_layout(spark, tiny_snapshot).drop("sequence_id"), expected
    )
