import hashlib
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from sillon.llm import queries
from sillon.llm.byte_bpe import ByteBpe, decode_ids, encode_texts
from sillon.llm.perfect_hash import PerfectHash
from sillon.llm.vocabulary import (
    SPLIT_PATTERN,
    WordEncoder,
    read_ranks,
    vocabulary_path,
)
from tests.builders import frame
from tests.comparison import assert_same_rows, plan_text
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_snapshot_texts

_EDGE_CASE_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    *"aZé1٣.'_@[`{\x7f\x00日🙂",
    "'s",
    "'ll",
    " the",
]


def make_codec_and_reference(name):
    ranks = read_ranks(vocabulary_path(name))
    return ByteBpe(ranks), tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def encode(codec, texts):
    return (
        WordEncoder(codec.encode_words).encode(pa.array(texts, pa.string())).to_pylist()
    )


@pytest.fixture(scope="module")
def codecs():
    return make_codec_and_reference("byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("size", [1, 2, 17, 3000])
def test_hash_is_minimal_and_perfect(size):
    keys = [str(i).encode() for i in range(size)]
    table = PerfectHash(keys)
    assert sorted(table.find(keys)) == list(range(size))
    assert table.find([b"", b"x", b"00"]).tolist() == [-1, -1, -1]


def test_pre_token_in_vocabulary_is_encoded_without_merges():
    codec = ByteBpe(
        {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    )
    assert encode(codec, ["xyz", "xyzz", "aaa"]) == [
        [257],
        [120, 121, 122, 122],
        [256, 97],
    ]


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(_EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        max_size=8,
    )
)
def test_edge_case_texts_match_tiktoken(codecs, texts):
    codec, reference = codecs
    assert encode(codec, texts) == list(map(reference.encode_ordinary, texts))


def test_multilingual_vocabulary_matches_tiktoken_on_first_two_unicode_planes():
    codec, reference = make_codec_and_reference("byte_bpe_multi_50k.tiktoken")
    characters = [
        c
        for c in map(chr, range(0x20000))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    text = "".join(f"a{character}  " for character in characters)
    assert encode(codec, [text]) == [reference.encode_ordinary(text)]


def test_word_cache_eviction_does_not_change_encoding(codecs):
    codec, reference = codecs
    encoder = WordEncoder(codec.encode_words, memory_bytes=10_000)
    cache_sizes = []
    for texts in ([prose(seed), "", prose(seed + 1)] for seed in range(12)):
        assert encoder.encode(pa.array(texts)).to_pylist() == list(
            map(reference.encode_ordinary, texts)
        )
        cache_sizes.append(len(encoder.words))
    assert min(cache_sizes) == 0 < max(cache_sizes)


def test_edge_case_long_and_duplicate_rows_round_trip(spark, codecs):
    codec, reference = codecs
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose(1, 200_000), "ab" * 20_000, " " * 5000]),
        (3, "one"),
        (None, "no id"),
    ]
    encoded_df = encode_texts(documents(spark, rows), codec)
    decoded_df = decode_ids(encoded_df, codec, carry=["doc_id", "ids"])
    assert_same_rows(
        decoded_df,
        [
            (i, reference.encode_ordinary(text or ""), (text or "").encode())
            for i, text in rows
        ],
    )
    assert decode_ids(encode_texts(documents(spark, []), codec), codec).count() == 0


def test_unknown_ids_decode_to_null(spark, codecs):
    token_id_lists = [None, [64, 50_256], [None], [-1], [64]]
    df = frame(
        spark, "doc_id long, ids array<int>", list(enumerate(token_id_lists, start=1))
    )
    assert_same_rows(
        decode_ids(df, codecs[0]),
        [(1, b""), (2, None), (3, None), (4, None), (5, b"a")],
    )


def test_snapshot_digests_match_reference_without_shuffle(spark, tiny_snapshot, codecs):
    def expected_digests(text):
        ids = codecs[1].encode_ordinary(text)
        return len(ids), *(
            hashlib.sha256(part.encode()).hexdigest()
            for part in (" ".join(map(str, ids)), text)
        )

    result_df = queries.token_round_trip(spark, tiny_snapshot)
    assert_same_rows(
        result_df,
        [
            (doc_id, *expected_digests(text))
            for doc_id, text in read_snapshot_texts(tiny_snapshot)
        ],
    )
    assert "Exchange" not in plan_text(result_df)
