import random
import re

import pytest
import xxhash

from sillon.llm import queries
from sillon.llm.simhash import (
    cluster_fingerprints,
    find_near_duplicate_groups,
    candidate_tile_pairs,
    remove_near_duplicates,
)
from tests.builders import frame
from tests.comparison import assert_same_rows, plan_text, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_snapshot_texts


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[n : n + 3]) for n in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def brute_force(rows, radius=3):
    """Return ``doc_id, fingerprint, component_id`` rows, clustered by all-pairs Hamming distance."""
    unvisited, component_ids = {value for _, value in rows}, {}
    while unvisited:
        component = [unvisited.pop()]
        for member in component:
            neighbours = {
                other for other in unvisited if (member ^ other).bit_count() <= radius
            }
            unvisited -= neighbours
            component += neighbours
        component_ids |= dict.fromkeys(
            component,
            min(
                (i for i, value in rows if i is not None and value in component),
                default=None,
            ),
        )
    return [
        (doc_id, to_signed_int64(value), component_ids[value]) for doc_id, value in rows
    ]


def test_clusters_edge_case_long_and_duplicate_rows(spark):
    long_text = prose(1, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "two words",
        long_text,
        long_text + " end",
        prose(2),
        prose(2).replace(" ", "\t ").replace("b", "B"),
    ]
    rows = [
        *enumerate(texts),
        (50, prose(3)),
        (50, prose(3)),
        (None, prose(3)),
        (None, prose(4)),
    ]
    expected = brute_force(
        [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    )
    assert_same_rows(find_near_duplicate_groups(documents(spark, rows)), expected)
    assert [component_id for _, _, component_id in expected[:3]] == [0, 0, 0]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).count() == 0


@pytest.mark.parametrize(
    ("radius", "tile_size", "shard_size"),
    [(3, 4, 50), (3, 512, 16_384), (0, 8, 99), (6, 16, 200)],
)
def test_clusters_match_brute_force_across_tiles_and_shards(
    spark, radius, tile_size, shard_size
):
    rng = random.Random(radius)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    values = [0, 7, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(80))]
    for _ in range(250):
        values.append(
            flip_random_bits(
                rng.choice(values[-40:]), rng.choice([0, 1, radius, radius, radius + 1])
            )
        )
    values += [flip_random_bits(values[10], 2) for _ in range(150)]
    rows = list(zip(rng.sample(range(10_000), len(values)), values))
    fingerprints_df = frame(
        spark,
        "doc_id long, fingerprint long",
        [(doc_id, to_signed_int64(value)) for doc_id, value in rows],
    )
    clusters_df = cluster_fingerprints(
        fingerprints_df, radius, tile_size=tile_size, shard_size=shard_size
    )
    assert_same_rows(clusters_df, brute_force(rows, radius))


def test_tile_pairs_are_bounded_in_size_and_within_radius(spark):
    skewed_df = spark.range(3000).selectExpr(
        "shiftleft(xxhash64(id), 16) AS fingerprint"
    )
    pairs_df = candidate_tile_pairs(skewed_df, 3, 64, 500)
    for left, right in collect_tuples(pairs_df):
        (left_popcount,), (right_popcount,) = (
            {(value % 2**64).bit_count() for value in tile} for tile in (left, right)
        )
        assert 0 <= right_popcount - left_popcount <= 3 and len(left) < 128
    assert not re.search("Cartesian|NestedLoop", plan_text(pairs_df))


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    expected = [
        (1, prose(1), "xx", "a"),
        (2, None, None, None),
        (2, prose(2), "xx", "a"),
        (None, prose(3), "xx", "a"),
    ]
    duplicates = [
        (1, prose(1), "xx", "b"),
        (2, "", None, None),
        (3, " ", "xx", "a"),
        (None, prose(2), "xx", "a"),
    ]
    docs_df = documents(spark, duplicates + expected * 2)
    deduplicated_df = remove_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text", "lang", "source"), expected
    )


def test_snapshot_components_match_brute_force(spark, tiny_snapshot):
    expected = brute_force(
        [
            (doc_id, reference_fingerprint(text))
            for doc_id, text in read_snapshot_texts(tiny_snapshot)
        ]
    )
    components_df = queries.near_duplicate_components(spark, tiny_snapshot)
    assert_same_rows(
        components_df,
        [
            (doc_id, f"{value % 2**64:016x}", component_id)
            for doc_id, value, component_id in expected
        ],
    )
