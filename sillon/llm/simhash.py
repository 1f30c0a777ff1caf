"""Near-duplicate detection with 64-bit SimHash fingerprints (Charikar, 2002), compared exactly in tiles.

A tile holds distinct fingerprints with the same population count (popcount). All pairs across two tiles are
compared by Hamming distance, unless the popcounts differ by more than the radius, which rules out every pair.

To avoid work quadratic in the corpus size, tiles are formed within shards. The bits are split into radius + 1
bands, and the fingerprints are hash-partitioned into shards once per band. Two fingerprints within the radius
match on at least one band and therefore share a shard, so no match is missed. A skewed shard simply has more
tiles, which are distributed across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sillon.llm.batches import map_batches
from sillon.llm.frames import DOC_ID, pack_columns, sanitize_text
from sillon.operators.components import connected_components
from sillon.operators.keys import join_per_key_aggregate
from sillon.shipping import ship_library
from sillon.sources.folders import materialize

_SHINGLES_PER_COUNT = 2**15
# Tiles are large to limit replication in the shuffle, and are compared in strips that fit in the CPU cache.
_PAIRS_PER_STRIP = 2**17


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(seed)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_COUNT):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_COUNT].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def simhash_fingerprints(
    docs: DataFrame,
    shingle_words: int = 3,
    seed: int = 42,
    *,
    carry: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Compute the ``fingerprint`` (a long) of each ``text``: the bits set in over half of its shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count each time.
    A text with fewer than ``shingle_words`` words is one shingle; a null or blank text has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> list[np.ndarray]:
        digests = [
            _fingerprint(text, shingle_words, seed) for text in texts.to_pylist()
        ]
        return [np.frombuffer(b"".join(digests), "<i8")]

    return map_batches(
        docs,
        [sanitize_text().cast("binary")],
        fingerprint_batch,
        "fingerprint long",
        carry,
    )


def candidate_tile_pairs(
    distinct_df: DataFrame, radius: int, tile_size: int, shard_size: int
) -> DataFrame:
    """Return the tile pairs, ``left`` and ``right``, that may hold distinct fingerprints within ``radius`` bits."""
    fingerprint = F.col("fingerprint")
    num_shards = F.lit(max(1, -(-distinct_df.count() // shard_size)))
    bounds = [64 * band // (radius + 1) for band in range(radius + 2)]
    bands = [
        F.shiftrightunsigned(F.shiftleft(fingerprint, low), 64 - high + low)
        for low, high in pairwise(bounds)
    ]
    shard_ids = F.array(
        *(
            num_shards * i + F.pmod(F.xxhash64(band), num_shards)
            for i, band in enumerate(bands)
        )
    )
    sharded = distinct_df.select(
        fingerprint,
        F.explode(shard_ids).alias("shard"),
        F.bit_count(fingerprint).alias("ones"),
    )

    tile_counts = sharded.groupBy("shard", "ones").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiles = (
        join_per_key_aggregate(sharded, tile_counts, ["shard", "ones"], "inner")
        .groupBy(
            "shard", "ones", F.pmod(F.hash(fingerprint), F.col("tiles")).alias("tile")
        )
        .agg(F.collect_list(fingerprint).alias("right"))
    )
    left_tiles = tiles.select(
        "shard",
        F.struct("ones", "tile").alias("own"),
        F.col("right").alias("left"),
        F.explode(F.sequence("ones", F.col("ones") + radius)).alias("ones"),
    )
    candidates = (
        join_per_key_aggregate(left_tiles, tile_counts, ["shard", "ones"], "inner")
        .withColumn("tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .where(F.col("own") <= F.struct("ones", "tile"))
    )
    # A sort-merge join keeps a skewed shard's pairs partitioned by tile, which a broadcast join would not.
    return join_per_key_aggregate(
        candidates, tiles.hint("merge"), ["shard", "ones", "tile"], "inner"
    ).select("left", "right")


def _spanning_forest_edges(edges: np.ndarray) -> np.ndarray:
    """Reduce an edge list to at most one edge per node, preserving its connected components."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(-1, 2)
    roots = np.arange(len(nodes))
    while len(endpoints := endpoints[endpoints[:, 0] != endpoints[:, 1]]):
        np.minimum.at(roots, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
    return np.column_stack((nodes, nodes[roots]))[nodes != nodes[roots]]


def _compare_tiles(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        edge_chunks = [np.zeros((0, 2), np.uint64)]
        for pair in zip(batch["left"], batch["right"]):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in pair)
            for strip in np.array_split(
                left, 1 + len(left) * len(right) // _PAIRS_PER_STRIP
            ):
                if len(
                    matches := np.flatnonzero(
                        np.bitwise_count(strip[:, None] ^ right) <= radius
                    )
                ):
                    rows, columns = np.divmod(matches, len(right))
                    edge_chunks.append(
                        _spanning_forest_edges(
                            np.column_stack((strip[rows], right[columns]))
                        )
                    )
        edges = _spanning_forest_edges(np.concatenate(edge_chunks).view(np.int64))
        yield pa.record_batch([edges[:, 0], edges[:, 1]], ["one", "other"])


def cluster_fingerprints(
    fingerprints: DataFrame,
    radius: int = 3,
    *,
    tile_size: int = 8192,
    shard_size: int = 16_384,
) -> DataFrame:
    """Add ``component_id`` to ``doc_id, fingerprint``: the smallest id in the row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``radius``. They are deduplicated before any
    comparison, and tasks return spanning forest edges instead of all matching pairs. ``tile_size`` and
    ``shard_size`` only affect task sizing, not the result. The input is read twice.
    """
    if not 0 <= radius < 64:
        raise ValueError("radius must be from 0 to 63")
    ship_library(fingerprints.sparkSession)
    fingerprints = fingerprints.select("doc_id", "fingerprint")
    distinct_df = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    pairs = candidate_tile_pairs(
        distinct_df.dropna(subset="fingerprint"), radius, tile_size, shard_size
    )
    components = connected_components(
        pairs.mapInArrow(partial(_compare_tiles, radius), "one long, other long")
    )
    roots = distinct_df.join(
        components, F.col("fingerprint") == F.col("node"), "left"
    ).select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("root")
    )
    labelled = join_per_key_aggregate(
        roots,
        roots.groupBy("root").agg(F.min("first_id").alias("component_id")),
        ["root"],
    )
    return join_per_key_aggregate(
        fingerprints, labelled.select("fingerprint", "component_id"), ["fingerprint"]
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, seed: int = 42
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for every row of ``doc_id, text``.

    Texts are never truncated. Null and blank texts share fingerprint 0 and are matched like any other.
    Duplicate rows are preserved, and empty input gives empty output. ``component_id`` is null only if every id
    in the group is null.
    """
    return cluster_fingerprints(
        materialize(simhash_fingerprints(docs, shingle_words, seed)), radius
    )


def remove_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3, seed: int = 42
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the smallest id.

    All columns are preserved. Rows are keyed by id and text, so a text with a null or shared id is kept if it
    sorts first in its group. Null ids sort last, and ties are broken by a hash of the text, then by the other
    columns. Null and blank texts form one group. Empty input gives empty output.
    """
    row_key = F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64(sanitize_text()).alias("text_hash"),
    )
    groups = find_near_duplicate_groups(
        docs.select(row_key.alias("doc_id"), "text"), shingle_words, radius, seed
    )
    canonical = groups.where(F.col("doc_id") == F.col("component_id"))
    tiebreaker = pack_columns([name for name in docs.columns if name != "text"]).cast(
        "string"
    )
    rows = docs.select(
        row_key.alias("doc_id"), tiebreaker.alias("rest"), pack_columns(docs.columns)
    )
    row_num = F.row_number().over(
        Window.partitionBy("doc_id").orderBy("rest", "carried.text")
    )
    return (
        rows.join(canonical, "doc_id", "left_semi")
        .withColumn("place", row_num)
        .where("place = 1")
        .select("carried.*")
    )
