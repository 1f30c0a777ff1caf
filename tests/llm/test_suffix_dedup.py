import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from sillon.llm import queries, suffix_sort
from sillon.llm.anchors import find_anchor_runs, max_run_length
from sillon.llm.suffix_dedup import remove_repeated_passages
from tests.comparison import assert_same_rows, plan_text, records, collect_tuples
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, read_snapshot_texts


def reading_order(row):
    doc_id = 2**63 - 1 if row[0] is None else row[0]
    data = row[1]
    return (
        doc_id,
        xxh64_intdigest(
            data, xxh64_intdigest(doc_id.to_bytes(8, "little", signed=True), 42)
        )
        >> 33,
        data,
    )


def brute_force(rows, length):
    """Yield ``doc_id, n_bytes, spans, kept, kept_text``, detecting duplicates with a set of all earlier byte windows."""
    seen = set()
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    for doc_id, data in sorted(encoded, key=reading_order):
        duplicate_mask = bytearray(b"-" * len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"x" * length
            seen.add(window)
        retained_parts = [
            data[slice(*match.span())] for match in re.finditer(b"-+", duplicate_mask)
        ]
        spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        yield doc_id, len(data), spans, b"".join(retained_parts), "".join(
            part.decode(errors="ignore") for part in retained_parts
        )


def assert_matches_brute_force(spark, rows, length, **options):
    actual = records(
        remove_repeated_passages(documents(spark, rows), length, **options)
    )
    actual_tuples = [
        tuple(
            (row | {"spans": [(s["start"], s["end"]) for s in row["spans"]]}).values()
        )
        for row in actual
    ]
    assert_same_rows(actual_tuples, list(brute_force(rows, length)))


@settings(deadline=None, database=None, max_examples=150)
@given(
    st.lists(
        st.sampled_from([b"a", b"b", b"\0", b"\xff", b"ab" * 9, b"a" * 20]), max_size=60
    ),
    st.integers(8, 70),
)
def test_suffix_array_is_sorted_up_to_depth(parts, depth):
    data = b"".join(parts)
    order = suffix_sort.suffix_array(np.frombuffer(data, np.uint8), depth)
    prefixes = [data[start : start + depth].ljust(depth, b"\0") for start in order]
    assert sorted(order) == list(range(len(data))) and prefixes == sorted(prefixes)


def test_suffix_array_is_correct_when_pointers_are_updated_in_batches(monkeypatch):
    monkeypatch.setattr(suffix_sort, "_SUFFIXES_PER_CALL", 3)
    data = b"".join(random.Random(1).choices([b"abaab" * 3, b"abaabab", b"c"], k=200))
    order = suffix_sort.suffix_array(np.frombuffer(data, np.uint8), len(data))
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])


def test_runs_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [
        prose(1, 15_000).encode(),
        b"short",
        b"",
        prose(1, 15_000).encode()[7:],
        b"z" * 400,
    ]
    offsets = np.cumsum([0, *map(len, texts)])
    data = b"".join(texts)
    runs = find_anchor_runs(np.frombuffer(data, np.uint8), offsets, 100)
    covered = [
        (start + n, anchor)
        for anchor, start, count in zip(*runs[:3])
        for n in range(count)
    ]
    assert [start for start, _ in covered] == [
        s for a, b in zip(offsets, offsets[1:]) for s in range(a, b - 99)
    ]
    anchor_by_window = {}
    assert all(
        anchor_by_window.setdefault(data[start : start + 100], anchor) == anchor
        for start, anchor in covered
    )
    assert (
        runs.windows.max() <= max_run_length(100) and len(runs.starts) < len(data) / 25
    )


def test_boundary_cases_match_brute_force(spark):
    passage = prose(2, 60, ["ka", "lu", "mo", "ne"])[:100]
    other_passage = prose(3, 90, ["di", "fo", "ga", "hu"])[:120]
    texts = [
        *EDGE_CASE_TEXTS,
        f"<{passage}>",
        f"[{passage[:99]}]",
        f"({passage})",
        passage * 2,
        other_passage[:60],
        other_passage[60:],
        other_passage,
        "q" * 100,
        "r" * 101,
        "xyz" * 34 + "x",
        f"é{prose(4, 30)}é",
        f"©{prose(4, 30)}è",
    ]
    rows = [
        *enumerate(texts),
        (-5, prose(5)),
        (90, prose(5)),
        (91, prose(6)),
        (91, prose(6)),
        (None, prose(6)),
    ]
    assert_matches_brute_force(spark, rows, 100)


@pytest.mark.parametrize(
    ("length", "hot_anchor_count"), [(8, 10_000), (21, 3), (100, 1), (100, 10_000)]
)
def test_removes_overlapping_duplicates_across_blocks_and_hot_anchors(
    spark, length, hot_anchor_count
):
    rng = random.Random(length)
    fragments = [prose(n, rng.randint(1, 40)) for n in range(12)] + [
        "ab" * 70,
        "\0" * 120,
        "🙂" * 30,
    ]
    texts = [
        "".join(part[rng.randint(0, 9) :] for part in rng.choices(fragments, k=5))
        for _ in range(120)
    ]
    rows = list(zip(rng.sample(range(1000), 180), texts + [texts[0]] * 60))
    assert_matches_brute_force(
        spark, rows, length, block_bytes=6000, hot_anchor_count=hot_anchor_count
    )


@pytest.mark.parametrize(("doc_id", "block_bytes"), [(None, 5000), (7, 2**20)])
def test_duplicate_doc_ids_do_not_skew_partitions(spark, doc_id, block_bytes):
    rows = [(doc_id, f"{prose(n, 10)} {prose(n % 7, 30)}") for n in range(240)] + [
        (8, prose(3, 30))
    ]
    deduplicated_df = remove_repeated_passages(
        documents(spark, rows), block_bytes=block_bytes
    )
    assert (
        max(
            size
            for _, size in collect_tuples(
                deduplicated_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < len(rows) / 4
    )
    assert_matches_brute_force(spark, rows, 100, block_bytes=block_bytes)


def test_very_long_texts(spark):
    long_text = prose(7, 60_000)
    assert_matches_brute_force(
        spark,
        [
            (2, long_text + long_text[5000:90_000]),
            (1, long_text[-70_000:]),
            (3, "a" * 300_000),
        ],
        100,
    )


def test_empty_tables_and_texts(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    assert_matches_brute_force(spark, [(1, None), (2, "")], 100)


def test_snapshot_report_matches_brute_force_and_scans_documents_once(
    spark, tiny_snapshot
):
    report_df = queries.repeated_passage_report(spark, tiny_snapshot)
    reference_rows = brute_force(read_snapshot_texts(tiny_snapshot), 100)
    expected = [
        (i, n, n - len(retained), len(spans), hashlib.sha256(retained).hexdigest())
        for i, n, spans, retained, _ in reference_rows
    ]
    assert_same_rows(list(map(tuple, report_df.collect())), expected)
    assert (
        plan_text(report_df).partition("== Initial Plan ==")[0].count("Scan parquet")
        == 1
    )
