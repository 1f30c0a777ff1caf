"""Tests for reading and writing WARC archives. All pages, URLs and corrupt records are synthetic."""

import base64
import hashlib
import struct

import pyarrow.parquet as pq
import pytest
import zstandard

from sillon.llm import queries
from sillon.llm.warc import read_archives, write_archives
from sillon.llm.warc_format import WarcError, parse_record
from tests.builders import at, frame
from tests.comparison import assert_same_rows, records, collect_tuples
from tests.llm.corpus import prose, with_conflicting_columns

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2025-08-01T00:00:00Z\r\n"
    b"Note: folded\r\n  line\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
)


def pages(spark, rows):
    return with_conflicting_columns(
        frame(spark, "page_id long, url string, html string", rows)
    )


def payload_length_and_digest(html):
    payload = (html or "").encode()
    return len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_skippable_frame(magic, content):
    return struct.pack("<II", magic, len(content)) + content


@pytest.mark.parametrize(
    ("old", "new", "problem"),
    [
        (b"WARC/1.0", b"WARC/9", "unknown version"),
        (b"WARC-Date", b"Date", "missing warc-date"),
        (b"resource", b"response", "missing warc-target-uri"),
        (b"Length: 5", b"Length: 4", "wrong content-length"),
        (b"Length: 5", b"Length: +5", "wrong content-length"),
        (b"hello\r\n\r\n", b"hello", "wrong content-length"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "wrong content-length"),
        (b"Note:", b"Note", "without a colon"),
        (b"\r\n\r\n", b"\n\n", "without an end"),
        (b"Note", b"WARC-Block-Digest: sha1:AAAA\r\nNote", "wrong warc-block-digest"),
        (
            b"Note",
            b"WARC-Payload-Digest: sha256:00\r\nNote",
            "wrong warc-payload-digest",
        ),
    ],
)
def test_rejects_invalid_records(old, new, problem):
    assert parse_record(RECORD).fields["note"] == "folded line"
    with pytest.raises(WarcError, match=problem):
        parse_record(RECORD.replace(old, new))


def test_reads_third_party_and_corrupt_archives(spark, tmp_path):
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + prose(n).encode() for n in range(100)]
    )
    record_frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_checksum=True
    ).compress(RECORD)
    dict_frame = make_skippable_frame(0x184D2A5D, dictionary.as_bytes())
    files = {
        "plain dictionary 100%": (
            dict_frame
            + record_frame
            + make_skippable_frame(0x184D2A50, b"note")
            + record_frame,
            [True, True],
        ),
        "compressed dictionary": (
            make_skippable_frame(0x184D2A5D, zstandard.compress(dictionary.as_bytes()))
            + record_frame,
            [True],
        ),
        "no dictionary": (
            zstandard.compress(RECORD) + zstandard.compress(RECORD[:-1]),
            [True, False],
        ),
        "lost dictionary": (record_frame, [False]),
        "flipped bit": (
            dict_frame
            + record_frame[:-1]
            + bytes([record_frame[-1] ^ 1])
            + record_frame,
            [False, True],
        ),
        "cut short": (dict_frame + record_frame + record_frame[:-9], [True, False]),
        "cut in the dictionary": (dict_frame[:100], [False]),
        "oversized": (
            zstandard.compress(b"x" * 5000) + zstandard.compress(RECORD),
            [False, True],
        ),
        "empty": (b"", []),
    }
    for name, (content, _) in files.items():
        (tmp_path / f"{name}.warc.zst").write_bytes(content)
    actual = records(
        read_archives(spark, str(tmp_path), max_record_bytes=1000).orderBy("offset")
    )
    for name, (_, expected_validity) in files.items():
        archive_rows = [
            row for row in actual if row["archive"].endswith(f"/{name}.warc.zst")
        ]
        assert (
            [row["payload"] == b"hello" for row in archive_rows]
            == [row["problem"] is None for row in archive_rows]
            == expected_validity
        ), name


def test_round_trips_edge_case_long_and_duplicate_pages(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    long_html = prose(1, 400_000)
    expected = [
        ((1, None, None), "revisit", 2),
        ((2, "", ""), "response", None),
        ((3, "http://a.example/\r\nPage-ID: 9", warc_like_html), "response", None),
        ((4, "http://é.example/ x", long_html), "revisit", 7),
        ((7, "u", long_html), "response", None),
        ((7, "u", long_html), "revisit", 7),
        ((None, "u", long_html), "revisit", 7),
        ((None, "u", "alone"), "response", None),
    ]
    write_archives(pages(spark, [page for page, _, _ in expected]), str(tmp_path), at())
    columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "payload",
    ]
    assert_same_rows(
        read_archives(spark, str(tmp_path)).select(columns),
        [
            (
                page_id,
                *payload_length_and_digest(html),
                record_type,
                refers_to,
                (html or "").encode() if record_type == "response" else None,
            )
            for (page_id, _, html), record_type, refers_to in expected
        ],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages(spark, []), str(tmp_path), at())


def test_revisits_span_archives_and_records_support_random_access(spark, tmp_path):
    rows = [
        (n, f"http://a.example/{n}", [prose(n + 1), prose(0), "tiny"][n % 3])
        for n in range(900)
    ]
    manifest_df = write_archives(
        pages(spark, rows),
        str(tmp_path / "a"),
        at(),
        min_revisit_bytes=5,
        archive_bytes=90_000,
    )
    records_by_id = {
        row["page_id"]: row
        for row in records(read_archives(spark, str(tmp_path / "a")))
    }
    revisits = {
        n: dict(row["fields"])["warc-refers-to"]
        for n, row in records_by_id.items()
        if row["refers_to"] == 898
    }
    assert revisits == dict.fromkeys(range(1, 898, 3), records_by_id[898]["record_id"])
    assert (
        sum(row["record_type"] == "response" for row in records_by_id.values()) == 601
    )
    assert manifest_df.count() > 8 and collect_tuples(
        manifest_df.groupBy().sum("records")
    ) == [(900,)]

    archive_name = records_by_id[3]["archive"].rpartition("/")[2]
    content = (tmp_path / "a" / archive_name).read_bytes()
    magic, size = struct.unpack_from("<II", content)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(content[8 : 8 + size])
    )
    record = zstandard.ZstdDecompressor(dictionary).decompress(
        content[records_by_id[3]["offset"] :][: records_by_id[3]["length"]]
    )
    assert magic == 0x184D2A5D and record.endswith(prose(4).encode() + b"\r\n\r\n")

    write_archives(
        pages(spark, rows[::-1]),
        str(tmp_path / "b"),
        at(),
        min_revisit_bytes=5,
        archive_bytes=90_000,
    )
    assert (tmp_path / "b" / archive_name).read_bytes() == content


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert write_archives(pages(spark, []), str(tmp_path), at()).count() == 0
    assert read_archives(spark, str(tmp_path)).count() == 0


def test_snapshot_archived_pages_match_reference(spark, snapshot):
    rows = pq.read_table(f"{snapshot}/pages.parquet").sort_by("page_id").to_pylist()
    last_id_by_html = {row["html"] or "": row["page_id"] for row in rows}
    targets = [
        (row["page_id"], row["html"], last_id_by_html[row["html"] or ""])
        for row in rows
    ]
    expected = [
        (
            page_id,
            *payload_length_and_digest(html),
            *(("response", None) if page_id == target_id else ("revisit", target_id)),
        )
        for page_id, html, target_id in targets
    ]
    assert_same_rows(queries.archived_pages(spark, snapshot), expected)


@pytest.mark.parametrize("page_id", [None, 7])
def test_duplicate_page_ids_do_not_skew_archives(spark, tmp_path, page_id):
    rows = [(page_id, f"http://a.example/{n}", prose(n % 200, 20)) for n in range(240)]
    manifest_df = write_archives(pages(spark, rows), str(tmp_path), at())
    assert (
        max(record_count for _, record_count, _ in collect_tuples(manifest_df))
        < len(rows) / 4
    )
    records_df = read_archives(spark, str(tmp_path))
    assert dict(collect_tuples(records_df.groupBy("record_type").count())) == {
        "response": 200,
        "revisit": 40,
    }
    assert records_df.select("record_id").distinct().count() == len(rows)
