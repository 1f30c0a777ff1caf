"""Tests for incremental field log ingestion. All logs, including malformed lines, are synthetic."""

import json
from contextlib import nullcontext
from datetime import timedelta

import pytest

from sillon.schemas import TEXT_FILES_SCHEMA
from sillon.session import cached
from sillon.sources.log_files import read_packed_lines, read_ranges, find_unread_ranges
from sillon.sources.text_files import TextFolder
from sillon.sources.topics import FIELD_RAW, FolderTopics, header
from sillon.streaming import field_logs
from tests.builders import frame
from tests.comparison import assert_same_rows, collect_tuples
from tests.streaming.helpers import create_job, staged_crash, wait_until


class CrashingTopics(FolderTopics):
    """Broker that raises after publishing, before the ingestion job commits its file offsets."""

    def publish(self, messages, topic, token):
        super().publish(messages, topic, token)
        raise RuntimeError("staged crash")


def append(base_dir, **contents_by_file):
    (base_dir / "logs").mkdir(exist_ok=True)
    for name, content in contents_by_file.items():
        with (base_dir / "logs" / name).open("ab") as file:
            file.write(content)


def test_appended_lines_are_published_exactly_once_across_restarts(spark, tmp_path):
    logs = TextFolder(spark, f"{tmp_path}/logs")
    job = create_job(spark, tmp_path)

    def ingest_logs(broker_cls=FolderTopics, **options):
        broker = broker_cls(spark, f"{tmp_path}/topics")
        field_logs.start_field_log_ingest(
            logs, broker, job, **options
        ).awaitTermination()
        return field_logs.read_delivered_lines(broker, job).select(
            "file_name", "line_no", "run_no", "line_text", "accepted"
        )

    append(tmp_path, new=b'{}\n\n{"r": "\xc3', old=b"{}\\n{", mixed=b"a\\nb")
    assert collect_tuples(ingest_logs()) == [("new", 1, 1, "{}", True)]
    append(tmp_path, new=b'\xa9"}\r\nbroken\n', old=b"}", mixed=b"\n")
    with staged_crash():
        ingest_logs(CrashingTopics)
    append(tmp_path, new=b"{ }\n{  }", mixed=b"c\\nd", later=b"{}\n")
    ingest_logs()
    ingest_logs(closed=True)
    expected = [
        ("new", 1, 1, "{}", True),
        ("new", 2, 2, '{"r": "é"}', True),
        ("new", 3, 2, "broken", False),
        ("mixed", 1, 2, "a\\nb", False),
        ("new", 4, 3, "{ }", True),
        ("later", 1, 3, "{}", True),
        ("new", 5, 4, "{  }", True),
        ("mixed", 2, 4, "c\\nd", False),
        ("old", 1, 4, "{}", True),
        ("old", 2, 4, "{}", True),
    ]
    assert_same_rows(ingest_logs(closed=True), expected)


def test_running_ingestion_publishes_appended_lines(spark, tmp_path):
    broker = FolderTopics(spark, f"{tmp_path}/topics")
    job = create_job(spark, tmp_path, interval=timedelta(seconds=0.2))
    append(tmp_path, log=b"{}\n")
    query = field_logs.start_field_log_ingest(
        TextFolder(spark, f"{tmp_path}/logs"), broker, job
    )
    try:
        wait_until(lambda: broker.read(FIELD_RAW).count() == 1)
        append(tmp_path, log=b"{}\n{}\n")
        wait_until(lambda: broker.read(FIELD_RAW).count() == 3)
    finally:
        query.stop()


@pytest.mark.parametrize(
    ("cache", "line_end"),
    [(cached, "\\n"), (nullcontext, "\n \n")],
    ids=["old", "cache lost"],
)
def test_line_numbers_follow_file_order_across_partitions(
    spark, tmp_path, monkeypatch, cache, line_end
):
    monkeypatch.setattr(field_logs, "cached", cache)
    lines = [
        json.dumps({"event_id": str(n), "note": "x" * 500 * (n == 7)})
        for n in range(1, 301)
    ]
    append(tmp_path, large=("\ufeff" + line_end.join(lines)).encode())
    logs = TextFolder(spark, f"{tmp_path}/logs")
    broker = FolderTopics(spark, f"{tmp_path}/topics")

    job = create_job(spark, tmp_path)
    field_logs.start_field_log_ingest(
        logs, broker, job, closed=True, block_bytes=97
    ).awaitTermination()
    published_df = broker.read(FIELD_RAW)
    assert_same_rows(
        published_df.select(header("line_no", "int"), "payload"),
        list(enumerate(lines, start=1)),
    )
    raw_lines_df = read_ranges(find_unread_ranges(logs, closed=True), 1000)
    assert raw_lines_df.selectExpr("spark_partition_id()").distinct().count() > 3
    tail_df = field_logs.read_log_head_or_tail(raw_lines_df, 70, from_start=False)
    assert_same_rows(
        tail_df.select("line_no", "event_id"), [(n, str(n)) for n in range(231, 301)]
    )


def test_malformed_lines_count_toward_limit(spark):
    lines_df = read_packed_lines(
        frame(
            spark,
            TEXT_FILES_SCHEMA,
            [("log", '{"event_id": "a"}\n\n{"event_id": 2}\nbroken\n')],
        )
    )
    tail_df = field_logs.read_log_head_or_tail(lines_df, 2, from_start=False)
    assert collect_tuples(tail_df.select("read_mode", "line_no", "event_id")) == [
        ("tail", 2, None)
    ]
    assert field_logs.read_log_head_or_tail(lines_df, 0, from_start=False).isEmpty()
