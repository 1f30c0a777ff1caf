"""Tests for text file directories, segment storage and topics."""

import pytest

from sillon.plans.topics.consumers import ConsumerGroup, consume
from sillon.schemas import LONG, TEXT, TEXT_FILES_SCHEMA, schema_of
from sillon.sources.folders import Location
from sillon.sources.segments import MergeOnReadTable, SegmentLog, latest_per_key
from sillon.sources.text_files import TextFolder, unpack
from sillon.sources.topics import (
    FolderTopics,
    get_end_offsets,
    from_kafka,
    header,
    build_headers,
    to_kafka,
)
from tests.builders import at, frame
from tests.comparison import assert_same_rows, collect_tuples

KEY_VALUE_SCHEMA = schema_of(k=TEXT, v=LONG)


def test_unpack_preserves_arbitrary_file_names_and_contents(spark, tmp_path):
    names = ["a b+c.csv", "é%20.csv", "_hidden", ".dot", "../outside", "c:d", "[x]*"]
    names += ["a.ndjson.gz", "é" * 99, "x" * 200]
    files = [(name, f"{name}\r\nsecond line, no end") for name in names] + [
        ("empty é", "")
    ]
    assert_same_rows(
        unpack(frame(spark, TEXT_FILES_SCHEMA, files), str(tmp_path / "files")).read(),
        files,
    )
    assert [entry.name for entry in tmp_path.iterdir()] == ["files"]


def test_text_folder_preserves_file_names_and_skips_subdirectories(spark, tmp_path):
    (tmp_path / "mil pluvial+bio 100%.csv").write_text("x")
    (tmp_path / "old").mkdir()
    (tmp_path / "old" / "riz.csv").write_text("y")
    assert collect_tuples(TextFolder(spark, str(tmp_path)).read()) == [
        ("mil pluvial+bio 100%.csv", "x")
    ]
    assert TextFolder(spark, str(tmp_path / "missing")).listing().isEmpty()


def test_segment_append_is_idempotent_per_token(spark, tmp_path):
    log = SegmentLog(Location(spark, str(tmp_path / "log")), KEY_VALUE_SCHEMA)
    assert log.read().isEmpty()
    for token, value in (("job-1", 1), ("job-1", 99), ("job-11", 2)):
        log.append(frame(spark, KEY_VALUE_SCHEMA, [("a", value)]), token)
    assert_same_rows(log.read(), [("a", 1, 0), ("a", 2, 1)])


def test_merge_replaces_all_rows_per_key_across_compaction(spark, tmp_path):
    table = MergeOnReadTable(
        SegmentLog(Location(spark, str(tmp_path)), KEY_VALUE_SCHEMA),
        latest_per_key(["k"]),
        fan_in=3,
    )
    batches = [
        [("a", 1), ("a", 2), ("b", 3), (None, 4)],
        [("a", 5)],
        [(None, 6), (None, 7)],
        [("c", 8)],
    ]
    for batch_id in (0, 1, 2, 2, 0, 3):
        table.merge(
            frame(spark, KEY_VALUE_SCHEMA, batches[batch_id]), f"job-{batch_id}"
        )
    assert_same_rows(table.read(), [("a", 5), ("b", 3), ("c", 8), (None, 6), (None, 7)])
    assert len(table.live_segments()) == 2


def test_merge_does_not_list_or_rewrite_all_previous_segments(
    spark, tmp_path, monkeypatch
):
    monkeypatch.delattr(Location, "names")
    table = MergeOnReadTable(
        SegmentLog(Location(spark, str(tmp_path)), KEY_VALUE_SCHEMA),
        latest_per_key(["k"]),
    )
    for batch_id in range(67):
        table.merge(
            spark.sql(f"SELECT '{batch_id % 50}' AS k, {batch_id} AS v"),
            f"job-{batch_id}",
        )
    assert_same_rows(
        table.read(), [(str(batch_id % 50), batch_id) for batch_id in range(17, 67)]
    )
    assert len(table.live_segments()) == 4 + 3
    assert spark.read.parquet(f"{tmp_path}/folded-*").count() == 64


def test_consumer_group_commits_offsets_only_after_successful_delivery(spark, tmp_path):
    broker = FolderTopics(spark, f"{tmp_path}/topics")

    def read_payloads(group_name, **kwargs):
        delivered = []
        group = ConsumerGroup(Location(spark, f"{tmp_path}/groups"), group_name)
        group.read(
            broker,
            ["t", "unknown"],
            lambda batch_df: delivered.extend(
                collect_tuples(batch_df.select("payload"))
            ),
            **kwargs,
        )
        return {payload for (payload,) in delivered}

    broker.publish(
        spark.sql("SELECT 'first' AS payload").select("*", build_headers()),
        "t",
        "job-0",
    )
    assert (read_payloads("a"), read_payloads("a")) == ({"first"}, set())
    broker.publish(
        spark.sql("SELECT string(NULL) AS payload").select("*", build_headers()),
        "t",
        "job-1",
    )
    with pytest.raises(ZeroDivisionError):
        ConsumerGroup(Location(spark, f"{tmp_path}/groups"), "a").read(
            broker, ["t"], lambda _: 1 / 0
        )
    assert read_payloads("a") == {None} and read_payloads("b") == read_payloads(
        "a", rewind=True
    ) == {"first", None}


def test_file_broker_reads_from_given_offsets(spark, tmp_path):
    broker = FolderTopics(spark, str(tmp_path))

    def publish(start_id, token):
        numbers_df = spark.range(start_id, start_id + 4, numPartitions=2).selectExpr(
            "id", "to_json(struct(id)) AS payload"
        )
        broker.publish(
            numbers_df.select("payload", build_headers("id")), "numbers", token
        )

    publish(0, "job-0")
    offsets = get_end_offsets(broker, "numbers")
    publish(10, "job-1")
    ordered_df = (
        broker.read("numbers")
        .orderBy("partition_id", "record_offset")
        .select(header("id", "int"))
    )
    assert [n for (n,) in collect_tuples(ordered_df)] == [0, 1, 10, 11, 2, 3, 12, 13]
    new_records_df = consume(broker, "numbers", schema_of(id=LONG), offsets)
    assert_same_rows(new_records_df.select("id"), [(10,), (11,), (12,), (13,)])
    assert_same_rows(
        consume(broker, "numbers", schema_of(id=LONG), limit=3).select("id"),
        [(0,), (1,), (10,)],
    )
    assert consume(broker, "unknown", schema_of(id=LONG)).isEmpty()


def test_messages_round_trip_through_kafka_schema(spark):
    messages_df = frame(spark, "payload string, line int", [('{"region": "Thiès"}', 3)])
    sent_df = to_kafka(messages_df.select("payload", build_headers("line")))
    assert sent_df.dtypes == [
        ("value", "binary"),
        ("headers", "array<struct<key:string,value:binary>>"),
    ]
    received_df = sent_df.selectExpr(
        "value",
        "concat(headers, headers) AS headers",
        "'t' AS topic",
        "2 AS partition",
        "5L AS offset",
        "TIMESTAMP '2025-08-01' AS timestamp",
    )
    assert collect_tuples(from_kafka(received_df)) == [
        ("t", 2, 5, at(), '{"region": "Thiès"}', [("line", "3")])
    ]
