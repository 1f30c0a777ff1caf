"""Field event producer: tails the field app's NDJSON logs and publishes them to the raw topic."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sillon.functions.json_values import is_json_object, with_parsed_message
from sillon.operators.keys import join_per_key_aggregate
from sillon.operators.ordering import top_k
from sillon.schemas import BOOLEAN, INT, LONG, TEXT, schema_of
from sillon.session import cached, run_concurrently
from sillon.sources.log_files import (
    BLOCK_BYTES,
    RANGES_SCHEMA,
    read_ranges,
    find_unread_ranges,
)
from sillon.sources.segments import MergeOnReadTable, SegmentLog, latest_per_key
from sillon.sources.text_files import TextFolder
from sillon.sources.topics import FIELD_RAW, Broker, TopicSource, header, build_headers
from sillon.streaming.jobs import StreamJob

LINES_SCHEMA = schema_of(file_name=TEXT, line_no=LONG, run_no=INT, line_text=TEXT)
EVENT_ID_SCHEMA = schema_of(event_id=TEXT)

_FILE_OFFSETS_SCHEMA = schema_of(
    file_name=TEXT, start=LONG, lines_before=LONG, is_old=BOOLEAN
)
_BLOCK_KEY = ("file_name", "block")


def _get_non_blank_lines(raw_lines: DataFrame) -> DataFrame:
    """Return trimmed, non-blank lines with a ``position`` that is consecutive within each file block."""
    return (
        raw_lines.select(
            *_BLOCK_KEY, F.btrim("text", F.lit(" \t\r")).alias("line_text")
        )
        .where(F.col("line_text") != "")
        .withColumn("position", F.monotonically_increasing_id())
    )


def _compute_block_line_offsets(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute each block's ``last_line`` and the ``shift`` from position to line number, without shuffling text."""
    blocks = lines.groupBy(*_BLOCK_KEY).agg(
        F.count("*").alias("size"), F.max("position").alias("last")
    )
    last_line = F.col("lines_before") + F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    line_offset = (last_line - F.col("last")).alias("shift")
    return blocks.join(ranges, "file_name").select(
        *_BLOCK_KEY, last_line.alias("last_line"), line_offset
    )


def read_log_head_or_tail(
    raw_lines: DataFrame, limit: int, *, from_start: bool
) -> DataFrame:
    """Return the events in the first or last ``limit`` lines of each log. Malformed lines count toward the limit."""
    lines = _get_non_blank_lines(raw_lines)
    order = [
        F.asc(name) if from_start else F.desc(name) for name in ("block", "position")
    ]
    selected = top_k(lines, limit, order=order, by=["file_name"], rank="place")
    if from_start:
        selected = selected.selectExpr(
            "*", "'head' AS read_mode", "bigint(place) AS line_no"
        )
    else:
        with_line_counts = join_per_key_aggregate(
            selected, lines.groupBy("file_name").count(), ["file_name"]
        )
        selected = with_line_counts.selectExpr(
            "*", "'tail' AS read_mode", "count - place + 1 AS line_no"
        )
    events = with_parsed_message(selected, "line_text", EVENT_ID_SCHEMA).dropna(
        subset="message"
    )
    return events.select(
        "file_name", "read_mode", "line_no", "message.event_id", "line_text"
    )


def _as_messages(events: DataFrame, token: str, *extra_headers: str) -> DataFrame:
    metadata_columns = {
        "origin": F.concat_ws("/", F.lit(token), "file_name", "line_no"),
        "is_object": F.lit(True),
    }
    headers = build_headers("file_name", "line_no", *metadata_columns, *extra_headers)
    return events.withColumns(metadata_columns).select(
        F.col("line_text").alias("payload"), headers
    )


def publish_log_head_or_tail(
    logs: TextFolder,
    broker: Broker,
    limit: int = 50,
    *,
    from_start: bool = False,
    topic: str = FIELD_RAW,
) -> None:
    """Publish the first or last events currently in each log. Not idempotent: a second call republishes them."""
    events = read_log_head_or_tail(
        read_ranges(find_unread_ranges(logs, closed=True)), limit, from_start=from_start
    )
    token = uuid.uuid4().hex
    broker.publish(
        _as_messages(events.sortWithinPartitions("file_name", "line_no"), token),
        topic,
        token,
    )


def bad_lines(job: StreamJob) -> SegmentLog:
    """Return the dead-letter log of lines rejected by an ingestion job."""
    return SegmentLog(job.folder / "bad_lines", LINES_SCHEMA)


@dataclass(frozen=True)
class _LogTailer:
    """Tails log files, recording each run's byte ranges in a write-ahead log and committing file offsets last.

    If a run stops before committing, the next run retries it with the same ranges and idempotency token.
    """

    logs: TextFolder
    broker: Broker
    topic: str
    job: StreamJob
    block_bytes: int

    @property
    def plans(self) -> SegmentLog:
        return SegmentLog(self.job.folder / "ranges", RANGES_SCHEMA)

    @property
    def positions(self) -> MergeOnReadTable:
        return MergeOnReadTable(
            SegmentLog(self.job.folder / "positions", _FILE_OFFSETS_SCHEMA),
            latest_per_key(["file_name"]),
        )

    def poll(self, closed: bool) -> None:
        if (
            (last_token := self.plans.tokens.last())
            and self.plans.has(last_token)
            and not self.positions.log.has(last_token)
        ):
            self._deliver(last_token)
        token = uuid.uuid4().hex
        self.plans.append(
            find_unread_ranges(self.logs, self.positions.read(), closed=closed), token
        )
        self._deliver(token)

    def _deliver(self, token: str) -> None:
        ranges = self.plans.read([token])
        run_no = self.plans.tokens.count()
        (total_bytes,) = ranges.agg(
            F.zeroifnull(F.sum(F.col("end") - F.col("start")))
        ).first()
        if not total_bytes:
            return
        raw_lines = read_ranges(ranges, self.block_bytes, total_bytes)
        flagged_lines = _get_non_blank_lines(raw_lines).withColumn(
            "accepted", is_json_object("line_text")
        )
        with cached(flagged_lines), cached(
            _compute_block_line_offsets(flagged_lines, ranges)
        ) as line_offsets:
            numbering_columns = {
                "line_no": F.col("position") + F.col("shift"),
                "run_no": F.lit(run_no),
            }
            lines = join_per_key_aggregate(
                flagged_lines, line_offsets, _BLOCK_KEY
            ).withColumns(numbering_columns)
            run_concurrently(
                self.logs.spark,
                lambda: self.broker.publish(
                    _as_messages(lines.where("accepted"), token, "run_no"),
                    self.topic,
                    token,
                ),
                lambda: bad_lines(self.job).append(
                    lines.where("NOT accepted").hint("rebalance"), token
                ),
            )
            last_lines = line_offsets.groupBy("file_name").agg(
                F.max("last_line").alias("lines")
            )
            progress = ranges.join(last_lines, "file_name", "left")
            next_offsets = progress.withColumns(
                {
                    "start": F.col("end"),
                    "lines_before": F.coalesce("lines", "lines_before"),
                }
            )
            self.positions.merge(next_offsets, token)


def start_field_log_ingest(
    logs: TextFolder,
    broker: Broker,
    job: StreamJob,
    topic: str = FIELD_RAW,
    *,
    closed: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> StreamingQuery:
    """Tail new and growing logs, publishing each line that is a single JSON object exactly once.

    A line is published once it ends with a newline. If ``closed`` is set, unterminated last lines and lines of
    old logs are published too. Headers carry ``file_name``, ``line_no`` and ``run_no`` (the 1-based batch number).
    Files are tracked by name and must be append-only. Each task reads ``block_bytes`` of a file at a time.
    """
    tailer = _LogTailer(logs, broker, topic, job, block_bytes)
    return job.start_polling(lambda: tailer.poll(closed))


def read_delivered_lines(
    source: TopicSource, job: StreamJob, topic: str = FIELD_RAW
) -> DataFrame:
    """Read back every line that an ingestion job has published or rejected."""
    published = with_parsed_message(
        source.read(topic), "payload", EVENT_ID_SCHEMA
    ).select(
        header("file_name"),
        header("line_no", "long"),
        header("run_no", "int"),
        F.col("payload").alias("line_text"),
        F.lit(True).alias("accepted"),
        "message.event_id",
    )
    rejected = (
        bad_lines(job)
        .read()
        .select(*LINES_SCHEMA.names, F.lit(False).alias("accepted"))
    )
    return published.unionByName(rejected, allowMissingColumns=True)
