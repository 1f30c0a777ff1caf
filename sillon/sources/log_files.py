"""Read line-delimited logs by byte range, so that reads can be split across tasks and resumed at any file size.

Lines end with a line feed. Legacy logs (``is_old``) have no line feeds and end lines with a backslash and ``n``.

A *range* (``file_name, path, start, end, is_old``) covers complete lines of one file. *Raw lines* have the columns
``file_name, block, text``. A block is a file split, identified by its start offset and read in order by one task.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.schemas import BOOLEAN, LONG, TEXT, schema_of
from sillon.shipping import ship_library
from sillon.sources.folders import resolve_task_file_system
from sillon.sources.text_files import TextFolder

RANGES_SCHEMA = schema_of(
    file_name=TEXT, path=TEXT, start=LONG, lines_before=LONG, end=LONG, is_old=BOOLEAN
)
BLOCK_BYTES = 16 * 2**20

_LINE_FEED, _OLD_LINE_END = b"\n", b"\\n"
_READ_BYTES = 2**16


def _open(uri: str) -> pa.NativeFile:
    file_system, path = resolve_task_file_system(uri)
    return file_system.open_input_file(path)


def _find_last_line_end(file: pa.NativeFile, start: int, end: int) -> int:
    for chunk_end in range(end, start, -_READ_BYTES):
        chunk_start = max(chunk_end - _READ_BYTES, start)
        if (
            index := file.read_at(chunk_end - chunk_start, chunk_start).rfind(
                _LINE_FEED
            )
        ) >= 0:
            return chunk_start + index + 1
    return start


def _find_next_line_start(file: pa.NativeFile, offset: int, byte_range: dict) -> int:
    if offset <= byte_range["start"]:
        return byte_range["start"]
    delimiter = _OLD_LINE_END if byte_range["is_old"] else _LINE_FEED
    for chunk_start in range(
        max(offset - len(delimiter), byte_range["start"]),
        byte_range["end"],
        _READ_BYTES,
    ):
        if (index := file.read_at(_READ_BYTES + 1, chunk_start).find(delimiter)) >= 0:
            return min(chunk_start + index + len(delimiter), byte_range["end"])
    return byte_range["end"]


def _find_range_ends(
    closed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ranges = batch.to_pylist()
        for byte_range in ranges:
            with _open(byte_range["path"]) as file:
                last_line_end = _find_last_line_end(
                    file, byte_range["start"], byte_range["end"]
                )
            byte_range["is_old"] &= last_line_end == byte_range["start"]
            byte_range["end"] = byte_range["end"] if closed else last_line_end
        yield pa.RecordBatch.from_pylist(ranges, batch.schema)


def _read_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    blocks, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        with _open(split["path"]) as file:
            start, end = (
                _find_next_line_start(file, split["block"] + offset, split)
                for offset in (0, block_bytes)
            )
            content = file.read_at(end - start, start).removeprefix(
                b"" if start else codecs.BOM_UTF8
            )
        blocks.append(
            {name: split[name] for name in ("file_name", "block", "is_old")}
            | {"content": content}
        )
        buffered_bytes += len(content)
        if buffered_bytes >= block_bytes:
            yield pa.RecordBatch.from_pylist(blocks)
            blocks, buffered_bytes = [], 0
    if blocks:
        yield pa.RecordBatch.from_pylist(blocks)


def _split_into_lines(blocks: DataFrame) -> DataFrame:
    lines = F.when(F.col("is_old"), F.split("content", r"\\n")).otherwise(
        F.split("content", "\n")
    )
    return blocks.select("file_name", "block", F.explode(lines).alias("text"))


def find_unread_ranges(
    logs: TextFolder, offsets: DataFrame | None = None, *, closed: bool
) -> DataFrame:
    """Return each file's unread range (``RANGES_SCHEMA``), given offsets as ``file_name, start, lines_before, is_old``.

    Unless the files are ``closed``, a range ends after its last line feed: the final line may be incomplete,
    and the legacy format can only be detected once the whole file has been written.
    """
    ship_library(logs.spark)
    files = logs.listing().withColumnRenamed("size", "end")
    initial_state = {"start": 0, "lines_before": 0, "is_old": True}
    if offsets is None:
        files = files.withColumns(
            {name: F.lit(value) for name, value in initial_state.items()}
        )
    else:
        files = files.join(offsets, "file_name", "left").fillna(initial_state)
    return (
        files.to(RANGES_SCHEMA)
        .where(F.col("end") > F.col("start"))
        .mapInArrow(partial(_find_range_ends, closed), RANGES_SCHEMA)
    )


def read_ranges(
    ranges: DataFrame, block_bytes: int = BLOCK_BYTES, total_bytes: int = 0
) -> DataFrame:
    """Read raw lines from ``ranges``, stripping any BOM. ``total_bytes``, if known, scales the partition count."""
    num_partitions = max(
        ranges.sparkSession.sparkContext.defaultParallelism,
        total_bytes // (8 * block_bytes),
    )
    block_starts = F.sequence("start", F.col("end") - 1, F.lit(block_bytes))
    splits = ranges.where(F.col("end") > F.col("start")).withColumn(
        "block", F.explode(block_starts)
    )
    blocks = (
        splits.repartition(num_partitions, "file_name", "block")
        .sortWithinPartitions("file_name", "block")
        .mapInArrow(
            partial(_read_blocks, block_bytes),
            "file_name string, block long, is_old boolean, content binary",
        )
    )
    return _split_into_lines(
        blocks.withColumn("content", F.make_valid_utf8(F.col("content").cast("string")))
    )


def read_packed_lines(files: DataFrame) -> DataFrame:
    """Read raw lines from a table that stores one complete log file per row."""
    content = F.regexp_replace("file_text", r"\A\x{FEFF}", "").alias("content")
    is_legacy = (~F.col("file_text").contains("\n")).alias("is_old")
    return _split_into_lines(
        files.select(
            "file_name", F.lit(0).cast("long").alias("block"), is_legacy, content
        )
    )
