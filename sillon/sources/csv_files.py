"""Read CSV files by byte range, so that files of any size can be split across tasks.

Spark's built-in reader uses one task per file in multiline mode. With standard quoting, a line feed ends a record
if and only if an even number of quotes precede it, so per-block quote counts are enough to find safe split points.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sillon.schemas import LONG, TEXT, schema_of
from sillon.shipping import ship_library
from sillon.sources.folders import resolve_task_file_system
from sillon.sources.tables import conform_to_schema

BLOCK_BYTES = 16 * 2**20

_QUOTE_COUNTS_SCHEMA = schema_of(
    path=TEXT, length=LONG, start=LONG, end=LONG, quotes=LONG
)
_QUOTE = b'"'
_READ_BYTES = 2**16
_BATCH_ROWS = 10_000


@contextmanager
def _open(block: dict) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_task_file_system(block["path"])
    with file_system.open_input_file(path) as file:
        if file.size() != block["length"]:
            raise OSError(f"{block['path']} has changed since it was listed")
        yield file


def _count_quotes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        with _open(block) as file:
            quote_count = file.read_at(
                block["end"] - block["start"], block["start"]
            ).count(_QUOTE)
        yield pa.RecordBatch.from_pylist([block | {"quotes": quote_count}])


def _find_record_end(file: pa.NativeFile, offset: int, quotes_before: int) -> int:
    """Return the offset of the first unquoted line feed at or after ``offset``, or the file size if there is none."""
    for chunk_start in range(offset, file.size(), _READ_BYTES):
        for match in re.finditer(b'["\n]', file.read_at(_READ_BYTES, chunk_start)):
            if match[0] == _QUOTE:
                quotes_before += 1
            elif quotes_before % 2 == 0:
                return chunk_start + match.start()
    return file.size()


def _read_blocks(
    names: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Parse the record following each record delimiter in a block. The header follows none, so it is skipped."""
    parse_opts = csv.ParseOptions(newlines_in_values=True)
    convert_opts = csv.ConvertOptions(
        column_types=dict.fromkeys(names, "string"),
        null_values=[""],
        strings_can_be_null=True,
    )
    for block in (block for batch in batches for block in batch.to_pylist()):
        with _open(block) as file:
            start = _find_record_end(file, block["start"], block["quotes_before"])
            end = _find_record_end(
                file, block["end"], block["quotes_before"] + block["quotes"]
            )
            content = file.read_at(end - start, start)
        if content:
            read_opts = csv.ReadOptions(
                column_names=names, block_size=len(content), use_threads=False
            )
            for records in csv.read_csv(
                pa.BufferReader(content), read_opts, parse_opts, convert_opts
            ).to_batches(_BATCH_ROWS):
                yield records.append_column(
                    "file_path", pa.repeat(block["path"], len(records))
                )


def read_csv_files(
    spark: SparkSession, path: str, schema: StructType, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Recursively read the uncompressed UTF-8 CSV files under ``path``, adding a ``file_path`` column.

    Files must have a header and escape quotes inside quoted values by doubling them. Empty values are read as null.
    Each task reads one block, regardless of file size.
    """
    ship_library(spark)
    files = spark.read.load(path, "binaryFile", recursiveFileLookup=True).select(
        "path", "length"
    )
    block_starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(block_bytes))
    block_end = F.least(F.col("start") + block_bytes, "length")
    blocks = files.withColumn("start", F.explode(block_starts)).withColumn(
        "end", block_end
    )
    num_partitions = max(blocks.count(), 1)

    quote_counts = blocks.repartition(num_partitions).mapInArrow(
        _count_quotes, _QUOTE_COUNTS_SCHEMA
    )
    quotes_before = F.sum("quotes").over(
        Window.partitionBy("path").orderBy("start")
    ) - F.col("quotes")
    splits = quote_counts.withColumn("quotes_before", quotes_before).repartition(
        num_partitions
    )
    output_schema = StructType([*schema, *schema_of(file_path=TEXT)])
    raw_df = splits.mapInArrow(
        partial(_read_blocks, schema.names),
        schema_of(**dict.fromkeys(output_schema.names, TEXT)),
    )
    return conform_to_schema(raw_df, output_schema)
