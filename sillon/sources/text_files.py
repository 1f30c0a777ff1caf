"""Text files, either in a directory or packed into a table with one ``file_name, file_text`` row per file."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.schemas import LONG, TEXT, schema_of
from sillon.shipping import ship_library
from sillon.sources.folders import (
    Location,
    create_file_stream_reader,
    resolve_task_file_system,
)
from sillon.sources.tables import empty_dataframe

_LISTING_SCHEMA = schema_of(file_name=TEXT, path=TEXT, size=LONG)
# An escaped name too long for a file system is split into directories of this length, each suffixed with a tilde.
_MAX_PATH_SEGMENT_LENGTH = 200


@dataclass(frozen=True)
class TextFolder:
    """The UTF-8 files directly inside a directory, excluding hidden files."""

    spark: SparkSession = field(repr=False)
    path: str
    pattern: str = "*"
    escaped_names: bool = False
    stream_options: Mapping[str, str] = field(default_factory=dict)

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def _options(self) -> dict[str, str | bool]:
        return {
            "pathGlobFilter": self.pattern,
            "recursiveFileLookup": self.escaped_names,
        }

    def _name_in_path(self, path: Column) -> Column:
        if not self.escaped_names:
            return F.substring_index(path, "/", -1).alias("file_name")
        rejoined_path = F.regexp_replace(
            path, f"([^/]{{{_MAX_PATH_SEGMENT_LENGTH}}})~/", "$1"
        )
        return F.url_decode(F.substring_index(rejoined_path, "/", -1)).alias(
            "file_name"
        )

    def _name_in_uri(self, uri: str) -> Column:
        # A plus sign in a URI is literal and must not be decoded as a space.
        return self._name_in_path(
            F.url_decode(F.replace(F.col(uri), F.lit("+"), F.lit("%2B")))
        )

    def listing(self) -> DataFrame:
        """List the current non-empty files as ``file_name, path, size``. A missing directory yields no rows."""
        if not self.exists():
            return empty_dataframe(self.spark, _LISTING_SCHEMA)
        files_df = self.spark.read.load(self.path, "binaryFile", **self._options())
        return files_df.select(
            self._name_in_path(F.col("path")), "path", F.col("length").alias("size")
        )

    def read(self) -> DataFrame:
        """Read one row per file, including empty files. Intended for many moderately sized files."""
        files_df = self.spark.read.text(self.path, wholetext=True, **self._options())
        non_empty_df = files_df.select(
            self._name_in_uri("_metadata.file_path"), F.col("value").alias("file_text")
        )
        # Spark lists empty files but returns no rows for them.
        uris_df = self.spark.createDataFrame(
            pa.table({"uri": pa.array(files_df.inputFiles(), pa.string())})
        )
        empty_files_df = uris_df.select(self._name_in_uri("uri")).join(
            self.listing(), "file_name", "left_anti"
        )
        return non_empty_df.unionByName(
            empty_files_df.withColumn("file_text", F.lit(""))
        )

    def stream_lines(self) -> DataFrame:
        """Stream one ``text`` row per line of each complete file that arrives in the directory."""
        reader = create_file_stream_reader(self.spark, self.stream_options)
        lines_df = reader.text(
            Location(self.spark, self.path).as_pattern(),
            lineSep="\n",
            **self._options(),
        )
        return lines_df.select(F.col("value").alias("text"))


def escape_file_name(name: str) -> Column:
    """Escape a file name as a valid, non-hidden relative path with no extension that would trigger decompression."""
    escaped = F.regexp_replace(
        F.regexp_replace(F.url_encode(name), "_", "%5F"), r"\.", "%2E"
    )
    return F.regexp_replace(escaped, f"(.{{{_MAX_PATH_SEGMENT_LENGTH}}})(?=.)", "$1~/")


def unpack(files_df: DataFrame, path: str) -> TextFolder:
    """Restore packed files into a new directory, byte for byte. Writes run on the executors and are idempotent."""
    spark = files_df.sparkSession
    ship_library(spark)
    folder = Location(spark, path)
    folder.make_folder()
    uri = folder.uri()

    def write_files(batches):
        file_system, root = resolve_task_file_system(uri)
        for batch in batches:
            for name, content in zip(batch["name"].to_pylist(), batch["file_text"]):
                if "/" in name:
                    file_system.create_dir(f"{root}/{name.rpartition('/')[0]}")
                with file_system.open_output_stream(
                    f"{root}/{name}", compression=None
                ) as stream:
                    stream.write(content.as_buffer())
        return iter(())

    escaped_df = files_df.select(
        escape_file_name("file_name").alias("name"), "file_text"
    ).hint("rebalance")
    escaped_df.mapInArrow(write_files, escaped_df.schema).write.format("noop").mode(
        "append"
    ).save()
    return TextFolder(spark, path, escaped_names=True)


def _iter_text_buffers(parquet_file: str, column: str) -> Iterator[pa.Buffer]:
    """Yield the concatenated values of a string column, one buffer per record batch."""
    file_system, path = resolve_task_file_system(parquet_file)
    with pq.ParquetFile(path, filesystem=file_system) as reader:
        for batch in reader.iter_batches(columns=[column]):
            values = pa.ListArray.from_arrays([0, len(batch)], batch[column])
            yield pc.binary_join(values, "")[0].as_buffer()


def _run_in_tasks(
    spark: SparkSession, tasks: int, work: Callable[[int], int | None]
) -> list[int | None]:
    """Call ``work`` for each index in ``range(tasks)``, each in its own Spark task, and collect the results."""

    def run_partition(batches):
        for batch in batches:
            yield pa.record_batch(
                {
                    "result": pa.array(
                        [work(i) for i in batch["id"].to_pylist()], pa.int64()
                    )
                }
            )

    results_df = spark.range(tasks, numPartitions=max(tasks, 1)).mapInArrow(
        run_partition, schema_of(result=LONG)
    )
    return [row.result for row in results_df.collect()]


@contextmanager
def _draft(folder_uri: str, name: str) -> Iterator[tuple[fs.FileSystem, str]]:
    """Yield a file system and a hidden staging path. The file is renamed to ``name`` if the block succeeds."""
    file_system, root = resolve_task_file_system(folder_uri)
    staging_path = f"{root}/_staging-{uuid.uuid4().hex}"
    yield file_system, staging_path
    file_system.move(staging_path, f"{root}/{name}")


def _join_side_by_side(
    parts: Sequence[str], column: str, folder: Location, name: str, header: bytes
) -> None:
    """Concatenate parts in parallel, with one task writing each at its byte offset. Task retries are idempotent."""
    part_sizes = _run_in_tasks(
        folder.spark,
        len(parts),
        lambda i: sum(map(len, _iter_text_buffers(parts[i], column))),
    )
    *offsets, total_size = accumulate(part_sizes, initial=len(header))

    with _draft(folder.uri(), name) as (_, staging_path):
        with open(staging_path, "xb") as file:
            file.write(header)
            file.truncate(total_size)

        def write_part(index: int) -> None:
            # Open write-only, or a network mount may fetch a page and write it back over the next part's bytes.
            with open(os.open(staging_path, os.O_WRONLY), "wb") as stream:
                stream.seek(offsets[index])
                stream.writelines(_iter_text_buffers(parts[index], column))

        _run_in_tasks(folder.spark, len(parts), write_part)


def _concat_sequentially(
    parts: Sequence[str], column: str, folder: Location, name: str, header: bytes
) -> None:
    """Concatenate all parts by streaming them through a single task."""
    uri = folder.uri()

    def write_parts(_: int) -> None:
        with _draft(uri, name) as (
            file_system,
            staging_path,
        ), file_system.open_output_stream(staging_path, compression=None) as stream:
            stream.write(header)
            for part in parts:
                stream.writelines(_iter_text_buffers(part, column))

    _run_in_tasks(folder.spark, 1, write_parts)


def concat_texts_to_file(
    parquet_files: Sequence[str], column: str, folder: Location, name: str, header: str
) -> None:
    """Write a single file containing ``header`` followed by the concatenated values of ``column``.

    In a local or mounted directory, each task handles at most one Parquet file. HDFS and object stores do not
    support writing at an offset, so there a single task streams them all.

    The file is renamed into place, replacing any previous version, only once it is complete.
    """
    ship_library(folder.spark)
    folder.make_folder()
    concat_parts = (
        _join_side_by_side if folder.uri().startswith("file:") else _concat_sequentially
    )
    concat_parts(parquet_files, column, folder, name, header.encode())
