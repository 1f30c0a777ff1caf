"""Parquet stores with exactly-once micro-batch writes.

After a restart, Structured Streaming replays its last batch. Each batch therefore has an idempotency
token, is written to a hidden staging path, and is committed by a single rename to that token; a token that
is already committed is skipped. Like Spark's own checkpoints, this requires a file system with atomic renames,
and one writer per store at a time. Appending a batch never lists the earlier ones.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sillon.sources.folders import (
    Location,
    SequentialMetadataLog,
    create_file_stream_reader,
)
from sillon.sources.tables import conform_to_schema, empty_dataframe


@dataclass(frozen=True)
class SegmentLog:
    """An append-only table with one directory per batch. The ``segment`` column holds each row's batch number."""

    folder: Location
    schema: StructType = field(repr=False)

    @property
    def tokens(self) -> SequentialMetadataLog:
        """The metadata log that maps each segment number to its batch token."""
        return SequentialMetadataLog(self.folder / "_tokens")

    def _stored_schema(self) -> StructType:
        return StructType([*self.schema, StructField("segment", LongType())])

    def has(self, token: str) -> bool:
        return (self.folder / token).exists()

    def write(self, segment_df: DataFrame, segment_name: str) -> None:
        staging_dir = self.folder.staging()
        conform_to_schema(segment_df, self._stored_schema()).write.parquet(
            staging_dir.path
        )
        staging_dir.publish_as(self.folder / segment_name)

    def append(self, df: DataFrame, token: str) -> None:
        """Append ``df`` unless ``token`` is already committed."""
        if self.has(token):
            # A stateful query rebuilds the state of a replayed batch only when its rows are consumed.
            df.write.format("noop").mode("append").save()
            return
        segment_id = (
            self.tokens.count() - 1
            if self.tokens.last() == token
            else self.tokens.append(token)
        )
        self.write(df.withColumn("segment", F.lit(segment_id)), token)

    def read(self, names: Sequence[str] | None = None) -> DataFrame:
        spark = self.folder.spark
        paths = [
            (self.folder / name).path
            for name in (self.folder.names() if names is None else names)
        ]
        if not paths:
            return empty_dataframe(spark, self._stored_schema())
        return spark.read.schema(self._stored_schema()).parquet(*paths)

    def stream(self, **options: str) -> DataFrame:
        """Read the log as a streaming DataFrame."""
        reader = create_file_stream_reader(self.folder.spark, options).schema(
            self._stored_schema()
        )
        return reader.parquet((self.folder / "[^_.]*").path)


def latest_per_key(keys: Sequence[str]) -> Callable[[DataFrame], DataFrame]:
    """Return a merge function that keeps, for each key, all rows from the latest batch containing that key."""
    recency_rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("segment")))
    return (
        lambda df: df.withColumn("_age", recency_rank)
        .where(F.col("_age") == 1)
        .drop("_age")
    )


@dataclass(frozen=True)
class MergeOnReadTable:
    """A table that merges its batches with ``fold`` at read time. Each batch must already be merged internally.

    A batch writes only its own rows. Every ``fan_in`` batches are then compacted into one segment, every
    ``fan_in`` of those into one, and so on. A row is rewritten once per level, and a read opens a few
    segments per level. Segments superseded by compaction are not read again and may be expired.
    """

    log: SegmentLog
    fold: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def _names(self, start: int, size: int, end: int) -> list[str]:
        """Return the fewest segments that cover ``size`` batches from ``start``, stopping before ``end``."""
        if start + size <= end:
            name = (
                self.log.tokens.read(start) if size == 1 else f"folded-{start}-{size}"
            )
            if self.log.has(name):
                return [name]
        child_size = size // self.fan_in
        child_starts = (
            range(start, min(start + size, end), child_size) if child_size else ()
        )
        return [
            name
            for child_start in child_starts
            for name in self._names(child_start, child_size, end)
        ]

    def live_segments(self) -> list[str]:
        batch_count = self.log.tokens.count()
        return self._names(0, self.fan_in ** batch_count.bit_length(), batch_count)

    def merge(self, df: DataFrame, token: str) -> None:
        self.log.append(df, token)
        batch_count = self.log.tokens.count()
        size = self.fan_in
        while batch_count % size == 0:
            if len(names := self._names(batch_count - size, size, batch_count)) > 1:
                self.log.write(
                    self.fold(self.log.read(names)),
                    f"folded-{batch_count - size}-{size}",
                )
            size *= self.fan_in

    def read(self) -> DataFrame:
        names = self.live_segments()
        df = self.log.read(names)
        return (self.fold(df) if len(names) > 1 else df).drop("segment")
