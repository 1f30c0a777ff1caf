"""Source and table interfaces used by jobs, and their Parquet implementation."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any, Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from sillon.functions.times import as_utc
from sillon.sources.folders import Location, create_file_stream_reader

# (timestamp column, inclusive start, exclusive end)
Period = tuple[str, datetime, datetime]


class Source(Protocol):
    """A readable dataset with an existence check."""

    def exists(self) -> bool: ...

    def read(self) -> DataFrame: ...


class IncrementalSource(Source, Protocol):
    """A source that also supports incremental reads after a watermark."""

    def read_after(self, date_column: str, watermark: date | None) -> DataFrame: ...


class Table(IncrementalSource, Protocol):
    """A source that a job can also create, query for statistics and write to."""

    def create_if_absent(self) -> None: ...

    def highest(self, column: str) -> Any: ...

    def count(self, period: Period | None = None) -> int: ...

    def append(self, rows: DataFrame) -> None: ...

    def replace_days(
        self, rows: DataFrame, *, also_replace: Iterable[date] = ()
    ) -> None: ...


class MissingSourceError(LookupError):
    """Raised when a source table required by a job does not exist."""


def require_sources(sources: Mapping[str, Source]) -> None:
    """Check that every source exists, or raise ``MissingSourceError`` listing all the missing ones."""
    missing = [name for name, source in sources.items() if not source.exists()]
    if missing:
        raise MissingSourceError(f"missing source tables: {', '.join(missing)}")


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types."""
    return rows.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = (
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    )
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def report_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Build a small DataFrame of job results from literals, so that no Python worker is needed."""
    structs = (
        F.struct(
            *(F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(row, schema))
        )
        for row in rows
    )
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))


def filter_after_watermark(
    rows: DataFrame, watermark: date | None, date_column: str = "date_obs"
) -> DataFrame:
    """Return rows dated strictly after ``watermark``, or all rows if it is None. The filter is pushed down."""
    return rows if watermark is None else rows.where(F.col(date_column) > watermark)


class PushdownSource(Source):
    """Incremental reads and statistics for a source whose ``read`` supports Spark's own filter pushdown."""

    def read_after(self, date_column: str, watermark: date | None) -> DataFrame:
        return filter_after_watermark(self.read(), watermark, date_column)

    def highest(self, column: str) -> Any:
        return self.read().agg(F.max(column)).first()[0]

    def count(self, period: Period | None = None) -> int:
        if not period:
            return self.read().count()
        column, start, end = period
        return (
            self.read().where((F.col(column) >= start) & (F.col(column) < end)).count()
        )


@dataclass(frozen=True)
class ParquetTable(PushdownSource):
    """A Parquet file or directory with a declared schema, optionally partitioned by column.

    With ``gather``, rows are rebalanced so that each partition gets a few well-sized files, while a large
    partition is still split across tasks. Without it, each task writes to every partition it has rows for.
    """

    spark: SparkSession = field(repr=False)
    path: str
    schema: StructType = field(repr=False)
    partition_by: tuple[str, ...] = ()
    gather: bool = True

    @property
    def location(self) -> Location:
        return Location(self.spark, self.path)

    def exists(self) -> bool:
        return self.location.exists()

    def create_if_absent(self) -> None:
        self.location.make_folder()

    def read(self) -> DataFrame:
        rows = self.spark.read.schema(self.schema).parquet(self.path)
        return rows.selectExpr(*self.schema.names) if self.partition_by else rows

    def stream(self, **options: str) -> DataFrame:
        """Stream the table as files are added; ``options`` such as ``maxBytesPerTrigger`` limit the rate."""
        return (
            create_file_stream_reader(self.spark, options)
            .schema(self.schema)
            .parquet(self.location.as_pattern())
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        rows = conform_to_schema(rows, self.schema)
        if not self.partition_by:
            return rows.write
        if self.gather:
            rows = rows.hint("rebalance", *self.partition_by)
        return rows.write.partitionBy(*self.partition_by)

    def append(self, rows: DataFrame) -> None:
        self._writer(rows).mode("append").parquet(self.path)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "static"
        ).parquet(self.path)

    def days(self, after: date | None = None) -> list[date]:
        """List the partition dates in order, for a table partitioned by a single date column."""
        days = (
            date.fromisoformat(name.partition("=")[2]) for name in self.location.names()
        )
        return [day for day in days if after is None or day > after]

    def _day_folder(self, day: date) -> Location:
        (date_column,) = self.partition_by
        return self.location / f"{date_column}={day}"

    def read_days(self, days: Iterable[date]) -> DataFrame:
        """Read the partitions for ``days`` without listing the files of other partitions."""
        if not (paths := [self._day_folder(day).path for day in days]):
            return empty_dataframe(self.spark, self.schema)
        return self.spark.read.load(
            paths, "parquet", self.schema, basePath=self.path
        ).select(self.schema.names)

    def read_after(self, date_column: str, watermark: date | None) -> DataFrame:
        if watermark and self.partition_by == (date_column,):
            return self.read_days(self.days(after=watermark))
        return super().read_after(date_column, watermark)

    def highest(self, column: str) -> Any:
        """Return the maximum of ``column``. In a date-partitioned table, the latest date comes from directory names.

        For other columns, the latest partition's maximum is a lower bound that lets Parquet statistics skip older files.
        """
        if not self.location.names():
            return None
        if [self.schema[name].dataType for name in self.partition_by] != [DateType()]:
            return super().highest(column)
        for day in reversed(self.days()):
            rows = self.read_days([day])
            if column in self.partition_by and not rows.isEmpty():
                return day
            if (lower_bound := rows.agg(F.max(column)).first()[0]) is not None:
                return (
                    self.read()
                    .where(F.col(column) >= lower_bound)
                    .agg(F.max(column))
                    .first()[0]
                )
        return None

    def count(self, period: Period | None = None) -> int:
        """Count rows using the Parquet footers; only files that overlap a given ``period`` are scanned."""
        return super().count(period) if self.location.names() else 0

    def replace_days(
        self, rows: DataFrame, *, also_replace: Iterable[date] = ()
    ) -> None:
        """Overwrite the date partitions in ``rows``, truncate any others in ``also_replace``, and keep the rest."""
        partition_dirs = [self._day_folder(day) for day in also_replace]
        files_before = [partition_dir.names() for partition_dir in partition_dirs]
        self._writer(rows).mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).parquet(self.path)
        # Dynamic overwrite skips partitions with no new rows. File names are unique per write, so unchanged means skipped.
        for partition_dir, files in zip(partition_dirs, files_before):
            if files and partition_dir.names() == files:
                empty_dataframe(self.spark, self.schema).drop(
                    *self.partition_by
                ).write.mode("overwrite").parquet(partition_dir.path)


def store(
    rows: DataFrame,
    path: str,
    *,
    partition_by: tuple[str, ...] = (),
    gather: bool = True,
) -> DataFrame:
    """Overwrite the Parquet dataset at ``path`` with ``rows`` and read it back."""
    table = ParquetTable(rows.sparkSession, path, rows.schema, partition_by, gather)
    table.replace(rows)
    return table.read()


@dataclass(frozen=True)
class PointInTimeSource(PushdownSource):
    """A point-in-time view of a source, based on its ``created_at`` column. Used to replay a past run."""

    source: Source
    moment: datetime

    def exists(self) -> bool:
        return self.source.exists()

    def read(self) -> DataFrame:
        return self.source.read().where(F.col("created_at") <= as_utc(self.moment))
