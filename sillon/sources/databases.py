"""JDBC and Spark catalog tables, with the same interface as Parquet tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field
from datetime import date, datetime
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, Row, SparkSession
from pyspark.sql.types import StringType, StructType

from sillon.functions.times import as_utc
from sillon.sources.tables import (
    Period,
    PushdownSource,
    filter_after_watermark,
    conform_to_schema,
    empty_dataframe,
)


def _days_to_replace(
    df: DataFrame, day_column: str, extra_days: Iterable[date]
) -> list[date]:
    return sorted(
        {*extra_days, *(day for (day,) in df.select(day_column).distinct().collect())}
    )


@dataclass(frozen=True)
class CatalogTable(PushdownSource):
    """A table in the session catalog. The catalog determines its storage format."""

    spark: SparkSession = field(repr=False)
    name: str
    schema: StructType = field(repr=False)
    partition_by: tuple[str, ...] = ()

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def create_if_absent(self) -> None:
        writer = empty_dataframe(self.spark, self.schema).write
        writer.saveAsTable(
            self.name, mode="ignore", partitionBy=list(self.partition_by) or None
        )

    def read(self) -> DataFrame:
        return conform_to_schema(self.spark.table(self.name), self.schema)

    def append(self, df: DataFrame) -> None:
        conform_to_schema(df, self.schema).select(
            self.spark.table(self.name).columns
        ).write.insertInto(self.name)

    def replace_days(self, df: DataFrame, *, also_replace: Iterable[date] = ()) -> None:
        """Overwrite the days in ``df`` and ``also_replace``. Requires partitioning by day or row-level deletes."""
        (day_column,) = self.partition_by
        partition_columns = [
            column.name
            for column in self.spark.catalog.listColumns(self.name)
            if column.isPartition
        ]
        empty_df = empty_dataframe(
            self.spark, self.spark.table(self.name).drop(day_column).schema
        )
        for day in _days_to_replace(df, day_column, also_replace):
            predicate = f"{day_column} = DATE '{day}'"
            if partition_columns == [day_column]:
                self.spark.sql(
                    f"INSERT OVERWRITE {self.name} PARTITION ({predicate}) TABLE {{nothing}}",
                    nothing=empty_df,
                )
            else:
                self.spark.sql(f"DELETE FROM {self.name} WHERE {predicate}")
        self.append(df)


def _sql_state(error: PySparkException | Py4JJavaError) -> str:
    """Return the SQLSTATE of an error, whether classified by Spark or propagated from the database."""
    cause = getattr(error, "java_exception", error)
    getters = {"getSqlState", "getSQLState"}.intersection(dir(cause))
    return next((getattr(cause, getter)() for getter in getters), None) or ""


@dataclass(frozen=True)
class JdbcTable:
    """A database table. ``options`` are Spark's JDBC options, such as ``user`` and ``password``.

    If ``split_on`` names a numeric or date column, reads are range-partitioned on it into ``splits`` partitions.
    Writes use at most ``splits`` connections. Filters, counts and maxima are pushed down to the database.
    ``partition_by`` only names the date column for ``replace_days``.

    Tables created by this class get a unique index on ``unique_key``. Spark commits each task separately, so
    the index makes a task retried after its commit fail instead of inserting duplicates.
    """

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    name: str
    schema: StructType = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_on: str | None = None
    splits: int = 16
    unique_key: Sequence[str] = ()
    partition_by: tuple[str, ...] = ()

    def _dialect(self):
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _column(self, name: str) -> str:
        """Resolve a column name case-insensitively and quote it for the database's dialect."""
        columns_by_lowercase = {
            column.lower(): column for column in self._reader(self.name).load().columns
        }
        return self._dialect().quoteIdentifier(columns_by_lowercase[name.lower()])

    def _literal(self, value: date | datetime) -> str:
        java = self.spark._jvm.java
        if isinstance(value, datetime):
            return self._dialect().compileValue(
                java.sql.Timestamp(round(as_utc(value).timestamp() * 1000))
            )
        return self._dialect().compileValue(java.sql.Date.valueOf(str(value)))

    def _execute(self, statement: str) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.options))
        with closing(
            java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            connection.createStatement().execute(statement)

    def _reader(self, relation: str) -> DataFrameReader:
        # Some databases return the entire result set at once unless a fetch size is set.
        options = {
            "fetchsize": "10000",
            **self.options,
            "url": self.url,
            "dbtable": relation,
        }
        return self.spark.read.format("jdbc").options(**options)

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        options = {
            "numPartitions": self.splits,
            **self.options,
            "url": self.url,
            "dbtable": self.name,
        }
        varchar_columns = [
            f"{f.name} VARCHAR(1000)"
            for f in self.schema
            if isinstance(f.dataType, StringType)
        ]
        if varchar_columns:
            options.setdefault("createTableColumnTypes", ", ".join(varchar_columns))
        return (
            conform_to_schema(df, self.schema).write.format("jdbc").options(**options)
        )

    def _aggregate(self, exprs: str, condition: str | None = None) -> Row:
        return (
            self._reader(
                f"(SELECT {exprs} FROM {self.name} WHERE {condition or '1 = 1'}) figures"
            )
            .load()
            .first()
        )

    def exists(self) -> bool:
        try:
            return bool(self._reader(self.name).load().columns)
        except (PySparkException, Py4JJavaError) as error:
            # SQLSTATE class 42 covers missing tables. Connection and authentication errors must propagate.
            if _sql_state(error).startswith("42"):
                return False
            raise

    def create_if_absent(self) -> None:
        if self.exists():
            return
        self._writer(empty_dataframe(self.spark, self.schema)).save()
        if self.unique_key:
            columns = ", ".join(map(self._column, self.unique_key))
            self._execute(
                f"CREATE UNIQUE INDEX {self.name.rpartition('.')[2]}_key ON {self.name} ({columns})"
            )

    def _read_in_ranges(self, condition: str | None) -> DataFrame:
        """Read all rows, deriving the partition bounds from those that match ``condition``."""
        reader = self._reader(self.name)
        if self.split_on:
            column = self._column(self.split_on)
            lower, upper = self._aggregate(
                f"MIN({column}) AS lowest, MAX({column}) AS highest", condition
            )
            if lower is not None:
                reader.options(
                    partitionColumn=column,
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=self.splits,
                )
        return conform_to_schema(reader.load(), self.schema)

    def read(self) -> DataFrame:
        return self._read_in_ranges(None)

    def read_after(self, day_column: str, watermark: date | None) -> DataFrame:
        condition = (
            watermark and f"{self._column(day_column)} > {self._literal(watermark)}"
        )
        return filter_after_watermark(
            self._read_in_ranges(condition), watermark, day_column
        )

    def highest(self, column: str) -> Any:
        return self._aggregate(f"MAX({self._column(column)}) AS highest")[0]

    def count(self, period: Period | None = None) -> int:
        condition = None
        if period:
            column, start, end = self._column(period[0]), *map(
                self._literal, period[1:]
            )
            condition = f"{column} >= {start} AND {column} < {end}"
        return int(self._aggregate("COUNT(*) AS total", condition)[0])

    def append(self, df: DataFrame) -> None:
        self._writer(df).mode("append").save()

    def replace_days(self, df: DataFrame, *, also_replace: Iterable[date] = ()) -> None:
        (day_column,) = self.partition_by
        if day_literals := ", ".join(
            map(self._literal, _days_to_replace(df, day_column, also_replace))
        ):
            self._execute(
                f"DELETE FROM {self.name} WHERE {self._column(day_column)} IN ({day_literals})"
            )
        self.append(df)
