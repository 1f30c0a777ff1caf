"""Declarative data quality checks. Each computes a failure count over a set of named tables."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from sillon.operators.keys import flag_duplicate_keys, find_duplicate_keys
from sillon.operators.layout import union_all
from sillon.schemas import TEXT, schema_of

ERROR = "error"
WARNING = "warning"

Tables = Mapping[str, DataFrame]


def _as_column(condition: Column | str) -> Column:
    return F.expr(condition) if isinstance(condition, str) else condition


@dataclass(frozen=True)
class Check(ABC):
    """Base class for checks. A failed ``error`` check blocks a load; a failed ``warning`` check is only recorded."""

    name: str
    severity: str
    table: str
    details: str = field(default="", kw_only=True)

    def __post_init__(self) -> None:
        if self.severity not in (ERROR, WARNING):
            raise ValueError(
                f"check {self.name}: severity must be {ERROR!r} or {WARNING!r}"
            )

    @abstractmethod
    def count(self, tables: Tables) -> DataFrame:
        """Return the failure count as a single-row, single-column DataFrame."""


@dataclass(frozen=True)
class RowCheck(Check):
    """Counts rows where ``violation`` is true. A null result is not a violation."""

    violation: Column | str

    def count(self, tables: Tables) -> DataFrame:
        return tables[self.table].where(self.violation).agg(F.count("*"))


@dataclass(frozen=True)
class UniqueKeyCheck(Check):
    """Counts duplicate keys. Each key counts once, regardless of how many rows share it."""

    keys: Sequence[str]

    def count(self, tables: Tables) -> DataFrame:
        return find_duplicate_keys(tables[self.table], self.keys).agg(F.count("*"))


@dataclass(frozen=True)
class ReferentialCheck(Check):
    """Counts rows that satisfy ``where`` and have no match in table ``other``.

    ``on`` maps this table's join keys to those of ``other``. Null keys never match.
    """

    other: str
    on: Mapping[str, str]
    where: Column | str = "true"

    def count(self, tables: Tables) -> DataFrame:
        key_counts = tables[self.table].where(self.where).groupBy(*self.on).count()
        ref_keys = tables[self.other].select(
            *(F.col(ref_key).alias(key) for key, ref_key in self.on.items())
        )
        return key_counts.join(ref_keys.distinct(), list(self.on), "left_anti").agg(
            F.zeroifnull(F.sum("count"))
        )


@dataclass(frozen=True)
class SqlCountCheck(Check):
    """Runs a Spark SQL query that returns a single count. Reference tables in braces: ``FROM {field_events}``."""

    sql: str

    def count(self, tables: Tables) -> DataFrame:
        return tables[self.table].sparkSession.sql(self.sql, **tables)


def count_failures(tables: Tables, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: ``check_no, table_name, check_name, severity, details, failed_rows``.

    All row checks on a table share one scan, and all checks run as a single query.
    """
    if not checks:
        raise ValueError("there are no checks to run")

    count_dfs = []
    row_check_aggs: dict[str, list[Column]] = {}
    for index, check in enumerate(checks):
        if isinstance(check, RowCheck):
            row_check_aggs.setdefault(check.table, []).extend(
                [F.lit(index), F.count_if(_as_column(check.violation))]
            )
        else:
            count_dfs.append(check.count(tables).selectExpr(str(index), "*"))
    count_dfs += [
        tables[name].agg(F.explode(F.create_map(*aggs)))
        for name, aggs in row_check_aggs.items()
    ]

    # Pass the check metadata as a single JSON literal and attach it after aggregation.
    metadata = [
        dict(
            table_name=c.table,
            check_name=c.name,
            severity=c.severity,
            details=c.details,
        )
        for c in checks
    ]
    metadata_array = F.from_json(
        F.lit(json.dumps(metadata)),
        ArrayType(schema_of(**dict.fromkeys(metadata[0], TEXT))),
    )
    counts = union_all(df.toDF("check_no", "failed_rows") for df in count_dfs)
    return counts.withColumn("label", F.get(metadata_array, "check_no")).selectExpr(
        "check_no", "label.*", "bigint(failed_rows) AS failed_rows"
    )


def validate_rows(
    df: DataFrame, checks: Sequence[RowCheck | UniqueKeyCheck]
) -> DataFrame:
    """Add ``failed_checks`` (comma-separated check names) and their highest ``severity`` (null for valid rows).

    All rows with a duplicate key fail, since there is no way to tell which one is correct.
    """
    flagged_df = df
    violations = []
    for index, check in enumerate(checks):
        if isinstance(check, UniqueKeyCheck):
            flagged_df = flag_duplicate_keys(
                flagged_df, check.keys, f"_repeated_{index}"
            )
            violations.append((check, F.col(f"_repeated_{index}")))
        else:
            violations.append((check, _as_column(check.violation)))
    names = F.array(*(F.when(condition, check.name) for check, condition in violations))
    errors_first = sorted(
        violations, key=lambda violation: violation[0].severity != ERROR
    )
    severity = F.coalesce(
        *(F.when(condition, check.severity) for check, condition in errors_first)
    )
    return flagged_df.select(
        *df.columns,
        F.array_join(names, ",").alias("failed_checks"),
        severity.alias("severity"),
    )
