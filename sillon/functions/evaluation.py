"""Prevent expensive expressions from being evaluated more than once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_evaluated_once(
    df: DataFrame, name: str, expr: Column | str
) -> DataFrame:
    """Add a column from a Column or SQL expression, evaluating it once per row.

    Spark inlines a projected expression into every filter that references it. Wrapping it in a generator blocks that pushdown.
    """
    return df.select(
        "*",
        F.explode(F.array(F.expr(expr) if isinstance(expr, str) else expr)).alias(name),
    )
