"""Sequential ID generation for rows appended to a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sillon.operators.ordering import Order, with_row_number
from sillon.sources.tables import Table


def last_id(table: Table) -> int:
    """Return the maximum ``id`` in the table, or 0 if there is none."""
    return table.highest("id") or 0


def with_serial_ids(df: DataFrame, table: Table, order: Order) -> DataFrame:
    """Add a sequential ``id`` in ``order``, starting after the table's maximum. Assumes a single writer."""
    return with_row_number(df, order, "id").withColumn(
        "id", F.col("id") + last_id(table)
    )
