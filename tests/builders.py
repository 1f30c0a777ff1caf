"""Builders for small test tables. All rows are synthetic."""

from __future__ import annotations

from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType

from sillon.sources.tables import ParquetTable

_ids = count(1)


def day(day_number: int) -> date:
    """Return the given day of August 2025."""
    return date(2025, 8, 1) + timedelta(days=day_number - 1)


def at(**offset: float) -> datetime:
    """Return the UTC timestamp at the given offset from the start of August 2025."""
    return datetime(2025, 8, 1, tzinfo=UTC) + timedelta(**offset)


def arrow_table(schema: StructType | str, rows: list[dict | tuple]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    decimal_cols = {
        field.name for field in schema if isinstance(field.dataType, DecimalType)
    }
    dict_rows = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    assert all(row.keys() <= set(schema.names) for row in dict_rows)
    typed_rows = [
        {
            k: Decimal(str(v)) if k in decimal_cols and v is not None else v
            for k, v in row.items()
        }
        for row in dict_rows
    ]
    return pa.Table.from_pylist(typed_rows, to_arrow_schema(schema))


def frame(
    spark: SparkSession, schema: StructType | str, rows: list[dict | tuple]
) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows))


def add_file(folder: Path | str, table: pa.Table) -> None:
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(table, Path(folder) / f"part-{next(_ids)}.parquet")


def append_to_table(
    spark: SparkSession, folder: Path, schema: StructType, rows: list[dict | tuple]
) -> ParquetTable:
    """Append rows to the Parquet table in ``folder`` and return the table."""
    add_file(folder, arrow_table(schema, rows))
    return ParquetTable(spark, str(folder), schema)


def farm_row(plot_id: str = "P1", on: int = 1, **changes) -> dict:
    """Build a valid farm row with stable scores and an auto-incrementing id."""
    scores = dict(
        stress_hydrique_score=1,
        risque_maladie_score=1,
        fertilite_sol_score=5,
        score_sante_culture=5,
    )
    amounts = dict(cout_journalier_fcfa=100, revenu_estime_fcfa=300)
    key = dict(
        id=next(_ids),
        parcelle_id=plot_id,
        region="Nord",
        culture="riz",
        date_obs=day(on),
    )
    return key | scores | amounts | changes


def market_row(on: int = 1, **changes) -> dict:
    """Build a valid market price row whose join keys match ``farm_row``."""
    amounts = dict(
        prix_kg_fcfa=100,
        prix_tonne_fcfa=100_000,
        cout_transport_fcfa=50,
        revenu_potentiel_fcfa=200,
    )
    key = dict(id=next(_ids), region="Nord", culture="riz", date_prix=day(on))
    return key | amounts | dict(indice_penurie=1, indice_volatilite_prix=1) | changes


def reading(event_ts: datetime, **values) -> dict:
    return dict(sequence_no=next(_ids), region="Nord", event_ts=event_ts) | values


def field_event(event_ts: datetime, **values) -> dict:
    plot_fields = dict(region="Nord", parcelle_id="P1", culture="riz")
    return dict(event_id=f"e{next(_ids):08d}", event_ts=event_ts) | plot_fields | values


def topic_records(
    topic: str, payloads: list[str | None], partition: int = 0, first_offset: int = 0
) -> list[tuple]:
    return [
        (topic, partition, n, at(seconds=n), payload)
        for n, payload in enumerate(payloads, start=first_offset)
    ]
