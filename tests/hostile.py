"""Generate an adversarial copy of a snapshot for tests. All corruption is synthetic.

Keys stay non-null, ids stay unique, and resent rows remain exact duplicates. Any other value may be null,
extreme or malformed, and each large table is skewed so that one key holds about a third of the rows.
"""

from __future__ import annotations

import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from sillon.schemas import FARM_TABLE, MARKET_TABLE

# Per table: (key columns excluded from corruption, columns that may be corrupted but must stay non-null).
PROTECTED_COLUMNS = {
    "regions": ({"id"}, {"nom_region", "code_region"}),
    "infrastructures": ({"id"}, set()),
    "subventions_agricoles": ({"id"}, set()),
    "crop_files": ({"file_name", "file_text"}, set()),
    "climate_responses": ({"response_id"}, {"fetched_at"}),
    FARM_TABLE: ({"id"}, {"parcelle_id", "region", "culture", "date_obs"}),
    MARKET_TABLE: ({"id"}, {"region", "culture", "date_prix"}),
    "sensor_readings": ({"sequence_no", "event_ts"}, set()),
    "field_events": ({"event_id"}, {"event_ts"}),
    "topic_records": ({"topic", "partition_id", "record_offset"}, {"record_ts"}),
    "field_log_files": ({"file_name", "file_text"}, set()),
}
EDGE_CASE_TEXTS = [
    "",
    " ",
    "NULL",
    "a/b=c%",
    'quote"comma,',
    "line\nbreak",
    "É",
    "\N{EAR OF RICE}",
    "\N{FULLWIDTH TILDE}",
]


def _edge_case_value(value, dtype: pa.DataType, rng: random.Random):
    if pa.types.is_floating(dtype):
        return rng.choice([float("nan"), float("inf"), float("-inf"), 0.0, -1e6, 1e-9])
    if pa.types.is_decimal(dtype):
        return Decimal(10**dtype.precision - 1).scaleb(-dtype.scale) * rng.choice(
            [-1, 0, 1]
        )
    if pa.types.is_integer(dtype):
        return rng.choice([0, -1, 2**31 - 1])
    if pa.types.is_temporal(dtype):
        return value and value + timedelta(days=rng.choice([-3, 3]))
    if pa.types.is_list(dtype):
        return rng.choice([[None], [None, "x", "y"]])
    return rng.choice(EDGE_CASE_TEXTS) if pa.types.is_string(dtype) else value


def _corrupt_rows(table_name: str, table: pa.Table, rng: random.Random) -> list[dict]:
    key_columns, non_null_columns = PROTECTED_COLUMNS[table_name]
    rows = list(
        {
            tuple(row[key] for key in sorted(key_columns)): row
            for row in table.to_pylist()
        }.values()
    )
    for row in rows:
        for field in (field for field in table.schema if field.name not in key_columns):
            draw = rng.random()
            if draw < 0.02:
                row[field.name] = _edge_case_value(row[field.name], field.type, rng)
            elif draw < 0.06:
                row[field.name] = rng.choice(rows)[field.name]
            elif draw < 0.1 and field.name not in non_null_columns:
                row[field.name] = None
    return rows


def _skew_rows(table_name: str, rows: list[dict], rng: random.Random) -> list[dict]:
    sampled_rows = rng.sample(rows, len(rows) // 3)
    if table_name in (FARM_TABLE, "field_events"):
        for row in sampled_rows:
            row["parcelle_id"] = "PARC-1000"
    if table_name == "sensor_readings":
        for row in sampled_rows:
            row["region"] = "Thies"
    if table_name in ("crop_files", "field_log_files"):
        for row in sampled_rows:
            row["file_name"] = (
                rng.choice([*EDGE_CASE_TEXTS, "_", "."]) + row["file_name"]
            )
    add_duplicates = table_name in ("sensor_readings", "field_events")
    return (
        rows + sampled_rows[:20] + rows[-1:] * (len(rows) // 2)
        if add_duplicates
        else rows
    )


def write_adversarial_snapshot(snapshot: str, output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    for table_name in PROTECTED_COLUMNS:
        table = pq.read_table(f"{snapshot}/{table_name}.parquet")
        rows = _skew_rows(table_name, _corrupt_rows(table_name, table, rng), rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema),
            output_dir / f"{table_name}.parquet",
        )
