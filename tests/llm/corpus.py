"""Builders for small test corpora. All generated text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.sql_definitions import build_sql_definition
from tests.builders import frame
from tests.comparison import plan_text

SYLLABLES = "ba ke mi no su ta ri lo de fa gu pe é ña".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "Two WORDS",
    "12 345 ...",
    "ÉCOLE école İstanbul ß",
    "no\u00a0break\u2003 em\u3000 wide\u0085 next\x1c \x0b\x0c line\u2028 end",
    "日本語のテキスト 🙂🙂 e\u0301",
    "nul\x00byte \r\n\r\nafter\n\n\n",
    "it's we'll THEY'RE '' 's <|endoftext|>  x   y ",
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = """block carried component_id count distance features fingerprint group host ids kept label lang_pred length
match n_bytes n_words number origin part path place prediction rule score shard size spans start toxic tree vector
verdict document dotted.name""".split()


def prose(seed: int, num_words: int = 120, syllables: list[str] = SYLLABLES) -> str:
    """Generate a few paragraphs of pseudo-random sentences."""
    rng = random.Random(seed)
    separators = [" "] * 26 + [", ", ". ", ". ", ".\n"]
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    )
    return "".join(words).strip()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("clash").alias(name) for name in _CONFLICTING_COLUMNS)
    )


def documents(spark: SparkSession, texts: Iterable[str | None | tuple]) -> DataFrame:
    """Build a documents DataFrame with extra columns that test for name collisions.

    Each item is either a text, whose ``doc_id`` is its zero-based index, or a tuple of ``doc_id, text``
    and optionally ``lang, source``.
    """
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    rows = [(*row, *("xx", "web")[len(row) - 2 :]) for row in rows]
    return with_conflicting_columns(
        frame(spark, "doc_id long, text string, lang string, source string", rows)
    )


def read_snapshot_texts(snapshot: str) -> list[tuple[int, str]]:
    table = pq.read_table(f"{snapshot}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def run_sql_definition(name: str, **tables: DataFrame) -> list[tuple]:
    """Run the named SQL definition against ``tables`` in DuckDB and return its rows."""
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        return connection.sql(build_sql_definition(name)).fetchall()


def runs_python(df: DataFrame) -> bool:
    return bool(re.search("Python|InPandas|InArrow", plan_text(df)))
