"""Tests for reading CSV files by byte range. All test data is synthetic."""

import csv

import pytest
from pyspark.errors import PythonException

from sillon.schemas import LONG, TEXT, schema_of
from sillon.sources.csv_files import read_csv_files
from tests.comparison import assert_same_rows

SCHEMA = schema_of(name=TEXT, number=LONG)


def write_csv(path, names):
    rows = [(name, number) for number, name in enumerate(names)]
    path.parent.mkdir(exist_ok=True)
    with path.open("w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator="\n").writerows([SCHEMA.names, *rows])
    return [(*row, f"file:{path}") for row in rows]


@pytest.mark.parametrize("block_bytes", [5, 1000])
def test_reads_each_record_once_regardless_of_block_boundaries(
    spark, tmp_path, block_bytes
):
    names = [
        "\ufeffa",
        " é ",
        None,
        "NA",
        '"',
        '""\n"',
        "a\nb,1\n\nc,2\n",
        "a\r\nb",
        "\\",
        "\uffff",
    ]
    expected = write_csv(tmp_path / "first.csv", names) + write_csv(
        tmp_path / "a b%20" / "second.csv", ["\n"]
    )
    assert_same_rows(
        read_csv_files(spark, str(tmp_path), SCHEMA, block_bytes), expected
    )


def test_handles_multi_block_record_and_missing_trailing_newline(spark, tmp_path):
    path = tmp_path / "long.csv"
    expected = write_csv(path, ["a", 'b"\n' * 60_000, "c"])
    path.write_bytes(path.read_bytes().removesuffix(b"\n"))
    assert_same_rows(read_csv_files(spark, str(tmp_path), SCHEMA, 70_001), expected)


def test_empty_and_hidden_files_yield_no_records(spark, tmp_path):
    assert read_csv_files(spark, str(tmp_path), SCHEMA).count() == 0
    (tmp_path / "empty.csv").touch()
    write_csv(tmp_path / "header.csv", [])
    write_csv(tmp_path / "_draft", ["a"])
    assert read_csv_files(spark, str(tmp_path), SCHEMA).count() == 0


def test_growing_file_is_never_partially_read(spark, tmp_path):
    write_csv(tmp_path / "names.csv", ["a"])
    records_df = read_csv_files(spark, str(tmp_path), SCHEMA)
    write_csv(tmp_path / "names.csv", ["a", "b", "c"])
    assert sorted(record.name for record in records_df.collect()) == ["a", "b", "c"]
    # A second action reuses the byte ranges computed for the first.
    write_csv(tmp_path / "names.csv", ["a", "b", "c", "d", "e"])
    with pytest.raises(PythonException, match="has changed"):
        records_df.collect()
