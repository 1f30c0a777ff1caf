"""Tests for concatenating Parquet part files into a single text file. All test data is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from sillon.sources import text_files
from sillon.sources.folders import Location
from sillon.sources.text_files import concat_texts_to_file

HEADER = "région\n"


@pytest.fixture(params=["mounted folder", "append-only store"])
def join(request, spark, tmp_path, monkeypatch):
    """Return a function that concatenates part files into a fixed output file and returns its path."""
    if request.param == "append-only store":
        monkeypatch.setattr(
            text_files, "_join_side_by_side", text_files._concat_sequentially
        )
    output_dir = tmp_path / "a b%20é"

    def concat_parts(part_paths):
        concat_texts_to_file(
            [f"file:{path}" for path in part_paths],
            "text",
            Location(spark, str(output_dir)),
            "all.txt",
            HEADER,
        )
        return output_dir / "all.txt"

    return concat_parts


def write_part(path, texts):
    pq.write_table(pa.table({"text": pa.array(texts, pa.string())}), path)
    return path


def test_concatenates_parts_of_any_size_byte_for_byte(join, tmp_path):
    parts = [
        [],
        ["é\r\n", "", '"🌾"\n'],
        [],
        [f"{n}è\n" for n in range(70_000)],
        [""],
        ["no end"],
    ]
    output_path = join(
        [write_part(tmp_path / str(n), texts) for n, texts in enumerate(parts)]
    )
    assert output_path.read_bytes() == "".join([HEADER, *map("".join, parts)]).encode()
    assert list(output_path.parent.iterdir()) == [output_path]


def test_shorter_output_fully_overwrites_previous_file(join, tmp_path):
    join([write_part(tmp_path / "long", ["a long line\n"])])
    assert join([]).read_text("utf-8") == HEADER


def test_failed_concatenation_preserves_previous_file(join, tmp_path):
    output_path = join([write_part(tmp_path / "old", ["old\n"])])
    with pytest.raises(PythonException, match="FileNotFoundError"):
        join([write_part(tmp_path / "new", ["new\n"]), tmp_path / "missing"])
    assert output_path.read_text("utf-8") == f"{HEADER}old\n"
