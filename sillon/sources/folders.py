"""Utilities for directories on any Hadoop-compatible file system, including the shared work directory."""

from __future__ import annotations

import tempfile
import uuid
from bisect import bisect_left
from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sillon.session import is_local

_BATCH_BYTES_PER_CORE = 128 * 2**20

_temp_root: ContextVar[str | None] = ContextVar("passing_root", default=None)


@dataclass(frozen=True)
class Location:
    """A path or URI with basic metadata operations. Datasets are read and written through Spark."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    def _resolve(self):
        path = self._java_class("org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, for use outside Spark."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toString()

    def as_pattern(self) -> str:
        """Return a glob matching only this path, so a stream can read a single file or a directory not yet created."""
        parent, slash, name = self.path.rstrip("/").rpartition("/")
        return f"{parent}{slash}{{{name}}}"

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        names = (status.getPath().getName() for status in file_system.listStatus(path))
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def staging(self) -> Location:
        """Return a unique staging path in this directory, hidden from readers."""
        return self / f"_staging-{uuid.uuid4().hex}"

    def publish_as(self, target: Location) -> None:
        """Atomically rename a completed file or directory to ``target``, which must not exist."""
        file_system, path = self._resolve()
        if target.exists() or not file_system.rename(path, target._resolve()[1]):
            raise FileExistsError(f"could not publish {self.path} as {target.path}")

    def write_note(self, name: str, content: str | bytes) -> None:
        """Atomically create a small file in this directory."""
        staging_file = self.staging()
        file_system, path = staging_file._resolve()
        with closing(file_system.create(path, False)) as stream:
            stream.write(content.encode() if isinstance(content, str) else content)
        staging_file.publish_as(self / name)

    def read_note(self, name: str) -> str:
        file_system, path = (self / name)._resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()


@dataclass(frozen=True)
class SequentialMetadataLog:
    """Metadata files numbered consecutively from 0. Exponential search finds the latest without listing them."""

    folder: Location

    def count(self) -> int:
        def is_missing(number: int) -> bool:
            return not (self.folder / str(number)).exists()

        upper_bound = 1
        while not is_missing(upper_bound - 1):
            upper_bound *= 2
        return bisect_left(
            range(upper_bound - 1), True, upper_bound // 2, key=is_missing
        )

    def read(self, number: int) -> str:
        return self.folder.read_note(str(number))

    def last(self) -> str | None:
        return self.read(count - 1) if (count := self.count()) else None

    def append(self, text: str) -> int:
        self.folder.write_note(str(number := self.count()), text)
        return number


def resolve_task_file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a ``Location.uri()`` to a PyArrow file system and path for use inside a task."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    # Hadoop and Arrow have different names for the S3 scheme.
    return fs.FileSystem.from_uri(quote(uri.replace("s3a://", "s3://", 1), safe=":/@"))


def create_file_stream_reader(
    spark: SparkSession, options: Mapping[str, str]
) -> DataStreamReader:
    """Create a file stream reader. Micro-batches are sized to the cluster unless ``options`` sets a rate limit."""
    if not any(name.lower().endswith("pertrigger") for name in options):
        options = {
            "maxBytesPerTrigger": spark.sparkContext.defaultParallelism
            * _BATCH_BYTES_PER_CORE,
            **options,
        }
    # By default, Spark ignores new files whose modification time is over a week older than the latest file's.
    return spark.readStream.option("maxFileAge", "36500d").options(**options)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sillon-"))
    return sc.getCheckpointDir()


def _new_folder(spark: SparkSession, root: str, label: str) -> Location:
    directory = Location(spark, root) / f"sillon-{label}-{uuid.uuid4().hex}"
    directory.make_folder()
    return directory


def create_app_temp_dir(spark: SparkSession, label: str) -> str:
    """Make a new folder under ``spark.checkpoint.dir`` that is removed when the application ends."""
    temp_dir = _new_folder(spark, _get_shared_root(spark), label)
    file_system, path = temp_dir._resolve()
    file_system.deleteOnExit(path)
    return temp_dir.path


def create_work_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory scoped to the enclosing ``passing_work`` context, or else to the application."""
    root = _temp_root.get()
    return (
        _new_folder(spark, root, label).path
        if root
        else create_app_temp_dir(spark, label)
    )


@contextmanager
def passing_work(spark: SparkSession) -> Iterator[None]:
    """Delete this context's work directories on exit, so that long-running streams do not accumulate them."""
    temp_dir = Location(spark, create_work_dir(spark, "batch"))
    token = _temp_root.set(temp_dir.path)
    try:
        yield
    finally:
        _temp_root.reset(token)
        file_system, path = temp_dir._resolve()
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet in the shared work directory and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the planner the
    actual size of the result.
    """
    spark = df.sparkSession
    path = f"{create_work_dir(spark, 'step')}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
