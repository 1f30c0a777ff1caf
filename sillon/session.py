"""Spark session settings that the jobs rely on."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Required for correctness: dates use UTC, a type mismatch in one JSON field does not null the others, and
# duplicate JSON keys resolve to the last value.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Performance tuning only, so values already set on the cluster take precedence.
PREFERRED_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, which wide projections would otherwise generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These apply only to sessions created by the library.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Large enough to cache the generated code for every query that a streaming job reruns.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Unlike Spark's legacy INT96 default, this type has statistics, which let timestamp filters skip files.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode (a single JVM)."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's SQL settings to an existing session and return it."""
    cores = spark.sparkContext.defaultParallelism
    # Without a limit, Spark launches one listing task per directory.
    preferred = PREFERRED_SETTINGS | {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(16, 2 * cores)
    }
    if is_local(spark):
        # A stream opens one state store per shuffle partition; the default of 200 is too high for one machine.
        preferred["spark.sql.shuffle.partitions"] = cores
    unset = {
        key: value
        for key, value in preferred.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in (unset | REQUIRED_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def build_session(
    app_name: str = "sillon", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or from ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**STARTUP_SETTINGS, **(settings or {})}
    )
    return configure(builder.getOrCreate())


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Partitions spill to disk and are recomputed if an executor is lost.

    The cache is populated eagerly; otherwise concurrent actions would each compute the DataFrame.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently. Wait for all to finish, then raise the first failure, if any."""
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
