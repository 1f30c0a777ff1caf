"""Shared fixtures: a small local Spark session and the snapshot folders under ``TEST_DATA_DIR``."""

import os

import pytest

from sillon import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "sillon tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            # Tests are too short to benefit from the optimizing (C2) JIT compiler.
            "spark.driver.extraJavaOptions": (
                f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}"
            ),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


def _snapshot_folder(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the snapshots sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def snapshot():
    return _snapshot_folder("sf0.01")


@pytest.fixture(scope="session")
def tiny_snapshot():
    return _snapshot_folder("sf0.001")


@pytest.fixture
def set_conf(spark):
    """Override Spark SQL settings for one test and restore them afterwards."""
    original_conf = {}

    def override_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
