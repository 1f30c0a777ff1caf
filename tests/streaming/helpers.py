"""Helpers for running streaming jobs and simulating crashes in tests."""

import time
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from sillon.sources.folders import Location
from sillon.streaming.jobs import StreamJob


class CrashingJob(StreamJob):
    """Streaming job that fails after writing a micro-batch but before committing it to the checkpoint."""

    def start(self, stream_df, batch_handler, output_mode="append"):
        def process_batch_then_fail(batch_df, token):
            batch_handler(batch_df, token)
            raise RuntimeError("staged crash")

        return super().start(stream_df, process_batch_then_fail, output_mode)


def create_job(spark, folder, kind=StreamJob, **kwargs):
    return kind(Location(spark, str(folder / "job")), **{"interval": None, **kwargs})


@contextmanager
def staged_crash():
    with pytest.raises(StreamingQueryException, match="staged crash"):
        yield


def wait_until(condition, timeout_seconds=120):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.3)
