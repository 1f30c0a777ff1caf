"""Starting, resuming and awaiting streaming queries."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from sillon.sources.folders import Location, create_work_dir

BatchHandler = Callable[[DataFrame, str], None]


def format_interval(duration: timedelta) -> str:
    """Format a duration as a Spark interval string for triggers, windows and watermarks."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


@dataclass(frozen=True)
class StreamJob:
    """Checkpoint location, output location and trigger settings of a streaming job.

    Restarting with the same ``folder`` resumes the job; a new folder replays its sources. A micro-batch
    runs every ``interval``. With ``None``, the job processes all available data and stops.

    ``max_lateness`` sets an event-time watermark, which bounds the state of windowed views but drops
    rows that arrive later than that. Without it, all late rows are processed.
    """

    folder: Location
    interval: timedelta | None = timedelta(seconds=60)
    max_lateness: timedelta | None = None

    def step(self, name: str) -> StreamJob:
        """Return the settings for one of this job's queries, in its own subfolder."""
        return replace(self, folder=self.folder / name)

    def with_watermark(self, stream: DataFrame, time_col: str) -> DataFrame:
        return (
            stream
            if self.max_lateness is None
            else stream.withWatermark(time_col, format_interval(self.max_lateness))
        )

    def start(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Call ``handler(batch, token)`` for every micro-batch. A retried batch gets the same idempotency token."""
        # Store the token prefix in the checkpoint so that batch ids never restart under the same prefix.
        checkpoint = self.folder / "checkpoint"
        if not (checkpoint / "name").exists():
            checkpoint.write_note("name", uuid.uuid4().hex)
        token_prefix = checkpoint.read_note("name")
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": format_interval(self.interval)}
        )
        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(
                lambda batch, batch_id: handler(batch, f"{token_prefix}-{batch_id}")
            )
            .start()
        )

    def start_polling(self, poll: Callable[[], None]) -> StreamingQuery:
        """Call ``poll`` once per micro-batch, for a source that Spark cannot stream and that tracks its own offsets."""
        spark = self.folder.spark
        ticks = (
            spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )
        # The rate source only triggers polls and has nothing to recover, so each start uses a fresh checkpoint.
        return replace(
            self, folder=Location(spark, create_work_dir(spark, "beats"))
        ).start(ticks, lambda *_: poll())

    def run(self, *stages: Callable[[], StreamingQuery]) -> None:
        """Start a pipeline of queries and block. If one fails or is stopped, stop them all.

        Without an interval, each stage processes its backlog before the next one starts.
        """
        queries: list[StreamingQuery] = []
        try:
            for stage in stages:
                queries.append(stage())
                if self.interval is None:
                    queries[-1].awaitTermination()
            while not any(query.awaitTermination(timeout=1) for query in queries):
                continue
        finally:
            for query in queries:
                query.stop()


class CrashBeforeCommitJob(StreamJob):
    """A job that simulates a crash after writing its first batch but before committing it to the checkpoint."""

    _REASON = "rehearsed stop"

    def start(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        def process_batch_then_crash(batch: DataFrame, token: str) -> None:
            handler(batch, token)
            raise InterruptedError(self._REASON)

        return super().start(stream, process_batch_then_crash, output_mode)

    def run(self, *stages: Callable[[], StreamingQuery]) -> None:
        try:
            super().run(*stages)
        except StreamingQueryException as error:
            if f"InterruptedError: {self._REASON}" not in str(error):
                raise
