"""Live views: streaming results materialized in a keyed table that can be queried while the stream runs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from sillon.sources.segments import MergeOnReadTable, SegmentLog, latest_per_key
from sillon.streaming.jobs import StreamJob, format_interval


@dataclass(frozen=True)
class LiveView:
    """A streaming query, its sink table, and an optional transform (``present``) applied at read time."""

    query: StreamingQuery
    table: MergeOnReadTable
    present: Callable[[DataFrame], DataFrame] | None = None

    def read(self) -> DataFrame:
        """Return the result as of the last completed micro-batch."""
        df = self.table.read()
        return self.present(df) if self.present else df

    def final(self) -> DataFrame:
        """Wait for the query to terminate, then read the result."""
        self.query.awaitTermination()
        return self.read()


def open_view_table(
    job: StreamJob, schema: StructType, keys: Sequence[str]
) -> MergeOnReadTable:
    """Open a view's backing table in the job's folder."""
    return MergeOnReadTable(
        SegmentLog(job.folder / "table", schema), latest_per_key(keys)
    )


def start_live_view(
    agg_df: DataFrame,
    keys: Sequence[str],
    job: StreamJob,
    present: Callable[[DataFrame], DataFrame] | None = None,
) -> LiveView:
    """Run a streaming aggregation in update mode, upserting each micro-batch's changed groups into a table."""
    table = open_view_table(job, agg_df.schema, keys)
    return LiveView(job.start(agg_df, table.merge, "update"), table, present)


def event_window(
    duration: timedelta, slide: timedelta | None = None, time: str = "event_ts"
) -> Column:
    """Return an event-time window: sliding if ``slide`` is given, otherwise tumbling."""
    return F.window(time, format_interval(duration), format_interval(slide or duration))


def deduplicate_stream(
    stream_df: DataFrame, keys: Sequence[str], job: StreamJob
) -> DataFrame:
    """Deduplicate a stream, regardless of how late duplicates arrive. ``keys`` must include ``event_ts``.

    Streaming deduplication shuffles every row without partial aggregation, so a producer that keeps resending
    one message would overload a single task. To avoid this skew, each Arrow batch is deduplicated before the shuffle.
    """
    key_columns = list(keys)

    def deduplicate_batches(batches):
        for batch in batches:
            indexed_keys = pa.table(batch.select(key_columns)).append_column(
                "row", pa.array(np.arange(len(batch)))
            )
            first_indices = indexed_keys.group_by(
                key_columns, use_threads=False
            ).aggregate([("row", "min")])
            yield batch.take(first_indices["row_min"].combine_chunks())

    locally_deduped_df = stream_df.mapInArrow(deduplicate_batches, stream_df.schema)
    return job.with_watermark(locally_deduped_df, "event_ts").dropDuplicates(
        key_columns
    )
