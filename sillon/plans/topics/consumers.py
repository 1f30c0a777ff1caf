"""Batch topic consumers: ad hoc reads for inspection, and consumer groups with committed offsets."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sillon.functions.json_values import is_json_object, with_parsed_message
from sillon.operators.layout import union_all
from sillon.operators.ordering import top_k
from sillon.schemas import TOPIC_RECORDS_SCHEMA
from sillon.sources.folders import Location, SequentialMetadataLog, materialize
from sillon.sources.tables import empty_dataframe
from sillon.sources.topics import PartitionOffsets, TopicSource

_OFFSET_COLUMNS = ("partition_id", "record_offset")


def consume(
    source: TopicSource,
    topic: str,
    schema: StructType,
    start: PartitionOffsets | None = None,
    limit: int | None = None,
) -> DataFrame:
    """Read a topic from the ``start`` offsets, up to ``limit`` records if set, and parse payloads with ``schema``.

    If a payload is not a single JSON object, ``decoded`` is false and all message fields are null.
    """
    records = source.read(topic, start)
    selected = (
        records if limit is None else top_k(records, limit, order=_OFFSET_COLUMNS)
    )
    parsed = with_parsed_message(selected, "payload", schema)
    return parsed.selectExpr(
        "topic",
        *_OFFSET_COLUMNS,
        "record_ts",
        "message IS NOT NULL AS decoded",
        "message.*",
    )


def flatten_sensor_messages(messages: DataFrame) -> DataFrame:
    """Flatten decoded sensor messages to scalar columns and rename those that clash with SQL keywords."""
    renamed = messages.withColumnsRenamed(
        {"sequence": "sequence_no", "timestamp": "event_time"}
    )
    return renamed.withColumn("anomaly_types", F.array_join("anomaly_types", ","))


def first_records(records: DataFrame, limit: int) -> DataFrame:
    """Return each topic's first ``limit`` records by partition and offset, including malformed ones."""
    ranked = top_k(
        records, limit, order=_OFFSET_COLUMNS, by=["topic"], rank="replay_no"
    )
    is_decoded = is_json_object("payload").alias("decoded")
    return ranked.select(
        "topic", "replay_no", *_OFFSET_COLUMNS, "record_ts", "payload", is_decoded
    )


@dataclass(frozen=True)
class ConsumerGroup:
    """A named consumer that commits its offsets for each topic and partition under ``folder``."""

    folder: Location
    name: str

    def positions(self) -> dict[str, dict[int, int]]:
        offsets = json.loads(
            SequentialMetadataLog(self.folder / self.name).last() or "{}"
        )
        return {
            topic: {
                int(partition): offsets[topic][partition]
                for partition in offsets[topic]
            }
            for topic in offsets
        }

    def read(
        self,
        source: TopicSource,
        topics: Sequence[str],
        handler: Callable[[DataFrame], None],
        *,
        rewind: bool = False,
    ) -> None:
        """Call ``handler`` with the unconsumed records, or with all records if ``rewind`` is set.

        Malformed records are included, with the ``decoded`` flag set to false. Offsets are committed only
        after ``handler`` returns, so a failed batch is redelivered (at-least-once delivery).
        """
        offsets = self.positions()
        dfs = (
            source.read(topic, None if rewind else offsets.get(topic)).drop("headers")
            for topic in set(topics)
        )
        records = materialize(
            union_all([empty_dataframe(self.folder.spark, TOPIC_RECORDS_SCHEMA), *dfs])
        )
        handler(records.withColumn("decoded", is_json_object("payload")))
        for topic, partition, max_offset in (
            records.groupBy("topic", "partition_id").max("record_offset").collect()
        ):
            offsets.setdefault(topic, {})[partition] = max_offset + 1
        SequentialMetadataLog(self.folder / self.name).append(json.dumps(offsets))
