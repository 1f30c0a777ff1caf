"""A lakehouse for the raw topics: raw messages in Bronze, typed rows in Silver, daily indicators in Gold.

Each run writes only to its own folders and commits by appending a small manifest with the offsets it reached and,
for each day, the run that holds that day's current rows. Readers use the latest manifest, so commits are atomic
even on a store that cannot rename folders, and partial output from an interrupted run is never read.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sillon.functions.json_values import is_json_object, with_parsed_message
from sillon.functions.numbers import finite
from sillon.functions.times import parse_iso
from sillon.operators.layout import union_all
from sillon.plans.regions.overview import with_region_match
from sillon.schemas import (
    BOOLEAN,
    DATE,
    FIELD_MESSAGE_SCHEMA,
    SENSOR_MESSAGE_SCHEMA,
    TIMESTAMP,
    schema_of,
)
from sillon.session import run_concurrently
from sillon.sources.folders import (
    Location,
    SequentialMetadataLog,
    materialize,
    passing_work,
)
from sillon.sources.tables import ParquetTable, empty_dataframe
from sillon.sources.topics import TopicSource, get_next_offsets
from sillon.streaming.rules import (
    FIELD_DETECTOR,
    SENSOR_DETECTOR,
    Detector,
    apply_detector,
)

GOLD_TABLE = "gold/daily_regions"

_DERIVED_SCHEMA = schema_of(event_ts=TIMESTAMP, alerted=BOOLEAN, event_date=DATE)
_INDICATORS_SCHEMA = """region_id long, event_date date, readings long, sensor_alerts long, mean_temperature double,
    mean_soil_moisture double, events long, field_alerts long, sick_events long, irrigation_mm double"""


@dataclass(frozen=True)
class Feed:
    """Configuration of a raw topic: its detector (which names the topic), message schema and Silver table name."""

    detector: Detector
    members: StructType
    silver: str

    @property
    def schema(self) -> StructType:
        return StructType(
            [
                *(field for field in self.members if field.name != "timestamp"),
                *_DERIVED_SCHEMA,
            ]
        )


FEEDS = READINGS, EVENTS = (
    Feed(SENSOR_DETECTOR, SENSOR_MESSAGE_SCHEMA, "silver/readings"),
    Feed(FIELD_DETECTOR, FIELD_MESSAGE_SCHEMA, "silver/events"),
)


def parse_messages(messages: DataFrame, feed: Feed) -> DataFrame:
    """Parse each ``payload`` into typed columns and add its event time, event date and ``alerted`` flag."""
    flagged = apply_detector(messages, feed.detector).select(
        "payload", (F.size("reasons") > 0).alias("alerted")
    )
    parsed = with_parsed_message(flagged, "payload", feed.members).select(
        "payload", "alerted", "message.*"
    )
    return parsed.withColumn("event_ts", parse_iso(F.col("timestamp"))).withColumn(
        "event_date", F.to_date("event_ts")
    )


def deduplicate_silver_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate Silver rows, keeping the earliest ``ingested_at`` and setting ``alerted`` if any duplicate alerted."""
    aggregations = {"alerted": F.max("alerted"), "ingested_at": F.min("ingested_at")}
    dedup_key = [name for name in rows.columns if name not in aggregations]
    return rows.groupBy(dedup_key).agg(
        *(
            aggregations[name].alias(name)
            for name in aggregations
            if name in rows.columns
        )
    )


def daily_indicators(
    readings: DataFrame, events: DataFrame, regions: DataFrame
) -> DataFrame:
    """Compute the daily Gold indicators, pre-aggregating by raw region name so that few rows need region matching."""
    measures = {
        "mean_temperature": finite("temperature_air"),
        "mean_soil_moisture": finite("humidite_sol"),
    }
    sensor_stats = readings.groupBy("region", "event_date").agg(
        F.count("*").alias("readings"),
        F.count_if("alerted").alias("sensor_alerts"),
        *(F.sum(value).alias(f"{name}_sum") for name, value in measures.items()),
        *(F.count(value).alias(f"{name}_count") for name, value in measures.items()),
    )
    event_stats = events.groupBy("region", "event_date").agg(
        F.count("*").alias("events"),
        F.count_if("alerted").alias("field_alerts"),
        F.count_if("presence_maladie").alias("sick_events"),
        F.sum(finite("dose_irrigation_mm")).alias("irrigation_mm"),
    )
    count_columns = (
        "readings",
        "sensor_alerts",
        "events",
        "field_alerts",
        "sick_events",
    )
    matched = with_region_match(
        union_all([sensor_stats, event_stats], pad=True), regions
    )
    return matched.groupBy("region_id", "event_date").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns),
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in measures
        ),
        F.sum("irrigation_mm").alias("irrigation_mm"),
    )


@dataclass(frozen=True)
class MessageLake:
    """A single-writer lakehouse under ``root``. Superseded partitions are left for the store to expire."""

    root: Location

    @property
    def _notes(self) -> SequentialMetadataLog:
        return SequentialMetadataLog(self.root / "runs")

    def _state(self) -> dict:
        return json.loads(self._notes.last() or '{"positions": {}, "days": {}}')

    def _part(self, dataset: str, run: str) -> ParquetTable:
        schema = {feed.silver: feed.schema for feed in FEEDS}.get(
            dataset
        ) or StructType.fromDDL(_INDICATORS_SCHEMA)
        return ParquetTable(
            self.root.spark,
            (self.root / f"{dataset}/run={run}").path,
            schema,
            ("event_date",),
        )

    def _read(self, dataset: str, runs_by_day: dict[str, str]) -> DataFrame:
        spark = self.root.spark
        folder = self.root / dataset
        schema = self._part(dataset, "").schema
        if not (
            paths := [
                (folder / f"run={run}/event_date={day}").path
                for day, run in runs_by_day.items()
            ]
        ):
            return empty_dataframe(spark, schema)
        return (
            spark.read.schema(schema)
            .option("basePath", folder.path)
            .parquet(*paths)
            .select(schema.names)
        )

    def read(self, dataset: str = GOLD_TABLE) -> DataFrame:
        """Read the Gold table or a Silver table as of the last committed run."""
        return self._read(dataset, self._state()["days"].get(dataset, {}))

    def finished_runs(self) -> list[str]:
        """Return the ids of committed runs, whose ``run=`` folders under ``bronze`` and ``rejected`` are complete."""
        return [
            json.loads(self._notes.read(version))["run"]
            for version in range(self._notes.count())
        ]

    def _load_bronze(self, records: DataFrame, topic: str, run: str) -> DataFrame:
        """Write JSON object messages to Bronze as NDJSON, quarantine the rest, and return the Bronze payloads."""
        folder = self.root / f"bronze/topic={topic}/run={run}"
        # In valid JSON a raw line break can only be whitespace, so it is safe to replace.
        lines = records.where("is_object").select(
            F.regexp_replace("payload", r"[\r\n]", " "), "partition_id"
        )
        lines.write.partitionBy("partition_id").text(folder.path)
        malformed = (
            records.where("NOT is_object").drop("is_object", "topic").hint("rebalance")
        )
        malformed.write.parquet(
            (self.root / f"rejected/broken/topic={topic}/run={run}").path
        )
        return self.root.spark.read.text(folder.path).select(
            F.col("value").alias("payload")
        )

    def _load_feed(
        self, source: TopicSource, feed: Feed, state: dict, run: str
    ) -> set[str]:
        """Load a topic's new messages into Bronze and Silver, update ``state`` in place, and return the affected days."""
        topic = feed.detector.source_topic
        runs_by_day = state["days"].setdefault(feed.silver, {})
        start_offsets = dict(state["positions"].get(topic, []))
        new_records = source.read(topic, start_offsets).drop("headers")
        records = materialize(
            new_records.withColumn("is_object", is_json_object("payload"))
        )
        state["positions"][topic] = list(
            (start_offsets | get_next_offsets(records)).items()
        )

        parsed = materialize(
            parse_messages(self._load_bronze(records, topic, run), feed)
        )
        missing_timestamp = (
            parsed.where(F.col("event_ts").isNull()).select("payload").hint("rebalance")
        )
        missing_timestamp.write.parquet(
            (self.root / f"rejected/untimed/topic={topic}/run={run}").path
        )
        valid_rows = parsed.dropna(subset="event_ts").select(feed.schema.names)
        affected_days = {
            day
            for (day,) in valid_rows.select(F.col("event_date").cast("string"))
            .distinct()
            .collect()
        }
        existing_rows = self._read(
            feed.silver,
            {day: runs_by_day[day] for day in affected_days & runs_by_day.keys()},
        )
        self._part(feed.silver, run).append(
            deduplicate_silver_rows(valid_rows.unionByName(existing_rows))
        )
        runs_by_day.update(dict.fromkeys(affected_days, run))
        return affected_days

    def update(self, source: TopicSource, regions: DataFrame) -> None:
        """Incrementally load messages since the last committed run, rebuilding only the affected date partitions."""
        state, run = self._state(), uuid.uuid4().hex
        with passing_work(self.root.spark):
            load_tasks = (
                partial(self._load_feed, source, feed, state, run) for feed in FEEDS
            )
            affected_days = set().union(*run_concurrently(self.root.spark, *load_tasks))
        readings, events = (
            self._read(
                feed.silver,
                {
                    day: run_id
                    for day, run_id in state["days"][feed.silver].items()
                    if day in affected_days
                },
            )
            for feed in FEEDS
        )
        self._part(GOLD_TABLE, run).append(daily_indicators(readings, events, regions))
        state["days"].setdefault(GOLD_TABLE, {}).update(
            dict.fromkeys(affected_days, run)
        )
        self._notes.append(json.dumps(state | {"run": run}))
