"""Live views in which a late-arriving row can change the results for other rows.

Each batch is appended to a history table that holds only the relevant rows. The part of the result that
the batch can affect is then recomputed from that history and upserted into the view.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from sillon.functions.numbers import any_of, finite
from sillon.functions.regions import region_key
from sillon.operators.keys import join_per_key_aggregate
from sillon.operators.running import trailing_count
from sillon.operators.throttle import throttle
from sillon.schemas import DATE, LONG, READING_KEY, TEXT, TIMESTAMP, schema_of
from sillon.sources.folders import materialize, passing_work
from sillon.sources.tables import ParquetTable
from sillon.streaming.jobs import StreamJob
from sillon.streaming.rules import DISEASE_RULES, DRY_SOIL_THRESHOLD, FIELD_RULES
from sillon.streaming.views import LiveView, open_view_table

_NOTIFIED_SCHEMA = schema_of(
    event_id=TEXT, parcelle_id=TEXT, event_ts=TIMESTAMP, held_back=LONG
)
_CONFIRMED_SCHEMA = schema_of(
    event_id=TEXT,
    parcelle_id=TEXT,
    region=TEXT,
    event_ts=TIMESTAMP,
    dry_readings=LONG,
    last_dry_at=TIMESTAMP,
)


class _StreamHistory:
    """All rows of a stream so far, partitioned by event date. Reads deduplicate, so replaying a batch is safe."""

    def __init__(self, job: StreamJob, schema: StructType):
        table_schema = StructType([*schema, StructField("day", DATE)])
        self.table = ParquetTable(
            job.folder.spark, (job.folder / "history").path, table_schema, ("day",)
        )

    def add(
        self, batch: DataFrame
    ) -> tuple[DataFrame, datetime | None, datetime | None]:
        """Append a batch's timestamped rows and return them with their minimum and maximum event time."""
        new_rows = materialize(batch.dropna(subset="event_ts"))
        self.table.append(new_rows.withColumn("day", F.to_date("event_ts")))
        (time_range,) = (
            new_rows.agg(F.min("event_ts"), F.max("event_ts")).toArrow().to_pylist()
        )
        return new_rows, *time_range.values()

    def distinct_rows(self, start: datetime, end: datetime | None = None) -> DataFrame:
        """Return the distinct rows from ``start`` to ``end`` inclusive, without listing files in other partitions."""
        days = (
            day
            for day in self.table.days()
            if start.date() <= day <= (end or datetime.max).date()
        )
        rows = self.table.read_days(days).where(F.col("event_ts") >= start)
        return (
            (rows.where(F.col("event_ts") <= end) if end else rows)
            .drop("day")
            .distinct()
        )


def disease_notifications(
    events: DataFrame, job: StreamJob, cooldown: timedelta = timedelta(hours=24)
) -> LiveView:
    """Throttle disease alerts to one notification per plot per ``cooldown``, counting the alerts each suppresses.

    A new alert invalidates only those of its plot's notifications whose cooldown ends after it. A notification
    that is suppressed on recomputation stays in the table as a tombstone (null count) and is hidden from the result.
    """
    event_ts = F.col("event_ts")
    alert_key = ["event_id", "parcelle_id", "event_ts"]
    alerts = (
        events.where(any_of(map(F.expr, DISEASE_RULES.values())))
        .dropna(subset="parcelle_id")
        .select(alert_key)
    )
    history = _StreamHistory(job, alerts.schema)
    table = open_view_table(job, _NOTIFIED_SCHEMA, alert_key)

    def drop_tombstones(notifications: DataFrame) -> DataFrame:
        return notifications.dropna(subset="held_back")

    def with_earliest_ts(rows: DataFrame, reference_rows: DataFrame) -> DataFrame:
        earliest_per_plot = reference_rows.groupBy("parcelle_id").agg(
            F.min(event_ts).alias("earliest")
        )
        return join_per_key_aggregate(rows, earliest_per_plot, ["parcelle_id"], "inner")

    @passing_work(job.folder.spark)
    def process_batch(batch: DataFrame, token: str) -> None:
        new_alerts, min_ts, _ = history.add(batch)
        if min_ts is None:
            return
        invalidated = with_earliest_ts(
            drop_tombstones(table.read().where(event_ts > min_ts - cooldown)),
            new_alerts,
        )
        invalidated = invalidated.where(event_ts + cooldown > F.col("earliest")).select(
            alert_key
        )
        candidates = with_earliest_ts(
            history.distinct_rows(min_ts - cooldown),
            new_alerts.select(alert_key).union(invalidated),
        )
        candidates = candidates.where(event_ts >= F.col("earliest"))
        notified = throttle(
            candidates,
            key="parcelle_id",
            time="event_ts",
            event_id="event_id",
            wait=cooldown,
        )
        table.merge(notified.join(invalidated, alert_key, "full"), token)

    return LiveView(job.start(alerts, process_batch), table, drop_tombstones)


def confirmed_water_stress(
    events: DataFrame,
    readings: DataFrame,
    job: StreamJob,
    dry_below: float = DRY_SOIL_THRESHOLD,
    look_back: timedelta = timedelta(hours=24),
) -> LiveView:
    """Track reports from young, unirrigated plots whose region had dry-soil readings in the preceding ``look_back``.

    Readings are only counted, because a stream-stream join would pair every report with every dry reading
    for its region and day.
    """
    at_risk_events = events.where(FIELD_RULES["stress_hydrique_potentiel"])
    dry_readings = readings.where(finite("humidite_sol") < dry_below).select(
        *READING_KEY, "region"
    )
    combined = (
        at_risk_events.select("event_id", "parcelle_id", "region", "event_ts")
        .unionByName(dry_readings, allowMissingColumns=True)
        .where(F.col("region").isNotNull())
    )
    history = _StreamHistory(job, combined.schema)
    table = open_view_table(job, _CONFIRMED_SCHEMA, ["event_id"])

    @passing_work(job.folder.spark)
    def process_batch(batch: DataFrame, token: str) -> None:
        _, min_ts, max_ts = history.add(batch)
        if min_ts is None:
            return
        event_ts = F.col("event_ts")
        is_report = F.col("event_id").isNotNull()
        window_rows = history.distinct_rows(
            min_ts - look_back, max_ts + look_back
        ).select("*", region_key())
        reports = window_rows.where(is_report & (event_ts >= min_ts))
        window_readings = window_rows.where(~is_report)
        with_counts = trailing_count(
            reports, window_readings, on=["region_key"], time="event_ts", span=look_back
        )
        candidates = with_counts.withColumnsRenamed(
            {"match_count": "dry_readings", "last_match_at": "last_dry_at"}
        )
        table.merge(candidates.where(F.col("dry_readings") > 0), token)

    return LiveView(job.start(combined, process_batch), table)
