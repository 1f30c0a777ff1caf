"""The command line: one command per job, for a scheduler or for ``spark-submit``.

A table is given as a Parquet path, as ``catalog:NAME``, or as ``jdbc:NAME`` for a table of the database
at ``--jdbc-url``. Its credentials come from ``SILLON_JDBC_USER`` and ``SILLON_JDBC_PASSWORD``, so that
they stay out of process listings. Topics are given as ``kafka://HOST:PORT`` or as a folder.
"""

from __future__ import annotations

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from sillon import schemas
from sillon.catalog import named_queries
from sillon.plans.kpi.indicators import KPI_KEY, TABLE_SCHEMA
from sillon.plans.kpi.load import KpiTargets, reload_outputs, run_daily_load
from sillon.plans.kpi.merge import current_kpi_table, merge_kpis
from sillon.plans.lakehouse.build import build_lakehouse
from sillon.plans.lakehouse.climate import ResponseFolder
from sillon.plans.lakehouse.crop_sheets import SheetFormat
from sillon.plans.quality.audit import AUDIT_SCHEMA, run_nightly_audit
from sillon.plans.quality.gate import run_gated_load
from sillon.plans.topics.consumers import ConsumerGroup, first_records
from sillon.session import build_session
from sillon.sources.databases import CatalogTable, JdbcTable
from sillon.sources.folders import Location
from sillon.sources.tables import ParquetTable, Table
from sillon.sources.text_files import TextFolder
from sillon.sources.topics import SENSOR_RAW, Broker, FolderTopics, KafkaTopics
from sillon.streaming.alerts import run_field_alerts, run_sensor_alerts
from sillon.streaming.archive import TOPIC_ARCHIVE_CONFIGS, Archive
from sillon.streaming.compaction import compact
from sillon.streaming.field_logs import publish_log_head_or_tail
from sillon.streaming.jobs import StreamJob
from sillon.streaming.message_lake import MessageLake
from sillon.streaming.sensor_feed import stream_landing_messages, start_sensor_feed


def _open_table(
    spark: SparkSession,
    args: Namespace,
    place: str,
    schema: StructType,
    key: Sequence[str] = (),
) -> Table:
    if place.startswith("catalog:"):
        return CatalogTable(spark, place.removeprefix("catalog:"), schema)
    if not place.startswith("jdbc:"):
        return ParquetTable(spark, place, schema)
    if not args.jdbc_url:
        raise SystemExit(f"{place} needs --jdbc-url")
    variables = {"user": "SILLON_JDBC_USER", "password": "SILLON_JDBC_PASSWORD"}
    options = {
        option: os.environ[name]
        for option, name in variables.items()
        if name in os.environ
    }
    split_on = next((name for name in ("id", "date_obs") if name in schema.names), None)
    return JdbcTable(
        spark,
        args.jdbc_url,
        place.removeprefix("jdbc:"),
        schema,
        options,
        split_on,
        unique_key=key,
    )


def _open_daily_sources(spark: SparkSession, args: Namespace) -> tuple[Table, Table]:
    return _open_table(spark, args, args.farm, schemas.FARM_SCHEMA), _open_table(
        spark, args, args.market, schemas.MARKET_SCHEMA
    )


def _build_kpi_targets(spark: SparkSession, args: Namespace) -> KpiTargets:
    table = (
        _open_table(spark, args, args.kpi_table, TABLE_SCHEMA, KPI_KEY)
        if args.kpi_table
        else None
    )
    return KpiTargets.under(spark, args.output, table)


def _build_broker(spark: SparkSession, args: Namespace) -> Broker:
    if args.topics.startswith("kafka://"):
        return KafkaTopics(
            spark, args.topics.removeprefix("kafka://"), dict(args.option)
        )
    return FolderTopics(spark, args.topics, dict(args.option))


def _build_stream_job(spark: SparkSession, args: Namespace) -> StreamJob:
    return StreamJob(
        Location(spark, args.job_folder),
        None if args.once else timedelta(seconds=args.interval),
    )


def _build_archive(spark: SparkSession, args: Namespace) -> Archive:
    return Archive(Location(spark, args.archive), args.records_per_file)


def lakehouse(spark: SparkSession, args: Namespace) -> None:
    """Build the Bronze, Silver and Gold layers; list what is wrong in the regional tables."""
    places = {
        "regions": args.regions,
        "infrastructures": args.infrastructures,
        "subventions_agricoles": args.subsidies,
    }
    regional = {
        name: _open_table(spark, args, place, schemas.SOURCE_SCHEMAS[name])
        for name, place in places.items()
    }
    if args.climate_folder:
        climate = ResponseFolder(spark, args.climate_folder)
    else:
        climate = _open_table(
            spark, args, args.climate_table, schemas.CLIMATE_RESPONSES_SCHEMA
        )
    form = SheetFormat(range(args.first_year, args.last_year + 1), args.quoted)
    report = build_lakehouse(
        TextFolder(spark, args.crop_sheets, "*.csv"), regional, climate, args.lake, form
    )
    report.broken_constraints(form.years).show(truncate=False)


def quality(spark: SparkSession, args: Namespace) -> None:
    """Run the nightly checks and save their results; fail if an error check does."""
    audit_table = _open_table(spark, args, args.audit_table, AUDIT_SCHEMA)
    run_nightly_audit(
        *_open_daily_sources(spark, args),
        audit_table,
        args.run_time,
        fail_on_error=not args.report_only,
    )


def daily_load(spark: SparkSession, args: Namespace) -> None:
    """Load the new days' KPIs, behind the quality gate if an audit table is given."""
    sources = _open_daily_sources(spark, args)
    targets = _build_kpi_targets(spark, args)
    if args.audit_table:
        audit_table = _open_table(spark, args, args.audit_table, AUDIT_SCHEMA)
        verdict, _ = run_gated_load(
            *sources,
            audit_table,
            targets,
            args.run_time,
            reload_after=args.reload_after,
        )
        verdict.enforce()
    else:
        run_daily_load(*sources, targets, args.run_time, reload_after=args.reload_after)


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the days after a mark in the lake, the KPI table, the rows set aside and the reports."""
    reload_outputs(
        *_open_daily_sources(spark, args),
        _build_kpi_targets(spark, args),
        args.run_time,
        args.mark,
    )


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge late and corrected rows into a table that holds each KPI key once."""
    farm, market = (source.read() for source in _open_daily_sources(spark, args))
    merge_kpis(farm, market, current_kpi_table(spark, args.output), args.run_time)


def sensor_feed(spark: SparkSession, args: Namespace) -> None:
    """Publish the sensor answers that land in a folder."""
    job = _build_stream_job(spark, args)
    messages = stream_landing_messages(
        TextFolder(spark, args.landing, stream_options=dict(args.option))
    )
    job.run(lambda: start_sensor_feed(messages, _build_broker(spark, args), job))


def sensor_alerts(spark: SparkSession, args: Namespace) -> None:
    """Watch the raw sensor topic; publish and archive its alerts."""
    broker = _build_broker(spark, args)
    run_sensor_alerts(
        broker, broker, _build_archive(spark, args), _build_stream_job(spark, args)
    )


def field_alerts(spark: SparkSession, args: Namespace) -> None:
    """Follow field logs as they grow; publish and archive their events and alerts."""
    logs = TextFolder(spark, args.logs)
    run_field_alerts(
        logs,
        _build_broker(spark, args),
        _build_archive(spark, args),
        _build_stream_job(spark, args),
        closed=args.closed,
    )


def publish_logs(spark: SparkSession, args: Namespace) -> None:
    """Publish the last or first events of field logs, once."""
    publish_log_head_or_tail(
        TextFolder(spark, args.logs),
        _build_broker(spark, args),
        args.limit,
        from_start=args.from_start,
    )


def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive topics as JSON files."""
    job = _build_stream_job(spark, args)
    job.run(
        lambda: _build_archive(spark, args).start(
            _build_broker(spark, args), args.topic, job
        )
    )


def compact_archive(spark: SparkSession, args: Namespace) -> None:
    """Add the JSON archive's new files to a Parquet table."""
    compact(_build_archive(spark, args), args.output)


def peek(spark: SparkSession, args: Namespace) -> None:
    """Print the first messages of a topic."""
    first_records(_build_broker(spark, args).read(args.topic), args.limit).show(
        args.limit, truncate=False
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Append to a Parquet table the records that have come since a consumer group last read."""
    group = ConsumerGroup(Location(spark, args.positions), args.group)
    broker = _build_broker(spark, args)
    group.read(
        broker,
        args.topic,
        lambda new: new.write.parquet(args.output, "append"),
        rewind=args.from_start,
    )


def message_lake(spark: SparkSession, args: Namespace) -> None:
    """Take the raw topics' new messages through Bronze and Silver to daily indicators per region."""
    regions = _open_table(spark, args, args.regions, schemas.REGIONS_SCHEMA).read()
    MessageLake(Location(spark, args.lake)).update(_build_broker(spark, args), regions)


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a snapshot folder; print its first rows or save it as Parquet."""
    result = named_queries()[args.name](spark, args.snapshot)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def build_parser() -> ArgumentParser:
    """The parser of all commands; each names its function in ``run``."""
    database, daily, topics, streaming, archiving = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    database.add_argument("--jdbc-url", help="database that holds the jdbc:NAME tables")
    daily.add_argument("--farm", required=True, metavar="TABLE")
    daily.add_argument("--market", required=True, metavar="TABLE")
    daily.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="UTC; default now",
    )
    topics.add_argument(
        "--topics", required=True, help="kafka://HOST:PORT, or a folder"
    )
    topics.add_argument(
        "--option",
        action="append",
        default=[],
        type=lambda text: text.split("=", 1),
        metavar="NAME=VALUE",
        help="an option of Spark's Kafka or file source, such as maxOffsetsPerTrigger",
    )
    streaming.add_argument(
        "--job-folder", required=True, help="checkpoint and rejects; reuse it to resume"
    )
    streaming.add_argument(
        "--interval", type=float, default=60, help="seconds between batches"
    )
    streaming.add_argument(
        "--once", action="store_true", help="work off the backlog and stop"
    )
    archiving.add_argument("--archive", required=True, metavar="FOLDER")
    archiving.add_argument(
        "--records-per-file", type=int, help="default: 10 raw messages or 5 alerts"
    )

    parser = ArgumentParser(prog="sillon", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *parents: ArgumentParser, **required: str
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        options = commands.add_parser(
            name, parents=parents, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for option, kind in required.items():
            options.add_argument(
                f"--{option.replace('_', '-')}", required=True, metavar=kind
            )
        return options

    regional = dict.fromkeys(("regions", "infrastructures", "subsidies"), "TABLE")
    options = command(
        lakehouse, database, crop_sheets="FOLDER", **regional, lake="FOLDER"
    )
    options.add_argument("--first-year", type=int, default=schemas.HISTORY_YEARS[0])
    options.add_argument("--last-year", type=int, default=schemas.HISTORY_YEARS[-1])
    options.add_argument(
        "--quoted",
        action="store_true",
        help="cells of the sheets may stand in double quotes",
    )
    climate = options.add_mutually_exclusive_group(required=True)
    climate.add_argument(
        "--climate-folder", metavar="FOLDER", help="one JSON file per response"
    )
    climate.add_argument("--climate-table", metavar="TABLE")

    options = command(quality, database, daily, audit_table="TABLE")
    options.add_argument(
        "--report-only", action="store_true", help="do not fail on errors"
    )
    options = command(daily_load, database, daily, output="FOLDER")
    options.add_argument(
        "--kpi-table", metavar="TABLE", help="default: a folder under the output"
    )
    options.add_argument("--audit-table", metavar="TABLE")
    options.add_argument(
        "--reload-after",
        type=date.fromisoformat,
        metavar="DAY",
        help="set the mark back",
    )
    options = command(backfill, database, daily, output="FOLDER")
    options.add_argument(
        "--kpi-table", metavar="TABLE", help="default: a folder under the output"
    )
    options.add_argument(
        "--mark",
        type=date.fromisoformat,
        required=True,
        help="last day to leave as it is",
    )
    command(merge, database, daily, output="FOLDER")

    command(sensor_feed, topics, streaming, landing="FOLDER")
    command(sensor_alerts, topics, streaming, archiving)
    options = command(field_alerts, topics, streaming, archiving, logs="FOLDER")
    options.add_argument(
        "--closed",
        action="store_true",
        help="the logs are complete: take unended and old lines too",
    )
    options = command(publish_logs, topics, logs="FOLDER")
    options.add_argument("--limit", type=int, default=50, help="lines per log")
    options.add_argument("--from-start", action="store_true")
    options = command(archive, topics, streaming, archiving)
    options.add_argument(
        "--topic", nargs="+", choices=TOPIC_ARCHIVE_CONFIGS, default=[SENSOR_RAW]
    )
    command(compact_archive, archiving, output="FOLDER")
    options = command(peek, topics, topic="NAME")
    options.add_argument("--limit", type=int, default=100)
    options = command(
        consume, topics, group="NAME", positions="FOLDER", output="FOLDER"
    )
    options.add_argument("--topic", nargs="+", default=[SENSOR_RAW])
    options.add_argument(
        "--from-start", action="store_true", help="ignore the saved positions"
    )
    command(message_lake, database, topics, regions="TABLE", lake="FOLDER")

    options = command(query, snapshot="FOLDER")
    options.add_argument(
        "name",
        choices=sorted(named_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    options.add_argument("--output", metavar="FOLDER")
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    """Run the command named in ``arguments``, or on the process's command line."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("sillon").setLevel(logging.INFO)
    args.run(build_session(f"sillon {args.run.__name__}"), args)
