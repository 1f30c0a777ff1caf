"""End-to-end tests for the CLI commands on small synthetic inputs."""

import json

import pytest

from sillon.cli import main
from sillon.plans.quality.audit import QualityGateError
from sillon.schemas import FARM_SCHEMA, MARKET_SCHEMA, REGIONS_SCHEMA
from tests.builders import farm_row, market_row, append_to_table
from tests.comparison import run_sql


def run(command, *flags, **options):
    main(
        [
            command,
            *flags,
            *(f"--{name.replace('_', '-')}={value}" for name, value in options.items()),
        ]
    )


def test_lakehouse_and_query_commands(spark, tiny_snapshot, tmp_path):
    (tmp_path / "sheets").mkdir()
    for row in run_sql("FROM crop_files", tiny_snapshot).to_pylist():
        (tmp_path / "sheets" / row["file_name"]).write_bytes(row["file_text"].encode())
    table_names = dict(
        regions="regions",
        infrastructures="infrastructures",
        subsidies="subventions_agricoles",
    )
    table_paths = {
        option: f"{tiny_snapshot}/{name}.parquet"
        for option, name in table_names.items()
    }
    climate_path = f"{tiny_snapshot}/climate_responses.parquet"
    run(
        "lakehouse",
        crop_sheets=tmp_path / "sheets",
        climate_table=climate_path,
        lake=tmp_path / "lake",
        **table_paths,
    )
    run(
        "query",
        "production_gap_check",
        snapshot=tiny_snapshot,
        output=tmp_path / "gaps",
    )
    fact_count, gap_count = (
        spark.read.parquet(f"{tmp_path}/{path}").count()
        for path in ("lake/bronze/agriculture", "gaps")
    )
    assert fact_count == gap_count > 0


def test_nightly_commands(spark, tmp_path):
    farm_path = append_to_table(
        spark, tmp_path / "farm", FARM_SCHEMA, [farm_row()]
    ).path
    source_paths = dict(
        farm=farm_path,
        market=append_to_table(
            spark, tmp_path / "market", MARKET_SCHEMA, [market_row()]
        ).path,
    )
    run(
        "daily-load",
        **source_paths,
        output=tmp_path / "kpi",
        audit_table=tmp_path / "audit",
        run_time="2025-08-02T02:00",
    )
    assert (tmp_path / "kpi" / "reports" / "daily_summary_20250802_020000").is_dir()

    append_to_table(spark, tmp_path / "farm", FARM_SCHEMA, [farm_row()])
    with pytest.raises(QualityGateError):
        run("quality", **source_paths, audit_table=tmp_path / "audit")
    run("backfill", **source_paths, output=tmp_path / "kpi", mark="2025-07-31")
    run("merge", **source_paths, output=tmp_path / "current")
    assert [
        spark.read.parquet(f"{tmp_path}/{path}").count()
        for path in ("audit", "kpi/lake", "current")
    ] == [20, 2, 1]


def test_streaming_commands(spark, tmp_path, capsys):
    for folder, message in (
        ("landing", {"sequence": 1, "ph_sol": 9}),
        ("logs", {"engrais_applique_kg": 30}),
    ):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "one.json").write_text(json.dumps(message))
    topic_options = dict(topics=tmp_path / "topics")
    archive_options = dict(archive=tmp_path / "archive")
    run(
        "sensor-feed",
        "--once",
        **topic_options,
        landing=tmp_path / "landing",
        job_folder=tmp_path / "feed",
    )
    run(
        "sensor-alerts",
        "--once",
        **topic_options,
        **archive_options,
        job_folder=tmp_path / "sensor",
    )
    run("publish-logs", **topic_options, logs=tmp_path / "logs", limit=1)
    run(
        "field-alerts",
        "--once",
        "--closed",
        **topic_options,
        **archive_options,
        logs=tmp_path / "logs",
        job_folder=tmp_path / "job",
    )
    run(
        "archive",
        "--once",
        **topic_options,
        **archive_options,
        job_folder=tmp_path / "raw",
        option="maxFilesPerTrigger=1",
    )
    run("compact-archive", **archive_options, output=tmp_path / "compacted")
    run("peek", **topic_options, topic="sensor.anomalies")
    archived_topics = sorted(
        row.topic for row in spark.read.parquet(f"{tmp_path}/compacted").collect()
    )
    assert archived_topics == ["field.anomalies"] * 2 + ["field.raw"] * 2 + [
        "sensor.anomalies",
        "sensor.raw",
    ]
    assert "ph_sol_out_of_range" in capsys.readouterr().out

    for _ in range(2):
        run(
            "consume",
            **topic_options,
            group="audit",
            positions=tmp_path / "groups",
            output=tmp_path / "consumed",
        )
    regions_path = append_to_table(spark, tmp_path / "regions", REGIONS_SCHEMA, []).path
    run("message-lake", **topic_options, regions=regions_path, lake=tmp_path / "lake")
    assert spark.read.parquet(f"{tmp_path}/consumed").count() == 1
    assert spark.read.parquet(f"{tmp_path}/lake/rejected/untimed").count() == 3
