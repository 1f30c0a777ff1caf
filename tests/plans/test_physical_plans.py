"""Test the physical plan properties that determine how the jobs scale."""

import re

from sillon import season
from sillon.plans.kpi.indicators import kpi_rows
from sillon.plans.lakehouse.direct import snapshot_facts
from sillon.plans.quality.checks import RowCheck, count_failures
from sillon.plans.quality.rules import ROW_LEVEL_CHECKS
from sillon.plans.topics.queries import topic_bounded_replay
from sillon.schemas import FARM_TABLE, MARKET_TABLE
from sillon.sources.snapshot import read_daily, read_table
from sillon.sources.tables import filter_after_watermark
from sillon.streaming.alerts import build_alert_messages
from sillon.streaming.rules import SENSOR_DETECTOR, apply_detector
from tests.comparison import plan_text


def get_read_schemas(df):
    return re.findall(r"^ReadSchema: .*$", plan_text(df), flags=re.MULTILINE)


def test_watermark_pushdown_and_column_pruning_apply_to_both_scans(spark, snapshot):
    incremental_df = filter_after_watermark(
        kpi_rows(*read_daily(spark, snapshot), season.LATEST_LOAD),
        season.BACKFILL_WATERMARK,
    )
    plan = plan_text(incremental_df)
    assert (
        "GreaterThan(date_obs,2025-08-07)" in plan
        and "GreaterThan(date_prix,2025-08-07)" in plan
    )
    assert not any(
        "surface_ha" in schema or "prix_kg_fcfa" in schema
        for schema in get_read_schemas(incremental_df)
    )


def test_crop_facts_use_single_scan_without_python_udfs(spark, snapshot):
    facts_df = snapshot_facts(spark, snapshot)
    assert len(get_read_schemas(facts_df)) == 1 and not re.search(
        "Python|Arrow|Pandas", plan_text(facts_df)
    )


def test_filtering_facts_does_not_duplicate_split_expression(spark, snapshot):
    plan = plan_text(snapshot_facts(spark, snapshot).dropna(subset="region"))
    assert plan.count("split(rtrim(line") == 1


def test_row_checks_share_one_scan_per_table(spark, snapshot):
    tables = dict(zip((FARM_TABLE, MARKET_TABLE), read_daily(spark, snapshot)))
    assert (
        len(
            get_read_schemas(
                count_failures(
                    tables, [c for c in ROW_LEVEL_CHECKS if isinstance(c, RowCheck)]
                )
            )
        )
        == 2
    )


def test_detection_avoids_shuffle_and_decodes_once(spark, snapshot):
    records_df = read_table(spark, snapshot, "topic_records").selectExpr(
        "*", "map('a', 'b') AS headers"
    )
    plan = plan_text(build_alert_messages(apply_detector(records_df, SENSOR_DETECTOR)))
    assert "Exchange" not in plan and plan.count("StructField(temperature_air") == 1


def test_top_k_applies_partial_limit_before_shuffle(spark, snapshot):
    assert re.search(
        r"row_number\(\), 100, Partial",
        plan_text(topic_bounded_replay(spark, snapshot)),
    )
