"""Tests for every named query against a standard snapshot, an adversarial copy of it and empty tables.

Queries with a reference SQL definition must return the same rows as that SQL. The others are only
smoke-tested here; their results are validated in their own package's tests.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from sillon.catalog import named_queries
from sillon.schemas import SOURCE_SCHEMAS
from sillon.sql_definitions import build_sql_definition
from tests.builders import add_file, arrow_table
from tests.comparison import assert_matches_sql, records
from tests.hostile import write_adversarial_snapshot

QUERIES = named_queries()

DEFINITIONS = {
    "lakehouse_build": "regional_performance",
    "crop_bronze_load": "crop_facts",
    "crop_sheet_audit": "sheet_audit",
    "dimension_bronze_load": "regional_constraint_violations",
    "climate_bronze_load": "climate_history",
    "silver_crop_enrichment": "enriched_crop_facts",
    "gold_climate_indicators": "climate_indicators",
    "production_gap_check": "production_gaps",
    "top_production_gaps": "largest_production_gaps",
    "daily_kpi_first_load": "kpi_lake",
    "daily_kpi_incremental_load": "kpi_table_after_two_loads",
    "daily_kpi_restart": "reconciled_outputs",
    "daily_kpi_backfill": "backfilled_lake",
    "daily_kpi_table_backfill": "reloaded_outputs",
    "daily_kpi_upsert": "merged_kpi_table",
    "daily_priority_summary": "priority_summary",
    "daily_load_control": "load_profiles",
    "kpi_key_conflicts": "conflicting_kpi_keys",
    "late_rows_missed_by_mark": "late_pairs",
    "kpi_last_known_price": "scores_with_last_price",
    "plot_priority_history": "priority_periods",
    "plot_intervention_worklist": "visit_worklist",
    "weekly_kpi_cube": "weekly_cube",
    "quality_gated_load": "gated_load_attempts",
    "quality_row_quarantine": "quarantined_rows",
    "custom_quality_checks": "stream_check_counts",
    "duplicate_business_keys": "repeated_business_keys",
    "unpriced_farm_rows": "unpriced_rows",
    "daily_quality_score": "quality_scores",
    "field_log_ingest": "log_lines",
    "stream_lakehouse_build": "daily_region_indicators",
    "topic_consume_from_position": "records_of_two_reads",
    "topic_archive_stream": "archived_records",
    "alert_topics_consume": "alert_reasons",
    "detector_restart_counts": "detector_counts",
    "archive_compaction": "archive_volumes",
    "sensor_hourly_stream": "hourly_conditions",
    "disease_pressure_stream": "disease_pressure",
    "field_event_dedup_stream": "unique_field_events",
    "plot_state_upsert_stream": "plot_states",
    "heat_episode_stream": "heat_episodes",
    "dry_plot_confirmation_stream": "confirmed_water_stress",
    "zone_alert_counts_stream": "zone_alert_counts",
    "alert_cooldown_stream": "disease_notifications",
    "sensor_silence_stream": "sensor_silences",
    "sensor_topic_consume": "decoded_sensor_messages",
    "topic_bounded_replay": "first_records",
    "field_log_head_tail": "ends_of_logs",
    "sensor_sequence_gaps": "sequence_breaks",
    "topic_lateness_report": "partition_lateness",
    "payload_schema_drift": "member_profile",
    "sensor_water_stress": "water_stress",
    "sensor_anomaly_reasons": "labelled_readings",
    "recent_readings": "recent_history",
    "recent_readings_by_region": "recent_history_by_region",
    "sensor_buffer_stats": "buffer_stats",
    "sensor_rule_evaluation": "rule_scores",
    "station_estimate_check": "station_estimate_errors",
    "sensor_threshold_backtest": "threshold_backtest",
    "field_event_weather": "weather_at_events",
    "crop_production_growth": "production_growth",
    "production_rollup": "zone_rollup",
    "top_crops_by_region": "leading_crops",
    "subsidy_efficiency": "subsidy_returns",
    "yield_driver_correlation": "yield_correlations",
    "yield_against_history": "season_against_history",
    "crop_yield_trends": "yield_trends",
    "market_calendar_panel": "price_calendar",
    "market_price_rolling": "rolling_prices",
    "market_price_spread": "regional_price_spread",
    "market_comovement_groups": "comovement_groups",
    "assign_plot_ids": "surrogate_plot_ids",
    "plot_season_economics": "season_economics",
    "farm_days_with_field_activity": "daily_activity",
    "field_anomaly_reasons": "labelled_field_events",
    "disease_treatment_delay": "treatment_delays",
    "plot_water_deficit": "water_deficit",
    "disease_outbreak_clusters": "outbreaks",
    "region_year_panel": "yearly_coverage",
    "region_name_reconciliation": "region_spellings",
    "region_risk_scorecard": "risk_scorecard",
    "quality_audit_run": "nightly_audit",
    "sensor_feed_publish": "published_readings",
    "sensor_alert_stream": "sensor_alerts",
    "field_alert_stream": "field_log_alerts",
}

# The reference SQL cannot reproduce processing timestamps or free-text check details.
WALL_CLOCK_COLUMNS = {
    "sensor_feed_publish": ["ingested_at"],
    "sensor_alert_stream": ["detected_at"],
    "field_alert_stream": ["detected_at"],
}
NONDETERMINISTIC_COLUMNS = WALL_CLOCK_COLUMNS | {"quality_audit_run": ["details"]}

# Expected row counts for queries that return rows even when the input tables are empty.
FIXED_ROW_COUNTS = {
    "custom_quality_checks": 6,
    "daily_load_control": 3,
    "dimension_bronze_load": 16,
    "quality_audit_history": 30,
    "quality_audit_run": 10,
    "quality_gated_load": 2,
    "sensor_buffer_stats": 1,
    "sensor_rule_evaluation": 5,
}


def check_on_rows(spark, name, data_dir):
    started_at = datetime.now(UTC).replace(microsecond=0)
    result_df = QUERIES[name](spark, data_dir)
    if name not in DEFINITIONS:
        assert records(result_df)
        return
    assert_matches_sql(
        result_df.drop(*NONDETERMINISTIC_COLUMNS.get(name, [])),
        build_sql_definition(DEFINITIONS[name]),
        data_dir,
    )
    for column in WALL_CLOCK_COLUMNS.get(name, []):
        for (timestamp_str,) in result_df.select(column).distinct().collect():
            timestamp = datetime.fromisoformat(timestamp_str)
            assert started_at <= timestamp <= datetime.now(
                UTC
            ) and timestamp_str == timestamp.isoformat(timespec="microseconds")


def check_on_nothing(spark, name, data_dir):
    assert len(QUERIES[name](spark, data_dir).collect()) == FIXED_ROW_COUNTS.get(
        name, 0
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, snapshot, tmp_path_factory):
    """Run the selected checks on four threads, since query planning dominates runtime on small tables."""
    adversarial_dir = tmp_path_factory.mktemp("hostile")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_adversarial_snapshot(snapshot, adversarial_dir)
    for table, schema in SOURCE_SCHEMAS.items():
        add_file(empty_dir / f"{table}.parquet", arrow_table(schema, []))

    def check_query(name, tables):
        data_dir = {
            "ordinary": snapshot,
            "hostile": adversarial_dir,
            "empty": empty_dir,
        }[tables]
        (check_on_nothing if tables == "empty" else check_on_rows)(
            spark, name, str(data_dir)
        )

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        item.nodeid: pool.submit(check_query, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("tables", ["ordinary", "hostile", "empty"])
def test_query(request, outcomes, tables, name):
    outcomes[request.node.nodeid].result()
