"""Tests for the nightly data quality checks, quality gate and quarantine."""

import pytest
from pyspark.sql import functions as F

from sillon.plans.kpi.load import KpiTargets
from sillon.plans.quality.audit import AUDIT_SCHEMA, QualityGateError, run_nightly_audit
from sillon.plans.quality.checks import SqlCountCheck, RowCheck, count_failures
from sillon.plans.quality.gate import run_gated_load
from sillon.plans.quality.rules import build_nightly_checks
from sillon.plans.quality.triage import quarantine, repeated_entries
from sillon.schemas import FARM_SCHEMA, FARM_TABLE, MARKET_SCHEMA, MARKET_TABLE
from sillon.sources.tables import ParquetTable
from tests.builders import at, day, farm_row, frame, market_row, append_to_table
from tests.comparison import assert_same_rows, collect_tuples


def count_nightly_check_failures(spark, farm_rows, market_rows):
    tables = {
        FARM_TABLE: frame(spark, FARM_SCHEMA, farm_rows),
        MARKET_TABLE: frame(spark, MARKET_SCHEMA, market_rows),
    }
    return [
        row.failed_rows
        for row in sorted(
            count_failures(tables, build_nightly_checks(day(2))).collect()
        )
    ]


def sources(spark, root, farm_rows, market_rows):
    audit_table = ParquetTable(spark, f"{root}/audit", AUDIT_SCHEMA)
    return (
        append_to_table(spark, root / "farm", FARM_SCHEMA, farm_rows),
        append_to_table(spark, root / "market", MARKET_SCHEMA, market_rows),
        audit_table,
    )


def test_nulls_and_boundary_values_pass_checks(spark):
    farm_rows = [
        farm_row(
            surface_ha=0,
            stress_hydrique_score=5,
            fertilite_sol_score=10,
            risque_maladie_score=None,
        )
    ]
    market_rows = [
        market_row(prix_tonne_fcfa=105_000, indice_penurie=0),
        market_row(on=2, prix_kg_fcfa=None),
    ]
    assert (
        count_nightly_check_failures(spark, [*farm_rows, farm_row(on=5)], market_rows)
        == [0] * 10
    )
    assert count_nightly_check_failures(spark, [], []) == [0] * 10


def test_each_check_counts_a_violation_once(spark):
    farm_rows = [
        farm_row("no region", on=5, region=None, culture=None),
        *(farm_row("thrice", on=5) for _ in range(3)),
        farm_row("negative", on=5, surface_ha=-1, biomasse_estimee=-1),
        farm_row("off scale", on=5, stress_hydrique_score=5.01, score_sante_culture=-1),
        farm_row("unpriced", on=1),
    ]
    market_rows = [
        market_row(date_prix=None),
        *(market_row(on=3) for _ in range(3)),
        market_row(on=4, demande_locale=-1),
        market_row(on=5, indice_penurie=6),
        market_row(on=6, prix_tonne_fcfa=105_000.01),
    ]
    assert count_nightly_check_failures(spark, farm_rows, market_rows) == [1] * 10


def test_quality_gate_writes_audit_results_before_raising(spark, tmp_path):
    farm_table, market_table, audit_table = sources(
        spark, tmp_path, [farm_row(), farm_row(surface_ha=-1)], [market_row()]
    )
    with pytest.raises(
        QualityGateError, match="farm_duplicate_business_key=1, farm_negative_values=1"
    ):
        run_nightly_audit(farm_table, market_table, audit_table, at(days=1))
    assert not run_nightly_audit(
        farm_table, market_table, audit_table, at(days=2), fail_on_error=False
    ).passed
    assert_same_rows(
        audit_table.read().groupBy("run_id").count(),
        [("20250802T000000Z", 10), ("20250803T000000Z", 10)],
    )


@pytest.mark.parametrize(
    ("flaw", "passes"),
    [({"surface_ha": -1}, False), ({"stress_hydrique_score": 9}, True)],
)
def test_errors_block_a_load_and_warnings_do_not(spark, tmp_path, flaw, passes):
    farm_table, market_table, audit_table = sources(
        spark, tmp_path, [farm_row(**flaw)], [market_row()]
    )
    audit_result, report = run_gated_load(
        farm_table,
        market_table,
        audit_table,
        KpiTargets.under(spark, f"{tmp_path}/out"),
        at(days=1),
    )
    assert (
        audit_result.passed
        == (report is not None)
        == (tmp_path / "out").exists()
        == passes
    )
    assert audit_table.read().count() == 10


def test_checks_support_column_expressions_and_sql_queries(spark):
    checks = [
        SqlCountCheck("large", "warning", "t", "SELECT count(*) FROM {t} WHERE id > 6"),
        RowCheck("odd", "error", "t", F.col("id") % 2 == 1, details='It\'s "odd"'),
    ]
    counts_df = count_failures({"t": spark.range(10)}, checks).select(
        "check_name", "details", "failed_rows"
    )
    assert_same_rows(counts_df, [("large", "", 3), ("odd", 'It\'s "odd"', 5)])
    with pytest.raises(ValueError, match="severity"):
        RowCheck("typo", "fatal", "t", "true")


def test_union_of_valid_and_quarantined_rows_equals_source(spark, tmp_path):
    source_df = frame(
        spark,
        FARM_SCHEMA,
        [farm_row("A"), farm_row("B"), farm_row("B", score_sante_culture=11)],
    )
    valid_df, quarantined_df = quarantine(source_df, FARM_TABLE, str(tmp_path))
    assert_same_rows(
        valid_df.union(quarantined_df.select(source_df.columns)), source_df
    )
    failed_checks = [
        "farm_duplicate_business_key",
        "farm_duplicate_business_key,farm_scores_out_of_range",
    ]
    assert_same_rows(
        quarantined_df.select("failed_checks", "severity"),
        [(names, "error") for names in failed_checks],
    )


def test_duplicate_conflict_detection_is_null_safe(spark):
    rows = [
        farm_row("same"),
        farm_row("same", created_at=at()),
        farm_row("fixed"),
        farm_row("fixed", surface_ha=1),
    ]
    duplicates_df = repeated_entries(
        frame(spark, FARM_SCHEMA, rows), FARM_TABLE
    ).select("parcelle_id", "conflicting")
    assert dict(collect_tuples(duplicates_df)) == {"same": False, "fixed": True}
