"""Test KPI formulas, the nightly load and its retries, backfills and merges."""

import csv
import uuid
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sillon.plans.kpi import load, merge
from sillon.plans.kpi.coverage import score_with_last_price
from sillon.plans.kpi.indicators import kpi_rows, join_and_score
from sillon.plans.kpi.load import (
    KpiTargets,
    LoadValidationError,
    backfill_lake,
    reload_outputs,
    run_daily_load,
)
from sillon.plans.kpi.recovery import (
    reconcile,
    reconcile_summary_rows,
    rehearse_restart,
)
from sillon.plans.kpi.summary import (
    priority_summary,
    read_summaries,
    run_stamp,
    write_summary,
)
from sillon.schemas import FARM_SCHEMA, MARKET_SCHEMA
from sillon.sources.folders import Location
from sillon.sources.tables import MissingSourceError, ParquetTable
from tests.builders import at, day, farm_row, frame, market_row, append_to_table
from tests.comparison import assert_same_rows, collect_tuples


class SimulatedCrash(Exception):
    pass


def crash(*_, **__):
    raise SimulatedCrash


class LoadHarness:
    """Test harness holding the append-only farm and market source tables and the KPI load targets."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.targets = KpiTargets.under(spark, str(root / "out"))
        self.add([], [])

    def add(self, farm_rows, market_rows):
        self.farm = append_to_table(
            self.spark, self.root / "farm", FARM_SCHEMA, farm_rows
        )
        self.market = append_to_table(
            self.spark, self.root / "market", MARKET_SCHEMA, market_rows
        )

    def run(self, run_ts, **target_overrides):
        return run_daily_load(
            self.farm, self.market, replace(self.targets, **target_overrides), run_ts
        )


@pytest.fixture
def site(spark, tmp_path):
    return LoadHarness(spark, tmp_path)


def list_data_files(directory):
    return sorted(
        path
        for path in Path(directory).rglob("*")
        if path.is_file() and path.name[0] not in "._"
    )


def read_stored_totals(harness):
    """Return the lake, table and quarantine row counts and the reports' total plot count, read without Spark."""
    output_dir = harness.root / "out"
    files_per_target = (
        list_data_files(output_dir / name) for name in ("lake", "table", "set_aside")
    )
    row_counts = [
        sum(pq.read_metadata(file).num_rows for file in files)
        for files in files_per_target
    ]
    report_rows = [
        row
        for file in list_data_files(output_dir / "reports")
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    return *row_counts, sum(int(row["nb_parcelles"]) for row in report_rows)


def add_large_day(harness, on):
    """Add 1,000 synthetic crops for one day, with names long enough to produce 20 MB of report data."""
    crops = [f'{n},"\n{"x" * 20_000}' for n in range(1000)]
    harness.add(
        [farm_row(on=on, culture=crop) for crop in crops],
        [market_row(on, culture=crop) for crop in crops],
    )


def max_report_bytes_per_task(harness):
    summaries_df = read_summaries(harness.spark, harness.targets.reports.path)
    return max(
        size
        for _, size in summaries_df.groupBy(F.spark_partition_id())
        .agg(F.sum(F.length("culture")))
        .collect()
    )


def track_python_task_reads(spark, monkeypatch, metrics_dir):
    """Record in ``metrics_dir`` how many Parquet rows each Python task opens, since Spark does not count them."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def tracked_map_in_arrow(df, func, schema):
        def tracked_func(batches):
            with mock.patch.object(
                pq, "ParquetFile", wraps=pq.ParquetFile
            ) as parquet_file_spy:
                yield from func(batches)
            row_count = sum(
                pq.read_metadata(call.args[0]).num_rows
                for call in parquet_file_spy.call_args_list
            )
            (metrics_dir / uuid.uuid4().hex).write_text(str(row_count))

        return original_map_in_arrow(df, tracked_func, schema)

    metrics_dir.mkdir()
    monkeypatch.setattr(dataframe_cls, "mapInArrow", tracked_map_in_arrow)


def test_priority_threshold_boundaries(spark):
    cases = [
        (5, 5, 0, 1, "critique"),
        (2.3, 3.8, 4.8, 1, "surveillance"),
        (2, 5, 0, 1, "surveillance"),
        (2.3, 4.1, 0.5, 1, "stable"),
        (0, 0, 0, -0.01, "critique"),
        (0, 0, 0, 0, "stable"),
        (None, 5, 5, 1, "stable"),
        (None, 5, 5, -1, "critique"),
        (3, 3, 3, None, "surveillance"),
    ]
    farm_rows, market_rows = [], []
    for n, (disease_risk, water_stress, volatility, margin, _) in enumerate(cases):
        scores = dict(
            risque_maladie_score=disease_risk, stress_hydrique_score=water_stress
        )
        farm_rows.append(farm_row(on=n, revenu_estime_fcfa=margin, **scores))
        market_rows.append(
            market_row(
                on=n, indice_volatilite_prix=volatility, revenu_potentiel_fcfa=150
            )
        )
    scored_df = join_and_score(
        frame(spark, FARM_SCHEMA, farm_rows), frame(spark, MARKET_SCHEMA, market_rows)
    )
    assert collect_tuples(
        scored_df.orderBy("date_obs").select("priorite_intervention")
    ) == [case[-1:] for case in cases]


def test_load_processes_only_days_after_watermark(site):
    rounding_tie_row = farm_row(
        on=2, risque_maladie_score=0, stress_hydrique_score=0.25
    )
    site.add([rounding_tie_row], [market_row(on=n) for n in (1, 2, 3)])
    first_run = site.run(at(days=2))
    site.add(
        [farm_row("late", on=1), farm_row("late", on=2), farm_row("new", on=3)], []
    )
    second_run = site.run(at(days=3))

    assert (
        first_run.mark,
        second_run.mark,
        second_run.farm_candidates,
        second_run.loaded_today,
    ) == (None, day(2), 1, 1)
    table_df = site.targets.table.read().select(
        "parcelle_id", "risque_global_score", "created_at"
    )
    assert_same_rows(
        table_df,
        [("P1", Decimal("0.38"), at(days=2)), ("new", Decimal("1.00"), at(days=3))],
    )
    assert_same_rows(
        site.targets.lake.read().select("risque_global_score"), [(0.375,), (1.0,)]
    )
    summaries_df = read_summaries(site.spark, site.targets.reports.path).select(
        "run_stamp", "date_obs"
    )
    assert_same_rows(
        summaries_df, [("20250803_000000", day(2)), ("20250804_000000", day(3))]
    )


def test_rewinding_watermark_adds_only_late_arriving_keys(site):
    site.add([farm_row(on=n) for n in (1, 2)], [market_row(on=n) for n in (1, 2)])
    site.run(at(days=2))
    site.add([farm_row("late", on=n) for n in (1, 2)], [])
    run_daily_load(
        site.farm, site.market, site.targets, at(days=3), reload_after=day(1)
    )
    assert_same_rows(
        reconcile(site.targets), [(day(1), 1, 1, 0, 1), (day(2), 2, 2, 0, 2)]
    )


def test_load_writes_no_data_when_join_is_empty(site):
    site.add([farm_row()], [])
    assert site.run(at(days=1)).status == "ok"
    site.add([], [market_row(culture="mil")])
    assert site.run(at(days=2)).status == "warning"
    assert site.targets.table.exists() and list_data_files(site.root / "out") == []


def test_load_fails_on_missing_source(site):
    with pytest.raises(MissingSourceError, match="daily_market_prices"):
        run_daily_load(
            site.farm,
            replace(site.market, path=f"{site.root}/gone"),
            site.targets,
            at(),
        )


@pytest.mark.parametrize("stop", ["half the table", "the report"])
@pytest.mark.parametrize("retry_day", [5, 6], ids=["same run time", "next night"])
def test_retry_does_not_lose_or_duplicate_rows(site, monkeypatch, stop, retry_day):
    class PartialWriteTable(ParquetTable):
        def append(self, df):
            super().append(df.where(df.date_obs == day(2)))
            raise SimulatedCrash

    site.add(
        [farm_row(plot, on=n) for plot in ("A", "B", "B") for n in (1, 2)],
        [market_row(on=1), market_row(on=2)],
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        if stop == "the report":
            patch.setattr(load, "write_summary", crash)
            site.run(at(days=5))
        else:
            site.run(at(days=5), table=PartialWriteTable(**vars(site.targets.table)))
    report = site.run(at(days=retry_day))

    assert (report.mark, report.rows_before, report.rows_after, report.status) == (
        None,
        0,
        2,
        "ok",
    )
    assert_same_rows(
        reconcile(site.targets), [(day(1), 3, 1, 2, 3), (day(2), 3, 1, 2, 3)]
    )
    assert read_stored_totals(site) == (
        6,
        2,
        4,
        6,
    ) and site.targets.reports.names() == ["daily_summary_20250806_000000"]


def test_reprocessing_fully_quarantined_day_does_not_duplicate_rows(site):
    site.add([farm_row(on=n) for n in (1, 2, 2)], [market_row(on=n) for n in (1, 2, 3)])
    site.run(at(days=2))
    site.add([farm_row(on=3)], [])
    assert site.run(at(days=3)).mark == day(1)
    assert read_stored_totals(site) == (4, 2, 2, 4)


def test_reload_overwrites_days_in_all_targets_and_preserves_earlier_ids(
    site, monkeypatch
):
    edge_case_keys = dict(region=' a,"b"\n', culture="")
    site.add(
        [farm_row(**edge_case_keys), farm_row(on=2), farm_row(on=3)],
        [market_row(**edge_case_keys), *map(market_row, (2, 3))],
    )
    site.run(at(days=3))
    site.add(
        [farm_row("late", **edge_case_keys), farm_row("late", on=2), farm_row(on=3)], []
    )
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(load, "withdraw_days", crash)
        reload_outputs(site.farm, site.market, site.targets, at(days=4), day(1))
    reload_outputs(site.farm, site.market, site.targets, at(days=4, minutes=5), day(1))

    assert read_stored_totals(site) == (5, 3, 2, 5)
    dates_by_id = dict(
        collect_tuples(site.targets.table.read().select("id", "date_obs"))
    )
    assert (
        len(dates_by_id) == 3 and dates_by_id.pop(1) == day(1) and min(dates_by_id) > 3
    )
    summaries_df = read_summaries(site.spark, site.targets.reports.path).select(
        "run_stamp", "region", "culture"
    )
    assert_same_rows(
        summaries_df,
        [
            ("20250804_000000", *edge_case_keys.values()),
            *[("20250805_000000", "Nord", "riz")] * 2,
        ],
    )


def test_large_report_is_split_across_tasks_after_reload(site):
    add_large_day(site, on=1)
    site.add([farm_row(on=2)], [market_row(on=2)])
    site.run(at(days=2))
    reload_outputs(site.farm, site.market, site.targets, at(days=3), day(1))

    assert max_report_bytes_per_task(site) < 17_000_000
    reconciliation_df = (
        reconcile_summary_rows(site.targets)
        .groupBy("lake_rows", "table_rows", "nb_parcelles", "summary_run_ts")
        .count()
    )
    assert_same_rows(
        reconciliation_df, [(1, 1, 1, at(days=2), 1000), (1, 1, 1, at(days=3), 1)]
    )


def test_large_report_is_split_across_tasks_after_restart(site):
    add_large_day(site, on=1)
    site.add([farm_row(plot, on=2) for plot in ("A", "B", "B")], [market_row(on=2)])
    rehearse_restart(site.farm, site.market, site.targets, at(days=2))

    assert max_report_bytes_per_task(site) < 17_000_000
    assert_same_rows(
        reconcile(site.targets), [(day(1), 1000, 1000, 0, 1000), (day(2), 3, 1, 2, 3)]
    )


def test_report_write_does_not_read_all_rows_in_one_task(site, monkeypatch, set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    crops = [f"riz_v{n}" for n in range(30)]
    site.add(
        [farm_row(culture=crop) for crop in crops],
        [market_row(culture=crop) for crop in crops],
    )
    track_python_task_reads(site.spark, monkeypatch, site.root / "notes")
    rehearse_restart(site.farm, site.market, site.targets, at(days=1))

    assert (
        max(
            int(metrics_file.read_text())
            for metrics_file in list_data_files(site.root / "notes")
        )
        == 10
    )
    (report_file,) = list_data_files(site.targets.reports.path)
    assert [
        row["culture"] for row in csv.DictReader(report_file.read_text().splitlines())
    ] == sorted(crops)


def test_load_fails_when_table_row_count_decreases(site):
    class OverwritingTable(ParquetTable):
        append = ParquetTable.replace

    site.add([farm_row("A"), farm_row("B")], [market_row(on=1), market_row(on=2)])
    site.run(at(days=1))
    site.add([farm_row(on=2)], [])
    with pytest.raises(LoadValidationError, match="from 2 to 1"):
        site.run(at(days=2), table=OverwritingTable(**vars(site.targets.table)))


def test_backfill_overwrites_only_partitions_after_watermark(site):
    lake = site.targets.lake
    site.add([farm_row(on=n) for n in (1, 2, 3)], [market_row(on=n) for n in (1, 2, 3)])
    backfill_lake(site.farm, site.market, lake, at(days=4), None)
    files_before = list_data_files(f"{lake.path}/date_obs={day(1)}")
    corrected_table = append_to_table(
        site.spark,
        site.root / "corrected",
        FARM_SCHEMA,
        [farm_row("late", on=1), farm_row("late", on=2)],
    )
    backfill_lake(corrected_table, site.market, lake, at(days=9), day(1))
    assert_same_rows(
        lake.read().select("date_obs", "parcelle_id"),
        [(day(1), "P1"), (day(2), "late")],
    )
    assert list_data_files(f"{lake.path}/date_obs={day(1)}") == files_before


@pytest.mark.parametrize("tasks", [1, 5])
def test_report_is_single_sorted_file_and_preserves_special_characters(
    spark, tmp_path, set_conf, tasks
):
    set_conf("spark.sql.shuffle.partitions", tasks)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    regions = [" Nord", 'A,"b"', "Z", "é"]
    farm_df = frame(
        spark,
        FARM_SCHEMA,
        [farm_row(on=n, region=region) for n in (1, 2) for region in reversed(regions)],
    )
    market_df = frame(
        spark,
        MARKET_SCHEMA,
        [market_row(on=n, region=region) for n in (1, 2) for region in regions],
    )
    summary_df = priority_summary(join_and_score(farm_df, market_df))
    numbered_df = write_summary(
        summary_df, Location(spark, str(tmp_path)), run_stamp(at(hours=2))
    )
    (report_file,) = list_data_files(tmp_path)
    report_rows = list(csv.DictReader(report_file.read_text("utf-8").splitlines()))
    assert (
        report_file.parent.name == "daily_summary_20250801_020000"
        and len(numbered_df.inputFiles()) == tasks
    )
    assert [(row["date_obs"], row["region"]) for row in report_rows] == [
        (str(day(n)), r) for n in (2, 1) for r in regions
    ]


def test_key_conflict_rejects_entire_batch(site):
    def try_append(*plot_ids):
        farm_df = frame(
            site.spark, FARM_SCHEMA, [farm_row(plot_id) for plot_id in plot_ids]
        )
        batch_df = kpi_rows(
            farm_df, frame(site.spark, MARKET_SCHEMA, [market_row()]), at()
        )
        return merge.append_unless_conflicting(batch_df, site.targets.table).drop(
            "date_obs", "region", "culture"
        )

    site.targets.table.create_if_absent()
    assert try_append("A").isEmpty()
    assert_same_rows(try_append("A", "B", "B", "C"), [("A", 1, True), ("B", 2, False)])
    assert collect_tuples(site.targets.table.read().select("parcelle_id")) == [("A",)]


def test_merge_inserts_updates_deletes_and_is_idempotent(site):
    table = merge.current_kpi_table(site.spark, f"{site.root}/current")
    site.add(
        [farm_row("same"), farm_row("fixed", on=2), farm_row("gone", on=3)],
        [market_row(on=n) for n in (1, 2, 3)],
    )
    merge.merge_kpis(site.farm.read(), site.market.read(), table, at(days=4))
    site.add(
        [
            farm_row("fixed", on=2),
            farm_row("new", on=2),
            farm_row("gone", on=3, culture="unpriced"),
        ],
        [],
    )
    merge.merge_kpis(site.farm.read(), site.market.read(), table, at(days=5))

    actions_df = table.read().select("parcelle_id", merge.merge_action(at(days=5)))
    assert dict(collect_tuples(actions_df)) == {
        "same": "kept",
        "fixed": "updated",
        "new": "inserted",
    }
    files_before = list_data_files(table.path)
    merge.merge_kpis(site.farm.read(), site.market.read(), table, at(days=6))
    assert list_data_files(table.path) == files_before


def test_last_price_is_valid_for_seven_days(spark):
    farm_df = frame(spark, FARM_SCHEMA, [farm_row(on=n) for n in (1, 2, 9, 10)])
    scored_df = score_with_last_price(
        farm_df,
        frame(spark, MARKET_SCHEMA, [market_row(on=2, id=1), market_row(on=2, id=2)]),
    )
    unpriced = (None, None, None)
    expected = [
        (day(1), *unpriced),
        (day(2), 2, 0, "stable"),
        (day(9), 2, 7, "stable"),
        (day(10), *unpriced),
    ]
    assert_same_rows(
        scored_df.select(
            "date_obs", "market_id", "price_age_days", "priorite_intervention"
        ),
        expected,
    )
