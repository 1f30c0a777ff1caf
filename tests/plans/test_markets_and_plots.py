"""Test boundary cases of the market and plot reports, and the error bounds of their sketches."""

from collections import Counter

from pyspark.sql import functions as F

from sillon.plans.markets.comovement import comovement_groups
from sillon.plans.markets.prices import price_calendar, rolling_prices
from sillon.plans.plots import disease, queries, water
from sillon.plans.plots.economics import season_economics
from sillon.plans.plots.senders import find_frequent_plots
from sillon.schemas import FARM_SCHEMA, FIELD_EVENTS_SCHEMA, MARKET_SCHEMA, MARKET_TABLE
from sillon.sources.snapshot import read_table
from sillon.sql_definitions import build_sql_definition
from tests.builders import at, day, farm_row, field_event, frame, market_row
from tests.comparison import (
    assert_matches_sql,
    assert_same_rows,
    records,
    collect_tuples,
)


def test_price_calendar_forward_fills_from_before_start_date(spark):
    quotes = [market_row(on=1, prix_kg_fcfa=price) for price in (5, -7, None)] + [
        market_row(on=4, prix_kg_fcfa=None)
    ]
    quotes += [
        market_row(on=4, region="new", prix_kg_fcfa=9),
        market_row(on=20, region="future"),
    ]
    calendar_df = price_calendar(
        frame(spark, MARKET_SCHEMA, quotes), day(3), day(5)
    ).drop("culture")
    expected = [("Nord", day(n), int(n == 4), -7, day(1)) for n in (3, 4, 5)]
    expected += [
        ("new", day(3), 0, None, None),
        ("new", day(4), 1, 9, day(4)),
        ("new", day(5), 0, 9, day(4)),
    ]
    assert_same_rows(
        calendar_df, expected + [("future", day(n), 0, None, None) for n in (3, 4, 5)]
    )


def test_price_spike_threshold_is_exclusive(spark):
    series = {
        "on": [0.8, 0.8, 0.8, 1.0],
        "above": [0.8, 0.8, 0.8, 1.01],
        "too short": [1, 1, 9],
    }
    quotes = [
        market_row(on=n, region=k, prix_kg_fcfa=p)
        for k, prices in series.items()
        for n, p in enumerate(prices)
    ]
    assert collect_tuples(
        rolling_prices(frame(spark, MARKET_SCHEMA, quotes))
        .where("is_spike")
        .select("region")
    ) == [("above",)]


def test_comovement_groups_do_not_depend_on_tile_size(spark, snapshot):
    groups_df = comovement_groups(
        read_table(spark, snapshot, MARKET_TABLE), tile_size=4
    )
    assert_matches_sql(groups_df, build_sql_definition("comovement_groups"), snapshot)


def test_markets_are_grouped_transitively(spark):
    days_by_region = {
        "A": range(20),
        "B": range(40),
        "C": range(20, 40),
        "brief": range(19),
    }
    quotes = [
        market_row(on=n, region=k, prix_kg_fcfa=100 + n % 7)
        for k, days in days_by_region.items()
        for n in days
    ]
    quotes += [
        market_row(on=n, region=region)
        for region in ("flat", "flat too")
        for n in range(40)
    ]
    groups_df = comovement_groups(frame(spark, MARKET_SCHEMA, quotes)).drop("culture")
    singletons = [(name, name, 1, 0) for name in ("brief", "flat", "flat too")]
    assert_same_rows(
        groups_df, [("A", "A", 3, 1), ("B", "A", 3, 2), ("C", "A", 3, 1), *singletons]
    )


def test_tied_plots_share_peer_rank(spark):
    revenues = {"A": 90_000, "B": 500, "C": 500, "D": 0}
    rows = [
        farm_row(plot, revenu_estime_fcfa=revenue) for plot, revenue in revenues.items()
    ]
    rows += [farm_row("withdrawn"), farm_row("withdrawn", revenu_estime_fcfa=None)]
    ranks_df = season_economics(frame(spark, FARM_SCHEMA, rows)).select(
        "parcelle_id", "peer_count", "peer_rank"
    )
    assert_same_rows(ranks_df, [("A", 4, 1), ("B", 4, 2), ("C", 4, 2), ("D", 4, 4)])


def test_water_surplus_is_not_carried_forward(spark):
    farm_df = frame(
        spark, FARM_SCHEMA, [farm_row(on=n, besoin_eau_estime_mm=10) for n in range(6)]
    )
    doses = {0: 1.005, 1: 50.0, 2: float("nan"), 3: -4.0}
    events_df = frame(
        spark,
        FIELD_EVENTS_SCHEMA,
        [field_event(at(days=n), dose_irrigation_mm=mm) for n, mm in doses.items()] * 2,
    )
    deficits_df = water.water_deficit(farm_df, events_df).orderBy("balance_date")
    assert [str(row["deficit_mm"]) for row in records(deficits_df)] == [
        "8.99",
        "0.00",
        "10.00",
        "20.00",
    ]


def test_outbreaks_link_transitively_across_diseases(spark):
    reports = [
        ("A", "rust", 0),
        ("B", "rust", 24),
        ("B", "blight", 200),
        ("C", "blight", 210),
        ("D", "rust", 48.001),
    ]
    events = [
        field_event(at(hours=h), parcelle_id=p, type_maladie=d, presence_maladie=True)
        for p, d, h in reports
    ]
    outbreaks_df = disease.outbreaks(frame(spark, FIELD_EVENTS_SCHEMA, events * 2))
    connected_rows = [
        (plot, "A", 3, at(), count) for plot, count in (("A", 1), ("B", 2), ("C", 1))
    ]
    assert_same_rows(
        outbreaks_df, [*connected_rows, ("D", "D", 1, at(hours=48.001), 1)]
    )


def assert_diseased_plot_estimates(events_df, estimates_df):
    disease_reports = collect_tuples(
        events_df.where("presence_maladie")
        .select(F.lower("region"), F.to_date("event_ts"), "parcelle_id")
        .dropna()
    )
    counts_by_region_day = Counter(report[:2] for report in disease_reports)
    for region, date, row_count, *estimates in collect_tuples(estimates_df):
        assert row_count == counts_by_region_day.pop((region, date))
        for window_days, estimate in zip((1, 7), estimates):
            exact_count = len(
                {
                    plot
                    for r, d, plot in disease_reports
                    if r == region and 0 <= (date - d).days < window_days
                }
            )
            assert estimate >= 1 and abs(estimate - exact_count) <= max(
                2, 0.05 * exact_count
            )
    assert not counts_by_region_day


def test_diseased_plot_estimates_on_snapshot(spark, snapshot):
    events_df = read_table(spark, snapshot, "field_events")
    assert_diseased_plot_estimates(
        events_df, queries.sick_plots_distinct_approx(spark, snapshot)
    )


def test_diseased_plot_estimates_at_high_cardinality(spark):
    events_df = spark.range(60_000).selectExpr(
        "'Nord' AS region",
        "true AS presence_maladie",
        "timestamp_seconds(id div 15000 * 3 * 86400) AS event_ts",
        "string(id % 40000) AS parcelle_id",
    )
    assert_diseased_plot_estimates(
        events_df, disease.estimate_diseased_plot_counts(events_df)
    )


def get_exact_frequent_plots(events_df):
    counts = Counter(
        plot for (plot,) in collect_tuples(events_df.select("parcelle_id").dropna())
    )
    return [
        (plot, row_count, counts.total())
        for plot, row_count in counts.most_common(100)
        if row_count > counts.total() / 100
    ]


def test_frequent_plots_on_snapshot(spark, snapshot):
    expected = get_exact_frequent_plots(read_table(spark, snapshot, "field_events"))
    assert_same_rows(queries.frequent_plots_approx(spark, snapshot), expected)


def test_frequent_plots_are_found_regardless_of_partition_distribution(spark):
    plot_id_expr = "CASE WHEN id < 510 THEN 'burst' WHEN id % 97 = 0 THEN 'steady' WHEN id % 131 = 0 THEN 'below' END"
    events_df = spark.range(50_000, numPartitions=7).selectExpr(
        f"coalesce({plot_id_expr}, string(id)) AS parcelle_id"
    )
    assert len(get_exact_frequent_plots(events_df)) == 2
    assert_same_rows(
        find_frequent_plots(events_df), get_exact_frequent_plots(events_df)
    )
