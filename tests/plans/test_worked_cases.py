"""Tests for reports on small synthetic snapshots, with hand-computed results for ties, nulls and boundary values."""

import json
from decimal import Decimal

import pytest

from sillon.catalog import named_queries
from sillon.plans.lakehouse.crop_sheets import MEASURE_PREFIXES
from sillon.schemas import FARM_TABLE, HISTORY_YEARS, MARKET_TABLE, SOURCE_SCHEMAS
from tests.builders import (
    add_file,
    arrow_table,
    at,
    day,
    farm_row,
    field_event,
    market_row,
    reading,
    topic_records,
)
from tests.comparison import assert_same_rows

QUERIES = named_queries()
HEADER = ";".join(
    [
        "region",
        *(
            f"{prefix}_{year}"
            for year in HISTORY_YEARS
            for prefix in MEASURE_PREFIXES.values()
        ),
    ]
)
REGIONS = [(1, "Thiès", "TH", "Coast", None, None), (2, "Nord", "NO", None, None, None)]

# Joined to a default ``market_row``, a default farm row has a risk score of 1 and a margin of 350.
DISEASE_RISK_FIELDS = dict(risque_maladie_score=5)
COMBINED_RISK_FIELDS = dict(risque_maladie_score=5, stress_hydrique_score=5)
UNPROFITABLE_FIELDS = dict(cout_journalier_fcfa=500)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a named query on the given rows; all other tables are empty."""

    def run_query(query_name, farm=(), market=(), **tables):
        tables |= {FARM_TABLE: farm, MARKET_TABLE: market}
        for name, schema in SOURCE_SCHEMAS.items():
            add_file(
                tmp_path / f"{name}.parquet", arrow_table(schema, tables.get(name, []))
            )
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def build_crop_sheet(crop, *lines):
    """Return the file name and contents of a crop CSV.

    Each line holds a region, then the area, yield and production for the first years. Later years are left empty.
    """
    return f"{crop}-all.csv", "\n".join([HEADER, *lines])


def messages(topic, *payloads):
    return topic_records(
        topic,
        [
            payload if isinstance(payload, str) else json.dumps(payload)
            for payload in payloads
        ],
    )


def test_late_rows_missed_by_watermark(run):
    deadline = at(days=1, hours=2)
    late_ts = at(days=1, hours=2, microseconds=1)
    farm_rows = [farm_row(created_at=ts) for ts in (deadline, None, late_ts)] + [
        farm_row(on=2),
        farm_row(on=3),
    ]
    market_rows = [
        market_row(created_at=deadline),
        market_row(created_at=at(days=5)),
        market_row(on=2),
    ]
    expected = [
        (day(1), "Nord", 6, 2, 2, 4 / 6, at(days=5)),
        (day(2), "Nord", 1, 0, 0, 0.0, None),
    ]
    assert_same_rows(run("late_rows_missed_by_mark", farm_rows, market_rows), expected)


def test_plot_priority_history(run):
    farm_rows = [farm_row(on=n) for n in (1, 2, 3, 4)] + [
        farm_row(on=3, **DISEASE_RISK_FIELDS),
        farm_row(on=3, **UNPROFITABLE_FIELDS),
    ]
    result_df = run(
        "plot_priority_history",
        [*farm_rows, farm_row(on=5, **COMBINED_RISK_FIELDS)],
        [market_row(on=n) for n in (1, 2, 3, 5)],
    )
    expected = [
        ("P1", day(1), day(2), "stable", 2, None, False),
        ("P1", day(3), day(3), "critique", 1, "stable", False),
        ("P1", day(5), day(5), "critique", 1, "critique", True),
    ]
    assert_same_rows(result_df, expected)


def test_plot_intervention_worklist(run):
    farm_rows = [farm_row(f"P{n}", **UNPROFITABLE_FIELDS) for n in range(2, 11)] + [
        farm_row("calm"),
        farm_row("P9", **COMBINED_RISK_FIELDS),
    ]
    farm_rows += [
        farm_row("A", revenu_estime_fcfa=None, **COMBINED_RISK_FIELDS),
        farm_row("B", risque_maladie_score=None, **UNPROFITABLE_FIELDS),
    ]
    result_df = run("plot_intervention_worklist", farm_rows, [market_row()])
    expected_order = ["P9", "A", "P10", "P2", "P3", "P4", "P5", "P6", "P7", "P8"]
    expected = [
        (rank, plot_id, 11) for rank, plot_id in enumerate(expected_order, start=1)
    ]
    assert_same_rows(
        result_df.select("visit_rank", "parcelle_id", "critical_plots"), expected
    )


def test_weekly_kpi_cube(run):
    sunday_rows = [
        farm_row(on=3),
        farm_row(on=3, **UNPROFITABLE_FIELDS),
        farm_row(on=3, culture="mil", revenu_estime_fcfa=None),
    ]
    market_rows = [market_row(on=3), market_row(on=3, culture="mil"), market_row(on=4)]
    rice_kpis = (2, 1, 1, 150.0, 1.0)
    millet_kpis = (1, 1, 0, None, 1.0)
    combined_kpis = (3, 1, 1, 150.0, 1.0)
    monday_kpis = (1, 1, 0, 350.0, 1.0)
    levels = [("region_culture", "Nord", "riz"), ("culture", None, "riz")]
    levels += [("region", "Nord", None), ("all", None, None)]
    expected = [
        (day(-3), *level, *kpis)
        for level, kpis in zip(
            levels, (rice_kpis, rice_kpis, combined_kpis, combined_kpis)
        )
    ]
    expected += [(day(-3), *level[:2], "mil", *millet_kpis) for level in levels[:2]]
    expected += [(day(4), *level, *monday_kpis) for level in levels]
    assert_same_rows(
        run("weekly_kpi_cube", [*sunday_rows, farm_row(on=4)], market_rows), expected
    )


def test_daily_quality_score(run):
    farm_rows = [
        farm_row("twice"),
        farm_row("twice", region="Sud"),
        farm_row("bound", fertilite_sol_score=10),
    ]
    farm_rows += [
        farm_row("both", surface_ha=-1, fertilite_sol_score=11),
        farm_row("warned", stress_hydrique_score=5.01),
    ]
    market_rows = [
        market_row(prix_tonne_fcfa=105_000),
        market_row(culture="mil", prix_tonne_fcfa=105_000.01),
    ]
    expected = [
        (FARM_TABLE, day(1), "Nord", 4, 2, 1, 0.25),
        (FARM_TABLE, day(1), "Sud", 1, 1, 0, 0.0),
        (MARKET_TABLE, day(1), "Nord", 2, 0, 1, 0.5),
    ]
    assert_same_rows(run("daily_quality_score", farm_rows, market_rows), expected)


def test_unpriced_farm_rows(run):
    farm_rows = [
        farm_row(on=29, id=1),
        farm_row(on=29, id=2, region="Nord "),
        farm_row(on=28, id=3),
        farm_row(on=28, id=4),
    ]
    result_df = run(
        "unpriced_farm_rows", farm_rows, [market_row(on=29, prix_kg_fcfa=None)]
    )
    assert_same_rows(
        result_df.select("id", "is_yesterday"), [(2, True), (3, False), (4, False)]
    )


def test_quality_audit_history(run):
    first_run_ts = at(days=27, hours=1, minutes=30)
    farm_rows = [
        farm_row("A", on=27, surface_ha=-1, created_at=first_run_ts),
        farm_row("B", on=29, surface_ha=-1),
    ]
    result_df = run("quality_audit_history", farm_rows).where(
        "failed_rows > 0 OR alert IS NOT NULL"
    )
    expected_negative = [
        (5, 1, None, "new_failure"),
        (15, 1, 1, None),
        (25, 2, 1, "worse"),
    ]
    expected_unpriced = [
        (10, 1, None, "new_failure"),
        (20, 0, 1, "recovered"),
        (30, 1, 0, "new_failure"),
    ]
    assert_same_rows(
        result_df.select("id", "failed_rows", "previous_failed_rows", "alert"),
        expected_negative + expected_unpriced,
    )


def test_sensor_rule_evaluation(run):
    heat_anomaly = {"temperature_air": 39, "is_anomaly": True}
    included_payloads = [
        heat_anomaly,
        heat_anomaly,
        {"temperature_air": 38, "is_anomaly": True},
    ]
    included_payloads += [{"humidite_sol": 1, "is_anomaly": False}]
    excluded_payloads = [
        heat_anomaly | {"is_anomaly": "oui"},
        heat_anomaly | {"ph_sol": "7"},
        {"temperature_air": 50},
    ]
    records = messages("sensor.raw", *included_payloads, *excluded_payloads) + messages(
        "field.raw", heat_anomaly
    )
    expected = [
        ("temperature_air_gt_38", 2, 0, 1, 1, 1.0, 2 / 3),
        ("humidite_sol_lt_20", 0, 1, 3, 0, 0.0, 0.0),
        ("indice_stress_hydrique_gt_1_8", 0, 0, 3, 1, None, 0.0),
        ("ph_sol_out_of_range", 0, 0, 3, 1, None, 0.0),
        ("any", 2, 1, 1, 0, 2 / 3, 2 / 3),
    ]
    assert_same_rows(run("sensor_rule_evaluation", topic_records=records), expected)


def test_station_estimate_check(run):
    # These measurements give an evapotranspiration of 48 and a water stress index of 4.8.
    dry_reading = {
        "region": "Nord",
        "temperature_air": 30,
        "rayonnement_solaire": 900,
        "pluviometrie": 0,
    }
    false_negatives = [
        dry_reading,
        dry_reading | {"indice_stress_hydrique": 1.8, "evapotranspiration": 44},
    ]
    true_positive, false_positive = (
        dry_reading | {"indice_stress_hydrique": 2, "pluviometrie": rainfall}
        for rainfall in (0, 30)
    )
    records = messages(
        "sensor.raw",
        *false_negatives,
        true_positive,
        false_positive | {"region": "NORD", "evapotranspiration": 50},
    )
    assert_same_rows(
        run("station_estimate_check", topic_records=records),
        [("nord", 4, -1.0, 3.0, 1, 2)],
    )


def test_crop_sheet_audit(run):
    files = [
        build_crop_sheet("riz", "Nord;nd;12,5;3", "nord;1;;3", ""),
        ("mil.csv", HEADER[:-15]),
        ("old.csv.bak", ""),
    ]
    expected = [
        ("riz-all.csv", "loaded", None, 2, 1, 2),
        ("mil.csv", "incomplete", "prod_tonn_2012", 0, 0, 0),
        ("old.csv.bak", "ignored", None, 0, 0, 0),
    ]
    assert_same_rows(
        run("crop_sheet_audit", crop_files=files, regions=REGIONS), expected
    )


def test_production_rollup(run):
    files = [
        build_crop_sheet("riz", "Thiès;1;100;5", "Thiès;3;200;", "Nord;0;900;2", ";;;")
    ]
    result_df = run("production_rollup", crop_files=files, regions=REGIONS).where(
        "annee = 2003 OR annee IS NULL"
    )
    expected = [
        ("region", 2003, "Coast", "Thiès", 2, 4.0, 5.0, 175.0),
        ("region", 2003, None, "Nord", 1, 0.0, 2.0, None),
        ("region", 2003, None, None, 1, None, None, None),
        ("zone", 2003, "Coast", None, 2, 4.0, 5.0, 175.0),
        ("zone", 2003, None, None, 2, 0.0, 2.0, None),
        ("year", 2003, None, None, 4, 4.0, 7.0, 175.0),
        ("total", None, None, None, 40, 4.0, 7.0, 175.0),
    ]
    assert_same_rows(result_df, expected)


def test_top_crops_by_region(run):
    files = [
        build_crop_sheet("riz", "A;;;0.1", "A;;;0.2", "B;;;"),
        build_crop_sheet("mil", "A;;;0.3", ";;;9"),
    ]
    files += [
        build_crop_sheet("Zea", "A;;;0.3001", "B;;;0"),
        build_crop_sheet("sorgho", "A;;;0.3"),
    ]
    expected = [
        ("A", 2003, rank, crop, 0.3)
        for rank, crop in enumerate(["Zea", "mil", "riz"], start=1)
    ]
    assert_same_rows(
        run("top_crops_by_region", crop_files=files),
        [*expected, ("B", 2003, 1, "Zea", 0.0)],
    )


def test_subsidy_efficiency(run):
    payments = [
        (1, 2003, 1_500_000, 4),
        (1, 2003, 500_000, None),
        (2, 2003, 0, 0),
        (2, 2004, None, 3),
        (9, 2003, 1, 1),
    ]
    subsidies = [(n, *row, None) for n, row in enumerate([*payments, (1, None, 1, 1)])]
    files = [
        build_crop_sheet("riz", "Thiès;;;5", "Thiès;;;5", "Nord;;;1", "Thies;;;99")
    ]
    expected = [
        (1, 2003, "Thiès", 2_000_000, 4, 10.0, 500_000.0, 5.0),
        (2, 2003, "Nord", 0, 0, 1.0, None, None),
        (2, 2004, "Nord", None, 3, None, None, None),
    ]
    result_df = run(
        "subsidy_efficiency",
        crop_files=files,
        regions=REGIONS,
        subventions_agricoles=subsidies,
    )
    assert_same_rows(result_df, expected)


def test_yield_against_history(run):
    yields = [
        ("Thies", 100),
        ("Thiès", 200),
        ("Thies", 0),
        ("thies", 50),
        ("Nord", None),
    ]
    farm_rows = [
        farm_row(region=region, rendement_estime_kg_ha=value)
        for region, value in yields
    ]
    result_df = run(
        "yield_against_history",
        farm_rows,
        crop_files=[
            build_crop_sheet("riz", "Thiès;1;200;", "Thiès;9;400;", "Thiès;1;0;")
        ],
    )
    assert_same_rows(
        result_df,
        [
            ("Thiès", "riz", 2, 150.0, 2, 300.0, 0.5),
            ("thies", "riz", 1, 50.0, 0, None, None),
        ],
    )


def test_market_price_spread(run):
    quotes = [
        ("b", 99, 50),
        ("b", 10, -1),
        ("B", 10, 3),
        ("c", 15, None),
        ("c", 0, 70),
        ("a", 15, None),
    ]
    market_rows = [
        market_row(region=name, prix_kg_fcfa=price, offre_disponible_tonnes=supply)
        for name, price, supply in quotes
    ]
    assert_same_rows(
        run("market_price_spread", market=market_rows),
        [("riz", day(1), 4, 10, 15, "B", "a", 12.5, 2, None)],
    )


def test_farm_days_with_field_activity(run):
    farm_rows = [
        farm_row(besoin_eau_estime_mm=1),
        farm_row(besoin_eau_estime_mm=2),
        farm_row("P2"),
    ]
    irrigation_event = field_event(
        at(days=1, microseconds=-1), dose_irrigation_mm=3.0, presence_maladie=True
    )
    events = [
        irrigation_event,
        irrigation_event,
        field_event(at(), dose_irrigation_mm=float("nan"), engrais_applique_kg=4.0),
    ]
    events += [field_event(at(days=1)), field_event(at(), parcelle_id=None)]
    expected = [
        ("P1", day(1), "both", Decimal(2), Decimal(1), 2, 1, 3.0, 4.0),
        ("P1", day(2), "field", None, None, 1, 0, 0.0, 0.0),
        ("P2", day(1), "farm", None, Decimal(1), 0, 0, 0.0, 0.0),
    ]
    assert_same_rows(
        run("farm_days_with_field_activity", farm_rows, field_events=events), expected
    )


def test_irrigation_dose_with_decimal_overflow_still_clears_deficit(run):
    farm_rows = [farm_row(on=n, besoin_eau_estime_mm=5) for n in (1, 2, 3)]
    events = [
        field_event(at(days=n), dose_irrigation_mm=dose)
        for n, dose in enumerate([1.005, 1e30, -2.0])
    ]
    result_df = run("plot_water_deficit", farm_rows, field_events=events).select(
        "balance_date", "irrigation_mm", "deficit_mm"
    )
    assert_same_rows(
        result_df,
        [(day(1), Decimal("1.01"), Decimal("3.99")), (day(2), None, 0), (day(3), 0, 5)],
    )


def test_disease_treatment_delay(run):
    def build_disease_event(event_id, seconds, **overrides):
        return field_event(
            at(seconds=seconds), event_id=event_id, presence_maladie=True, **overrides
        )

    events = [
        build_disease_event("a", 0.5),
        build_disease_event("a", 0.5),
        build_disease_event("c", 11),
    ]
    events += [
        build_disease_event("b", 10, intervention_humaine="traitement_biologique")
    ]
    events += [
        field_event(at(seconds=5), intervention_humaine="Traitement_fongicide"),
        build_disease_event("d", 0, parcelle_id=None),
    ]
    events += [
        field_event(
            at(seconds=20),
            parcelle_id="P2",
            intervention_humaine="traitement_fongicide",
        )
    ]
    result_df = run("disease_treatment_delay", field_events=events).select(
        "event_id", "treated_at", "delay_seconds"
    )
    assert_same_rows(
        result_df,
        [("a", at(seconds=10), 9), ("b", at(seconds=10), 0), ("c", None, None)],
    )


def test_payload_schema_drift(run):
    payloads = [
        '{"a": 1, "n": {"x": 1}}',
        '{"\\u0061": 2.5, "A": null}',
        '{"a": 1, "a": "3"}',
        "{}",
        '{"a": 1} x',
    ]
    expected = [
        ("t", "a", "number", 2, 0.5, at(), at(seconds=1)),
        ("t", "a", "string", 1, 0.25, at(seconds=2), at(seconds=2)),
        ("t", "A", "null", 1, 0.25, at(seconds=1), at(seconds=1)),
        ("t", "n", "object", 1, 0.25, at(), at()),
    ]
    assert_same_rows(
        run("payload_schema_drift", topic_records=messages("t", *payloads)), expected
    )


def test_alert_topics_consume(run):
    overdose_event = {
        "engrais_applique_kg": 23,
        "event_id": "e",
        "parcelle_id": 7,
        "sequence": 1.5,
    }
    hot_alkaline_reading = {
        "ph_sol": 9,
        "temperature_air": 39,
        "region": " N",
        "sequence": 4,
        "timestamp": "x",
    }
    records = messages("sensor.raw", hot_alkaline_reading) + messages(
        "field.raw", overdose_event, overdose_event, {}
    )
    result_df = run("alert_topics_consume", topic_records=records)
    sensor_topics = ("sensor.anomalies", "sensor.raw")
    field_topics = ("field.anomalies", "field.raw")
    expected = [
        (*sensor_topics, "temperature_air_gt_38", 1, " N", None, None, "x", 4),
        (*sensor_topics, "ph_sol_out_of_range", 2, " N", None, None, "x", 4),
        *[(*field_topics, "sur_dose_engrais", 1, None, None, "e", None, None)] * 2,
    ]
    assert_same_rows(result_df, expected)


def test_assign_plot_ids(run):
    sort_keys = [
        ("a", "riz", 1),
        ("Z", "riz", 2),
        ("Z", "riz", 1),
        ("Z", "riz", 1),
        ("Z", "mil", 9),
        (" a", "riz", 1),
    ]
    farm_rows = [
        farm_row(id=n, region=region, culture=crop, on=day_number)
        for n, (region, crop, day_number) in enumerate(sort_keys)
    ]
    expected = [
        (row_id, n, f"PARC-100{n}")
        for n, row_id in enumerate([5, 4, 2, 3, 1, 0], start=1)
    ]
    assert_same_rows(run("assign_plot_ids", farm_rows), expected)


def test_region_year_panel(run):
    infrastructure_keys = [(1, 2003), (1, 2003), (1, 2013), (7, 2003)]
    result_df = run(
        "region_year_panel",
        regions=REGIONS,
        infrastructures=[
            (n, *key, None, None, None) for n, key in enumerate(infrastructure_keys)
        ],
        subventions_agricoles=[
            (1, 2, 2012, None, None, None),
            (2, 2, None, None, None, None),
        ],
        crop_files=[
            build_crop_sheet("riz", "Thiès;;;0", "Thiès;;;1", "Nord;1;1;"),
            build_crop_sheet("mil", "Thiès;;;1", "nord;;;1"),
        ],
    )
    nonzero_counts = {(1, 2003): (2, 0, 2), (2, 2012): (0, 1, 0)}
    expected = [
        (n, year, name, *nonzero_counts.get((n, year), (0, 0, 0)))
        for n, name, *_ in REGIONS
        for year in HISTORY_YEARS
    ]
    assert_same_rows(result_df, expected)


def test_region_name_reconciliation(run):
    readings = [
        reading(at(), region=name)
        for name in (" THIES ", "Thiès", "Thies", "Thies", "This", None)
    ]
    regions = [*REGIONS, (3, "Thies", "T2", None, None, None)]
    expected = [
        (" THIES ", 1, "normalized", 1, "Thiès"),
        ("Thiès", 1, "normalized", 1, "Thiès"),
        ("Thies", 2, "exact", 3, "Thies"),
        ("This", 1, "none", None, None),
        (None, 1, "none", None, None),
    ]
    result_df = run(
        "region_name_reconciliation", regions=regions, sensor_readings=readings
    )
    assert_same_rows(result_df.drop("source_table"), expected)


def test_region_risk_scorecard(run):
    climate = {
        "annual_avg_temp": 30,
        "annual_avg_precip": 400,
        "projected_precip_change_2050": -10,
    }
    hot_reading = reading(at(), region="Thies", temperature_air=38.5)
    disease_event = field_event(at(), presence_maladie=True)
    non_alert_temperatures = (38.0, float("inf"), None)
    non_alert_readings = [
        reading(at(), region="Thiès", temperature_air=value, humidite_sol=20.0)
        for value in non_alert_temperatures
    ]
    result_df = run(
        "region_risk_scorecard",
        [farm_row(), farm_row("P2", **UNPROFITABLE_FIELDS)],
        [market_row()],
        regions=REGIONS,
        climate_responses=[
            (1, at(), json.dumps({"Nord": climate})),
            (2, at(), json.dumps({"Thies": climate})),
        ],
        sensor_readings=[
            hot_reading,
            hot_reading,
            *non_alert_readings,
            reading(at(), region="nord"),
        ],
        field_events=[disease_event, disease_event, field_event(at())],
    )
    assert_same_rows(
        result_df,
        [(1, "Thiès", 290.0, None, 0.25, None), (2, "Nord", None, 0.5, None, 0.5)],
    )


def test_field_log_ingest_handles_bom_and_misleading_file_names(run):
    files = [
        ("old", '\ufeff{"event_id": "a"}\\n{"event_id": "b"}\\n{}'),
        ("a.ndjson.gz", "{}\n"),
        ("é" * 120, "x"),
    ]
    result_df = run("field_log_ingest", field_log_files=files).drop("line_text")
    old_file_rows = [
        ("old", 1, True, "a"),
        ("old", 2, True, "b"),
        ("old", 3, True, None),
    ]
    assert_same_rows(
        result_df,
        [*old_file_rows, ("a.ndjson.gz", 1, True, None), ("é" * 120, 1, False, None)],
    )


def test_crop_bronze_load_handles_long_and_misleading_file_names(run):
    result_df = run(
        "crop_bronze_load",
        crop_files=[build_crop_sheet("é" * 45, "A;1;2;3"), ("notes.gz", "plain text")],
    )
    assert_same_rows(
        result_df.where("annee = 2003"), [("A", "é" * 45, 2003, 1.0, 2.0, 3.0)]
    )
