"""Test crop sheet parsing, climate responses and the three lakehouse layers. The malformed inputs are synthetic."""

import json
from dataclasses import replace

import pytest

from sillon import schemas
from sillon.plans.lakehouse import build, climate, crop_sheets, layers
from sillon.plans.lakehouse.dimensions import audit_constraints
from sillon.sources.text_files import TextFolder
from tests.builders import at, frame, append_to_table
from tests.comparison import assert_same_rows, records, collect_tuples

SINGLE_YEAR_FORMAT = crop_sheets.SheetFormat(range(2003, 2004))
HEADER = "region;superf_ha_2003;rdt_kg_ha_2003;prod_tonn_2003"
REGIONAL_TABLE_ROWS = {
    "regions": [
        (1, "Thiès", "TH", "Coast", 400.0, 1_000_000),
        (2, "Vide", "VI", None, None, 0),
    ],
    "infrastructures": [(1, 1, 2003, 24, 6, 110.0)],
    "subventions_agricoles": [
        (1, 1, 2003, 400_000_000, 1120, "Seed"),
        (2, 2, 2003, 5, 0, None),
        (3, 2, 2003, 8, 4, None),
    ],
}
WEATHER = {
    "annual_avg_temp": 30,
    "annual_avg_precip": 400.0,
    "projected_precip_change_2050": -10,
}


def build_crop_facts(spark, files, sheet_format=SINGLE_YEAR_FORMAT):
    return crop_sheets.crop_facts(
        frame(spark, schemas.TEXT_FILES_SCHEMA, files), sheet_format
    )


def create_climate_responses_df(spark, *bodies):
    return frame(
        spark,
        schemas.CLIMATE_RESPONSES_SCHEMA,
        [(n, at(hours=n // 2), body) for n, body in enumerate(bodies)],
    )


def test_columns_are_resolved_by_name_per_file(spark):
    files = [
        ("riz-a-b.csv", f"{HEADER}\nA;1;2;3"),
        (
            "mil.csv",
            "\ufeff\r\nprod_tonn_2003;note;rdt_kg_ha_2003;superf_ha_2003;region\r\n3;x;2;1;SŽdhiou\r\n\r\n",
        ),
    ]
    expected = [
        ("A", "riz", 2003, 1.0, 2.0, 3.0),
        ("Sédhiou", "mil.csv", 2003, 1.0, 2.0, 3.0),
    ]
    assert_same_rows(build_crop_facts(spark, files), expected)


def test_malformed_values_become_null_without_dropping_rows(spark):
    lines = ["A ;nd;12,5;1 240", ";NaN;Infinity;5d", "B;-1.5", "B;-1.5", ";;;"]
    facts_df = build_crop_facts(
        spark, [("riz-x.csv", "\n".join([HEADER, *lines]))]
    ).drop("culture", "annee")
    null_measures = (None, None, None)
    assert_same_rows(
        facts_df,
        [
            ("A ", *null_measures),
            *[(None, *null_measures), ("B", -1.5, None, None)] * 2,
        ],
    )


def test_quotes_are_parsed_only_when_quoting_is_enabled(spark):
    files = [("riz.csv", f'{HEADER}\n"A;""B""";"1";"";3')]
    assert collect_tuples(
        build_crop_facts(spark, files, replace(SINGLE_YEAR_FORMAT, quoted=True))
    ) == [('A;"B"', "riz.csv", 2003, 1, None, 3)]
    assert build_crop_facts(spark, files).first().region == '"A'


def test_sheets_with_missing_columns_are_rejected_and_other_extensions_ignored(
    spark, tmp_path
):
    files = [
        ("a.csv", "region;superf_ha_2003;rdt_kg_ha_2003\nA;1;2"),
        ("b.csv", ""),
        ("c.csv", HEADER),
    ]
    files += [("d.CSV", f"{HEADER}\nA;1;2;3"), ("e.csv.bak", "junk")]
    (tmp_path / "sheets").mkdir()
    for name, text in files:
        (tmp_path / "sheets" / name).write_text(text)
    assert build.load_crop_facts(
        TextFolder(spark, f"{tmp_path}/sheets").read(),
        f"{tmp_path}/lake",
        SINGLE_YEAR_FORMAT,
    ).isEmpty()
    rejected_df = spark.read.parquet(f"{tmp_path}/lake/{build.REJECTED_SHEETS_PATH}")
    assert dict(collect_tuples(rejected_df)) == {
        "a.csv": ["prod_tonn_2003"],
        "b.csv": HEADER.split(";"),
    }


def test_gaps_rank_nulls_last(spark):
    facts_df = build_crop_facts(
        spark, [("riz.csv", f"{HEADER}\nA;100;1500;160\nB;;1;1\nC;100;1500;100")]
    )
    gaps_df = crop_sheets.largest_gaps(facts_df).select("gap_rank", "region", "ecart")
    assert collect_tuples(gaps_df) == [(1, "C", 50.0), (2, "A", 10.0), (3, "B", None)]


def test_latest_valid_response_is_current(spark):
    valid_bodies = [
        '{"Thies": {"annual_avg_temp": 1}}',
        '{"Thies": {"annual_avg_temp": 2}, "X": {"annual_avg_temp": "3"}}',
    ]
    invalid_bodies = [
        None,
        "{}",
        "<html>",
        '{"error": "down"}',
        '{"A": {}, "B": null}',
        '{"A": []}',
        '{"A": {"x": 1}',
    ]
    responses_df = create_climate_responses_df(spark, *valid_bodies, *invalid_bodies)
    parsed_df = climate.parse_responses(responses_df)
    history_df = climate.climate_history(parsed_df).select(
        "response_id", "region", "annual_avg_temp", "is_current"
    )
    assert_same_rows(
        history_df,
        [(0, "Thiès", 1.0, False), (1, "Thiès", 2.0, True), (1, "X", None, True)],
    )
    assert climate.find_invalid_responses(parsed_df).count() == len(invalid_bodies)
    for initial_limit in (2, 20):
        current_df = climate.current_climate(responses_df, initial_limit).select(
            "region", "annual_avg_temp"
        )
        assert_same_rows(current_df, [("Thiès", 2.0), ("X", None)])


def test_gold_rows_match_hand_calculated_values(spark):
    facts_df = build_crop_facts(
        spark, [("riz.csv", f"{HEADER}\nThiès;100;1500;160\nVide;1;1;1\nUnknown;1;1;1")]
    )
    silver_df = layers.enrich_facts(
        facts_df,
        *(
            frame(spark, schemas.SOURCE_SCHEMAS[name], rows)
            for name, rows in REGIONAL_TABLE_ROWS.items()
        ),
    )
    body = json.dumps({"Thies": WEATHER, "Vide": dict.fromkeys(WEATHER, 0)})
    gold_df = layers.add_climate(
        silver_df, climate.current_climate(create_climate_responses_df(spark, body))
    )
    assert_same_rows(
        gold_df.select("region", *silver_df.columns[-2:], *gold_df.columns[-3:]),
        [
            ("Thiès", 400_000_000 / 1120, 0.00016, 290.0, 1250.0, 0.00004),
            ("Vide", None, None, 300.0, None, None),
            ("Vide", 2.0, None, 300.0, None, None),
            ("Unknown", None, None, None, None, None),
        ],
    )


def test_audit_detects_violations_of_every_constraint(spark):
    yearly_rows = [dict(id=1, region_id=9, annee=2002), dict(id=1), dict()]
    rows_by_table = {
        "regions": [dict(id=1, nom_region="A", code_region="A")] * 2 + [dict()]
    }
    tables = {
        name: frame(
            spark, schemas.SOURCE_SCHEMAS[name], rows_by_table.get(name, yearly_rows)
        )
        for name in REGIONAL_TABLE_ROWS
    }
    assert [
        (row["violations"], row["total_rows"])
        for row in records(audit_constraints(tables))
    ] == [(1, 3)] * 16


def test_rerun_completes_failed_build(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "riz-x.csv").write_text(
        f"{HEADER}\nThi\u008fs;100;1500;160\n;1;1;4\n007;1;1;2", "utf-8"
    )
    (tmp_path / "in" / "answer.json").write_text(
        json.dumps({"Thies": WEATHER}, indent=2)
    )
    regional_tables = {
        name: append_to_table(
            spark, tmp_path / name, schemas.SOURCE_SCHEMAS[name], rows
        )
        for name, rows in REGIONAL_TABLE_ROWS.items()
    }
    sources = (
        TextFolder(spark, f"{tmp_path}/in"),
        regional_tables,
        climate.ResponseFolder(spark, f"{tmp_path}/in"),
    )
    lake_path = str(tmp_path / "lake")

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(layers, "add_climate", lambda *_: 1 / 0)
        build.build_lakehouse(*sources, lake_path, SINGLE_YEAR_FORMAT)
    report = build.build_lakehouse(*sources, lake_path, SINGLE_YEAR_FORMAT)

    expected = [
        ("Thiès", 160.0, 290.0, 400_000_000 / 1120),
        (None, 4.0, None, None),
        ("007", 2.0, None, None),
    ]
    assert_same_rows(report.regional_performance, expected)
    assert (report.fact_count, report.largest_gaps[0].ecart) == (3, 10.0)
    for layer_path, expected_count in {
        build.CLIMATE_PATH: 1,
        build.SILVER_PATH: 3,
        build.GOLD_DETAIL_PATH: 3,
    }.items():
        assert spark.read.parquet(f"{lake_path}/{layer_path}").count() == expected_count
