"""Test models fitted on crop history against NumPy or synthetic facts with known effects."""

import math
import random

import numpy as np
import pytest

from sillon.plans.crops import queries
from sillon.plans.crops.production import production_growth
from sillon.plans.crops.region_effects import region_effects
from sillon.plans.crops.scenario import project_yields
from sillon.plans.crops.yields import yield_correlations, yield_trends
from sillon.sql_definitions import build_sql_definition
from tests.builders import frame
from tests.comparison import assert_same_rows, records, run_sql

FACTS_SCHEMA = "region string, culture string, annee int, rendement_kg_ha double, production_tonnes double"


def least_squares_indices(facts):
    """Compute region indices from NumPy's minimum-norm solution, with the full design matrix demeaned by crop-year."""
    facts = [fact for fact in facts if fact[0] is not None and (fact[3] or 0) > 0]
    regions, region_ids = np.unique([fact[0] for fact in facts], return_inverse=True)
    _, crop_year_ids = np.unique(
        [f"{fact[1]}/{fact[2]}" for fact in facts], return_inverse=True
    )
    design = np.column_stack(
        [np.eye(len(regions))[region_ids], np.log([fact[3] for fact in facts])]
    )
    for crop_year_id in set(crop_year_ids):
        design[crop_year_ids == crop_year_id] -= design[
            crop_year_ids == crop_year_id
        ].mean(axis=0)
    effects = np.linalg.lstsq(design[:, :-1], design[:, -1], rcond=1e-10)[0]
    return [
        (str(name), int(n), math.exp(e))
        for name, n, e in zip(regions, np.bincount(region_ids), effects)
    ]


def test_region_effects_with_disconnected_region_groups(spark):
    rng = random.Random(5)
    regions_by_crop = {"riz": "ABC", "mil": "CD", "fonio": "XY", "alone": "Z"}
    facts = [
        (
            rng.choice(regions),
            crop,
            rng.choice([2003, 2004]),
            rng.uniform(500, 3000),
            None,
        )
        for crop, regions in regions_by_crop.items()
        for _ in range(12)
    ]
    facts += [
        (None, "riz", 2003, 9.0, None),
        ("A", "riz", 2003, 0.0, None),
        ("A", "riz", 2003, None, None),
    ]
    assert_same_rows(
        region_effects(frame(spark, FACTS_SCHEMA, facts)), least_squares_indices(facts)
    )


def test_region_effects_on_snapshot(spark, snapshot):
    sql = f"SELECT region, culture, annee, rendement_kg_ha FROM ({build_sql_definition('crop_facts')})"
    facts = [tuple(row.values()) for row in run_sql(sql, snapshot).to_pylist()]
    assert_same_rows(
        queries.yield_region_effects(spark, snapshot), least_squares_indices(facts)
    )


def test_yield_projection_recovers_known_climate_effects(spark):
    rng = random.Random(6)
    region_climates = [
        (f"R{n}", rng.uniform(22, 34), rng.uniform(300, 1500)) for n in range(200)
    ]
    facts = [
        (name, "riz", 2003, 900 * math.exp(-0.05 * temp) * precip**0.3, 100.0)
        for name, temp, precip in region_climates
    ]
    facts += [
        ("R0", "rare", 2003, 700.0, 100.0),
        ("Desert", "riz", 2003, 1.0, 1.0),
        ("Unknown", "riz", 2003, 1.0, 1.0),
    ]
    facts += [("Ŕ1 ", "rare", 2003, 700.0 * facts[1][3] / facts[0][3], 100.0)]
    climate_df = frame(
        spark,
        "region string, annual_avg_temp double, annual_avg_precip double, projected_temp_2050 double, "
        "projected_precip_change_2050 double",
        [
            (name, temp, precip, temp + 2, -10.0)
            for name, temp, precip in [*region_climates, ("Desert", 35.0, 0.0)]
        ],
    )
    projections = records(project_yields(frame(spark, FACTS_SCHEMA, facts), climate_df))
    expected_ratio = math.exp(-0.05 * 2) * 0.9**0.3
    skip_reasons = {
        row["region"]: row["reason"]
        for row in projections
        if row["projected_yield"] is None
    }
    assert skip_reasons == {
        "Desert": "no temperature or no rain today",
        "Unknown": "no climate for the region",
    }
    assert len(projections) == 204
    for row in (row for row in projections if row["reason"] is None):
        assert row["projected_yield"] / row["baseline_yield"] == pytest.approx(
            expected_ratio, rel=0.005
        )
        assert row["lost_tonnes"] == pytest.approx(100 * (1 - expected_ratio), rel=0.02)


def test_yield_trend_requires_five_distinct_years(spark):
    five_year_facts = [("A", "riz", 2003 + n, 100.0 + 10 * n, None) for n in range(5)]
    four_year_facts = [("B", "riz", 2003 + n % 4, 100.0, None) for n in range(8)]
    assert_same_rows(
        yield_trends(frame(spark, FACTS_SCHEMA, five_year_facts + four_year_facts)),
        [("A", "riz", 5, 120.0, 100.0, 200.0)],
    )


def test_correlation_is_null_for_constant_or_short_series(spark):
    series = {"flat": [0.1] * 3, "falling": [3.0, 2.0, 1.0], "short": [1.0, 2.0, None]}
    facts = [
        ("A", crop, 2003, float(n), value)
        for crop, values in series.items()
        for n, value in enumerate(values)
    ]
    correlations_df = yield_correlations(
        frame(spark, FACTS_SCHEMA, facts), ["production_tonnes"]
    )
    expected = [("flat", 3, None), ("falling", 3, -1.0), ("short", 2, None)]
    assert_same_rows(
        correlations_df.select("culture", "observations", "correlation"), expected
    )


def test_growth_is_null_after_null_or_zero_production(spark):
    facts = [
        ("A", "riz", 2003 + n, None, tonnes)
        for n, tonnes in enumerate([4.0, None, 0.0, 2.0, 3.0])
    ]
    growth_df = production_growth(frame(spark, FACTS_SCHEMA, facts)).orderBy("annee")
    assert [row["growth_factor"] for row in records(growth_df)] == [
        None,
        None,
        None,
        None,
        1.5,
    ]
