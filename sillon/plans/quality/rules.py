"""Nightly checks for the daily tables, and example checks for the streaming tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import date, timedelta

from sillon.plans.quality.checks import (
    ERROR,
    WARNING,
    Check,
    SqlCountCheck,
    ReferentialCheck,
    RowCheck,
    UniqueKeyCheck,
)
from sillon.schemas import FARM_KEY, FARM_TABLE, MARKET_KEY, MARKET_TABLE, READING_KEY

# Quantity and amount columns that must be non-negative.
FARM_QUANTITIES = (
    "surface_ha",
    "rendement_estime_kg_ha",
    "production_estimee_tonnes",
    "biomasse_estimee",
    "besoin_eau_estime_mm",
    "cout_journalier_fcfa",
    "revenu_estime_fcfa",
)
MARKET_QUANTITIES = (
    "prix_kg_fcfa",
    "prix_tonne_fcfa",
    "demande_locale",
    "offre_disponible_tonnes",
    "cout_transport_fcfa",
    "revenu_potentiel_fcfa",
)

# Upper bound of each score and index column. The lower bound is always 0.
FARM_SCORE_MAXIMA = {
    "stress_hydrique_score": 5,
    "fertilite_sol_score": 10,
    "risque_maladie_score": 5,
    "score_sante_culture": 10,
}
MARKET_SCORE_MAXIMA = {"indice_penurie": 5, "indice_volatilite_prix": 5}

# Maximum allowed difference, in FCFA, between the price per tonne and 1000 times the price per kilogram.
PRICE_TOLERANCE = 5000

# Join keys for the market price lookup, mapping farm columns to market columns.
PRICE_JOIN_KEYS = {"region": "region", "culture": "culture", "date_obs": "date_prix"}


def _any_null(*columns: str) -> str:
    return " OR ".join(f"{name} IS NULL" for name in columns)


def _any_negative(columns: Iterable[str]) -> str:
    return f"least({', '.join(columns)}) < 0"


def _any_out_of_range(upper_bounds: Mapping[str, int]) -> str:
    return " OR ".join(
        f"{name} NOT BETWEEN 0 AND {upper_bound}"
        for name, upper_bound in upper_bounds.items()
    )


ROW_LEVEL_CHECKS = (
    RowCheck(
        "farm_null_critical_fields",
        ERROR,
        FARM_TABLE,
        _any_null(*FARM_KEY, "region", "culture"),
        details="Farm rows without a plot, day, region or crop",
    ),
    RowCheck(
        "market_null_critical_fields",
        ERROR,
        MARKET_TABLE,
        _any_null(*MARKET_KEY),
        details="Market rows without a region, crop or day",
    ),
    UniqueKeyCheck(
        "farm_duplicate_business_key",
        ERROR,
        FARM_TABLE,
        FARM_KEY,
        details="Plot-days entered twice or more",
    ),
    UniqueKeyCheck(
        "market_duplicate_business_key",
        ERROR,
        MARKET_TABLE,
        MARKET_KEY,
        details="Market-days entered twice or more",
    ),
    RowCheck(
        "farm_negative_values",
        ERROR,
        FARM_TABLE,
        _any_negative(FARM_QUANTITIES),
        details="Farm rows with a negative quantity or amount",
    ),
    RowCheck(
        "market_negative_values",
        ERROR,
        MARKET_TABLE,
        _any_negative(MARKET_QUANTITIES),
        details="Market rows with a negative price, quantity or amount",
    ),
    RowCheck(
        "farm_scores_out_of_range",
        WARNING,
        FARM_TABLE,
        _any_out_of_range(FARM_SCORE_MAXIMA),
        details="Farm rows with a score off its scale",
    ),
    RowCheck(
        "market_indices_out_of_range",
        WARNING,
        MARKET_TABLE,
        _any_out_of_range(MARKET_SCORE_MAXIMA),
        details="Market rows with an index off its scale",
    ),
    RowCheck(
        "price_kg_tonne_inconsistency",
        WARNING,
        MARKET_TABLE,
        f"abs(prix_tonne_fcfa - 1000 * prix_kg_fcfa) > {PRICE_TOLERANCE}",
        details="Market rows whose prices per kilogram and per tonne disagree",
    ),
)


def build_nightly_checks(today: date) -> list[Check]:
    """Return the nine row and key checks, followed by a price coverage check on yesterday's farm rows."""
    coverage = ReferentialCheck(
        "farm_market_join_coverage_yesterday",
        WARNING,
        FARM_TABLE,
        other=MARKET_TABLE,
        on=PRICE_JOIN_KEYS,
        where=f"date_obs = DATE '{today - timedelta(days=1)}'",
        details="Yesterday's farm rows that have no market price",
    )
    return [*ROW_LEVEL_CHECKS, coverage]


STREAM_CHECKS = (
    RowCheck(
        "sensor_null_region",
        ERROR,
        "sensor_readings",
        "region IS NULL",
        details="Readings without a region",
    ),
    UniqueKeyCheck(
        "sensor_duplicate_key",
        ERROR,
        "sensor_readings",
        READING_KEY,
        details="Readings sent twice or more",
    ),
    RowCheck(
        "field_null_plot",
        ERROR,
        "field_events",
        "parcelle_id IS NULL",
        details="Events without a plot",
    ),
    UniqueKeyCheck(
        "field_duplicate_key",
        ERROR,
        "field_events",
        ["event_id"],
        details="Events sent twice or more",
    ),
    RowCheck(
        "field_dose_without_irrigation",
        WARNING,
        "field_events",
        "NOT irrigation_active AND dose_irrigation_mm > 0 AND dose_irrigation_mm < double('inf')",
        details="Events that report a water dose while irrigation is off",
    ),
    SqlCountCheck(
        "field_unknown_plot",
        WARNING,
        "field_events",
        """
        SELECT coalesce(sum(events), 0)
        FROM (SELECT parcelle_id, count(*) AS events FROM {field_events} GROUP BY parcelle_id) AS senders
        ANTI JOIN (SELECT DISTINCT parcelle_id FROM {daily_farm_performance}) AS plots USING (parcelle_id)
        WHERE parcelle_id IS NOT NULL
        """,
        details="Events from a plot that the farm table does not know",
    ),
)
