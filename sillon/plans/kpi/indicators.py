"""Daily margin, risk and priority per plot, computed from farm rows and same-day market prices."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from sillon.functions.times import as_utc
from sillon.schemas import DATE, DOUBLE, LONG, TEXT, TIMESTAMP, schema_of
from sillon.sources.tables import conform_to_schema

CRITICAL, WATCH, STABLE = PRIORITIES = ("critique", "surveillance", "stable")

PAIR_KEY = ("region", "culture", "date_obs")
KPI_KEY = ("date_obs", "region", "culture", "parcelle_id")

# The seven measures and their types in the KPI table. The lake stores them as unrounded doubles.
_MEASURES = dict(
    production_estimee_tonnes=DecimalType(12, 2),
    revenu_estime_fcfa=DecimalType(14, 2),
    revenu_potentiel_fcfa=DecimalType(14, 2),
    marge_estimee_fcfa=DecimalType(14, 2),
    risque_global_score=DecimalType(8, 2),
    score_sante_culture=DecimalType(8, 2),
    indice_penurie=DecimalType(8, 2),
)
KEY_FIELDS = dict(date_obs=DATE, region=TEXT, culture=TEXT, parcelle_id=TEXT)
TABLE_SCHEMA = schema_of(
    id=LONG, **KEY_FIELDS, **_MEASURES, priorite_intervention=TEXT, created_at=TIMESTAMP
)
LAKE_SCHEMA = schema_of(
    **KEY_FIELDS,
    **dict.fromkeys(_MEASURES, DOUBLE),
    priorite_intervention=TEXT,
    created_at=TIMESTAMP,
)

INDICATORS = ("marge_estimee_fcfa", "risque_global_score", "priorite_intervention")


@dataclass(frozen=True)
class RiskModel:
    """Risk score weights, and thresholds for the watch and critical priorities."""

    disease_weight: float = 0.4
    water_stress_weight: float = 0.3
    volatility_weight: float = 0.3
    watch_from: float = 2.3
    critical_from: float = 3.5


def rename_farm_columns(farm: DataFrame) -> DataFrame:
    """Rename farm columns to avoid name collisions in the farm-market join."""
    return farm.withColumnsRenamed({"id": "farm_id", "created_at": "farm_created_at"})


def rename_market_columns(market: DataFrame) -> DataFrame:
    """Rename market columns to match the join key and avoid name collisions in the farm-market join."""
    return market.withColumnsRenamed(
        {"id": "market_id", "created_at": "market_created_at", "date_prix": "date_obs"}
    )


def join_market_prices(farm: DataFrame, market: DataFrame) -> DataFrame:
    """Inner join farm and market rows on region, crop and date.

    Both sides grow with the data, so there is no broadcast hint; adaptive query execution handles skewed keys.
    """
    return rename_farm_columns(farm).join(rename_market_columns(market), list(PAIR_KEY))


def with_indicators(pairs: DataFrame, model: RiskModel = RiskModel()) -> DataFrame:
    """Add margin, risk and priority. A null input produces a null measure, which triggers no threshold.

    Do not reorder the arithmetic: priority is derived from unrounded doubles, so floating-point
    differences would move some plots across a threshold.
    """

    def as_double(name: str):
        return F.col(name).cast("double")

    revenue = as_double("revenu_estime_fcfa") + as_double("revenu_potentiel_fcfa")
    margin = (
        revenue - as_double("cout_journalier_fcfa") - as_double("cout_transport_fcfa")
    )
    risk = (
        as_double("risque_maladie_score") * model.disease_weight
        + as_double("stress_hydrique_score") * model.water_stress_weight
        + as_double("indice_volatilite_prix") * model.volatility_weight
    )
    is_critical = (risk >= model.critical_from) | (margin < 0)
    priority = (
        F.when(is_critical, CRITICAL)
        .when(risk >= model.watch_from, WATCH)
        .otherwise(STABLE)
    )
    return pairs.withColumns(dict(zip(INDICATORS, (margin, risk, priority))))


def join_and_score(
    farm: DataFrame, market: DataFrame, model: RiskModel = RiskModel()
) -> DataFrame:
    """Join farm and market rows and add indicators, keeping all columns."""
    return with_indicators(join_market_prices(farm, market), model)


def kpi_rows(
    farm: DataFrame, market: DataFrame, run_ts: datetime, model: RiskModel = RiskModel()
) -> DataFrame:
    """Build KPI rows in the lake schema, with ``created_at`` set to the run timestamp."""
    return conform_to_schema(
        join_and_score(farm, market, model).withColumn(
            "created_at", F.lit(as_utc(run_ts))
        ),
        LAKE_SCHEMA,
    )
