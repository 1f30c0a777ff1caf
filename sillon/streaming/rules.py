"""Alert rules for sensor readings and field events, as column expressions that work in both batch and streaming."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, VariantType

from sillon.functions.json_values import value_if_type, with_parsed_message
from sillon.functions.numbers import finite
from sillon.schemas import BOOLEAN, DOUBLE, TEXT, schema_of
from sillon.sources.topics import FIELD_ALERTS, FIELD_RAW, SENSOR_ALERTS, SENSOR_RAW

# Crop stress thresholds: air temperature (degrees Celsius), soil moisture (percent) and water stress index.
HEAT_THRESHOLD = 38
DRY_SOIL_THRESHOLD = 20
WATER_STRESS_THRESHOLD = 1.8

# Maps each alert label to its trigger condition. Alerts list their labels in the mapping's order.
Rules = Mapping[str, str | Column]

SENSOR_RULES = {
    "temperature_air_gt_38": f"temperature_air > {HEAT_THRESHOLD}",
    "humidite_sol_lt_20": f"humidite_sol < {DRY_SOIL_THRESHOLD}",
    "indice_stress_hydrique_gt_1_8": f"indice_stress_hydrique > {WATER_STRESS_THRESHOLD}",
    "ph_sol_out_of_range": "ph_sol NOT BETWEEN 5.5 AND 7.8",
}

DISEASE_RULES = {
    "maladie_forte": "presence_maladie AND niveau_infestation = 'fort'",
    "maladie_sans_intervention": "presence_maladie AND coalesce(intervention_humaine, '') = ''",
    "maladie_non_traitee": "presence_maladie AND intervention_humaine = 'aucune'",
}

FIELD_RULES = DISEASE_RULES | {
    "sur_irrigation": "dose_irrigation_mm > 25",
    "sur_dose_engrais": "engrais_applique_kg > 22",
    "stress_hydrique_potentiel": "stade_croissance IN ('semis', 'croissance') AND irrigation_active IS NOT TRUE",
}


@dataclass(frozen=True)
class Detector:
    """Alert rules for one topic. ``members`` is the expected schema of the JSON fields that the rules read."""

    source_topic: str
    alert_topic: str
    members: StructType
    rules: Rules


SENSOR_DETECTOR = Detector(
    SENSOR_RAW,
    SENSOR_ALERTS,
    schema_of(
        temperature_air=DOUBLE,
        humidite_sol=DOUBLE,
        indice_stress_hydrique=DOUBLE,
        ph_sol=DOUBLE,
    ),
    SENSOR_RULES,
)

FIELD_DETECTOR = Detector(
    FIELD_RAW,
    FIELD_ALERTS,
    schema_of(
        presence_maladie=BOOLEAN,
        niveau_infestation=TEXT,
        intervention_humaine=TEXT,
        dose_irrigation_mm=DOUBLE,
        engrais_applique_kg=DOUBLE,
        stade_croissance=TEXT,
        irrigation_active=BOOLEAN,
    ),
    FIELD_RULES,
)


def reasons(rules: Rules) -> Column:
    """Return a possibly empty array of the labels of triggered rules. A null condition counts as false."""
    conditions = {
        label: F.expr(rule) if isinstance(rule, str) else rule
        for label, rule in rules.items()
    }
    return F.array_remove(
        F.array(
            *(F.when(cond, label).otherwise("") for label, cond in conditions.items())
        ),
        "",
    )


def with_alert_reasons(df: DataFrame, rules: Rules) -> DataFrame:
    """Add ``reasons`` to typed rows. NaN and infinities are replaced with null first, so they trigger no alerts."""
    cleaned_df = df.withColumns(
        {name: finite(name) for name, dtype in df.dtypes if dtype == "double"}
    )
    return cleaned_df.withColumn("reasons", reasons(rules))


def apply_detector(
    records: DataFrame, detector: Detector, **extra_fields: DataType
) -> DataFrame:
    """Add ``problem`` (the rejection reason, or null) and ``reasons`` (empty if rejected) to topic records.

    ``extra_fields`` are string or boolean fields to extract in the same parse. A type mismatch in them
    does not reject the record.
    """
    variant_schema = schema_of(
        **{
            name: VariantType()
            for name in extra_fields
            if name not in detector.members.names
        }
    )
    problem = F.when(F.col("message").isNull(), "not one JSON object").when(
        F.col("mistyped"), "mistyped rule member"
    )
    parsed_df = with_parsed_message(
        records, "payload", StructType([*detector.members, *variant_schema])
    )
    flattened_df = parsed_df.select("*", "message.*", problem.alias("problem"))
    labels = F.when(F.col("problem").isNull(), reasons(detector.rules)).otherwise(
        F.array()
    )
    extra_cols = (
        value_if_type(f"CAST(`{name}` AS VARIANT)", dtype).alias(name)
        for name, dtype in extra_fields.items()
    )
    return flattened_df.select(
        *records.columns, "problem", labels.alias("reasons"), *extra_cols
    )
