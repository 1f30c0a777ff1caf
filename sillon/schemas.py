"""Explicit schemas for the source tables and messages. The library never uses schema inference.

Column names are in French, as sent by the farms and stations; see the README for a glossary.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()
TEXT_LIST = ArrayType(TEXT)
SCORE = DecimalType(5, 2)
QUANTITY = DecimalType(10, 2)
AMOUNT = DecimalType(12, 2)

FARM_TABLE = "daily_farm_performance"
MARKET_TABLE = "daily_market_prices"

HISTORY_YEARS = range(2003, 2013)

CLIMATE_MEASURES = (
    "annual_avg_temp",
    "annual_avg_precip",
    "annual_avg_humidity",
    "annual_avg_solar_rad",
    "annual_avg_wind_speed",
    "projected_temp_2050",
    "projected_precip_change_2050",
    "sea_level_rise_2100",
)

SENSOR_MEASURES = (
    "temperature_air",
    "humidite_air",
    "vitesse_vent",
    "rayonnement_solaire",
    "pluviometrie",
    "humidite_sol",
    "ph_sol",
    "azote",
    "phosphore",
    "potassium",
    "carbone_organique",
    "temperature_sol",
)

# Business keys. The sources do not enforce uniqueness: corrections and resends produce duplicate keys.
FARM_KEY = ("parcelle_id", "date_obs")
MARKET_KEY = ("region", "culture", "date_prix")
READING_KEY = ("sequence_no", "event_ts")


def schema_of(**fields: DataType) -> StructType:
    """Build a schema of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


REGIONS_SCHEMA = schema_of(
    id=LONG,
    nom_region=TEXT,
    code_region=TEXT,
    zone_agro_ecologique=TEXT,
    pluviometrie_moyenne=DOUBLE,
    population_rurale=INT,
)

INFRASTRUCTURES_SCHEMA = schema_of(
    id=LONG,
    region_id=LONG,
    annee=INT,
    nb_forages=INT,
    nb_centres_stockage=INT,
    km_routes_rurales=DOUBLE,
)

SUBSIDIES_SCHEMA = schema_of(
    id=LONG,
    region_id=LONG,
    annee=INT,
    montant_total_fcfa=LONG,
    nb_beneficiaires=INT,
    type_subvention=TEXT,
)

TEXT_FILES_SCHEMA = schema_of(file_name=TEXT, file_text=TEXT)

CLIMATE_RESPONSES_SCHEMA = schema_of(response_id=LONG, fetched_at=TIMESTAMP, body=TEXT)

FARM_SCHEMA = schema_of(
    id=LONG,
    parcelle_id=TEXT,
    region=TEXT,
    culture=TEXT,
    date_obs=DATE,
    surface_ha=QUANTITY,
    rendement_estime_kg_ha=QUANTITY,
    production_estimee_tonnes=QUANTITY,
    biomasse_estimee=QUANTITY,
    besoin_eau_estime_mm=QUANTITY,
    stress_hydrique_score=SCORE,
    fertilite_sol_score=SCORE,
    risque_maladie_score=SCORE,
    score_sante_culture=SCORE,
    cout_journalier_fcfa=AMOUNT,
    revenu_estime_fcfa=AMOUNT,
    statut_culture=TEXT,
    created_at=TIMESTAMP,
)

MARKET_SCHEMA = schema_of(
    id=LONG,
    region=TEXT,
    culture=TEXT,
    date_prix=DATE,
    prix_kg_fcfa=QUANTITY,
    prix_tonne_fcfa=AMOUNT,
    demande_locale=QUANTITY,
    offre_disponible_tonnes=QUANTITY,
    indice_penurie=SCORE,
    indice_volatilite_prix=SCORE,
    cout_transport_fcfa=QUANTITY,
    revenu_potentiel_fcfa=AMOUNT,
    niveau_risque_marche=TEXT,
    created_at=TIMESTAMP,
)

READINGS_SCHEMA = schema_of(
    sequence_no=LONG,
    region=TEXT,
    event_ts=TIMESTAMP,
    **dict.fromkeys(SENSOR_MEASURES, DOUBLE),
    is_anomaly=BOOLEAN,
    anomaly_types=TEXT_LIST,
)

_FIELD_EVENT_COLUMN_TYPES = dict(
    event_id=TEXT,
    region=TEXT,
    parcelle_id=TEXT,
    culture=TEXT,
    stade_croissance=TEXT,
    irrigation_active=BOOLEAN,
    dose_irrigation_mm=DOUBLE,
    engrais_applique_kg=DOUBLE,
    presence_maladie=BOOLEAN,
    type_maladie=TEXT,
    niveau_infestation=TEXT,
    intervention_humaine=TEXT,
)

FIELD_EVENTS_SCHEMA = schema_of(**_FIELD_EVENT_COLUMN_TYPES, event_ts=TIMESTAMP)

TOPIC_RECORDS_SCHEMA = schema_of(
    topic=TEXT, partition_id=LONG, record_offset=LONG, record_ts=TIMESTAMP, payload=TEXT
)

# JSON messages on the raw topics. Timestamps are kept as strings to preserve unparseable values.
SENSOR_MESSAGE_SCHEMA = schema_of(
    sequence=LONG,
    region=TEXT,
    timestamp=TEXT,
    ingested_at=TEXT,
    **dict.fromkeys(SENSOR_MEASURES, DOUBLE),
    evapotranspiration=DOUBLE,
    indice_stress_hydrique=DOUBLE,
    is_anomaly=BOOLEAN,
    anomaly_types=TEXT_LIST,
)

FIELD_MESSAGE_SCHEMA = schema_of(**_FIELD_EVENT_COLUMN_TYPES, timestamp=TEXT)

SOURCE_SCHEMAS = {
    "regions": REGIONS_SCHEMA,
    "infrastructures": INFRASTRUCTURES_SCHEMA,
    "subventions_agricoles": SUBSIDIES_SCHEMA,
    "crop_files": TEXT_FILES_SCHEMA,
    "climate_responses": CLIMATE_RESPONSES_SCHEMA,
    FARM_TABLE: FARM_SCHEMA,
    MARKET_TABLE: MARKET_SCHEMA,
    "sensor_readings": READINGS_SCHEMA,
    "field_events": FIELD_EVENTS_SCHEMA,
    "topic_records": TOPIC_RECORDS_SCHEMA,
    "field_log_files": TEXT_FILES_SCHEMA,
}
