"""Parse saved climate service responses, ``{region: {measure: number}}``, into typed rows."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sillon.functions.json_values import number_member, with_json_members
from sillon.functions.regions import restore_accents
from sillon.schemas import CLIMATE_MEASURES
from sillon.sources.folders import Location

_REJECTION_REASON_SQL = """
    CASE WHEN members IS NULL THEN 'not one JSON object'
         WHEN size(members) = 0 THEN 'no regions'
         WHEN exists(map_values(members), value -> try_cast(value AS struct<any: variant>) IS NULL)
             THEN 'not keyed by region'
    END
"""


@dataclass(frozen=True)
class ResponseFolder:
    """A directory with one JSON file per response. The file modification time is used as the fetch time."""

    spark: SparkSession = field(repr=False)
    path: str

    def exists(self) -> bool:
        return Location(self.spark, self.path).exists()

    def read(self) -> DataFrame:
        return self.spark.read.text(
            self.path, wholetext=True, pathGlobFilter="*.json"
        ).select(
            F.xxhash64("_metadata.file_name").alias("response_id"),
            F.col("_metadata.file_modification_time").alias("fetched_at"),
            F.col("value").alias("body"),
        )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse ``body`` into a ``by_region`` map and a ``problem`` column, which is null for valid responses."""
    parsed = with_json_members(responses, "body")
    return parsed.selectExpr(
        "response_id",
        "fetched_at",
        "members AS by_region",
        f"{_REJECTION_REASON_SQL} AS problem",
    )


def find_invalid_responses(parsed: DataFrame) -> DataFrame:
    """Return invalid responses, such as error pages and truncated bodies, with their rejection reason."""
    return parsed.where("problem IS NOT NULL").drop("by_region")


def _latest_responses(responses: DataFrame, limit: int = 1) -> DataFrame:
    return responses.orderBy(F.desc("fetched_at"), F.desc("response_id")).limit(limit)


def _explode_regions(valid_responses: DataFrame) -> DataFrame:
    measures = (number_member("measures", name) for name in CLIMATE_MEASURES)
    exploded = valid_responses.selectExpr(
        "response_id", "fetched_at", "explode(by_region) AS (region, measures)"
    )
    return exploded.select(
        "response_id",
        "fetched_at",
        restore_accents(F.col("region")).alias("region"),
        *measures,
    )


def climate_history(parsed: DataFrame) -> DataFrame:
    """Return one row per valid response and region. ``is_current`` flags rows from the latest valid response."""
    valid_responses = parsed.where("problem IS NULL")
    current_id = _latest_responses(valid_responses).select("response_id").scalar()
    return _explode_regions(valid_responses).withColumn(
        "is_current", F.col("response_id") == current_id
    )


def current_climate(responses: DataFrame, lookback_count: int = 32) -> DataFrame:
    """Return each ``region`` and its measures from the latest valid response.

    Older responses are parsed only if none of the latest ``lookback_count`` responses is valid.
    """

    def parse_valid_responses(df: DataFrame) -> DataFrame:
        return parse_responses(df).where("problem IS NULL")

    latest_valid_ts = (
        parse_valid_responses(_latest_responses(responses, lookback_count))
        .agg(F.max("fetched_at"))
        .scalar()
    )
    candidates = responses.where(
        F.coalesce(F.col("fetched_at") >= latest_valid_ts, F.lit(True))
    )
    return _explode_regions(
        _latest_responses(parse_valid_responses(candidates))
    ).select("region", *CLIMATE_MEASURES)
