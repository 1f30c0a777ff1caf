"""The lakehouse job. Each step overwrites its datasets and returns the stored data, so reruns are idempotent."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Row

from sillon.plans.lakehouse import climate, crop_sheets, layers
from sillon.plans.lakehouse.crop_sheets import SheetFormat
from sillon.plans.lakehouse.dimensions import REGIONAL_TABLES, audit_constraints
from sillon.session import cached, run_concurrently
from sillon.sources.tables import Source, require_sources, store

log = logging.getLogger(__name__)

# Dataset paths, relative to the lake root.
CROP_FACTS_PATH = "bronze/agriculture"
REGIONAL_TABLE_PATHS = {
    "regions": "bronze/data_eco/regions",
    "infrastructures": "bronze/data_eco/infrastructures",
    "subventions_agricoles": "bronze/data_eco/subventions",
}
CLIMATE_PATH = "bronze/climate_data"
SILVER_PATH = "silver/agriculture_enrichi"
GOLD_DETAIL_PATH = "gold/climate_indicators"
GOLD_REGIONAL_PATH = "gold/regional_performance"
REJECTED_SHEETS_PATH = "rejected/crop_sheets"
REJECTED_RESPONSES_PATH = "rejected/climate_responses"


@dataclass(frozen=True)
class BuildReport:
    """Build result: the published regional dataset and data quality diagnostics for the inputs."""

    regional_performance: DataFrame
    fact_count: int
    largest_gaps: list[Row]
    regional_copies: Mapping[str, DataFrame]

    def broken_constraints(self, years: range = SheetFormat.years) -> DataFrame:
        """Return the constraints violated by the Bronze regional tables."""
        return audit_constraints(self.regional_copies, years).where("violations > 0")


def _report_rejected(rejected: DataFrame, path: str) -> None:
    if count := store(rejected.hint("rebalance"), path).count():
        log.warning("%d unusable inputs are listed in %s", count, path)


def load_crop_facts(
    files: DataFrame, lake_root: str, sheet_format: SheetFormat = SheetFormat()
) -> DataFrame:
    """Overwrite the Bronze crop facts and the list of sheets missing required columns, using a single scan."""
    with cached(files):
        facts, _ = run_concurrently(
            files.sparkSession,
            lambda: store(
                crop_sheets.crop_facts(files, sheet_format),
                f"{lake_root}/{CROP_FACTS_PATH}",
            ),
            lambda: _report_rejected(
                crop_sheets.find_incomplete_sheets(files, sheet_format),
                f"{lake_root}/{REJECTED_SHEETS_PATH}",
            ),
        )
    return facts


def load_climate(responses: DataFrame, lake_root: str) -> DataFrame:
    """Overwrite the Bronze climate data and the list of invalid responses."""
    with cached(climate.parse_responses(responses)) as parsed:
        history, _ = run_concurrently(
            responses.sparkSession,
            lambda: store(
                climate.climate_history(parsed), f"{lake_root}/{CLIMATE_PATH}"
            ),
            lambda: _report_rejected(
                climate.find_invalid_responses(parsed),
                f"{lake_root}/{REJECTED_RESPONSES_PATH}",
            ),
        )
    return history


def load_regional_tables(
    tables: Mapping[str, DataFrame], lake_root: str
) -> dict[str, DataFrame]:
    """Overwrite the Bronze copy of each regional table, preserving values and types."""
    write_tasks = [
        partial(store, tables[name], f"{lake_root}/{path}")
        for name, path in REGIONAL_TABLE_PATHS.items()
    ]
    return dict(
        zip(
            REGIONAL_TABLE_PATHS,
            run_concurrently(tables["regions"].sparkSession, *write_tasks),
        )
    )


def load_silver(
    facts: DataFrame, dimensions: Mapping[str, DataFrame], lake_root: str
) -> DataFrame:
    """Enrich the crop facts with the regional dimensions and overwrite Silver."""
    silver = layers.enrich_facts(facts, *(dimensions[name] for name in REGIONAL_TABLES))
    return store(silver, f"{lake_root}/{SILVER_PATH}")


def load_gold_detail(
    silver: DataFrame, current_climate: DataFrame, lake_root: str
) -> DataFrame:
    """Overwrite the Gold detail dataset, keeping all Silver and climate columns."""
    return store(
        layers.add_climate(silver, current_climate), f"{lake_root}/{GOLD_DETAIL_PATH}"
    )


def load_gold_regional(gold: DataFrame, lake_root: str) -> DataFrame:
    """Overwrite the Gold regional dataset, partitioned by region."""
    # Each row is written to its own file, so repartition to parallelize the write despite the small row count.
    performance = layers.regional_performance(gold).repartition(
        gold.sparkSession.sparkContext.defaultParallelism
    )
    return store(
        performance,
        f"{lake_root}/{GOLD_REGIONAL_PATH}",
        partition_by=("region",),
        gather=False,
    )


def build_lakehouse(
    crop_files: Source,
    regional_tables: Mapping[str, Source],
    climate_responses: Source,
    lake_root: str,
    sheet_format: SheetFormat = SheetFormat(),
) -> BuildReport:
    """Build Bronze, Silver and Gold under ``lake_root``, each from the previous layer's stored output."""
    require_sources(
        {
            "crop files": crop_files,
            **regional_tables,
            "climate responses": climate_responses,
        }
    )
    files = crop_files.read()
    spark = files.sparkSession
    facts, dimensions, climate_history = run_concurrently(
        spark,
        lambda: load_crop_facts(files, lake_root, sheet_format),
        lambda: load_regional_tables(
            {name: table.read() for name, table in regional_tables.items()}, lake_root
        ),
        lambda: load_climate(climate_responses.read(), lake_root),
    )

    def build_silver_and_gold() -> DataFrame:
        gold = load_gold_detail(
            load_silver(facts, dimensions, lake_root),
            climate_history.where("is_current"),
            lake_root,
        )
        return load_gold_regional(gold, lake_root)

    report = BuildReport(
        *run_concurrently(
            spark,
            build_silver_and_gold,
            facts.count,
            crop_sheets.largest_gaps(facts).collect,
        ),
        dimensions,
    )
    log.info(
        "%d crop facts; largest production gaps: %s",
        report.fact_count,
        report.largest_gaps,
    )
    return report
