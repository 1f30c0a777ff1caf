"""Group each crop's regional markets by price correlation.

A self-join on date would emit a row per region pair per day. Instead, each market is collected into
one price vector, and a crop's markets are compared using tiled matrix multiplication. Each task
holds at most two tiles and returns one row per market rather than one per pair.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sillon.operators.components import connected_components
from sillon.operators.keys import join_per_key_aggregate
from sillon.plans.markets.prices import MARKET, latest_valid_quotes
from sillon.sources.folders import materialize


def _make_tile_linker(min_days: int, min_correlation: float):
    def build_adjacency_matrix(
        prices: np.ndarray, quote_mask: np.ndarray
    ) -> np.ndarray:
        # Entry (i, j) of each product sums over the days on which both i and j are quoted.
        overlap_days = quote_mask @ quote_mask.T
        sums = prices @ quote_mask.T
        sum_squares = prices**2 @ quote_mask.T
        variance = overlap_days * sum_squares - sums**2
        covariance = overlap_days * (prices @ prices.T) - sums * sums.T
        has_variance = variance > 1e-13 * overlap_days * sum_squares
        is_correlated = covariance >= min_correlation * np.sqrt(
            np.abs(variance * variance.T)
        )
        return (
            (overlap_days >= min_days) & has_variance & has_variance.T & is_correlated
        )

    def link_tile_pair(key: tuple, markets: pa.Table) -> pa.Table:
        _, low_tile, high_tile = key
        series = markets["series"].combine_chunks()
        row_idx = series.value_parent_indices().to_numpy()
        points = series.flatten()
        unique_days, col_idx = np.unique(
            points.field("day").to_numpy(), return_inverse=True
        )
        cents = points.field("cents").to_numpy()
        prices, quote_mask = np.zeros((2, len(markets), len(unique_days)))
        # Use integer cents relative to each market's first price to keep the sums exact.
        prices[row_idx, col_idx] = cents - cents[np.searchsorted(row_idx, row_idx)]
        quote_mask[row_idx, col_idx] = 1

        adjacency = build_adjacency_matrix(prices, quote_mask)
        np.fill_diagonal(adjacency, False)
        if low_tile != high_tile:
            tile_ids = markets["tile"].to_numpy()
            adjacency &= tile_ids[:, None] != tile_ids

        labels, converged = np.arange(len(markets)), False
        while not converged:
            min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
            labels, converged = min_labels[min_labels], np.array_equal(
                min_labels, labels
            )
        link_columns = {
            "leader": markets["region"].take(labels),
            "links": adjacency.sum(axis=1),
        }
        return pa.table(
            {"culture": markets["culture"], "region": markets["region"], **link_columns}
        )

    return link_tile_pair


def comovement_groups(
    market: DataFrame,
    min_days: int = 20,
    min_correlation: float = 0.7,
    tile_size: int = 512,
) -> DataFrame:
    """Label each market with its group's first region, the group size, and its number of direct links.

    Two markets for the same crop are linked if their price correlation is at least ``min_correlation``
    over at least ``min_days`` overlapping days. Groups are the connected components of that graph.
    """
    point = F.struct(
        F.unix_date("date_prix").alias("day"),
        (F.col("prix_kg_fcfa") * 100).cast("long").alias("cents"),
    )
    # The collected list is bounded: a series has at most one point per calendar day.
    series = (
        latest_valid_quotes(market)
        .groupBy(*MARKET)
        .agg(F.collect_list(point).alias("series"))
    )
    tile_counts = series.groupBy("culture").agg(
        F.ceil(F.count("series") / tile_size).alias("tiles")
    )
    tiled = (
        join_per_key_aggregate(series, tile_counts, ["culture"], "inner")
        .withColumn("tile", F.pmod(F.xxhash64("region"), F.col("tiles")))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumns(
            {
                "low_tile": F.least("tile", "other"),
                "high_tile": F.greatest("tile", "other"),
            }
        )
    )
    tile_links = materialize(
        tiled.groupBy("culture", "low_tile", "high_tile").applyInArrow(
            _make_tile_linker(min_days, min_correlation),
            "culture string, region string, leader string, links long",
        )
    )

    node = F.struct("culture", "region").alias("node")
    local_root = F.struct("culture", F.col("leader").alias("region")).alias("leader")
    labelled = (
        tile_links.groupBy(node)
        .agg(F.sum("links").alias("direct_links"))
        .join(connected_components(tile_links.select(node, local_root)), "node", "left")
        .select(
            "node.*",
            F.coalesce("component.region", "node.region").alias("group_region"),
            "direct_links",
        )
    )
    group_size = (
        F.count("*")
        .over(Window.partitionBy("culture", "group_region"))
        .alias("group_size")
    )
    return labelled.select(
        "culture", "region", "group_region", group_size, "direct_links"
    )
