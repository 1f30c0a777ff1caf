"""Quality filtering: two fixed rules, then robust multivariate outlier detection per language and source.

Uses only built-in Spark functions. Texts are read once, and estimates are fitted on their statistics.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from types import MappingProxyType

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sillon.llm.frames import DOC_ID, pack_columns, unpack_columns
from sillon.llm.robust_covariance import (
    chi_square_quantile,
    fit_robust_covariance,
    broadcast_if_small,
    squared_distance,
)
from sillon.llm.text_statistics import text_statistics
from sillon.sources.folders import materialize

# Minimum standard deviation of each transformed statistic. Most prose has no symbols or repetition, so
# without this floor a single occurrence would produce an infinite distance.
MIN_SCALES = MappingProxyType(
    {
        "word_length": 0.08,
        "symbols": 0.035,
        "non_letters": 0.1,
        "duplicate_lines": 0.2,
        "repeated_words": 0.2,
    }
)


def _feature_vector(min_scales: Mapping[str, float]) -> Column:
    """Build a vector of variance-stabilised statistics (log or arcsine square root), divided by ``min_scales``."""

    def transform_ratio(numerator: str, denominator: str) -> Column:
        return F.asin(F.sqrt(F.try_divide(numerator, denominator)))

    features = {
        "word_length": F.log(F.try_divide("word_chars", "n_words")),
        "symbols": transform_ratio("n_symbols", "word_chars"),
        "non_letters": transform_ratio("n_non_letters", "word_chars"),
        "duplicate_lines": transform_ratio("n_dup_lines", "n_lines"),
        "repeated_words": transform_ratio("n_repeat_words", "n_words"),
    }
    return F.array(*(features[name] / scale for name, scale in min_scales.items()))


def _select_peer_estimates(
    vectors_df: DataFrame, dimensions: int, min_peers: int, support: float
) -> DataFrame:
    """Return each ``origin``'s estimate from the most specific group with enough peers: origin, language or corpus."""
    group_keys = F.array(
        *(F.to_json(F.slice("origin", 1, depth)) for depth in (2, 1, 0))
    )
    memberships_df = vectors_df.select(
        "origin", "vector", F.posexplode(group_keys).alias("width", "group")
    )
    counts_df = memberships_df.groupBy("origin", "width", "group").count()
    eligible_df = (
        counts_df.groupBy("group")
        .agg(F.sum("count").alias("peers"))
        .where(F.col("peers") >= min_peers)
    )
    selected_df = materialize(
        counts_df.join(eligible_df, "group")
        .groupBy("origin")
        .agg(F.min_by("group", "width").alias("group"))
    )
    num_origins = selected_df.count()
    members_df = memberships_df.join(
        broadcast_if_small(selected_df.select("group").distinct(), num_origins), "group"
    )
    estimates_df = fit_robust_covariance(
        materialize(members_df.select("group", "vector")), dimensions, support
    )
    return broadcast_if_small(selected_df.join(estimates_df, "group"), num_origins)


def evaluate_quality(
    docs: DataFrame,
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    confidence: float = 0.9999,
    support: float = 0.6,
    min_peers: int = 30,
    min_scales: Mapping[str, float] = MIN_SCALES,
    carry: Sequence[str] = DOC_ID,
) -> DataFrame:
    """Return ``text_statistics``, ``base_failed``, ``distance`` and ``kept`` for each row of ``text, lang, source``.

    A text fails the base rules if it has fewer than ``min_words`` words or more than ``max_repeat_percent`` of
    them in repeated windows; null and empty texts always fail. Other texts are kept unless their squared
    Mahalanobis ``distance`` exceeds the chi-square quantile at ``confidence``. The distance uses the minimum
    covariance determinant estimate over all texts of the same language and source that pass the base rules.

    Feature vectors are deduplicated before fitting, so duplicates cannot dominate the estimate and all get the
    same result. A null language or source is a regular grouping value. Groups smaller than ``min_peers`` fall back
    to the language estimate, then the corpus estimate; if neither is available, the distance is null and the text
    is kept. Length is not a feature: long texts are evaluated in full using ratios.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    origin = F.array(F.col("lang").cast("string"), F.col("source").cast("string"))
    stats_df = docs.select(
        pack_columns(carry),
        origin.alias("origin"),
        F.inline(F.array(text_statistics())),
    )
    features_df = (
        materialize(stats_df)
        .withColumn(
            "base_failed", (F.col("n_words") < max(min_words, 1)) | too_repetitive
        )
        .withColumn(
            "vector", F.when(~F.col("base_failed"), _feature_vector(min_scales))
        )
    )
    dimensions = len(min_scales)
    vectors_df = materialize(
        features_df.where(~F.col("base_failed")).select("origin", "vector").distinct()
    )
    is_outlier = F.col("distance") > chi_square_quantile(confidence, dimensions)
    scored_df = (
        features_df.join(
            _select_peer_estimates(vectors_df, dimensions, min_peers, support),
            "origin",
            "left",
        )
        .withColumn("distance", squared_distance(dimensions))
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier.eqNullSafe(True))
    )
    return unpack_columns(
        scored_df, *stats_df.columns[2:], "base_failed", "distance", "kept"
    )
