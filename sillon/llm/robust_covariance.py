"""Minimum covariance determinant (MCD) estimates for any number of groups, using DataFrame aggregations.

Follows Rousseeuw and Van Driessen, "A fast algorithm for the minimum covariance determinant estimator", 1999,
with the ridge regularization of Boudt et al., 2020. Starting from the medians, each concentration step refits the
mean and covariance on the nearest fraction of a group, which lowers the determinant until it converges.

Each step is one pass over all vectors. They are pre-aggregated into narrow distance bins before the shuffle, so
group size does not matter; the bin at the support cutoff gets a fractional weight. Cholesky factors are computed
as column expressions, and no estimate is collected to the driver.
"""

from __future__ import annotations

import math
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sillon.operators.layout import union_all
from sillon.sources.folders import materialize

_BINS_PER_UNIT = 32
_MAX_BROADCAST_ESTIMATES = 50_000


def chi_square_cdf(value: float, dof: int) -> float:
    """Evaluate the chi-square CDF using the series expansion of the incomplete gamma function."""
    x, shape = value / 2, dof / 2
    return sum(
        math.exp((shape + n) * math.log(x) - x - math.lgamma(shape + n + 1))
        for n in range(1000)
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 1000.0
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def squared_distance(dimensions: int) -> Column:
    """Return the squared Mahalanobis distance of the ``vector`` column, given the ``mean`` and ``factor`` columns."""
    whitened = []
    for i in range(dimensions):
        solved_terms = "".join(
            f" - factor[{i}][{j}] * {value}" for j, value in enumerate(whitened)
        )
        whitened.append(f"((vector[{i}] - mean[{i}]{solved_terms}) / factor[{i}][{i}])")
    return F.expr(" + ".join(f"pow({value}, 2)" for value in whitened))


def broadcast_if_small(estimates: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to the estimates if ``row_count`` is small; otherwise leave them to a shuffle join."""
    return (
        F.broadcast(estimates) if row_count <= _MAX_BROADCAST_ESTIMATES else estimates
    )


def _initial_median_estimates(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Initialize each group with its coordinate-wise median, accurate to one bin, and an identity covariance."""
    values = vectors.select("group", F.posexplode("vector").alias("axis", "value"))
    bins = values.groupBy(
        "group", "axis", F.rint(F.col("value") * _BINS_PER_UNIT).alias("bin")
    ).count()
    axis_window = Window.partitionBy("group", "axis")
    upper_bins = (
        bins.withColumn(
            "share",
            F.sum("count").over(axis_window.orderBy("bin"))
            / F.sum("count").over(axis_window),
        )
        .where(F.col("share") >= 0.5)
        .groupBy("group")
    )
    mean = F.array(
        *(
            F.min(F.when(F.col("axis") == i, F.col("bin") / _BINS_PER_UNIT))
            for i in range(dimensions)
        )
    )
    identity = F.array(*(F.lit([0.0] * i + [1.0]) for i in range(dimensions)))
    return upper_bins.agg(
        mean.alias("mean"),
        identity.alias("factor"),
        F.lit(math.inf).alias("log_determinant"),
    )


def _nearest_moments(
    joined_df: DataFrame, dimensions: int, support: float
) -> DataFrame:
    """Compute the first moments ``m<i>`` and second moments ``m<i>_<j>`` of each group's nearest vectors."""
    axes = range(dimensions)
    terms = {f"m{i}": f"vector[{i}]" for i in axes}
    terms |= {
        f"m{i}_{j}": f"vector[{i}] * vector[{j}]"
        for j, i in combinations_with_replacement(axes, 2)
    }
    distance_bin = F.floor(
        F.log1p(squared_distance(dimensions)) * _BINS_PER_UNIT
    ).alias("shell")
    bin_sums = joined_df.groupBy(
        "group", F.col("log_determinant").alias("earlier"), distance_bin
    ).agg(
        F.count("*").alias("size"),
        *(F.expr(f"sum({term}) AS {name}") for name, term in terms.items()),
    )
    group_window = Window.partitionBy("group")
    preceding_count = F.sum("size").over(group_window.orderBy("shell")) - F.col("size")
    weight = F.least(
        F.lit(1.0),
        (support * F.sum("size").over(group_window) - preceding_count) / F.col("size"),
    )
    means = (
        F.expr(f"sum(weight * {name}) / sum(weight * size) AS {name}") for name in terms
    )
    return (
        bin_sums.withColumn("weight", weight)
        .where("weight > 0")
        .groupBy("group", "earlier")
        .agg(*means)
    )


def _estimate_from_moments(
    moments: DataFrame, dimensions: int, consistency_factor: float
) -> DataFrame:
    """Compute the mean and Cholesky factor from the moments, plus ``gain``, the decrease in log determinant."""
    axes = range(dimensions)

    def build_residual_sql(i: int, j: int) -> str:
        solved_terms = "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
        return f"({consistency_factor}D * (m{i}_{j} - m{i} * m{j}) + {int(i == j)}{solved_terms})"

    for j in axes:
        factor_exprs = (
            f"{build_residual_sql(i, j)} / sqrt{build_residual_sql(j, j)} AS l{i}_{j}"
            for i in axes[j:]
        )
        moments = moments.selectExpr("*", *factor_exprs)
    log_determinant = F.expr(" + ".join(f"2 * ln(l{i}_{i})" for i in axes))
    return moments.select(
        "group",
        F.array(*(f"m{i}" for i in axes)).alias("mean"),
        F.array(*(F.array(*(f"l{i}_{j}" for j in range(i + 1))) for i in axes)).alias(
            "factor"
        ),
        log_determinant.alias("log_determinant"),
        (F.col("earlier") - log_determinant).alias("gain"),
    )


def fit_robust_covariance(
    vectors: DataFrame, dimensions: int, support: float = 0.6, tolerance: float = 0.01
) -> DataFrame:
    """Estimate ``group, mean, factor`` from materialized rows of ``group`` (not null) and ``vector`` (finite doubles).

    ``factor`` holds the rows of the lower Cholesky factor of the covariance. The covariance is the scatter of the
    best ``support`` fraction of the group, scaled for consistency with normal data, plus the identity. Scale the
    vectors so that one unit is the smallest meaningful difference; constant coordinates are then safe. A group has
    converged when its log determinant decreases by at most ``tolerance``. The log determinant is bounded below
    by 0, so the loop terminates.
    """
    consistency_factor = support / chi_square_cdf(
        chi_square_quantile(support, dimensions), dimensions + 2
    )
    active = materialize(_initial_median_estimates(vectors, dimensions))
    converged = [active.limit(0)]
    while active_count := active.count():
        moments = _nearest_moments(
            vectors.join(broadcast_if_small(active, active_count), "group"),
            dimensions,
            support,
        )
        estimates = materialize(
            _estimate_from_moments(moments, dimensions, consistency_factor)
        )
        active = estimates.where(F.col("gain") > tolerance).drop("gain")
        converged.append(estimates.where(F.col("gain") <= tolerance).drop("gain"))
    return union_all(converged).drop("log_determinant")
