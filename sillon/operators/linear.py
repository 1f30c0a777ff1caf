"""Solve linear systems with one unknown per DataFrame row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from sillon.sources.folders import materialize


def conjugate_gradient(
    matvec: Callable[[DataFrame], DataFrame],
    rhs: DataFrame,
    *,
    key: str,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Solve ``matvec(x) = rhs`` for a symmetric positive semi-definite operator (Hestenes and Stiefel).

    Vectors are ``key, value`` DataFrames with the same keys. ``rhs`` also has ``scale``, a positive estimate of
    the diagonal, used as a Jacobi preconditioner to speed up convergence. If several solutions exist, any one is
    returned. Each iteration materializes one product and runs one aggregation; only dot products reach the driver.
    """
    state = materialize(
        rhs.selectExpr(
            key,
            "scale",
            "0D AS solution",
            "value AS residual",
            "value / scale AS direction",
        )
    )
    (residual_sq,) = state.selectExpr("coalesce(sum(residual * direction), 0)").first()
    threshold = tolerance**2 * max(residual_sq, 1.0)
    while residual_sq > threshold:
        state = materialize(
            state.join(matvec(state.selectExpr(key, "direction AS value")), key)
        )
        prev_residual_sq, curvature, cross_term, quadratic_term = state.selectExpr(
            "sum(residual * residual / scale)",
            "sum(direction * value)",
            "sum(residual * value / scale)",
            "sum(value * value / scale)",
        ).first()
        if not curvature > 0:
            raise ArithmeticError(
                f"the equations have no solution; the squared residual stays at {prev_residual_sq}"
            )
        step_size = prev_residual_sq / curvature
        residual_sq = (
            prev_residual_sq
            - 2 * step_size * cross_term
            + step_size**2 * quadratic_term
        )
        residual = state.residual - step_size * state.value
        state = state.withColumns(
            {
                "solution": state.solution + step_size * state.direction,
                "residual": residual,
                "direction": residual / state.scale
                + residual_sq / prev_residual_sq * state.direction,
            }
        ).drop("value")
    return state.selectExpr(key, "solution AS value")
