"""Feature vectors for MLlib."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    """Standardise features by their training mean and standard deviation. Nulls and constant columns scale to 0."""

    training_rows: int
    moments: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        moment_exprs = (
            f"array(avg({c}), if(min({c}) < max({c}), stddev_pop({c}), NULL))"
            for c in columns
        )
        count, *moments = df.selectExpr("count(*)", *moment_exprs).first()
        return cls(count, dict(zip(columns, map(tuple, moments))))

    @property
    def has_variation(self) -> bool:
        return any(stddev for _, stddev in self.moments.values())

    def _scaled(self) -> list[str]:
        return [
            (
                f"coalesce(({name} - {_double_literal(mean)}) / {_double_literal(stddev)}, 0D)"
                if stddev
                else "0D"
            )
            for name, (mean, stddev) in self.moments.items()
        ]

    def with_features(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "features", array_to_vector(F.expr(f"array({', '.join(self._scaled())})"))
        )

    def linear_score(
        self, model: LinearRegressionModel | LogisticRegressionModel
    ) -> Column:
        """Convert a linear model fitted on these features to a column expression, so scoring builds no vectors."""
        terms = (
            f"{_double_literal(weight)} * {value}"
            for weight, value in zip(model.coefficients, self._scaled())
        )
        return F.expr(" + ".join([_double_literal(model.intercept), *terms]))

    def squared_distance(self, point: Sequence[float]) -> Column:
        """Return the squared Euclidean distance from a row's scaled features to ``point``."""
        return F.expr(
            " + ".join(
                f"pow({value} - {_double_literal(x)}, 2)"
                for value, x in zip(self._scaled(), point)
            )
        )


def _double_literal(value: float) -> str:
    return f"double('{float(value)!r}')"
