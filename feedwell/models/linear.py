"""Fit linear models with MLlib and score with column expressions to stay in whole-stage codegen."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, lit


@dataclass(frozen=True)
class LinearCoefficients:
    """An intercept and one weight per feature. With no weights, the prediction is constant."""

    intercept: float
    weights: tuple[float, ...] = ()

    @classmethod
    def fit(
        cls,
        solver: Estimator,
        rows: DataFrame,
        features: Sequence[Column],
        label: Column,
    ) -> LinearCoefficients:
        """Fit an MLlib linear estimator on ``rows`` and return its coefficients."""
        vector = array_to_vector(
            array(*[feature.cast("double") for feature in features])
        )
        model = solver.fit(rows.withColumns({"features": vector, "label": label}))
        return cls(model.intercept, tuple(model.coefficients.toArray().tolist()))

    def __call__(self, features: Sequence[Column]) -> Column:
        terms = (
            weight * feature.cast("double")
            for weight, feature in zip(self.weights, features)
        )
        return sum(terms, lit(self.intercept))
