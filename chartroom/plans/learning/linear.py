"""Linear models fitted with MLlib, stored as tables and applied as column expressions."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr

from chartroom.operators.frames import create_report_df
from chartroom.sources.lake import Lake
from chartroom.sources.table import TableSpec

log = logging.getLogger(__name__)

INTERCEPT = "(intercept)"

# Light regularization keeps the fit well-defined when features are constant or collinear.
L2_PENALTY = 1e-3

# Newton's method converges quadratically: after a step of this size, the error is about its square.
TOLERANCE = 1e-2

EvaluationMetrics = Mapping[str, float | None]


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per numeric, non-null feature column."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(
        cls, family: str, examples: DataFrame, features: Sequence[str]
    ) -> LinearModel:
        """Regress ``label`` on ``features``, weighting rows by the ``weight`` column if present.

        ``family`` is gaussian for linear or binomial for logistic regression. With few features,
        Newton's method needs only a few passes. Empty input gives a model whose value is always 0.
        """
        if examples.isEmpty():
            return cls()
        estimator = GeneralizedLinearRegression(
            family=family, regParam=L2_PENALTY, tol=TOLERANCE
        )
        if "weight" in examples.columns:
            estimator.setWeightCol("weight")
        model = estimator.fit(
            examples.withColumn("features", array_to_vector(array(*features)))
        )
        weights = model.coefficients.toArray().tolist()
        return cls(model.intercept, dict(zip(features, weights, strict=True)))

    @classmethod
    def load(cls, lake: Lake, spec: TableSpec) -> LinearModel:
        """Load the most recently stored model."""
        weights = dict(lake.table(spec).read().collect())
        return cls(weights.pop(INTERCEPT), weights)

    def store(self, lake: Lake, spec: TableSpec, metrics: EvaluationMetrics) -> None:
        """Overwrite the stored model, and record and log its evaluation metrics."""
        coefficients = {INTERCEPT: self.intercept, **self.weights}
        records = [
            {"input": name, "weight": weight} for name, weight in coefficients.items()
        ]
        weights_df = create_report_df(
            lake.spark, records, "input string, weight double"
        )
        lake.table(spec).overwrite(weights_df, {"quality": metrics})
        log.info("%s: %s", spec.name, metrics)

    def value(self) -> Column:
        """Return the linear predictor: the intercept plus the weighted sum of the features."""
        terms = [f"{weight!r}d * {name}" for name, weight in self.weights.items()]
        return expr(" + ".join([f"{self.intercept!r}d", *terms]))

    def probability(self) -> Column:
        """Convert the linear predictor from log-odds to a probability."""
        return 1 / (1 + exp(-self.value()))
