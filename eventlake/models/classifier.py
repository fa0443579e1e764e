"""Logistic regression classifier shared by the churn and purchase models."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit

REGULARISATION = 0.01


@dataclass(frozen=True)
class Classifier:
    """A fitted model, stored as coefficients so that scoring is a plain column expression."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(
        cls, examples: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> "Classifier":
        """Fit on all ``examples``. Empty input produces a model that always predicts 0.5."""
        if examples.isEmpty():
            return cls(0.0, {})
        training = examples.select(
            array_to_vector(array(*feature_cols).cast("array<double>")).alias(
                "features"
            ),
            col(label_col).cast("double").alias("label"),
        )
        model = LogisticRegression(family="binomial", regParam=REGULARISATION).fit(
            training
        )
        weights = dict(
            zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
        )
        return cls(model.intercept, weights)

    def chance(self) -> Column:
        """Return the predicted probability as an expression over the feature columns."""
        terms = (col(name) * weight for name, weight in self.weights.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))
