"""Ridge regression on the eight features, as a cheap, interpretable alternative to the forest."""

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.models.holdout import Holdout, measure_rmse
from tallyword.operators.features import FEATURES
from tallyword.session import create_small_df


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept, and a weight and standardising expression per feature."""

    intercept: float
    weights: dict[str, float]
    standardised: dict[str, Column]

    def transform(self, examples: DataFrame) -> DataFrame:
        """Add the model's `prediction` column."""
        terms = (
            weight * self.standardised[name] for name, weight in self.weights.items()
        )
        return examples.withColumn("prediction", sum(terms, F.lit(self.intercept)))


def fit_ridge(holdout: Holdout, penalty: float = 0.01) -> LinearModel:
    """Fit a ridge model by minimising training MSE plus `penalty` times the sum of squared weights.

    Two aggregations reduce the training rows to the normal equations, which have one row per
    feature and are solved exactly.
    """
    holdout.require_training_rows()
    standardised = _standardise(holdout.train)
    centred_df = holdout.train.select(
        *(expr.alias(name) for name, expr in standardised.items()),
        (F.col("label") - holdout.mean_label).alias("label"),
    )
    column_pairs = combinations_with_replacement(centred_df.columns, 2)
    upper_triangle = np.zeros((len(FEATURES) + 1,) * 2)
    upper_triangle[np.triu_indices_from(upper_triangle)] = centred_df.selectExpr(
        *(f"avg({a} * {b})" for a, b in column_pairs)
    ).first()
    covariance = upper_triangle + np.triu(upper_triangle, 1).T
    weights = np.linalg.solve(
        covariance[:-1, :-1] + penalty * np.eye(len(FEATURES)), covariance[:-1, -1]
    )
    return LinearModel(
        holdout.mean_label, dict(zip(FEATURES, weights.tolist())), standardised
    )


def _standardise(train_df: DataFrame) -> dict[str, Column]:
    """Build a z-score expression per feature from training data. Constant features become 0."""
    stats = train_df.agg(
        *(
            F.array(F.avg(name), F.when(F.min(name) < F.max(name), F.stddev_pop(name)))
            for name in FEATURES
        )
    ).first()
    return {
        name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURES, stats)
    }


def ridge_report(examples: DataFrame) -> DataFrame:
    """Return one row per feature weight and one for the intercept, each with the test RMSE."""
    holdout, rows = Holdout.of(examples), []
    if holdout.n_train:
        model = fit_ridge(holdout)
        test_rmse = measure_rmse(model.transform(holdout.test))
        terms = {**model.weights, "intercept": model.intercept}
        rows = [(term, weight, test_rmse) for term, weight in terms.items()]
    return create_small_df(
        examples.sparkSession, rows, "term string, weight double, test_rmse double"
    )
