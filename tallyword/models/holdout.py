"""Train/test holdout of labelled examples, and RMSE metrics for evaluating models on it."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.errors import InputError
from tallyword.functions.hashing import is_train
from tallyword.functions.numeric import root_mean_square
from tallyword.sources.scratch import materialize


def rmse(prediction: Column | str = "prediction") -> Column:
    """Return an aggregate expression for the RMSE of a prediction against `label`."""
    prediction_col = F.col(prediction) if isinstance(prediction, str) else prediction
    return root_mean_square(prediction_col - F.col("label"))


def measure_rmse(predictions: DataFrame) -> float | None:
    """Compute the RMSE of a DataFrame with `label` and `prediction`, or None if it is empty."""
    return predictions.agg(rmse()).first()[0]


@dataclass(frozen=True)
class Holdout:
    """Materialized train and test examples, with the baseline that models are compared against.

    Attributes:
        mean_label: The mean training label, used as the baseline prediction.
        baseline_rmse: The baseline's RMSE on the test set, or None if either split is empty.
    """

    examples: DataFrame
    n_train: int
    n_test: int
    mean_label: float | None
    baseline_rmse: float | None

    @classmethod
    def of(cls, examples: DataFrame) -> "Holdout":
        """Materialize examples with `split` and `label`, and compute split sizes and baseline."""
        examples = materialize(examples)
        train_label = F.when(is_train(), F.col("label"))
        test_label = F.when(~is_train(), F.col("label"))
        n_train, n_test, mean_label, test_mean, test_stddev = examples.agg(
            F.count(train_label),
            F.count(test_label),
            F.avg(train_label),
            F.avg(test_label),
            F.stddev_pop(test_label),
        ).first()
        baseline = (
            math.hypot(test_stddev, test_mean - mean_label)
            if n_train and n_test
            else None
        )
        return cls(examples, n_train, n_test, mean_label, baseline)

    @property
    def train(self) -> DataFrame:
        """The training rows."""
        return self.examples.filter(is_train())

    @property
    def test(self) -> DataFrame:
        """The test rows."""
        return self.examples.filter(~is_train())

    def require_training_rows(self) -> None:
        """Raise `InputError` if the training set is empty."""
        if not self.n_train:
            raise InputError("There are no valid training comments to learn from.")
