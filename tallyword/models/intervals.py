"""Conformal prediction intervals around the forest's predictions, for a target coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.errors import InputError
from tallyword.functions.hashing import is_train, split_name, stable_split
from tallyword.models.holdout import Holdout
from tallyword.models.selection import VALIDATION_FOLD
from tallyword.models.trees import fit_forest
from tallyword.operators.features import fit_features
from tallyword.settings import ForestSettings
from tallyword.sources.scratch import materialize

MAX_BANDS = 10
MIN_COMMENTS_PER_BAND = 200


def predict_with_intervals(
    documents: DataFrame,
    coverage: float = 0.9,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return each test comment's `label`, `prediction` and interval bounds `low` and `high`.

    One training fold is held out as a calibration set, and its residuals determine the intervals.
    High predictions are much less certain than low ones, so each prediction band uses its own
    residual quantiles (Mondrian conformal prediction). Test labels never affect the intervals.
    """
    is_fit_row = is_train() & (F.col("fold") != VALIDATION_FOLD)
    resplit_df = documents.withColumn("split", split_name(is_fit_row))
    holdout = Holdout.of(fit_features(resplit_df).examples)
    predictions = materialize(
        fit_forest(holdout, settings)
        .transform(holdout.test)
        .select("id", "label", "prediction", stable_split(F.col("id")).alias("split"))
    )
    calibration_df = predictions.filter(is_train())
    prediction = F.col("prediction")
    n_calibration = calibration_df.count()
    if not n_calibration:
        raise InputError("There are no calibrating comments to set the intervals by.")

    n_bands = min(MAX_BANDS, max(1, n_calibration // MIN_COMMENTS_PER_BAND))
    upper_bounds = F.percentile_approx(
        prediction, [(k + 1) / n_bands for k in range(n_bands)]
    )
    band = _band_index(sorted(set(calibration_df.agg(upper_bounds).first()[0]))[:-1])
    tail_prob = (1 - coverage) / 2
    residual_quantiles = F.percentile_approx(
        F.col("label") - prediction, [tail_prob, 1 - tail_prob]
    )
    band_margins = (
        calibration_df.withColumn("band", band)
        .groupBy("band")
        .agg(residual_quantiles)
        .collect()
    )
    margins = F.get(F.lit([margin for _, margin in sorted(band_margins)]), band)
    low = (prediction + margins[0]).alias("low")
    high = (prediction + margins[1]).alias("high")
    return predictions.filter(~is_train()).select("id", "label", prediction, low, high)


def _band_index(upper_bounds: list[float]) -> Column:
    """Return the band index of `prediction`, which is the number of upper bounds it exceeds."""
    return sum(
        ((F.col("prediction") > bound).cast("int") for bound in upper_bounds), F.lit(0)
    )
