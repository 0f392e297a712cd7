"""Bootstrap confidence interval to test whether one predictor significantly outperforms another."""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.functions.hashing import uniform_draw

# Truncated Poisson(1) CDF. Larger values have a probability below 1e-10.
_POISSON_CDF = tuple(accumulate(math.exp(-1) / math.factorial(k) for k in range(13)))


def _sample_poisson(uniform: Column) -> Column:
    sample = F.when(uniform < _POISSON_CDF[0], 0)
    for k, cumulative_prob in enumerate(_POISSON_CDF[1:], start=1):
        sample = sample.when(uniform < cumulative_prob, k)
    return sample.otherwise(len(_POISSON_CDF))


def bootstrap_rmse_gain(
    predictions: DataFrame,
    baseline_col: str,
    challenger_col: str,
    n_resamples: int = 1000,
    confidence: float = 0.95,
) -> DataFrame:
    """Estimate the challenger's RMSE improvement over the baseline with a paired Poisson bootstrap.

    Returns one row with `n_test`, `gain`, and the confidence interval bounds `low` and `high`.

    Each resample assigns every comment a Poisson(1) weight, seeded by its id, and evaluates both
    predictors with the same weights (Chamandy et al., "Estimating uncertainty for massive data
    streams", 2012). Each task outputs one row of partial sums per resample.
    """
    losses = predictions.select(
        F.xxhash64("id").alias("comment"),
        F.lit(1).alias("n"),
        F.pow(F.col(baseline_col) - F.col("label"), 2).alias("incumbent_loss"),
        F.pow(F.col(challenger_col) - F.col("label"), 2).alias("challenger_loss"),
    )
    # Repartition before the explode, which turns a small input into many rows.
    n_partitions = predictions.sparkSession.sparkContext.defaultParallelism
    is_observed = F.col("resample") == 0
    totals = (
        losses.repartition(n_partitions, "comment")
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(n_resamples))))
        .withColumn("draw", uniform_draw(F.col("comment"), F.col("resample")))
        .withColumn(
            "weight", F.when(is_observed, 1).otherwise(_sample_poisson(F.col("draw")))
        )
        .groupBy("resample")
        .agg(
            *(
                F.sum(F.col("weight") * F.col(name)).alias(name)
                for name in ("n", "incumbent_loss", "challenger_loss")
            )
        )
    )
    baseline_rmse = F.sqrt(F.try_divide("incumbent_loss", "n"))
    gain = baseline_rmse - F.sqrt(F.try_divide("challenger_loss", "n"))
    tail_prob = (1 - confidence) / 2
    return totals.agg(
        F.zeroifnull(F.max(F.when(is_observed, F.col("n")))).alias("n_test"),
        F.max(F.when(is_observed, gain)).alias("gain"),
        F.percentile(F.when(~is_observed, gain), tail_prob).alias("low"),
        F.percentile(F.when(~is_observed, gain), 1 - tail_prob).alias("high"),
    )
