"""Diagnostics for a fitted forest: error by subreddit, calibration and feature importance."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyword.functions.hashing import uniform_draw
from tallyword.models.holdout import rmse
from tallyword.models.trees import ForestRun
from tallyword.operators.features import FEATURES, assemble_features
from tallyword.operators.ranking import with_global_position
from tallyword.sources.scratch import materialize

SHUFFLE_BLOCK_ROWS = 1_000


def error_by_category(run: ForestRun) -> DataFrame:
    """Report the forest's bias and RMSE per subreddit, with the global-mean baseline's RMSE."""
    return (
        run.predictions()
        .groupBy("subreddit")
        .agg(
            F.count("*").alias("n_test"),
            F.avg("label").alias("mean_label"),
            F.avg("prediction").alias("mean_prediction"),
            rmse().alias("model_rmse"),
            rmse(F.lit(run.holdout.mean_label)).alias("baseline_rmse"),
        )
    )


def calibration(predictions: DataFrame, n_bins: int = 10) -> DataFrame:
    """Compare predicted and actual scores in equal-frequency bins of ascending prediction.

    The bins match SQL's `ntile`, but are computed without a single-partition sort.
    """
    predictions = materialize(predictions.select("id", "label", "prediction"))
    bin_size, n_larger_bins = divmod(predictions.count(), n_bins)
    position = F.col("position")
    bin_index = F.when(
        position < n_larger_bins * (bin_size + 1), F.floor(position / (bin_size + 1))
    ).otherwise(F.floor((position - n_larger_bins) / max(bin_size, 1)))
    return (
        with_global_position(predictions, ["prediction", "id"])
        .groupBy((bin_index + 1).cast("int").alias("band"))
        .agg(
            F.count("*").alias("n_test"),
            F.min("prediction").alias("min_prediction"),
            F.max("prediction").alias("max_prediction"),
            F.avg("prediction").alias("mean_prediction"),
            F.avg("label").alias("mean_label"),
        )
    )


def with_shuffled_features(examples: DataFrame, n_rows: int) -> DataFrame:
    """Add a `donor` struct with another row's features, using each row as a donor exactly once.

    Rows are randomly partitioned into blocks of bounded size, and features are cyclically shifted
    by one row within each randomly ordered block.
    """
    n_blocks = max(1, math.ceil(n_rows / SHUFFLE_BLOCK_ROWS))
    random_key = uniform_draw(F.lit("shuffle"), F.col("id"))
    block_window = Window.partitionBy(F.floor(random_key * n_blocks)).orderBy(
        random_key, "id"
    )
    features = F.struct(*FEATURES)
    donor = F.coalesce(
        F.lead(features).over(block_window), F.first(features).over(block_window)
    )
    return examples.withColumn("donor", donor)


def feature_importance(run: ForestRun) -> DataFrame:
    """Compute each feature's impurity-based importance and permutation importance (RMSE increase).

    The original test rows and all eight permuted variants are scored in a single pass.
    """
    shuffled_feature = F.col("shuffled")
    variants = (
        with_shuffled_features(run.holdout.test, run.holdout.n_test)
        .withColumn("shuffled", F.explode(F.lit(["none", *FEATURES])))
        .withColumns(
            {
                name: F.when(
                    shuffled_feature == name, F.col(f"donor.{name}")
                ).otherwise(F.col(name))
                for name in FEATURES
            }
        )
    )
    rmse_by_variant = run.forest.transform(assemble_features(variants)).agg(
        *(
            rmse(F.when(shuffled_feature == name, F.col("prediction"))).alias(name)
            for name in ("none", *FEATURES)
        )
    )
    importances = run.forest.featureImportances.toArray().tolist()
    feature_structs = (
        F.struct(
            F.lit(name).alias("feature"),
            F.lit(index).alias("slot"),
            F.lit(importances[index]).alias("importance"),
            (F.col(name) - F.col("none")).alias("rmse_increase"),
        )
        for index, name in enumerate(FEATURES)
    )
    return rmse_by_variant.select(F.inline(F.array(*feature_structs)))
