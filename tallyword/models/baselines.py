"""Baseline predictors to benchmark models against. All are fitted on training comments only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.functions.hashing import is_train
from tallyword.functions.numeric import stable_sum
from tallyword.models.holdout import rmse
from tallyword.operators.documents import explode_terms
from tallyword.operators.lookup import lookup_join

PREDICTORS = ("global", "subreddit", "hour", "words")


def _mean_score(comments: DataFrame) -> Column:
    return comments.agg(F.avg("score")).scalar()


def _label() -> Column:
    return F.col("score").cast("double").alias("label")


def predict_global_mean(
    train_comments: DataFrame, eval_comments: DataFrame
) -> DataFrame:
    """Predict the mean score of `train_comments` for every row of `eval_comments`."""
    return eval_comments.select(
        "id", _label(), _mean_score(train_comments).alias("prediction")
    )


def predict_baselines(documents: DataFrame) -> DataFrame:
    """Return one row per test document with its `label` and a column per name in `PREDICTORS`.

    The baselines are the global mean score, the subreddit mean, the hour-of-day mean, and the
    average of the mean scores of the comment's known words. Each falls back to the global mean
    when there is no match in the training data.
    """
    comments = documents.select(
        "id", "split", "score", "subreddit", F.hour("date").alias("hour")
    )
    predictions = comments.filter(~is_train())
    for key in ("subreddit", "hour"):
        means = _training_means_by_key(comments, key, F.lit(1))
        predictions = lookup_join(predictions, means, [key], demand="demand").drop(
            "demand"
        )

    terms = explode_terms(documents, "id", "split", "score")
    word_means = _training_means_by_key(terms, "token", F.col("term_count"))
    word_mean = F.col("token_mean")
    word_predictions = (
        lookup_join(terms.filter(~is_train()), word_means, ["token"], demand="demand")
        .groupBy("id")
        .agg(
            F.try_divide(stable_sum(word_mean), F.count(word_mean)).alias("words_mean")
        )
    )
    return (
        predictions.join(word_predictions, "id", "left")
        .withColumn("global_mean", _mean_score(documents.filter(is_train())))
        .select(
            "id",
            _label(),
            *(
                F.coalesce(f"{name}_mean", "global_mean").alias(name)
                for name in PREDICTORS
            ),
        )
    )


def _training_means_by_key(df: DataFrame, key: str, weight: Column) -> DataFrame:
    """Return the weighted mean training score and test row count for each key in the test split."""
    weight = F.when(is_train(), weight)
    means = df.groupBy(key).agg(
        (F.sum(weight * F.col("score")) / F.sum(weight)).alias(f"{key}_mean"),
        F.count_if(~is_train()).alias("demand"),
    )
    return means.filter(F.col("demand") > 0)


def compare_predictors(predictions: DataFrame) -> DataFrame:
    """Compute the RMSE and MAE of each predictor in the output of `predict_baselines`."""
    metrics = (
        F.struct(
            F.lit(name).alias("predictor"),
            F.count("*").alias("n_test"),
            rmse(name).alias("rmse"),
            F.avg(F.abs(F.col(name) - F.col("label"))).alias("mae"),
        )
        for name in PREDICTORS
    )
    return predictions.agg(F.array(*metrics).alias("errors")).select(F.inline("errors"))
