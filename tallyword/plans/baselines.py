"""Queries for the baseline models that the random forest is evaluated against."""

from pyspark.sql import DataFrame, SparkSession

from tallyword.functions.hashing import is_train
from tallyword.models.additive import predict_additive
from tallyword.models.baselines import (
    compare_predictors,
    predict_global_mean,
    predict_baselines,
)
from tallyword.models.bootstrap import bootstrap_rmse_gain
from tallyword.models.linear import ridge_report
from tallyword.models.word_weights import fit_word_weights
from tallyword.operators.documents import stage_terms, with_split
from tallyword.plans.data_folder import DataFolder
from tallyword.plans.shared_sql import WITH_COMMENTS, WITH_TERMS
from tallyword.sources.scratch import materialize


def _load_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(DataFolder(spark, data_dir).metadata().select("id", "score"))


def baseline_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the mean training score for every test comment."""
    comments = with_split(_load_scores(spark, data_dir))
    return predict_global_mean(
        comments.filter(is_train()), comments.filter(~is_train())
    )


MEAN_PREDICTIONS_SQL = f"""{WITH_COMMENTS}
SELECT id, score::DOUBLE AS label,
    (SELECT avg(score) FROM comments WHERE split = 'train') AS prediction
FROM comments
WHERE split = 'test'
"""


def baseline_predictions_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the overall mean score for every valid comment, as the literal preset's baseline."""
    comments = _load_scores(spark, data_dir)
    return predict_global_mean(comments, comments)


OVERALL_MEAN_PREDICTIONS_SQL = f"""{WITH_COMMENTS}
SELECT id, score::DOUBLE AS label, avg(score) OVER () AS prediction FROM comments
"""


def _simple_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ("id", "split", "score", "subreddit", "date")
    return predict_baselines(DataFolder(spark, data_dir).documents(*columns))


def baseline_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the test errors of the global, subreddit, hour and word mean-score baselines."""
    return compare_predictors(_simple_predictions(spark, data_dir))


BASELINE_ERRORS_SQL = f"""{WITH_TERMS}, train AS (
    SELECT * FROM comments WHERE split = 'train'
), by_words AS (
    SELECT id, avg(mean) AS mean
    FROM terms JOIN (
        SELECT token, avg(score) AS mean FROM uses WHERE split = 'train' GROUP BY token
    ) USING (token)
    GROUP BY id
), guesses AS (
    SELECT score, unnest(['global', 'subreddit', 'hour', 'words']) AS predictor,
        unnest([NULL, by_subreddit.mean, by_hour.mean, by_words.mean]) AS guess
    FROM comments
    LEFT JOIN (SELECT subreddit, avg(score) AS mean FROM train GROUP BY ALL) by_subreddit
        USING (subreddit)
    LEFT JOIN (SELECT hour(date) AS hour, avg(score) AS mean FROM train GROUP BY ALL) by_hour
        ON by_hour.hour = hour(date)
    LEFT JOIN by_words USING (id)
    WHERE split = 'test'
), errors AS (
    SELECT predictor, coalesce(guess, (SELECT avg(score) FROM train)) - score AS error FROM guesses
)
SELECT predictor, count(errors.predictor) AS n_test, sqrt(avg(error * error)) AS rmse,
    avg(abs(error)) AS mae
FROM unnest(['global', 'subreddit', 'hour', 'words']) predictors(predictor)
LEFT JOIN errors USING (predictor)
GROUP BY predictor
"""


def rmse_bootstrap_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap a 95% interval for the word baseline's test RMSE gain over the global mean."""
    return bootstrap_rmse_gain(_simple_predictions(spark, data_dir), "global", "words")


def additive_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict test scores with an additive model of subreddit, hour and year effects."""
    return predict_additive(with_split(DataFolder(spark, data_dir).metadata()))


def linear_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights and test error of a ridge regression on the standardised features."""
    return ridge_report(DataFolder(spark, data_dir).examples())


def word_weight_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit per-word weights jointly by regressing the score on the training TF-IDF matrix."""
    train = with_split(DataFolder(spark, data_dir).comments()).filter(is_train())
    return fit_word_weights(stage_terms(train.select("id", "score", "text")))
