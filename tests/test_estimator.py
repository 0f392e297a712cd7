"""Tests that ScoreRegressor works with MLlib pipelines and hyperparameter tuning."""

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit

from tallyword.models.estimator import ScoreRegressor
from tallyword.settings import ForestSettings
from tests.made_up import make_comment, create_df


def test_train_validation_split_selects_best_max_depth(spark):
    rows = [
        make_comment(f"c{k}", *(("good", 50) if k % 2 else ("bad", 0)))
        for k in range(80)
    ]
    regressor = ScoreRegressor(forest=ForestSettings(num_trees=8))
    tuned_model = TrainValidationSplit(
        estimator=Pipeline(stages=[regressor]),
        estimatorParamMaps=ParamGridBuilder()
        .addGrid(regressor.maxDepth, [0, 2])
        .build(),
        evaluator=RegressionEvaluator(labelCol="score"),
        seed=1,
    ).fit(create_df(spark, rows))

    rmse_without_splits, rmse_with_splits = tuned_model.validationMetrics
    assert rmse_with_splits < rmse_without_splits
    new_comments = create_df(
        spark, [make_comment("x", "good", None), make_comment("y", "bad", None)]
    )
    predictions = dict(
        tuned_model.transform(new_comments).select("text", "prediction").collect()
    )
    assert predictions["good"] > 25 > predictions["bad"]
