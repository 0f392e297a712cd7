"""Queries that train, evaluate and apply tree ensemble models."""

from pyspark.sql import DataFrame, SparkSession

from tallyword.functions.hashing import is_train
from tallyword.jobs.scoring import score_comments
from tallyword.jobs.training import Evaluation, train_and_evaluate, tune_forest
from tallyword.models import diagnostics, selection
from tallyword.models.explanations import explain_predictions
from tallyword.models.holdout import Holdout
from tallyword.models.intervals import predict_with_intervals
from tallyword.models.score_model import build_examples
from tallyword.models.trees import ForestRun, fit_boosted_trees
from tallyword.operators.documents import stage_documents, with_split
from tallyword.plans.data_folder import DataFolder
from tallyword.session import create_small_df
from tallyword.settings import LITERAL_PRESET, FeatureSettings, JobSettings
from tallyword.sources.schemas import to_ddl
from tallyword.sources.scratch import new_scratch_path
from tallyword.sources.text_lines import PREDICTION_FORMAT


def _build_summary_df(
    spark: SparkSession, evaluation: Evaluation, *counts: str
) -> DataFrame:
    schema = {
        **dict.fromkeys(counts, "bigint"),
        "model_rmse": "double",
        "baseline_rmse": "double",
    }
    row = tuple(getattr(evaluation, name) for name in schema)
    return create_small_df(spark, [row], to_ddl(schema))


def score_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job with leak-free word features; return model and baseline test RMSE."""
    archive_path = DataFolder(spark, data_dir).archive_path
    evaluation = train_and_evaluate(spark, archive_path, drop_invalid=True)
    return _build_summary_df(spark, evaluation, "n_train", "n_test")


def score_model_job_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job with the literal preset: whole-text features and a random split."""
    data = DataFolder(spark, data_dir)
    evaluation = train_and_evaluate(
        spark, data.archive_path, data.corpus_path, LITERAL_PRESET, drop_invalid=True
    )
    return _build_summary_df(spark, evaluation, "n_docs", "n_train", "n_test")


def score_model_job_two_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job using mean word scores from the lexicon corpus."""
    data = DataFolder(spark, data_dir)
    evaluation = train_and_evaluate(
        spark, data.archive_path, data.corpus_path, drop_invalid=True
    )
    return _build_summary_df(spark, evaluation, "n_lexicon_words", "n_train", "n_test")


def prediction_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the test set's actual and predicted scores as text lines, and read them back."""
    archive_path = DataFolder(spark, data_dir).archive_path
    export_path = new_scratch_path(spark, "text")
    train_and_evaluate(spark, archive_path, drop_invalid=True, export_path=export_path)
    return PREDICTION_FORMAT.read(spark, export_path)


def score_new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then reload it and predict scores for the new comments."""
    data = DataFolder(spark, data_dir)
    output_dir = new_scratch_path(spark, "scoring")
    train_and_evaluate(
        spark, data.archive_path, drop_invalid=True, model_path=f"{output_dir}/model"
    )
    return score_comments(
        spark,
        data.new_comments_path,
        f"{output_dir}/model",
        f"{output_dir}/predictions",
    ).read()


def _fit_standard_forest(spark: SparkSession, data_dir: str) -> ForestRun:
    return ForestRun.fit(DataFolder(spark, data_dir).examples())


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and random forest prediction for each test comment."""
    return (
        _fit_standard_forest(spark, data_dir)
        .predictions()
        .select("id", "label", "prediction")
    )


def forest_with_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from a forest trained with the subreddit index as a ninth feature."""
    settings = JobSettings(FeatureSettings(with_category=True))
    features = build_examples(DataFolder(spark, data_dir).texts(), settings)
    predictions = ForestRun.fit(features.examples).predictions()
    return predictions.select("id", "label", "subreddit_index", "prediction")


def boosted_score_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions from gradient-boosted trees trained on the forest's features."""
    holdout = Holdout.of(DataFolder(spark, data_dir).examples())
    return (
        fit_boosted_trees(holdout)
        .transform(holdout.test)
        .select("id", "label", "prediction")
    )


def forest_error_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the forest's bias and its error compared with the mean baseline, per subreddit."""
    return diagnostics.error_by_category(_fit_standard_forest(spark, data_dir))


def forest_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual scores across ten equal-frequency bins of the test set."""
    return diagnostics.calibration(_fit_standard_forest(spark, data_dir).predictions())


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the forest's split-gain and permutation importance for each feature."""
    return diagnostics.feature_importance(_fit_standard_forest(spark, data_dir))


def prediction_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each test prediction into feature contributions, per word for text features."""
    features = build_examples(DataFolder(spark, data_dir).texts())
    run = ForestRun.fit(features.examples)
    test_terms = features.weighted_terms.filter(~is_train())
    return explain_predictions(run.forest, run.holdout.test, test_terms)


def prediction_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test predictions with 90% prediction intervals."""
    comments = with_split(DataFolder(spark, data_dir).texts())
    return predict_with_intervals(stage_documents(comments))


def forest_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors for eight forest sizes; retrain the best and print its error."""
    search, _ = tune_forest(
        spark, DataFolder(spark, data_dir).archive_path, drop_invalid=True
    )
    return search.table()


def forest_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run five-fold cross-validation of the forest, refitting word statistics for each fold."""
    comments = with_split(DataFolder(spark, data_dir).texts())
    return selection.cross_validate(stage_documents(comments))


def forest_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the forest on each of the two latest years, training on earlier data."""
    comments = with_split(DataFolder(spark, data_dir).texts())
    return selection.backtest(stage_documents(comments))


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the calendar, text and metadata feature groups by retraining without each."""
    return selection.run_feature_ablation(DataFolder(spark, data_dir).examples())
