"""Jobs that train, evaluate, tune and save the random forest model."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyword.functions.text import TOKENIZERS
from tallyword.jobs.ingest import load_comments
from tallyword.models.holdout import measure_rmse
from tallyword.models.score_model import ModelStore, ScoreModel, train_score_model
from tallyword.models.selection import TUNING_GRID, GridSearch, search_grid
from tallyword.models.trees import ForestRun
from tallyword.operators.documents import stage_documents, with_split
from tallyword.operators.features import fit_features
from tallyword.operators.lexicon import fit_lexicon
from tallyword.settings import STANDARD_PRESET, ForestSettings, JobSettings
from tallyword.sources import files
from tallyword.sources.readers import read_table
from tallyword.sources.schemas import LEXICON_CORPUS_SCHEMA
from tallyword.sources.scratch import materialize, scratch_scope
from tallyword.sources.text_lines import PREDICTION_FORMAT


@dataclass(frozen=True)
class Evaluation:
    """Metrics from one training run. An RMSE is None if there are no rows to evaluate."""

    n_docs: int
    n_train: int
    n_test: int
    n_lexicon_words: int | None
    model_rmse: float | None
    baseline_rmse: float | None


def train_and_evaluate(
    spark: SparkSession,
    comments_path: str,
    corpus_path: str | None = None,
    settings: JobSettings = STANDARD_PRESET,
    *,
    drop_invalid: bool = False,
    model_path: str | None = None,
    export_path: str | None = None,
) -> Evaluation:
    """Train a random forest on the comments and report its RMSE against the mean baseline.

    Args:
        corpus_path: Secondary corpus of (text, score) rows used to learn per-word mean scores.
        drop_invalid: Drop invalid rows instead of raising an error.
        model_path: Path for saving the model and its word statistics for later scoring.
        export_path: New directory for one 'actual,predicted' line per test comment.
    """
    if export_path:
        files.require_path_absent(spark, export_path)
    with scratch_scope(spark):
        comments = load_comments(spark, comments_path, drop_invalid)
        lexicon = None
        if corpus_path and settings.use_second_corpus:
            corpus = read_table(spark, corpus_path, LEXICON_CORPUS_SCHEMA)
            lexicon = materialize(
                fit_lexicon(corpus, TOKENIZERS[settings.features.tokenizer])
            )

        model, run = train_score_model(comments, settings, lexicon)
        holdout, predictions = run.holdout, run.predictions()
        if model_path:
            ModelStore(spark, model_path).publish(model)
        if export_path:
            files.publish_once(
                spark, export_path, partial(PREDICTION_FORMAT.write, predictions)
            )
            predictions = PREDICTION_FORMAT.read(spark, export_path)

        baseline_rmse = holdout.baseline_rmse
        if settings.baseline_on_all_rows:
            baseline_rmse = holdout.examples.agg(F.stddev_pop("label")).first()[0]
        evaluation = Evaluation(
            n_docs=holdout.n_train + holdout.n_test,
            n_train=holdout.n_train,
            n_test=holdout.n_test,
            n_lexicon_words=None if lexicon is None else lexicon.count(),
            model_rmse=measure_rmse(predictions),
            baseline_rmse=baseline_rmse,
        )
    print(f"RMSE for the model: {evaluation.model_rmse}")
    print(f"RMSE for baseline model: {evaluation.baseline_rmse}")
    return evaluation


def tune_forest(
    spark: SparkSession,
    comments_path: str,
    grid: Sequence[ForestSettings] = TUNING_GRID,
    *,
    drop_invalid: bool = False,
    model_path: str | None = None,
) -> tuple[GridSearch, float | None]:
    """Tune hyperparameters on a validation set, then refit on all training data and evaluate.

    Returns the grid search results and the refitted model's test RMSE.
    """
    with scratch_scope(spark):
        comments = load_comments(spark, comments_path, drop_invalid)
        documents = stage_documents(with_split(comments))
        search = search_grid(documents, grid)
        best_params = search.best
        features = fit_features(documents)
        run = ForestRun.fit(features.examples, best_params)
        if model_path:
            ModelStore(spark, model_path).publish(
                ScoreModel(features.featurizer, run.forest)
            )
        test_rmse = measure_rmse(run.predictions())
    print(
        f"Best setting: {best_params.num_trees} trees, depth {best_params.max_depth}, {best_params.max_bins} bins"
    )
    print(
        f"Test RMSE of the best setting: {test_rmse} (baseline {run.holdout.baseline_rmse})"
    )
    return search, test_rmse
