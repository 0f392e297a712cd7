"""Model quality tests that require tens of thousands of training comments and share fixtures."""

import numpy as np
import pytest

from tallyword.functions.hashing import is_train
from tallyword.models import diagnostics, selection
from tallyword.models.holdout import measure_rmse
from tallyword.models.intervals import predict_with_intervals
from tallyword.models.trees import ForestRun, fit_boosted_trees
from tallyword.operators.documents import stage_documents, with_split
from tallyword.operators.features import fit_features
from tallyword.plans.data_folder import DataFolder


@pytest.fixture(scope="module")
def documents(spark, large_dir):
    return stage_documents(with_split(DataFolder(spark, large_dir).comments()))


@pytest.fixture(scope="module")
def run(documents):
    return ForestRun.fit(fit_features(documents).examples)


def test_forest_outperforms_mean_baseline_by_margin(run):
    assert run.holdout.n_train >= 40_000
    assert measure_rmse(run.predictions()) < 0.93 * run.holdout.baseline_rmse


def test_boosted_trees_outperform_mean_baseline(run):
    predictions = fit_boosted_trees(run.holdout).transform(run.holdout.test)
    assert measure_rmse(predictions) < run.holdout.baseline_rmse


def test_hour_and_word_score_are_more_important_than_month_and_day(run):
    importance_pdf = (
        diagnostics.feature_importance(run).toArrow().to_pandas().set_index("feature")
    )
    metrics = importance_pdf.select_dtypes("float")
    min_importance = metrics.loc[["hour", "score_feature"]].min()
    assert (
        len(min_importance) == 2
        and (min_importance > metrics.loc[["month", "day"]].max()).all()
    )


def test_forest_outperforms_mean_baseline_in_every_fold(documents):
    folds = selection.cross_validate(documents).collect()
    assert len(folds) == 5 and all(
        fold.model_rmse < fold.baseline_rmse for fold in folds
    )


def test_intervals_have_90_percent_coverage_across_prediction_terciles(documents):
    pdf = (
        predict_with_intervals(documents)
        .toArrow()
        .to_pandas()
        .sort_values("prediction")
    )
    is_covered = pdf.label.between(pdf.low, pdf.high).to_numpy()
    assert 0.87 <= is_covered.mean() <= 0.93
    assert all(
        0.83 <= tercile.mean() <= 0.97 for tercile in np.array_split(is_covered, 3)
    )
    scores = (
        documents.where(is_train())
        .where("fold != 0")
        .select("score")
        .toArrow()["score"]
    )
    assert (pdf.high - pdf.low).mean() < np.ptp(np.percentile(scores, [5, 95]))
