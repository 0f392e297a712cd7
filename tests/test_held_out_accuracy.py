"""Tests for the held-out accuracy of full-size models trained on the sample tables."""

import pytest

from tallyword.plans import forests
from tallyword.plans.baselines import MEAN_PREDICTIONS_SQL
from tallyword.plans.comments import VALID_COMMENTS_SQL
from tallyword.plans.word_scores import LEXICON_SQL
from tests.comparing import rank_correlation, root_mean_square, run_sql

LATEST_SCORES_SQL = """
SELECT id, arg_max(score, fetched_at) AS score FROM comment_feed WHERE score IS NOT NULL GROUP BY id
"""


@pytest.fixture(scope="module")
def baseline(medium_dir):
    return run_sql(MEAN_PREDICTIONS_SQL, medium_dir).to_pandas()


def compute_rmse(predictions):
    return root_mean_square(predictions.label - predictions.prediction)


@pytest.mark.parametrize(
    "query",
    [
        forests.forest_predictions,
        forests.forest_with_category,
        forests.boosted_score_model,
    ],
)
def test_tree_models_outperform_mean_baseline(spark, medium_dir, baseline, query):
    result = query(spark, medium_dir).toArrow().to_pandas()
    assert sorted(zip(result.id, result.label)) == sorted(
        zip(baseline.id, baseline.label)
    )
    assert rank_correlation(result.label, result.prediction) >= 0.38
    assert compute_rmse(result) < compute_rmse(baseline)


def test_two_corpora_job_outperforms_mean_baseline(spark, medium_dir, baseline):
    result = forests.score_model_job_two_corpora(spark, medium_dir).first()
    assert result.n_lexicon_words == run_sql(LEXICON_SQL, medium_dir).num_rows
    assert (result.n_test, result.baseline_rmse) == (
        len(baseline),
        pytest.approx(compute_rmse(baseline)),
    )
    assert result.model_rmse < result.baseline_rmse


def test_literal_job_evaluates_baseline_on_all_comments(spark, medium_dir):
    scores = run_sql(VALID_COMMENTS_SQL, medium_dir)["score"].to_numpy()
    result = forests.score_model_job_literal(spark, medium_dir).first()
    assert result.n_docs == result.n_train + result.n_test == len(scores)
    assert result.baseline_rmse == pytest.approx(scores.std())
    assert result.model_rmse < result.baseline_rmse


def test_new_comment_predictions_correlate_with_latest_scores(spark, medium_dir):
    result = forests.score_new_comments(spark, medium_dir).toArrow().to_pandas()
    joined_pdf = result.merge(
        run_sql(LATEST_SCORES_SQL, medium_dir).to_pandas(), on="id"
    )
    assert rank_correlation(joined_pdf.prediction, joined_pdf.score) >= 0.3
