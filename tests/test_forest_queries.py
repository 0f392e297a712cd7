"""Tests for the random forest queries, using full-size models on edge-case data.

Training is deterministic, so each report can be checked against the default model's predictions
or against another query that must fit the same forest.
"""

import numpy as np
import pytest

from tallyword.plans import forests, streams
from tallyword.plans.comments import MERGED_COMMENTS_SQL
from tallyword.plans.features import FEATURE_TABLE_SQL
from tests.comparing import assert_same_rows, collect_by_key, root_mean_square, run_sql


@pytest.fixture(scope="module")
def examples(odd_dir):
    return run_sql(FEATURE_TABLE_SQL, odd_dir).to_pandas()


@pytest.fixture(scope="module")
def predicted(spark, odd_dir):
    return forests.forest_predictions(spark, odd_dir).toArrow().to_pandas()


@pytest.fixture(scope="module")
def model_rmse(predicted):
    return pytest.approx(root_mean_square(predicted.label - predicted.prediction))


def test_job_reports_split_sizes_and_rmse(spark, odd_dir, examples, model_rmse):
    train, test = (
        examples.label[examples.split == split] for split in ("train", "test")
    )
    baseline_rmse = pytest.approx(root_mean_square(test - train.mean()))
    result = forests.score_model_job(spark, odd_dir).first()
    assert tuple(result) == (len(train), len(test), model_rmse, baseline_rmse)


def test_predictions_are_within_training_label_range(examples, predicted):
    train = examples.label[examples.split == "train"]
    assert predicted.prediction.between(train.min(), train.max()).all()


def test_prediction_export_round_trips_exactly(spark, odd_dir, predicted):
    exported_rows = forests.prediction_export(spark, odd_dir).collect()
    assert sorted(map(tuple, exported_rows)) == sorted(
        zip(predicted.label, predicted.prediction)
    )


def test_category_errors_aggregate_to_overall_rmse(
    spark, odd_dir, predicted, model_rmse
):
    pdf = forests.forest_error_by_category(spark, odd_dir).toArrow().to_pandas()
    assert pdf.n_test.sum() == len(predicted)
    assert np.sqrt(np.average(pdf.model_rmse**2, weights=pdf.n_test)) == model_rmse


def test_calibration_bands_match_prediction_deciles(spark, odd_dir, predicted):
    result = collect_by_key(forests.forest_calibration(spark, odd_dir), "band")
    ordered = predicted.sort_values(["prediction", "id"])[
        ["prediction", "label"]
    ].to_numpy()
    for band, rows in enumerate(np.array_split(ordered, 10), start=1):
        expected = len(rows), rows[0, 0], rows[-1, 0], *rows.mean(axis=0)
        assert result[band][1:] == pytest.approx(expected)


def test_feature_contributions_sum_to_predictions(spark, odd_dir, predicted):
    by_feature = forests.prediction_explanations(spark, odd_dir).where(
        "level = 'feature'"
    )
    totals = dict(by_feature.groupBy("id").sum("contribution").collect())
    assert totals == pytest.approx(dict(zip(predicted.id, predicted.prediction)))


def test_feature_importances_are_normalized(spark, odd_dir):
    pdf = forests.forest_feature_importance(spark, odd_dir).toArrow().to_pandas()
    assert (
        len(pdf) == 8
        and (pdf.importance >= 0).all()
        and pdf.rmse_increase.notna().all()
    )
    assert pdf.importance.sum() == pytest.approx(1)


def test_ablation_with_all_features_matches_default_model(spark, odd_dir, model_rmse):
    result = collect_by_key(forests.feature_ablation(spark, odd_dir), "left_out")
    assert result["none"].model_rmse == model_rmse
    assert len({row.model_rmse for row in result.values()}) == 4


def test_tuning_matches_first_cross_validation_fold(spark, odd_dir):
    grid = collect_by_key(
        forests.forest_tuning(spark, odd_dir), "num_trees", "max_depth", "max_bins"
    )
    folds = collect_by_key(forests.forest_cross_validation(spark, odd_dir), "fold")
    assert grid[100, 10, 32][3:7] == pytest.approx(folds[0][1:])
    best_params = min(grid, key=lambda params: (grid[params].rmse, params))
    assert len(grid) == 8 and [params for params in grid if grid[params].is_best] == [
        best_params
    ]


def test_backtest_covers_latest_two_years(spark, odd_dir, examples):
    rows = sorted(forests.forest_backtest(spark, odd_dir).collect())
    year = examples.year
    assert [row[:3] for row in rows] == [
        (y, sum(year < y), sum(year == y)) for y in (2023, 2024)
    ]


def test_streaming_predictions_match_batch_predictions(spark, odd_dir):
    streamed_df = streams.stream_scoring(spark, odd_dir)
    assert_same_rows(
        streamed_df, forests.score_new_comments(spark, odd_dir).drop("tfidf_sum")
    )
    expected_ids = run_sql(streams.NEW_COMMENT_FEATURES_SQL, odd_dir).select(["id"])
    assert_same_rows(streamed_df.select("id"), expected_ids)


def test_model_refresh_starts_from_default_model(spark, odd_dir, model_rmse):
    first, second = sorted(streams.stream_model_refresh(spark, odd_dir).collect())
    assert first.candidate_rmse == model_rmse
    assert (
        second.n_train + second.n_test == run_sql(MERGED_COMMENTS_SQL, odd_dir).num_rows
    )
    assert second.replaced == (second.candidate_rmse < second.current_rmse)
