"""Tests for forest reproducibility, selection, diagnostics and explanations on synthetic data."""

from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyword.errors import InputError
from tallyword.functions.hashing import is_train
from tallyword.models import diagnostics, selection
from tallyword.models.explanations import (
    BASE,
    explain_predictions,
    feature_contributions,
)
from tallyword.models.holdout import measure_rmse
from tallyword.models.intervals import predict_with_intervals
from tallyword.models.trees import ForestRun, forest_rmse
from tallyword.operators.documents import stage_documents, with_split
from tallyword.operators.features import FEATURES, assemble_features, fit_features
from tallyword.plans.data_folder import DataFolder
from tallyword.settings import ForestSettings
from tests.comparing import (
    assert_same_rows,
    collect_by_key,
    physical_plan,
    root_mean_square,
)

SMALL_FOREST = ForestSettings(num_trees=8, max_depth=4)


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return stage_documents(with_split(DataFolder(spark, odd_dir).comments()))


@pytest.fixture(scope="module")
def comments(documents):
    return documents.drop("terms").toArrow().to_pandas()


@pytest.fixture(scope="module")
def features(documents):
    return fit_features(documents)


@pytest.fixture(scope="module")
def run(features):
    return ForestRun.fit(features.examples, SMALL_FOREST)


@pytest.fixture(scope="module")
def predicted(run):
    return run.predictions().drop("features").toArrow().to_pandas().set_index("id")


@pytest.fixture(scope="module")
def hour_run(run):
    """Fit a forest where the label depends only on the hour and other features are constant."""
    constants = {name: F.lit(1.0) for name in FEATURES if name != "hour"}
    examples = run.holdout.examples.withColumns(
        {**constants, "label": F.col("hour") * 10}
    )
    return ForestRun.fit(assemble_features(examples), SMALL_FOREST)


def mean_baseline(train, test):
    return (
        len(train),
        len(test),
        pytest.approx(root_mean_square(test.score - train.score.mean())),
    )


def test_baseline_and_model_rmse_match_reference_values(run, comments):
    holdout = run.holdout
    splits = dict(list(comments.groupby("split")))
    metrics = holdout.n_train, holdout.n_test, holdout.baseline_rmse
    assert metrics == mean_baseline(splits["train"], splits["test"])
    mllib_rmse = RegressionEvaluator(metricName="rmse").evaluate(run.predictions())
    assert measure_rmse(run.predictions()) == pytest.approx(mllib_rmse)


def test_predictions_ignore_partitioning_and_test_labels(
    documents, predicted, tight_budget
):
    relabeled_df = documents.withColumn(
        "score", F.when(is_train(), F.col("score")).otherwise(9_999)
    )
    refitted = ForestRun.fit(
        fit_features(relabeled_df.repartition(5)).examples, SMALL_FOREST
    )
    actual = refitted.predictions().select("id", "prediction").collect()
    assert dict(actual) == dict(predicted.prediction)


def test_cross_validation_holds_out_each_training_fold(documents, comments):
    result = collect_by_key(selection.cross_validate(documents, SMALL_FOREST), "fold")
    train = comments[comments.split == "train"]
    assert set(result) == set(range(5))
    for fold, row in result.items():
        expected = mean_baseline(train[train.fold != fold], train[train.fold == fold])
        assert (row.n_fit, row.n_validation, row.baseline_rmse) == expected

    manual_split_df = documents.where("split = 'train'").withColumn(
        "split", F.expr("if(fold = 3, 'test', 'train')")
    )
    refitted = ForestRun.fit(fit_features(manual_split_df).examples, SMALL_FOREST)
    assert result[3].model_rmse == pytest.approx(measure_rmse(refitted.predictions()))


def test_single_fold_yields_null_cv_metrics_and_fails_grid_search(documents):
    single_fold_df = documents.where("fold = 1")
    rows = selection.cross_validate(single_fold_df, SMALL_FOREST).collect()
    assert [(row.model_rmse, row.baseline_rmse) for row in rows] == [(None, None)] * 5
    with pytest.raises(InputError, match="both fitting and validation"):
        selection.search_grid(single_fold_df)


def test_backtest_trains_on_prior_years(documents, comments):
    result = collect_by_key(
        selection.backtest(documents, settings=SMALL_FOREST), "test_year"
    )
    year = comments.date.dt.year
    assert set(result) == {2023, 2024}
    for test_year, row in result.items():
        expected = mean_baseline(
            comments[year < test_year], comments[year == test_year]
        )
        assert (row.n_train, row.n_test, row.baseline_rmse) == expected

    history_df = documents.where("year(date) <= 2023")
    assert selection.backtest(history_df, 1, SMALL_FOREST).first() == pytest.approx(
        result[2023]
    )
    assert selection.backtest(documents.where("year(date) = 2023")).collect() == []


def test_grid_search_rmse_matches_separate_fits(documents):
    grid = [ForestSettings(*params) for params in product((3, 6), (1, 3), (4, 32))]
    search = selection.search_grid(documents, grid)
    expected = {settings: forest_rmse(search.validation, settings) for settings in grid}
    assert search.errors == pytest.approx(expected)


def test_intervals_use_only_calibration_fold_residuals(documents, comments):
    result = collect_by_key(
        predict_with_intervals(documents, settings=SMALL_FOREST), "id"
    )
    assert set(result) == set(comments.id[comments.split == "test"])
    assert all(row.low < row.high for row in result.values())
    relabeled_df = documents.withColumn(
        "score", F.when(is_train(), F.col("score")).otherwise(999)
    )
    rerun = collect_by_key(
        predict_with_intervals(relabeled_df, settings=SMALL_FOREST), "id"
    )
    assert all(rerun[id][2:] == row[2:] for id, row in result.items())
    with pytest.raises(InputError, match="no calibrating comments"):
        predict_with_intervals(documents.where("fold != 0"), settings=SMALL_FOREST)


def test_grid_search_breaks_ties_by_cheapest_settings(run):
    errors = dict.fromkeys(reversed(selection.TUNING_GRID), 2.0)
    errors |= {ForestSettings(100, 5, 32): 1.0, ForestSettings(50, 10, 64): 1.0}
    rows = selection.GridSearch(run.holdout, errors).table().collect()
    assert len(rows) == 8
    assert [row[:3] for row in rows if row.is_best] == [(50, 10, 64)]


def test_ablation_identifies_predictive_feature_group(hour_run):
    result = collect_by_key(
        selection.run_feature_ablation(hour_run.holdout.examples, SMALL_FOREST),
        "left_out",
    )
    feature_counts = {group: row.n_features for group, row in result.items()}
    assert feature_counts == {"none": 8, "calendar": 4, "text": 6, "metadata": 6}
    assert result["none"].model_rmse == pytest.approx(
        measure_rmse(hour_run.predictions())
    )
    assert max(result.values(), key=lambda row: row.model_rmse).left_out == "calendar"


def test_error_by_category_matches_pandas_groupby(run, predicted):
    result = collect_by_key(diagnostics.error_by_category(run), "subreddit")
    assert set(result) == set(predicted.subreddit)
    for name, group in predicted.groupby("subreddit"):
        residuals = (
            group.label - pred for pred in (group.prediction, run.holdout.mean_label)
        )
        metrics = len(group), group.label.mean(), group.prediction.mean()
        assert result[name][1:] == pytest.approx(
            (*metrics, *map(root_mean_square, residuals))
        )


@pytest.mark.parametrize("n_rows", [0, 7, 43])
def test_calibration_bands_match_ntile(spark, n_rows):
    df = spark.range(n_rows).selectExpr(
        "string(id) AS id", "double(id * id) AS label", "double(id % 4) AS prediction"
    )
    band = F.ntile(10).over(Window.partitionBy(F.lit(0)).orderBy("prediction", "id"))
    expected = (
        df.withColumn("band", band)
        .groupBy("band")
        .agg(F.count("*").alias("n_test"), F.avg("label").alias("mean_label"))
    )
    assert_same_rows(diagnostics.calibration(df).select(*expected.columns), expected)


def test_feature_shuffle_permutes_within_and_across_blocks(spark):
    n = 2_500
    df = spark.range(n).withColumns({name: F.col("id") for name in FEATURES})
    permutation = dict(
        diagnostics.with_shuffled_features(df, n).select("id", "donor.hour").collect()
    )
    assert sorted(permutation.values()) == list(range(n))
    assert abs(np.corrcoef(list(permutation), list(permutation.values()))[0, 1]) < 0.1


def test_only_predictive_feature_has_nonzero_importance(hour_run):
    result = collect_by_key(diagnostics.feature_importance(hour_run), "feature")
    assert [result[name].slot for name in FEATURES] == list(range(8))
    hour = result.pop("hour")
    assert hour.importance == pytest.approx(1) and hour.rmse_increase > 1
    assert {(row.importance, row.rmse_increase) for row in result.values()} == {(0, 0)}


def test_feature_importance_with_empty_test_set(run):
    holdout = replace(run.holdout, examples=run.holdout.train, n_test=0)
    rows = diagnostics.feature_importance(replace(run, holdout=holdout)).collect()
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert [row.rmse_increase for row in rows] == [None] * 8


def test_feature_and_word_contributions_are_additive(run, features, predicted):
    explanations_df = explain_predictions(
        run.forest, run.holdout.test, features.weighted_terms
    )
    levels = dict(list(explanations_df.toArrow().to_pandas().groupby("level")))
    by_feature = levels["feature"].set_index(["id", "feature"])[
        ["value", "contribution"]
    ]
    assert set(by_feature.index) == set(product(predicted.index, (BASE, *FEATURES)))
    totals = by_feature.groupby("id").contribution.sum()
    assert dict(totals) == pytest.approx(dict(predicted.prediction))

    by_word = levels["word"].groupby(["id", "feature"])[["value", "contribution"]].sum()
    np.testing.assert_allclose(by_word, by_feature.loc[by_word.index], atol=1e-9)
    n_terms = features.weighted_terms.join(run.holdout.test, "id", "left_semi").count()
    assert len(levels["word"]) == 2 * n_terms


def test_only_predictive_feature_has_nonzero_contribution(hour_run):
    for row in feature_contributions(hour_run.forest, hour_run.holdout.test).collect():
        assert row.from_hour == pytest.approx(row.prediction - row.base)
        assert {row[f"from_{name}"] for name in FEATURES if name != "hour"} == {0}


def test_contributions_plan_has_no_explode_or_shuffle(run):
    plan = physical_plan(feature_contributions(run.forest, run.holdout.test))
    assert "Generate" not in plan and "Exchange" not in plan
