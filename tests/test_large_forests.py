"""Tests for blockwise random forest training: parity with MLlib and disk usage."""

from dataclasses import replace
from itertools import product
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from tallyword.functions.hashing import split_name, uniform_draw
from tallyword.models import histograms, selection, trees
from tallyword.models.holdout import Holdout, measure_rmse
from tallyword.models.trees import fit_forest, fit_forest_in_blocks
from tallyword.operators.documents import stage_documents, with_split
from tallyword.operators.features import FEATURES, assemble_features
from tallyword.plans.data_folder import DataFolder
from tallyword.settings import ForestSettings
from tallyword.sources.scratch import get_checkpoint_dir
from tests.comparing import physical_plan

SMALL_FOREST = ForestSettings(num_trees=8, max_depth=4)


def make_synthetic_holdout(spark, n_rows, cardinality):
    """Build a holdout with random discrete features and a noisy label based on three of them."""
    names = (*FEATURES, "noise")
    random_cols = {
        name: F.floor(uniform_draw(F.lit(name), F.col("id")) * cardinality)
        for name in names
    }
    df = spark.range(n_rows).withColumns(
        {name: col / cardinality for name, col in random_cols.items()}
    )
    label = F.expr("rint(900 * hour * tfidf_sum - 400 * token_count + 300 * noise)")
    split = split_name(F.col("id") % 5 > 0)
    return Holdout.of(
        assemble_features(df.withColumns({"label": label, "split": split}))
    )


@pytest.fixture(scope="module")
def holdout(spark):
    return make_synthetic_holdout(spark, 4_000, 20)


@pytest.fixture(scope="module")
def documents(spark, odd_dir):
    return stage_documents(with_split(DataFolder(spark, odd_dir).comments()))


def predictions(forest, df):
    return dict(forest.transform(df).select("id", "prediction").collect())


def list_working_files(spark):
    """Return the session's shuffle files, on-disk cached blocks and scratch table files."""
    block_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )
    folders = [
        *block_manager.localDirsString(),
        urlparse(get_checkpoint_dir(spark)).path,
    ]
    return {
        path for folder in folders for path in Path(folder).rglob("*") if path.is_file()
    }


def bytes_added(spark, files_before):
    sizes = (
        spark._jvm.java.io.File(str(path)).length()
        for path in list_working_files(spark) - files_before
    )
    return sum(sizes)


def test_single_tree_matches_mllib_without_sampling(holdout, monkeypatch):
    monkeypatch.setattr(histograms, "_POISSON_QUANTILES", np.ones(2**16, np.uint8))
    monkeypatch.setattr(histograms, "BLOCK_ROWS", 300)
    actual = fit_forest_in_blocks(holdout, ForestSettings(num_trees=1, max_depth=5))
    expected = RandomForestRegressor(numTrees=1, maxDepth=5, bootstrap=False).fit(
        holdout.train
    )
    assert actual.totalNumNodes == expected.totalNumNodes
    assert predictions(actual, holdout.train) == pytest.approx(
        predictions(expected, holdout.train)
    )
    assert list(actual.featureImportances) == pytest.approx(
        list(expected.featureImportances)
    )


def test_blockwise_forest_rmse_is_close_to_mllib(spark):
    holdout = make_synthetic_holdout(spark, 20_000, 10**6)
    settings = ForestSettings(max_depth=7)
    forests = fit_forest_in_blocks(holdout, settings), fit_forest(holdout, settings)
    blockwise_rmse, mllib_rmse = (
        measure_rmse(forest.transform(holdout.test)) for forest in forests
    )
    assert blockwise_rmse == pytest.approx(mllib_rmse, rel=0.05)


def test_forest_is_independent_of_partitioning_and_task_count(holdout, monkeypatch):
    monkeypatch.setattr(histograms, "BLOCK_ROWS", 200)
    first = fit_forest_in_blocks(holdout, SMALL_FOREST)
    monkeypatch.setattr(histograms, "MAX_BLOCKS_PER_TASK", 1)
    repartitioned = replace(holdout, examples=holdout.examples.repartition(5))
    second = fit_forest_in_blocks(repartitioned, SMALL_FOREST)
    assert predictions(first, holdout.test) == predictions(second, holdout.test)


def test_constant_labels_produce_single_leaf_trees(holdout):
    constant_holdout = Holdout.of(holdout.examples.withColumn("label", F.lit(7.0)))
    forest = fit_forest_in_blocks(constant_holdout, SMALL_FOREST)
    assert forest.totalNumNodes == 8 and set(
        predictions(forest, holdout.test).values()
    ) == {7}


def test_trees_sample_rows_and_features_independently():
    forest = histograms.PartialForest(n_trees=100, n_features=8, n_bins=32, seed=1)
    weights = np.array(
        [forest.weights(*key, 200_000) for key in [(0, 0), (0, 1), (1, 0)]]
    )
    np.testing.assert_allclose(weights.mean(axis=1), 1, atol=0.01)
    np.testing.assert_allclose(np.cov(weights), np.eye(3), atol=0.02)
    feature_subsets = [set(forest.offered_slots(tree).ravel()) for tree in range(100)]
    assert set(map(len, feature_subsets)) == {3} and set.union(*feature_subsets) == set(
        range(8)
    )


def test_disk_usage_after_large_fit_is_below_training_data_size(spark):
    holdout = make_synthetic_holdout(spark, 130_000, 32)
    files_before = list_working_files(spark)
    forest = fit_forest(holdout, ForestSettings(num_trees=20))
    assert bytes_added(spark, files_before) < 8 * (len(FEATURES) + 1) * holdout.n_train
    assert (forest.getNumTrees, forest.getMaxDepth(), forest.getMaxBins()) == (
        20,
        10,
        32,
    )
    assert measure_rmse(forest.transform(holdout.test)) < 0.5 * holdout.baseline_rmse


def test_cross_validation_cleans_up_intermediate_data(spark, documents):
    files_before = list_working_files(spark)
    selection.cross_validate(documents, ForestSettings(num_trees=2, max_depth=1))
    assert all(
        path.name.startswith("shuffle_")
        for path in list_working_files(spark) - files_before
    )
    assert spark.conf.get(selection.SHUFFLE_CLEANUP_KEY, None) is None


def test_backtest_cleans_up_intermediate_data(spark, documents):
    files_before = list_working_files(spark)
    selection.backtest(documents, settings=ForestSettings(num_trees=2, max_depth=1))
    assert all(
        path.name.startswith("shuffle_")
        for path in list_working_files(spark) - files_before
    )


def test_grid_search_reuses_shared_trees_and_matches_separate_fits(
    documents, monkeypatch
):
    monkeypatch.setattr(trees, "MAX_ROWS_FOR_MLLIB", 0)
    monkeypatch.setattr(trees, "grow_forest", Mock(wraps=trees.grow_forest))
    nested_settings = [ForestSettings(*params) for params in product((2, 4), (1, 3))]
    standalone_settings = [ForestSettings(1, 1), ForestSettings(2, 1, max_bins=4)]
    search = selection.search_grid(documents, nested_settings + standalone_settings)
    fitted_settings = sorted(call.args[-1] for call in trees.grow_forest.call_args_list)
    assert fitted_settings == [*standalone_settings, nested_settings[-1]]
    for settings in nested_settings[:-1]:
        expected_df = fit_forest(search.validation, settings).transform(
            search.validation.test
        )
        assert search.errors[settings] == pytest.approx(
            measure_rmse(expected_df), rel=1e-12
        )


@pytest.mark.parametrize(
    ("n_features", "n_bins"), [(8, 32), (8, 255), (16, 32), (8, 300)]
)
def test_packed_row_routing_matches_naive_traversal(n_features, n_bins):
    rng, n_rows = np.random.default_rng(0), 2_000
    bins = rng.integers(n_bins, size=(n_rows, n_features)).astype(
        np.min_scalar_type(n_bins)
    )
    levels, node = [], np.zeros(n_rows, int)
    for depth in range(6):
        feature_idx = rng.integers(histograms.NO_SPLIT, n_features, 2**depth)
        split_bin = np.where(
            feature_idx < 0, n_bins, rng.integers(n_bins - 1, size=2**depth)
        )
        levels.append(np.array([[feature_idx, split_bin]]))
        node = 2 * node + (bins[np.arange(n_rows), feature_idx[node]] > split_bin[node])
    forest = histograms.PartialForest(1, n_features, n_bins, 0, tuple(levels))
    actual = forest.histograms(0, [(0, (bins.view(np.int64), np.ones(n_rows)))])
    for hist, feature_idx in zip(actual, forest.offered_slots(0), strict=True):
        expected = np.zeros(hist.shape)
        feature_bins = bins[np.arange(n_rows), feature_idx[node]]
        np.add.at(expected, (node, feature_bins), forest.weights(0, 0, n_rows))
        np.testing.assert_array_equal(hist.real, expected)


@pytest.mark.parametrize(
    ("n_features", "n_bins"), [(8, 32), (9, 64), (2, 255), (2, 300)]
)
@pytest.mark.parametrize("depth", [1, histograms.ROW_SET_LEVELS, 10])
def test_row_set_routing_matches_per_row_routing(n_features, n_bins, depth):
    rng, n_rows = np.random.default_rng(0), 2_003
    edges = np.tile(np.arange(n_bins - 1), (n_features, 1))
    packed_bins = histograms._pack_bins(
        rng.integers(n_bins, size=(n_rows, n_features)), edges
    )
    levels = []
    for n_nodes in 2 ** np.arange(depth):
        feature_idx = rng.integers(histograms.NO_SPLIT, n_features, n_nodes)
        split_bin = np.where(
            feature_idx < 0, n_bins, rng.integers(n_bins - 1, size=n_nodes)
        )
        levels.append(np.array([[feature_idx, split_bin]]))
    forest = histograms.PartialForest(1, n_features, n_bins, 0, tuple(levels))
    route = forest.router(0)
    row_sets = forest.row_sets(packed_bins)
    assert row_sets is not None
    np.testing.assert_array_equal(
        route(packed_bins, None, row_sets), route(packed_bins)
    )
    block = 0, (packed_bins, rng.random(n_rows))
    actual = forest.histograms(0, [forest.with_row_sets(block)])
    np.testing.assert_array_equal(actual, forest.histograms(0, [block]))


@pytest.mark.parametrize(
    ("names", "n_bins"), [(FEATURES, 32), ((*FEATURES, "noise"), 300), (["hour"], 4)]
)
def test_vectorized_predictions_match_saved_model(
    spark, holdout, tmp_path, names, n_bins
):
    holdout = replace(holdout, examples=assemble_features(holdout.examples, names))
    forest = fit_forest_in_blocks(holdout, replace(SMALL_FOREST, max_bins=n_bins))
    forest.save(f"{tmp_path}/forest")
    loaded_forest = trees.Forest.read_from(spark, f"{tmp_path}/forest")
    bin_edge_df = holdout.test.withColumn(
        names[-1], F.lit(float(forest.grown.edges[-1, 1]))
    )
    for df in (holdout.examples, assemble_features(bin_edge_df, names)):
        assert predictions(forest, df) == predictions(loaded_forest, df)
    assert "ArrowEvalPython" in physical_plan(forest.transform(holdout.test))
