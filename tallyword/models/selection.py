"""Experiments that fit several forests: tuning, cross-validation, backtesting and ablation.

Word statistics are part of the model. Whenever an experiment holds out a different set of comments,
it refits the statistics without them to avoid target leakage. Each refit can shuffle more data than
the size of the comments, so refits run sequentially and only the forests are trained
concurrently.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.errors import InputError
from tallyword.functions.hashing import is_train, split_name
from tallyword.models.holdout import Holdout
from tallyword.models.trees import forest_rmse, grid_rmse
from tallyword.operators.features import (
    FEATURE_GROUPS,
    FEATURES,
    assemble_features,
    fit_features,
)
from tallyword.session import default_setting, run_concurrently, create_small_df
from tallyword.settings import NUM_FOLDS, ForestSettings
from tallyword.sources.scratch import scratch_scope

TUNING_GRID = tuple(
    ForestSettings(*params) for params in product((50, 100), (5, 10), (32, 64))
)
VALIDATION_FOLD = 0

# Without this setting, Spark keeps a query's shuffle files until a later garbage collection.
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _hold_out(documents: DataFrame, is_held_out: Column) -> Holdout:
    resplit_df = documents.withColumn("split", split_name(~is_held_out))
    return Holdout.of(fit_features(resplit_df).examples)


def _hold_out_fold(documents: DataFrame, fold: int) -> Holdout:
    return _hold_out(documents.filter(is_train()), F.col("fold") == fold)


def _hold_out_year(documents: DataFrame, year: int) -> Holdout:
    return _hold_out(documents.filter(F.year("date") <= year), F.year("date") == year)


@dataclass(frozen=True)
class GridSearch:
    """Grid search results: the validation RMSE of each hyperparameter combination."""

    validation: Holdout
    errors: dict[ForestSettings, float]

    @property
    def best(self) -> ForestSettings:
        """The settings with the lowest RMSE, with ties broken in favour of the cheapest."""
        return min(self.errors, key=lambda settings: (self.errors[settings], settings))

    def table(self) -> DataFrame:
        """Return the results with one row per hyperparameter combination."""
        validation = self.validation
        rows = [
            (
                settings.num_trees,
                settings.max_depth,
                settings.max_bins,
                validation.n_train,
                validation.n_test,
                model_rmse,
                validation.baseline_rmse,
                settings == self.best,
            )
            for settings, model_rmse in self.errors.items()
        ]
        return create_small_df(
            validation.examples.sparkSession,
            rows,
            "num_trees int, max_depth int, max_bins int, n_fit bigint, n_validation bigint, "
            "rmse double, baseline_rmse double, is_best boolean",
        )


def search_grid(
    documents: DataFrame, grid: Sequence[ForestSettings] = TUNING_GRID
) -> GridSearch:
    """Fit each grid point and evaluate it on a held-out training fold. The test set is not used."""
    validation = _hold_out_fold(documents, VALIDATION_FOLD)
    if not (validation.n_train and validation.n_test):
        raise InputError(
            "Tuning needs both fitting and validation comments, "
            f"but there are {validation.n_train} and {validation.n_test}."
        )
    errors = grid_rmse(validation, grid)
    return GridSearch(validation, dict(sorted(zip(grid, errors, strict=True))))


def _evaluate_holdout(holdout: Holdout, settings: ForestSettings) -> tuple:
    return (
        holdout.n_train,
        holdout.n_test,
        forest_rmse(holdout, settings),
        holdout.baseline_rmse,
    )


def _evaluate_splits(
    documents: DataFrame,
    holdout_fn: Callable[[DataFrame, int], Holdout],
    split_keys: Sequence[int],
    settings: ForestSettings,
) -> list[tuple]:
    """Hold out each split (fold or year) in turn and return its key, row counts and RMSEs."""
    spark = documents.sparkSession
    with scratch_scope(spark):
        with default_setting(spark, SHUFFLE_CLEANUP_KEY, "true"):
            holdouts = {key: holdout_fn(documents, key) for key in split_keys}
        return run_concurrently(
            spark,
            lambda key: (key, *_evaluate_holdout(holdouts[key], settings)),
            split_keys,
        )


def cross_validate(
    documents: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Run k-fold cross-validation on the training comments and return the RMSE for each fold."""
    return create_small_df(
        documents.sparkSession,
        _evaluate_splits(documents, _hold_out_fold, range(NUM_FOLDS), settings),
        "fold int, n_fit bigint, n_validation bigint, model_rmse double, baseline_rmse double",
    )


def backtest(
    documents: DataFrame, n_years: int = 2, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return the RMSE for each of the latest `n_years` years, training on all earlier years."""
    years = sorted(
        row[0] for row in documents.select(F.year("date")).distinct().collect()
    )
    return create_small_df(
        documents.sparkSession,
        _evaluate_splits(documents, _hold_out_year, years[1:][-n_years:], settings),
        "test_year int, n_train bigint, n_test bigint, model_rmse double, baseline_rmse double",
    )


def run_feature_ablation(
    examples: DataFrame, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return the test RMSE with all features (`left_out` is 'none') and with each group dropped."""
    spark = examples.sparkSession
    holdout = Holdout.of(examples)

    def evaluate_without_group(group: str) -> tuple:
        feature_cols = [
            name for name in FEATURES if name not in FEATURE_GROUPS.get(group, ())
        ]
        ablated_holdout = replace(
            holdout, examples=assemble_features(holdout.examples, feature_cols)
        )
        model_rmse = forest_rmse(ablated_holdout, settings)
        return (
            group,
            len(feature_cols),
            holdout.n_test,
            model_rmse,
            holdout.baseline_rmse,
        )

    return create_small_df(
        spark,
        run_concurrently(spark, evaluate_without_group, ["none", *FEATURE_GROUPS]),
        "left_out string, n_features int, n_test bigint, model_rmse double, baseline_rmse double",
    )
