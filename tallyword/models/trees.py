"""Deterministic training of MLlib random forest and gradient-boosted tree models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    GBTRegressor,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import DataFrame, SparkSession

from tallyword.errors import InputError
from tallyword.models.histograms import GrownForest, grow_forest
from tallyword.models.holdout import Holdout, measure_rmse
from tallyword.models.saved_forest import write_forest
from tallyword.session import run_concurrently
from tallyword.settings import SEED, ForestSettings
from tallyword.sources.scratch import new_scratch_path, scratch_scope

# Every partition shuffles one histogram per tree node, so the partition count scales only with the
# square root of the training row count, measured in multiples of this value.
MAX_ROWS_FOR_SINGLE_PARTITION = 1_000
# MLlib caches about 1 KB per row when training 100 trees.
MAX_ROWS_PER_PARTITION = 200_000
# Above this many training rows, MLlib's cache and histograms are much larger than the input data.
MAX_ROWS_FOR_MLLIB = 100_000
# Block-wise training allocates a histogram cell per tree, possible leaf and bin. These histograms
# are sparse for very deep trees, so those fall back to MLlib.
MAX_HISTOGRAM_CELLS = 2**24


class Forest(RandomForestRegressionModel):
    """An MLlib random forest model that creates the Python wrappers for its trees lazily.

    PySpark otherwise creates them eagerly for every model, which takes seconds of JVM calls.

    Attributes:
        grown: An array representation of the trees for faster prediction, if trained block-wise.
    """

    grown: GrownForest | None = None

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if self.grown is None or self.getLeafCol() or not self.getPredictionCol():
            return super()._transform(dataset)
        prediction = self.grown.predict(self.getFeaturesCol())
        return dataset.withColumn(self.getPredictionCol(), prediction)

    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        """The individual decision trees."""
        return super().trees

    @classmethod
    def read_from(cls, spark: SparkSession, path: str) -> "Forest":
        """Load a forest written by `save`."""
        forest = cls(
            RandomForestRegressionModel.read().session(spark)._jread.load(path)
        )
        forest._transfer_params_from_java()
        return forest


class _ForestTrainer(RandomForestRegressor):
    def _create_model(self, java_model: JavaObject) -> Forest:
        return Forest(java_model)


def _partition_training_rows(holdout: Holdout) -> DataFrame:
    """Repartition and sort the training rows so that their layout depends only on the data.

    MLlib draws its bootstrap samples by partition and row position, so a seed alone doesn't make
    training deterministic. Similar rows are sorted together because they update the same histograms.
    """
    holdout.require_training_rows()
    target = math.sqrt(holdout.n_train / MAX_ROWS_FOR_SINGLE_PARTITION)
    n_partitions = 2 ** round(
        math.log2(max(1, target, holdout.n_train / MAX_ROWS_PER_PARTITION))
    )
    df = holdout.train.select("id", "token_count", "hour", "label", "features")
    return df.repartition(n_partitions, "id").sortWithinPartitions(
        "token_count", "hour", "id"
    )


def _should_fit_in_blocks(holdout: Holdout, settings: ForestSettings) -> bool:
    n_cells = settings.num_trees * 2**settings.max_depth * settings.max_bins
    return holdout.n_train > MAX_ROWS_FOR_MLLIB and n_cells <= MAX_HISTOGRAM_CELLS


def fit_forest(holdout: Holdout, settings: ForestSettings = ForestSettings()) -> Forest:
    """Fit a random forest regressor on all training rows, using the untransformed label."""
    if _should_fit_in_blocks(holdout, settings):
        return fit_forest_in_blocks(holdout, settings)
    estimator = _ForestTrainer(
        numTrees=settings.num_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        seed=settings.seed,
        cacheNodeIds=True,
    )
    return estimator.fit(_partition_training_rows(holdout))


def fit_forest_in_blocks(holdout: Holdout, settings: ForestSettings) -> Forest:
    """Fit a forest with MLlib's algorithm in far less time and space. Random samples differ."""
    holdout.require_training_rows()
    _validate_settings(settings)
    grown = grow_forest(holdout.train, holdout.n_train, settings)
    return _to_mllib_model(holdout.examples.sparkSession, grown, settings)


def grid_rmse(holdout: Holdout, grid: Sequence[ForestSettings]) -> list[float | None]:
    """Return the test RMSE for each grid entry. Block-wise forests train shared trees only once."""
    spark = holdout.examples.sparkSession
    block_grid = [
        settings for settings in grid if _should_fit_in_blocks(holdout, settings)
    ]
    parents = {}
    for settings in block_grid:
        _validate_settings(settings)
        parents[settings] = max(
            parent for parent in block_grid if _is_subforest(settings, parent)
        )

    def fit_parent(settings: ForestSettings) -> tuple[ForestSettings, GrownForest]:
        return settings, grow_forest(holdout.train, holdout.n_train, settings)

    forests = dict(run_concurrently(spark, fit_parent, sorted(set(parents.values()))))

    def evaluate(settings: ForestSettings) -> float | None:
        if settings not in parents:
            return measure_rmse(fit_forest(holdout, settings).transform(holdout.test))
        subforest = forests[parents[settings]].cut_to(
            settings.num_trees, settings.max_depth
        )
        return measure_rmse(holdout.test.withColumn("prediction", subforest.predict()))

    return run_concurrently(spark, evaluate, grid)


def _is_subforest(candidate: ForestSettings, parent: ForestSettings) -> bool:
    """Return whether `candidate` can be obtained by truncating `parent`.

    A single-tree forest uses a different feature subset strategy from a multi-tree one.
    """
    sampling_configs = {
        (s.max_bins, s.seed, s.num_trees > 1) for s in (candidate, parent)
    }
    is_within = (
        candidate.num_trees <= parent.num_trees
        and candidate.max_depth <= parent.max_depth
    )
    return is_within and len(sampling_configs) == 1


def _validate_settings(settings: ForestSettings) -> None:
    if settings.num_trees < 1 or settings.max_depth < 0 or settings.max_bins < 2:
        raise InputError(
            f"A forest needs a tree, two bins and no negative depth, not {settings}."
        )


def _to_mllib_model(
    spark: SparkSession, grown: GrownForest, settings: ForestSettings
) -> Forest:
    with scratch_scope(spark):
        path = new_scratch_path(spark, "forest")
        write_forest(spark, path, grown, settings)
        forest = Forest.read_from(spark, path)
    forest.grown = grown
    return forest


def fit_boosted_trees(
    holdout: Holdout, iterations: int = 20, max_depth: int = 5, max_bins: int = 32
) -> GBTRegressionModel:
    """Fit gradient-boosted trees with squared error loss.

    Scores have a long upper tail; a minimum leaf size prevents overfitting to individual outliers.
    """
    estimator = GBTRegressor(
        maxIter=iterations,
        maxDepth=max_depth,
        maxBins=max_bins,
        lossType="squared",
        minInstancesPerNode=50,
        seed=SEED,
    )
    return estimator.fit(_partition_training_rows(holdout))


@dataclass(frozen=True)
class ForestRun:
    """A fitted forest and the train/test split used to fit and evaluate it."""

    holdout: Holdout
    forest: Forest

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: ForestSettings = ForestSettings()
    ) -> "ForestRun":
        """Fit a forest on the training split of the examples."""
        holdout = Holdout.of(examples)
        return cls(holdout, fit_forest(holdout, settings))

    def predictions(self) -> DataFrame:
        """Return the test rows with a `prediction` column."""
        return self.forest.transform(self.holdout.test)


def forest_rmse(
    holdout: Holdout, settings: ForestSettings = ForestSettings()
) -> float | None:
    """Fit a forest and return its test RMSE, or None without fitting if either split is empty."""
    if not (holdout.n_train and holdout.n_test):
        return None
    return grid_rmse(holdout, [settings])[0]
