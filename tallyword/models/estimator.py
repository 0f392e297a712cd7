"""The end-to-end model as an MLlib estimator, for use with `Pipeline`, `CrossValidator`, etc.

The word statistics and the forest are fitted together, so a tuner that refits the estimator for
each validation split also refits the word scores. This prevents leakage of validation labels.
"""

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyword.functions.hashing import TRAIN
from tallyword.functions.text import TOKENIZERS
from tallyword.models.score_model import ScoreModel
from tallyword.models.trees import ForestRun
from tallyword.operators.documents import stage_documents, with_split
from tallyword.operators.features import fit_features
from tallyword.settings import FeatureSettings, ForestSettings
from tallyword.sources.readers import conform_to_schema
from tallyword.sources.schemas import COMMENTS_SCHEMA, NEW_COMMENTS_SCHEMA


class ScoreRegressionModel(Model):
    """Adds a `prediction` column to complete comments. To persist the model, save `score_model`."""

    def __init__(self, score_model: ScoreModel):
        super().__init__()
        self.score_model = score_model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        predictions = self.score_model.predict(
            conform_to_schema(dataset, NEW_COMMENTS_SCHEMA)
        )
        return dataset.join(predictions.select("id", "prediction"), "id")


class ScoreRegressor(Estimator[ScoreRegressionModel]):
    """Fits a score regression model, using all valid input comments as training data."""

    numTrees = Param(
        Params._dummy(), "numTrees", "number of trees", TypeConverters.toInt
    )
    maxDepth = Param(
        Params._dummy(), "maxDepth", "greatest depth of a tree", TypeConverters.toInt
    )
    maxBins = Param(
        Params._dummy(), "maxBins", "bins per feature", TypeConverters.toInt
    )

    def __init__(
        self,
        features: FeatureSettings = FeatureSettings(),
        forest: ForestSettings = ForestSettings(),
    ):
        super().__init__()
        self.features = features
        self.seed = forest.seed
        self._setDefault(
            numTrees=forest.num_trees,
            maxDepth=forest.max_depth,
            maxBins=forest.max_bins,
        )

    def _fit(self, dataset: DataFrame) -> ScoreRegressionModel:
        comments = with_split(
            conform_to_schema(dataset, COMMENTS_SCHEMA), lambda _: F.lit(TRAIN)
        )
        documents = stage_documents(comments, TOKENIZERS[self.features.tokenizer])
        fitted = fit_features(documents, self.features)
        forest_params = map(
            self.getOrDefault, (self.numTrees, self.maxDepth, self.maxBins)
        )
        run = ForestRun.fit(fitted.examples, ForestSettings(*forest_params, self.seed))
        return ScoreRegressionModel(ScoreModel(fitted.featurizer, run.forest))
