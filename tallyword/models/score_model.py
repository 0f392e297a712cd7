"""The deployable model: a forest bundled with the word statistics needed for featurization."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyword.functions.hashing import random_split, stable_split
from tallyword.functions.text import TOKENIZERS
from tallyword.models.saved_forest import read_forest_arrays, write_forest_arrays
from tallyword.models.trees import Forest, ForestRun
from tallyword.operators.documents import stage_documents, with_split
from tallyword.operators.features import Featurizer, FittedFeatures, fit_features
from tallyword.settings import STANDARD_PRESET, JobSettings
from tallyword.sources.tables import SNAPSHOT, CommitFolder


@dataclass(frozen=True)
class ScoreModel:
    """An end-to-end model that featurizes comments and predicts their scores."""

    featurizer: Featurizer
    forest: Forest

    def predict(self, comments: DataFrame) -> DataFrame:
        """Add feature and `prediction` columns. Comments must be complete and have unique IDs."""
        return self.forest.transform(self.featurizer.transform(comments))

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        self.featurizer.save(f"{path}/features")
        self.forest.save(f"{path}/forest")
        if self.forest.grown is not None:
            spark = self.featurizer.word_weights.sparkSession
            write_forest_arrays(spark, f"{path}/forest.npz", self.forest.grown)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ScoreModel":
        """Load a model written by `save`."""
        forest = Forest.read_from(spark, f"{path}/forest")
        forest.grown = read_forest_arrays(spark, f"{path}/forest.npz")
        return cls(Featurizer.load(spark, f"{path}/features"), forest)


class ModelStore(CommitFolder):
    """Versioned model storage. The latest version is current; earlier versions remain readable."""

    def publish(self, model: ScoreModel, version: int | None = None) -> None:
        """Commit the model as the current version."""
        self.commit(SNAPSHOT, model.save, version)

    def load(self, before: int | None = None) -> ScoreModel:
        """Load the current model, or the latest one prior to version `before`."""
        return ScoreModel.load(self.spark, self.latest(before).path)


def build_examples(
    comments: DataFrame,
    settings: JobSettings = STANDARD_PRESET,
    lexicon: DataFrame | None = None,
) -> FittedFeatures:
    """Split, tokenize and featurize valid comments."""
    split_df = with_split(
        comments, random_split if settings.random_split else stable_split
    )
    documents = stage_documents(split_df, TOKENIZERS[settings.features.tokenizer])
    return fit_features(documents, settings.features, lexicon)


def train_score_model(
    comments: DataFrame,
    settings: JobSettings = STANDARD_PRESET,
    lexicon: DataFrame | None = None,
) -> tuple[ScoreModel, ForestRun]:
    """Fit on the training split of valid comments. The run holds the test split for evaluation."""
    features = build_examples(comments, settings, lexicon)
    run = ForestRun.fit(features.examples, settings.forest)
    return ScoreModel(features.featurizer, run.forest), run
