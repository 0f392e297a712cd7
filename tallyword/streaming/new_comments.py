"""Streaming jobs for new, unscored comments with at-least-once delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.jobs.scoring import PREDICTION_SCHEMA
from tallyword.jobs.stores import WordCountTable
from tallyword.models.score_model import ScoreModel
from tallyword.operators.features import FEATURES, Featurizer
from tallyword.operators.validation import (
    deduplicate_comments,
    filter_scorable_comments,
)
from tallyword.sources.readers import read_stream
from tallyword.sources.schemas import NEW_COMMENTS_SCHEMA
from tallyword.sources.tables import StoredTable
from tallyword.streaming.base import StreamJob

FEATURE_SCHEMA = {"id": "string", **dict.fromkeys(FEATURES, "double")}


class StreamingIdf(StreamJob):
    """Incrementally updates the document frequencies and comment count used to compute IDF."""

    def __init__(self, spark: SparkSession, comments_path: str, output_path: str):
        super().__init__(spark, output_path)
        self.comments_path = comments_path
        self.counts = WordCountTable(spark, f"{output_path}/word_counts")

    def source(self, files_per_batch: int | None) -> DataFrame:
        comments = read_stream(
            self.spark, self.comments_path, NEW_COMMENTS_SCHEMA, files_per_batch
        )
        return deduplicate_comments(comments.select("id", "text"))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.add(
            batch_df.withColumn("score", F.lit(None).cast("bigint")), batch_id
        )

    def result(self) -> DataFrame:
        return self.counts.statistics().select("token", "n_docs", "doc_freq", "idf")


class StreamingFeatures(StreamJob):
    """Appends the eight features of each scorable comment, computed from stored word weights."""

    featurizer: Featurizer

    def __init__(
        self,
        spark: SparkSession,
        comments_path: str,
        weights_path: str,
        output_path: str,
    ):
        super().__init__(spark, output_path)
        self.comments_path = comments_path
        self.weights_path = weights_path
        self.features = StoredTable(spark, f"{output_path}/features", FEATURE_SCHEMA)

    def prepare(self) -> None:
        self.featurizer = Featurizer.load(
            self.spark, self.pinned_version(self.weights_path)
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        comments = read_stream(
            self.spark, self.comments_path, NEW_COMMENTS_SCHEMA, files_per_batch
        )
        return filter_scorable_comments(comments)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.features.append(self.featurizer.transform(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.features.read()


class StreamingScoring(StreamJob):
    """Appends the predicted score of each scorable comment.

    The model version is pinned on the first run and reused on restart, even if a newer one exists.
    """

    model: ScoreModel

    def __init__(
        self, spark: SparkSession, comments_path: str, model_path: str, output_path: str
    ):
        super().__init__(spark, output_path)
        self.comments_path = comments_path
        self.model_path = model_path
        self.predictions = StoredTable(
            spark, f"{output_path}/predictions", PREDICTION_SCHEMA
        )

    def prepare(self) -> None:
        self.model = ScoreModel.load(self.spark, self.pinned_version(self.model_path))

    def source(self, files_per_batch: int | None) -> DataFrame:
        comments = read_stream(
            self.spark, self.comments_path, NEW_COMMENTS_SCHEMA, files_per_batch
        )
        return filter_scorable_comments(comments)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.predictions.append(self.model.predict(batch_df), batch_id)

    def result(self) -> DataFrame:
        return self.predictions.read()
