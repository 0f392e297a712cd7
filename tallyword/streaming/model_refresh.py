"""Streaming retraining on scored comments, replacing the saved model only when RMSE improves."""

from pyspark.sql import DataFrame, SparkSession

from tallyword.functions.hashing import is_train
from tallyword.jobs.ingest import load_comments
from tallyword.jobs.stores import CommentTable
from tallyword.models.holdout import measure_rmse
from tallyword.models.score_model import ModelStore, train_score_model
from tallyword.operators.documents import with_split
from tallyword.operators.feed import filter_valid_fetches
from tallyword.session import create_small_df
from tallyword.settings import ForestSettings, JobSettings
from tallyword.sources.readers import read_stream
from tallyword.sources.schemas import COMMENTS_SCHEMA, FEED_SCHEMA, to_ddl
from tallyword.sources.scratch import scratch_scope
from tallyword.sources.tables import BATCH, StoredTable
from tallyword.streaming.base import StreamJob

DECISION_SCHEMA = {
    "version": "int",
    "n_train": "bigint",
    "n_test": "bigint",
    "baseline_rmse": "double",
    "current_rmse": "double",
    "candidate_rmse": "double",
    "replaced": "boolean",
}


class ModelRefresh(StreamJob):
    """Publishes the best model so far to `output_path`/model and logs every promotion decision.

    Version 0 is trained on the archive. Each micro-batch is upserted into the comments table, and
    a candidate is trained if any row changed; the trigger interval limits the retraining frequency.
    The current and candidate models are then evaluated on the same test set. The split depends only
    on the id, so test comments never leak into either model's training data.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive_path: str,
        feed_path: str,
        output_path: str,
        drop_invalid: bool = False,
        forest: ForestSettings = ForestSettings(),
    ):
        super().__init__(spark, output_path)
        self.archive_path = archive_path
        self.feed_path = feed_path
        self.drop_invalid = drop_invalid
        self.settings = JobSettings(forest=forest)
        self.comments = CommentTable(spark, f"{output_path}/comments")
        self.models = ModelStore(spark, f"{output_path}/model")
        self.decisions = StoredTable(spark, f"{output_path}/decisions", DECISION_SCHEMA)

    def prepare(self) -> None:
        if not self.comments.exists():
            archive = load_comments(self.spark, self.archive_path, self.drop_invalid)
            self.comments.load_archive(archive)
        if not self.decisions.exists():
            with scratch_scope(self.spark):
                self._train_candidate(version=0)

    def source(self, files_per_batch: int | None) -> DataFrame:
        return filter_valid_fetches(
            read_stream(self.spark, self.feed_path, FEED_SCHEMA, files_per_batch)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.comments.upsert(batch_df, batch_id)
        if self._has_changed_since_training():
            self._train_candidate(version=batch_id)

    def result(self) -> DataFrame:
        return self.decisions.read()

    def _has_changed_since_training(self) -> bool:
        new_commits = self.comments.commits_after(self.decisions.last_number())
        changes = self.comments.read_commits(
            [commit for commit in new_commits if commit.kind == BATCH]
        )
        return not changes.isEmpty()

    def _train_candidate(self, version: int) -> None:
        comments = self.comments.read().select(*COMMENTS_SCHEMA)
        candidate, run = train_score_model(comments, self.settings)
        holdout = run.holdout
        candidate_rmse = measure_rmse(run.predictions())
        current_rmse = None
        if version > 0:
            test_df = (
                with_split(comments)
                .filter(~is_train())
                .withColumnRenamed("score", "label")
            )
            current_rmse = measure_rmse(
                self.models.load(before=version).predict(test_df)
            )
        should_promote = version == 0 or (
            holdout.n_test > 0 and candidate_rmse < current_rmse
        )
        if should_promote:
            self.models.publish(candidate, version)
        rmse_values = holdout.baseline_rmse, current_rmse, candidate_rmse
        decision = (
            version,
            holdout.n_train,
            holdout.n_test,
            *rmse_values,
            should_promote,
        )
        self.decisions.append(
            create_small_df(self.spark, [decision], to_ddl(DECISION_SCHEMA)), version
        )
