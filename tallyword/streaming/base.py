"""Base class for streaming jobs: output directory, trigger and exactly-once micro-batches."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyword.session import default_setting
from tallyword.sources import files
from tallyword.sources.scratch import scratch_scope, stage
from tallyword.sources.tables import CommitFolder

STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
CHANGELOG_SETTING = (
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"
)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under `output_path`.

    Each micro-batch is written to the job's tables under its own commit number. On restart, Spark
    replays the unfinished batch with the same rows and number. Existing commits are skipped, so no
    rows are lost or duplicated.
    """

    def __init__(self, spark: SparkSession, output_path: str):
        self.spark = spark
        self.output_path = output_path

    def prepare(self) -> None:
        """Initialize or load the data that micro-batches depend on. Called before every start."""

    @abstractmethod
    def source(self, files_per_batch: int | None) -> DataFrame:
        """Return the streaming DataFrame to process."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        """Commit one micro-batch. Batch numbers start at 1; 0 is reserved for `prepare`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's current output."""

    def start(
        self, every: str | None = None, files_per_batch: int | None = None
    ) -> StreamingQuery:
        """Start the query with trigger interval `every`; if unset, process the backlog and stop."""
        self.prepare()
        writer = (
            self.source(files_per_batch)
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.output_path}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        )
        # State is unbounded, so RocksDB keeps it on disk rather than on the heap. Each batch
        # commits only a changelog, and RocksDB snapshots are uploaded in the background.
        with (
            default_setting(self.spark, STATE_STORE_SETTING, ROCKSDB_STATE_STORE),
            default_setting(self.spark, CHANGELOG_SETTING, "true"),
        ):
            return writer.start()

    def catch_up(self, files_per_batch: int | None = None) -> DataFrame:
        """Process all available files, then return the result."""
        self.start(files_per_batch=files_per_batch).awaitTermination()
        return self.result()

    def pinned_version(self, path: str) -> str:
        """Return the path of the latest commit under `path` as of this job's first start."""
        latest_path = CommitFolder(self.spark, path).latest().path
        return files.read_or_init_json(
            self.spark, f"{self.output_path}/pinned.json", latest_path
        )

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Staging runs the stateful operators exactly once, even on a replay with nothing to write.
        # It also moves the batch to the job's session, where joins use adaptive query execution.
        with scratch_scope(self.spark):
            self.process(stage(batch_df, reader=self.spark), batch_id + 1)
