"""Streaming jobs that consume the crawler's feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.jobs.stores import CommentTable, WordCountTable
from tallyword.operators.feed import (
    ACCEPTED,
    deduplicate_deliveries,
    parse_dates,
    with_outcome,
)
from tallyword.sources.readers import read_stream
from tallyword.sources.schemas import FEED_SCHEMA
from tallyword.sources.tables import StoredTable
from tallyword.streaming.base import StreamJob

DELIVERY_SCHEMA = {**FEED_SCHEMA, "posted_at": "timestamp_ntz", "outcome": "string"}


class FeedIngestion(StreamJob):
    """Deduplicates deliveries, writing valid ones to `accepted` and the rest to `quarantine`."""

    def __init__(self, spark: SparkSession, feed_path: str, output_path: str):
        super().__init__(spark, output_path)
        self.feed_path = feed_path
        self.accepted = StoredTable(spark, f"{output_path}/accepted", DELIVERY_SCHEMA)
        self.quarantine = StoredTable(
            spark, f"{output_path}/quarantine", DELIVERY_SCHEMA
        )

    def source(self, files_per_batch: int | None) -> DataFrame:
        feed = read_stream(self.spark, self.feed_path, FEED_SCHEMA, files_per_batch)
        return with_outcome(deduplicate_deliveries(feed))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("outcome") == ACCEPTED
        self.accepted.append(batch_df.filter(is_accepted), batch_id)
        self.quarantine.append(batch_df.filter(~is_accepted), batch_id)

    def result(self) -> DataFrame:
        return self.accepted.read().unionByName(self.quarantine.read())


class StreamingLexicon(StreamJob):
    """Incrementally updates each word's mean score as comments are added, edited and voted on.

    Each micro-batch is deduplicated to one fetch per id and upserted into the table of current
    versions. Word counts are then incremented for new versions and decremented for superseded ones.
    """

    def __init__(self, spark: SparkSession, feed_path: str, output_path: str):
        super().__init__(spark, output_path)
        self.feed_path = feed_path
        self.versions = CommentTable(spark, f"{output_path}/versions")
        self.counts = WordCountTable(spark, f"{output_path}/word_counts")

    def source(self, files_per_batch: int | None) -> DataFrame:
        feed = read_stream(self.spark, self.feed_path, FEED_SCHEMA, files_per_batch)
        return parse_dates(feed.dropna(subset=["id", "score"])).drop("date_text")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.versions.upsert(batch_df, batch_id)
        self.counts.follow(self.versions)

    def result(self) -> DataFrame:
        return self.counts.statistics().select(
            "token", "occurrences", "score_total", "mean_score"
        )
