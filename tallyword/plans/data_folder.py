"""Access to the four input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallyword.functions.text import Tokenizer, words
from tallyword.models.score_model import build_examples
from tallyword.operators.documents import stage_terms, with_split
from tallyword.operators.validation import (
    get_valid_comments_low_shuffle,
    get_valid_comments,
)
from tallyword.sources import schemas
from tallyword.sources.readers import read_table


@dataclass(frozen=True)
class DataFolder:
    """Input table paths and readers for the raw and derived DataFrames that the queries use."""

    spark: SparkSession
    path: str

    @property
    def archive_path(self) -> str:
        return f"{self.path}/scored_comments.parquet"

    @property
    def corpus_path(self) -> str:
        return f"{self.path}/lexicon_corpus.parquet"

    @property
    def new_comments_path(self) -> str:
        return f"{self.path}/new_comments.parquet"

    @property
    def feed_path(self) -> str:
        return f"{self.path}/comment_feed.parquet"

    def raw_archive(self) -> DataFrame:
        """Read the archive of scored comments, including invalid rows."""
        return read_table(self.spark, self.archive_path, schemas.COMMENTS_SCHEMA)

    def comments(self) -> DataFrame:
        """Return the archive's valid comments."""
        return get_valid_comments(self.raw_archive())

    def texts(self) -> DataFrame:
        """Return valid comments with less shuffling, for queries that featurize every text."""
        return get_valid_comments_low_shuffle(self.raw_archive())

    def metadata(self) -> DataFrame:
        """Return the archive's valid comments without the `text` column."""
        return self.comments().drop("text")

    def documents(self, *columns: str, tokenizer: Tokenizer = words) -> DataFrame:
        """Tokenize and stage valid comments, keeping `columns` (may include `split` and `fold`)."""
        return stage_terms(
            with_split(self.comments()).select(*columns, "text"), tokenizer
        )

    def examples(self) -> DataFrame:
        """Build labelled examples from the valid comments without label leakage."""
        return build_examples(self.texts()).examples

    def corpus(self) -> DataFrame:
        """Read the lexicon corpus of (text, score) rows."""
        return read_table(self.spark, self.corpus_path, schemas.LEXICON_CORPUS_SCHEMA)

    def new_comments(self) -> DataFrame:
        """Read the unscored comments, including duplicate deliveries."""
        return read_table(
            self.spark, self.new_comments_path, schemas.NEW_COMMENTS_SCHEMA
        )

    def feed(self) -> DataFrame:
        """Read the crawler feed, including duplicate deliveries."""
        return read_table(self.spark, self.feed_path, schemas.FEED_SCHEMA)
