"""Frequency-ordered index encoding of subreddits.

The index is a table rather than a list of labels, so it scales to any number of subreddits,
and trees treat it as an ordinal feature rather than a categorical one with a bin per value.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.operators.lookup import left_lookup_join
from tallyword.operators.ranking import with_global_position


@dataclass(frozen=True)
class CategoryIndex:
    """A lookup table of (subreddit, subreddit_index) with consecutive zero-based indices."""

    table: DataFrame

    @classmethod
    def fit(cls, comments: DataFrame) -> "CategoryIndex":
        """Index subreddits by descending comment count, breaking ties by name."""
        ranked = with_global_position(
            comments.groupBy("subreddit").count(), [F.desc("count"), "subreddit"]
        )
        index = F.col("position").cast("double").alias("subreddit_index")
        return cls(ranked.select("subreddit", index))

    def apply(self, df: DataFrame) -> DataFrame:
        """Add `is_known` and `subreddit_index`. Unseen and null names share the next free index."""
        index = F.col("subreddit_index")
        return left_lookup_join(df, self.table, "subreddit").select(
            *df.columns,
            index.isNotNull().alias("is_known"),
            F.coalesce(index, F.lit(self.table.count())).alias("subreddit_index"),
        )

    def save(self, path: str) -> None:
        """Write the index to a new directory."""
        self.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "CategoryIndex":
        """Load an index written by `save`."""
        return cls(
            spark.read.schema("subreddit string, subreddit_index double").parquet(path)
        )
