"""Track the daily error of the subreddit-mean baseline on new comments as scores are crawled."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.jobs.ingest import load_comments
from tallyword.operators.feed import fetch_order_key
from tallyword.operators.lookup import broadcast_if_small, left_lookup_join
from tallyword.sources.readers import read_stream
from tallyword.sources.schemas import FEED_SCHEMA, NEW_COMMENTS_SCHEMA
from tallyword.sources.scratch import materialize
from tallyword.sources.tables import StoredTable
from tallyword.streaming.base import StreamJob

# A comment's outcome is its latest score fetched within this many days of its posting.
OUTCOME_WINDOW_DAYS = 7

# The row with a null subreddit holds the global mean score.
MEANS_SCHEMA = {"subreddit": "string", "mean_score": "double"}
# delivery_id is null for posting events and set for fetch events.
EVENT_SCHEMA = {
    "id": "string",
    "day": "date",
    "at": "timestamp_ntz",
    "subreddit": "string",
    "delivery_id": "bigint",
    "score": "bigint",
    "batch": "bigint",
}
# Sum as decimals so that retractions cancel exactly, without floating-point drift.
DECIMAL_TYPE = "decimal(38, 12)"
DAILY_TOTALS_SCHEMA = {
    "n_comments": "bigint",
    "n_scored": "bigint",
    "error_sum": DECIMAL_TYPE,
    "squared_error_sum": DECIMAL_TYPE,
}
DAILY_SCHEMA = {
    "post_day": "date",
    **DAILY_TOTALS_SCHEMA,
    "rmse": "double",
    "bias": "double",
}


class EventLog(StoredTable):
    """Posting and fetch events without comment text, partitioned by day within each commit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, EVENT_SCHEMA)

    def around(self, events_df: DataFrame) -> DataFrame:
        """Return logged events for the same comments, reading only the relevant day partitions.

        A posting needs the following week. A fetch needs the preceding week to find its posting,
        and the following week to find the remaining fetches.
        """
        day = F.col("day")
        start_day = F.when(F.isnull("delivery_id"), day).otherwise(
            day - OUTCOME_WINDOW_DAYS
        )
        ranges_df = events_df.select(
            start_day.alias("first"), (day + OUTCOME_WINDOW_DAYS).alias("last")
        ).distinct()
        days_df = ranges_df.select(
            F.explode(F.sequence(F.unix_date("first"), F.unix_date("last")))
        )
        unix_days = [str(unix_day) for (unix_day,) in days_df.distinct().collect()]
        partition_day = F.regexp_extract(
            "_metadata.file_path", r"/unix_day=(-?\d+)/[^/]*$", 1
        )
        ids_df = broadcast_if_small(events_df.select("id").distinct())
        return (
            self.read()
            .filter(partition_day.isin(unix_days))
            .join(ids_df, "id", "left_semi")
        )

    def _write(self, kind: str, df: DataFrame, path: str) -> None:
        rebalanced_df = df.withColumn("unix_day", F.unix_date("day")).hint(
            "rebalance", "unix_day"
        )
        rebalanced_df.write.partitionBy("unix_day").parquet(path)


class ErrorMonitor(StreamJob):
    """Maintains daily error metrics for the baseline that a production model must outperform.

    Postings and fetches share one event log, so they can arrive in either order. Each micro-batch
    looks up only its own comments in the log and applies the resulting deltas to the daily totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        archive_path: str,
        comments_path: str,
        feed_path: str,
        output_path: str,
        drop_invalid: bool = False,
    ):
        super().__init__(spark, output_path)
        self.archive_path = archive_path
        self.comments_path = comments_path
        self.feed_path = feed_path
        self.drop_invalid = drop_invalid
        self.means = StoredTable(spark, f"{output_path}/means", MEANS_SCHEMA)
        self.events = EventLog(spark, f"{output_path}/events")
        self.daily = StoredTable(spark, f"{output_path}/daily_errors", DAILY_SCHEMA)

    def prepare(self) -> None:
        if not self.means.exists():
            archive_df = load_comments(self.spark, self.archive_path, self.drop_invalid)
            self.means.replace(
                archive_df.rollup("subreddit").agg(F.avg("score").alias("mean_score"))
            )

    def source(self, files_per_batch: int | None) -> DataFrame:
        postings_df = (
            read_stream(
                self.spark, self.comments_path, NEW_COMMENTS_SCHEMA, files_per_batch
            )
            .dropna(subset="date")
            .select("id", F.col("date").alias("at"), "subreddit")
        )
        fetches_df = (
            read_stream(self.spark, self.feed_path, FEED_SCHEMA, files_per_batch)
            .dropna(subset=["id", "score"])
            .select("id", F.col("fetched_at").alias("at"), "delivery_id", "score")
        )
        events_df = postings_df.unionByName(fetches_df, allowMissingColumns=True)
        return events_df.withColumn("day", F.col("at").cast("date"))

    def process(self, batch_df: DataFrame, batch_number: int) -> None:
        self.events.append(
            batch_df.withColumn("batch", F.lit(batch_number).cast("bigint")),
            batch_number,
        )
        deltas_df = compute_daily_deltas(
            self.events.around(batch_df), batch_number, self.means.read()
        )
        grouped_totals = (
            self.daily.read()
            .select(deltas_df.columns)
            .union(deltas_df)
            .groupBy("post_day")
        )

        def mean(sum_column: str) -> Column:
            return F.try_divide(F.col(sum_column).cast("double"), "n_scored")

        daily_df = grouped_totals.agg(
            *(F.sum(name).alias(name) for name in DAILY_TOTALS_SCHEMA)
        )
        error_metrics = {
            "rmse": F.sqrt(mean("squared_error_sum")),
            "bias": mean("error_sum"),
        }
        self.daily.replace(daily_df.withColumns(error_metrics), batch_number)

    def result(self) -> DataFrame:
        return self.daily.read().drop("error_sum", "squared_error_sum")


def compute_daily_deltas(
    events_df: DataFrame, batch_number: int, means_df: DataFrame
) -> DataFrame:
    """Compute one batch's deltas to each posting day's totals, relative to earlier batches.

    Each comment adds a contribution for its current outcome and retracts its previous one, if any.
    """
    events_df = materialize(events_df)
    is_posting = F.isnull("delivery_id")
    is_prior_batch = F.col("batch") < batch_number
    comments_df = materialize(
        events_df.filter(is_posting)
        .groupBy("id", "day", "subreddit", F.col("at").alias("posted_at"))
        .agg(F.bool_or(is_prior_batch).alias("was_counted"))
    )
    fetched_at = F.col("at").alias("fetched_at")
    fetches_df = events_df.filter(~is_posting).select(
        "id", fetched_at, "delivery_id", "score", "batch"
    )
    window_end = F.col("posted_at") + F.make_dt_interval(F.lit(OUTCOME_WINDOW_DAYS))
    outcomes_df = (
        left_lookup_join(fetches_df, comments_df.select("id", "posted_at"), "id")
        .filter(F.col("fetched_at").between(F.col("posted_at"), window_end))
        .groupBy("id")
        .agg(
            F.max_by("score", fetch_order_key()).alias("now"),
            F.max_by("score", F.when(is_prior_batch, fetch_order_key())).alias(
                "before"
            ),
        )
    )
    global_mean = (
        means_df.filter(F.col("subreddit").isNull()).agg(F.max("mean_score")).scalar()
    )
    signed_outcomes = F.explode(
        F.create_map(F.lit(1), "now", F.lit(-1), "before")
    ).alias("sign", "outcome")
    sign, error = F.col("sign"), F.col("error")
    return (
        left_lookup_join(comments_df, means_df, "subreddit")
        .join(outcomes_df, "id", "left")
        .select("*", signed_outcomes)
        .filter((sign > 0) | F.col("was_counted"))
        .withColumn("error", F.coalesce("mean_score", global_mean) - F.col("outcome"))
        .groupBy(F.col("day").alias("post_day"))
        .agg(
            F.sum(sign).alias("n_comments"),
            F.sum(F.nvl2("outcome", sign, F.lit(0))).alias("n_scored"),
            F.sum((sign * error).cast(DECIMAL_TYPE)).alias("error_sum"),
            F.sum((sign * error * error).cast(DECIMAL_TYPE)).alias("squared_error_sum"),
        )
    )
