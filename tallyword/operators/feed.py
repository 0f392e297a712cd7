"""Transformations for the crawler feed, where each row is a snapshot of a comment at fetch time."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.functions.dates import parse_posting_time
from tallyword.operators.copies import deduplicate_by_key
from tallyword.operators.validation import NULL_REASONS, first_null_reason, is_complete

ACCEPTED = "accepted"


def deduplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming feed by `delivery_id`."""
    return deduplicate_by_key(feed, "delivery_id")


def parse_dates(feed: DataFrame) -> DataFrame:
    """Parse `date` as a UTC timestamp (null if invalid), keeping the raw string as `date_text`."""
    return feed.withColumns(
        {"date": parse_posting_time(F.col("date")), "date_text": F.col("date")}
    )


def with_outcome(feed: DataFrame) -> DataFrame:
    """Add `posted_at` (the parsed date) and `outcome` ('accepted' or the rejection reason)."""
    outcome = F.coalesce(
        first_null_reason({**NULL_REASONS, "date": "bad_date"}), F.lit(ACCEPTED)
    )
    return (
        parse_dates(feed)
        .withColumn("outcome", outcome)
        .withColumnRenamed("date", "posted_at")
        .withColumnRenamed("date_text", "date")
    )


def filter_valid_fetches(feed: DataFrame) -> DataFrame:
    """Parse dates and keep only the fetches that contain a complete comment."""
    fetches = parse_dates(feed).drop("date_text")
    return fetches.filter(is_complete(fetches))


def fetch_order_key(prefix: str = "") -> Column:
    """Return the sort key for a comment's fetches: `fetched_at`, then `delivery_id`."""
    return F.struct(f"{prefix}fetched_at", f"{prefix}delivery_id")


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the latest fetch per id. Partial aggregation reduces hot ids before the shuffle."""
    payload = F.struct(*(name for name in fetches.columns if name != "id"))
    latest = fetches.groupBy("id").agg(
        F.max_by(payload, fetch_order_key()).alias("latest")
    )
    return latest.select("id", "latest.*")
