"""Exact profiling reports on scores, text and features."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyword.functions.dates import CALENDAR_PARTS, calendar_parts
from tallyword.functions.numeric import correlation
from tallyword.operators.documents import explode_terms, explode_tokens
from tallyword.operators.features import FEATURES
from tallyword.operators.lookup import left_lookup_join

# A feature within this tolerance of the label counts as label leakage.
EXPOSURE_TOLERANCE = 1e-6


def label_statistics(comments: DataFrame) -> DataFrame:
    """Return the count, sum and mean of non-null scores, and the RMSE of predicting the mean."""
    return comments.agg(
        F.count("score").alias("n_docs"),
        F.sum("score").alias("score_total"),
        F.try_divide(F.sum("score"), F.count("score")).alias("mean_score"),
        F.stddev_pop("score").alias("baseline_rmse"),
    )


def score_by_calendar(comments: DataFrame) -> DataFrame:
    """Return the score's mean, standard deviation and exact median per calendar feature level.

    Scores are integers, so each level is aggregated into a small histogram before sorting.
    """
    histogram = (
        comments.withColumns(calendar_parts(F.col("date")))
        .unpivot("score", list(CALENDAR_PARTS), "feature", "level")
        .groupBy("feature", "level", "score")
        .count()
    )
    score = F.col("score").cast("double")
    count = F.col("count")
    level_window = Window.partitionBy("feature", "level")
    cumulative_histogram = histogram.withColumns(
        {
            "size": F.sum(count).over(level_window),
            "mean": F.sum(score * count).over(level_window)
            / F.sum(count).over(level_window),
            "reached": F.sum(count).over(level_window.orderBy("score")),
        }
    )
    lower_median = F.min(F.when(2 * F.col("reached") >= F.col("size"), score))
    upper_median = F.min(F.when(2 * F.col("reached") > F.col("size"), score))
    return cumulative_histogram.groupBy("feature", "level").agg(
        F.sum(count).alias("n_comments"),
        F.max("mean").alias("mean_score"),
        F.sqrt(F.sum(count * F.pow(score - F.col("mean"), 2)) / F.sum(count)).alias(
            "stddev_score"
        ),
        ((lower_median + upper_median) / 2).alias("median_score"),
    )


def lexicon_coverage(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Report the lexicon's coverage of comments, distinct words and occurrences per subreddit."""
    is_covered = F.col("covered").isNotNull()
    terms = left_lookup_join(
        explode_terms(documents, "id", "subreddit", wordless=True),
        lexicon.select("token", F.lit(True).alias("covered")),
        "token",
    )
    # A single pass yields one row per comment (non-null id) and one per (subreddit, token).
    grouped = terms.groupingSets(
        [("subreddit", "id"), ("subreddit", "token")], "subreddit", "id", "token"
    ).agg(F.max("covered").alias("covered"), F.sum("term_count").alias("uses"))
    is_comment = F.col("id").isNotNull()
    is_word = F.col("token").isNotNull()

    def sum_occurrences(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("uses")).otherwise(0))

    return grouped.groupBy("subreddit").agg(
        F.count_if(is_comment).alias("n_comments"),
        F.count_if(is_comment & ~is_covered).alias("n_uncovered"),
        sum_occurrences(is_word).alias("occurrences"),
        F.count_if(is_word).alias("distinct_words"),
        F.count_if(is_word & is_covered).alias("covered_words"),
        F.try_divide(
            sum_occurrences(is_word & is_covered), sum_occurrences(is_word)
        ).alias("coverage"),
    )


def daily_drift(archive: DataFrame, new_comments: DataFrame) -> DataFrame:
    """Report, per posting day, how often new comments have words or subreddits not in the archive.

    Both sides are aggregated by key before the join to avoid skew on common words or subreddits.
    """
    dated = new_comments.dropna(subset="date").withColumn(
        "post_day", F.col("date").cast("date")
    )

    def count_per_day(new_df: DataFrame, archive_df: DataFrame, key: str) -> DataFrame:
        known_keys = archive_df.select(key).distinct().withColumn("known", F.lit(True))
        counts = new_df.groupBy("post_day", key).count().join(known_keys, key, "left")
        is_unseen = F.col(key).isNotNull() & F.col("known").isNull()
        return counts.withColumn("unseen", F.when(is_unseen, F.col("count")))

    subreddit_drift = (
        count_per_day(dated, archive, "subreddit")
        .groupBy("post_day")
        .agg(
            F.sum("count").alias("n_comments"),
            F.sum("unseen").alias("n_unseen_subreddit"),
        )
    )
    token_drift = (
        count_per_day(
            explode_tokens(dated, "post_day"), explode_tokens(archive), "token"
        )
        .groupBy("post_day")
        .agg(
            F.sum("count").alias("occurrences"),
            F.sum("unseen").alias("unseen_occurrences"),
            F.count("unseen").alias("unseen_words"),
        )
    )
    drift = subreddit_drift.join(token_drift, "post_day", "left").fillna(0)
    return drift.withColumn(
        "unseen_share", F.try_divide("unseen_occurrences", "occurrences")
    )


def feature_summary(examples: DataFrame) -> DataFrame:
    """Return each feature's summary statistics and correlation with the label, per split."""
    values = examples.unpivot(["split", "label"], list(FEATURES), "feature", "value")
    return values.groupBy("split", "feature").agg(
        F.count("*").alias("n_rows"),
        F.avg("value").alias("mean_value"),
        F.stddev_pop("value").alias("stddev_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        correlation(F.col("value"), F.col("label")).alias("label_correlation"),
    )


def label_leakage(examples: DataFrame) -> DataFrame:
    """Report how often and how closely `score_feature * token_count` matches the label by split."""
    label = F.col("label")
    reconstructed = F.col("score_feature") * F.col("token_count")
    is_leaked = (label != 0) & (F.abs(reconstructed - label) <= EXPOSURE_TOLERANCE)
    return examples.groupBy("split").agg(
        F.count("*").alias("n_comments"),
        F.count_if(is_leaked).alias("n_exposed"),
        correlation(reconstructed, label).alias("correlation"),
    )
