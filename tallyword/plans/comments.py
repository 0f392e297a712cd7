"""Queries that validate, upsert, split and profile the comments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.functions import hashing
from tallyword.functions.dates import calendar_parts, parse_posting_time
from tallyword.jobs import ingest
from tallyword.jobs.stores import CommentTable
from tallyword.operators import profiles
from tallyword.operators.categories import CategoryIndex
from tallyword.operators.documents import with_split
from tallyword.operators.feed import deduplicate_deliveries
from tallyword.operators.validation import count_outcomes, deduplicate_comments
from tallyword.plans.data_folder import DataFolder
from tallyword.plans.shared_sql import (
    DELIVERIES_CTE,
    WITH_COMMENTS,
    WITH_TERMS,
    TOKENIZE_TEXT_SQL,
)
from tallyword.sources.schemas import COMMENTS_SCHEMA
from tallyword.sources.scratch import new_scratch_path, stage
from tallyword.sources.tables import StoredTable


def _ingest(spark: SparkSession, data_dir: str) -> tuple[CommentTable, StoredTable]:
    archive_path = DataFolder(spark, data_dir).archive_path
    output_dir = new_scratch_path(spark, "ingest")
    return ingest.ingest_comments(
        spark, archive_path, f"{output_dir}/comments", f"{output_dir}/rejected"
    )


def ingest_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archive, quarantine invalid rows, and return the stored valid comments."""
    table, _ = _ingest(spark, data_dir)
    return table.read().select(*COMMENTS_SCHEMA)


VALID_COMMENTS_SQL = f"""{WITH_COMMENTS}
SELECT id, text, date, subreddit, score, language_score, token_count FROM comments
"""


def quarantined_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct quarantined row with its rejection reason and row count."""
    _, quarantine = _ingest(spark, data_dir)
    return quarantine.read()


_WITH_OUTCOMES = f"""{WITH_COMMENTS}, checked AS (
    SELECT id, text, date, subreddit, score, language_score, token_count, CASE
        WHEN id IS NULL THEN 'null_id'
        WHEN date IS NULL THEN 'null_date'
        WHEN subreddit IS NULL THEN 'null_subreddit'
        WHEN score IS NULL THEN 'null_score'
        WHEN isfinite(language_score) IS NOT TRUE THEN 'bad_language_score'
        WHEN token_count IS NULL THEN 'null_token_count'
        WHEN row_number() OVER (
            PARTITION BY id, text, date, subreddit, score, language_score, token_count) > 1
            THEN 'repeated_row'
        WHEN id IN (SELECT id FROM comments) THEN 'valid'
        ELSE 'conflicting_id' END AS outcome
    FROM scored_comments
)"""

QUARANTINED_COMMENTS_SQL = f"""{_WITH_OUTCOMES}
SELECT * EXCLUDE (outcome), outcome AS reason, count(*) AS n_rows
FROM checked
WHERE outcome <> 'valid'
GROUP BY ALL
"""


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archive rows by validation outcome."""
    return count_outcomes(DataFolder(spark, data_dir).raw_archive())


VALIDATION_REPORT_SQL = f"""{_WITH_OUTCOMES}
SELECT outcome, count(checked.outcome) AS n_rows
FROM unnest([
    'null_id', 'null_date', 'null_subreddit', 'null_score', 'bad_language_score',
    'null_token_count', 'repeated_row', 'conflicting_id', 'valid']) outcomes(outcome)
LEFT JOIN checked USING (outcome)
GROUP BY outcome
"""


def _store_archive(data: DataFolder) -> CommentTable:
    table = CommentTable(data.spark, new_scratch_path(data.spark, "comments"))
    table.load_archive(data.comments())
    return table


def merge_comment_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the valid comments, upsert the latest valid feed record per id, and read the result."""
    data = DataFolder(spark, data_dir)
    merged = ingest.merge_feed(spark, data.feed_path, _store_archive(data).path)
    return merged.read().select(*COMMENTS_SCHEMA, "origin")


MERGED_COMMENTS_SQL = f"""{WITH_COMMENTS}, {DELIVERIES_CTE}, winners AS (
    SELECT id, text, posted_at AS date, subreddit, score, language_score, token_count
    FROM deliveries
    WHERE id IS NOT NULL AND posted_at IS NOT NULL AND subreddit IS NOT NULL AND score IS NOT NULL
        AND isfinite(language_score) AND token_count IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT *, if(id IN (SELECT id FROM comments), 'both', 'feed') AS origin FROM winners
UNION ALL
SELECT id, text, date, subreddit, score, language_score, token_count, 'archive'
FROM comments ANTI JOIN winners USING (id)
"""


def refresh_text_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive's word statistics, then update them incrementally from the feed."""
    data = DataFolder(spark, data_dir)
    table_path = _store_archive(data).path
    counts_path = new_scratch_path(spark, "word-counts")
    ingest.refresh_word_counts(spark, table_path, counts_path)
    ingest.merge_feed(spark, data.feed_path, table_path)
    statistics = ingest.refresh_word_counts(spark, table_path, counts_path).statistics()
    return statistics.select(
        "token", "doc_freq", "occurrences", "score_total", "mean_score", "idf"
    )


MERGED_WORD_STATISTICS_SQL = f"""
WITH merged AS ({MERGED_COMMENTS_SQL})
SELECT token, count(DISTINCT id) AS doc_freq, count(*) AS occurrences,
    sum(score)::BIGINT AS score_total, avg(score) AS mean_score,
    ln((SELECT count(*) FROM merged) / count(DISTINCT id)) AS idf
FROM (SELECT id, score, unnest({TOKENIZE_TEXT_SQL}) AS token FROM merged)
GROUP BY token
"""


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the year, month, day and hour from each archive row's posting time."""
    archive = DataFolder(spark, data_dir).raw_archive().select("id", "date")
    return archive.withColumns(calendar_parts(F.col("date"))).drop("date")


CALENDAR_FEATURES_SQL = """
SELECT id, year(date)::INT AS year, month(date)::INT AS month, day(date)::INT AS day,
    hour(date)::INT AS hour
FROM scored_comments
"""


def calendar_features_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each feed delivery's posting time to UTC and extract its calendar features."""
    posted_at = parse_posting_time(F.col("date")).alias("posted_at")
    deliveries = deduplicate_deliveries(
        DataFolder(spark, data_dir).feed().select("delivery_id", posted_at)
    )
    return deliveries.withColumns(calendar_parts(F.col("posted_at")))


FEED_CALENDAR_FEATURES_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT delivery_id, posted_at, year(posted_at)::INT AS year, month(posted_at)::INT AS month,
    day(posted_at)::INT AS day, hour(posted_at)::INT AS hour
FROM deliveries
"""


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each valid comment's subreddit as an index ordered by descending frequency."""
    comments = stage(DataFolder(spark, data_dir).metadata().select("id", "subreddit"))
    return CategoryIndex.fit(comments).apply(comments).drop("is_known")


_WITH_CATEGORIES = f"""{WITH_COMMENTS}, categories AS (
    SELECT subreddit,
        (row_number() OVER (ORDER BY count(*) DESC, subreddit) - 1)::DOUBLE AS subreddit_index
    FROM comments
    GROUP BY subreddit
)"""

CATEGORY_INDEX_SQL = f"""{_WITH_CATEGORIES}
SELECT id, subreddit, subreddit_index FROM comments JOIN categories USING (subreddit)
"""


def category_index_new_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the subreddit index on the archive, save and reload it, and apply it to new comments."""
    data = DataFolder(spark, data_dir)
    path = new_scratch_path(spark, "categories")
    CategoryIndex.fit(data.metadata()).save(path)
    new_comments = deduplicate_comments(data.new_comments().select("id", "subreddit"))
    return CategoryIndex.load(spark, path).apply(new_comments)


NEW_COMMENT_CATEGORIES_SQL = f"""{_WITH_CATEGORIES}
SELECT DISTINCT id, subreddit, subreddit_index IS NOT NULL AS is_known,
    coalesce(subreddit_index, (SELECT count(*) FROM categories)) AS subreddit_index
FROM new_comments LEFT JOIN categories USING (subreddit)
"""


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid comment to an 80/20 train/test split and a fold by hashing its id."""
    return with_split(DataFolder(spark, data_dir).metadata().select("id"))


TRAIN_TEST_SPLIT_SQL = f"""{WITH_COMMENTS}
SELECT id, split, fold FROM comments
"""


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid comment to train or test using a seeded random 80/20 split."""
    comments = DataFolder(spark, data_dir).metadata()
    return with_split(comments, hashing.random_split).select("id", "split")


def label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum and mean of archive scores, and the RMSE of the mean baseline."""
    return profiles.label_statistics(DataFolder(spark, data_dir).raw_archive())


LABEL_STATISTICS_SQL = """
SELECT count(score) AS n_docs, sum(score)::BIGINT AS score_total, avg(score) AS mean_score,
    stddev_pop(score) AS baseline_rmse
FROM scored_comments
"""


def score_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate scores by year, month, day and hour, e.g. to find the best hour to post."""
    return profiles.score_by_calendar(DataFolder(spark, data_dir).metadata())


SCORE_BY_CALENDAR_SQL = f"""{WITH_COMMENTS}
SELECT feature, date_part(feature, date)::INT AS level, count(*) AS n_comments,
    avg(score) AS mean_score, stddev_pop(score) AS stddev_score,
    median(score::DOUBLE) AS median_score
FROM (SELECT date, score, unnest(['year', 'month', 'day', 'hour']) AS feature FROM comments)
GROUP BY ALL
"""


def new_comment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure daily drift from the archive (unseen words and subreddits) to guide refitting."""
    data = DataFolder(spark, data_dir)
    return profiles.daily_drift(
        data.comments(), deduplicate_comments(data.new_comments())
    )


DAILY_DRIFT_SQL = f"""{WITH_TERMS}, dated AS (
    SELECT DISTINCT *, date::DATE AS post_day FROM new_comments WHERE date IS NOT NULL
), days AS (
    SELECT post_day, count(*) AS n_comments,
        count(subreddit) FILTER (subreddit NOT IN (SELECT subreddit FROM comments))
            AS n_unseen_subreddit
    FROM dated
    GROUP BY post_day
), wording AS (
    SELECT post_day, token, if(doc_freq IS NULL, token, NULL) AS unseen
    FROM (SELECT post_day, unnest({TOKENIZE_TEXT_SQL}) AS token FROM dated)
    LEFT JOIN vocabulary USING (token)
)
SELECT post_day, n_comments, n_unseen_subreddit, count(token) AS occurrences,
    count(unseen) AS unseen_occurrences, count(DISTINCT unseen) AS unseen_words,
    count(unseen) / nullif(count(token), 0) AS unseen_share
FROM days LEFT JOIN wording USING (post_day)
GROUP BY ALL
"""
