"""Queries that run a streaming job over all available input files and read its output."""

from pyspark.sql import DataFrame, SparkSession

from tallyword.jobs.training import train_and_evaluate
from tallyword.jobs.word_scores import store_word_weights
from tallyword.plans.data_folder import DataFolder
from tallyword.plans.shared_sql import (
    DELIVERIES_CTE,
    FEATURE_COLUMNS,
    LEXICON_CTE,
    WITH_COMMENTS,
    WITH_TERMS,
    TOKENIZE_TEXT_SQL,
)
from tallyword.sources.scratch import new_scratch_path
from tallyword.streaming.error_monitor import ErrorMonitor
from tallyword.streaming.feed import FeedIngestion, StreamingLexicon
from tallyword.streaming.model_refresh import ModelRefresh
from tallyword.streaming.new_comments import (
    StreamingFeatures,
    StreamingIdf,
    StreamingScoring,
)


def stream_ingest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the feed stream and return the outcome of each accepted or rejected delivery."""
    feed_path = DataFolder(spark, data_dir).feed_path
    deliveries = FeedIngestion(
        spark, feed_path, new_scratch_path(spark, "stream")
    ).catch_up()
    return deliveries.select("delivery_id", "id", "posted_at", "outcome")


DELIVERY_OUTCOMES_SQL = f"""
WITH {DELIVERIES_CTE}
SELECT delivery_id, id, posted_at, CASE
    WHEN id IS NULL THEN 'null_id'
    WHEN posted_at IS NULL THEN 'bad_date'
    WHEN subreddit IS NULL THEN 'null_subreddit'
    WHEN score IS NULL THEN 'null_score'
    WHEN isfinite(language_score) IS NOT TRUE THEN 'bad_language_score'
    WHEN token_count IS NULL THEN 'null_token_count'
    ELSE 'accepted' END AS outcome
FROM deliveries
"""


def stream_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's mean score over the latest version of every comment in the feed."""
    feed_path = DataFolder(spark, data_dir).feed_path
    return StreamingLexicon(
        spark, feed_path, new_scratch_path(spark, "stream")
    ).catch_up()


FEED_LEXICON_SQL = f"""
WITH versions AS (
    SELECT text, score
    FROM comment_feed
    WHERE id IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT token, count(*) AS occurrences, sum(score)::BIGINT AS score_total, avg(score) AS mean_score
FROM (SELECT score, unnest({TOKENIZE_TEXT_SQL}) AS token FROM versions)
GROUP BY token
"""


def stream_idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document frequencies and IDF over the stream of new comments."""
    comments_path = DataFolder(spark, data_dir).new_comments_path
    return StreamingIdf(
        spark, comments_path, new_scratch_path(spark, "stream")
    ).catch_up()


NEW_COMMENT_IDF_SQL = f"""
SELECT token, n_docs, count(DISTINCT id) AS doc_freq, ln(n_docs / count(DISTINCT id)) AS idf
FROM (
    SELECT id, (SELECT count(DISTINCT id) FROM new_comments) AS n_docs,
        unnest({TOKENIZE_TEXT_SQL}) AS token
    FROM new_comments
)
GROUP BY token, n_docs
"""


def stream_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store word weights from both corpora, then compute features for the new comment stream."""
    data = DataFolder(spark, data_dir)
    weights_path = new_scratch_path(spark, "word-weights")
    store_word_weights(
        spark, data.archive_path, data.corpus_path, weights_path, drop_invalid=True
    )
    job = StreamingFeatures(
        spark, data.new_comments_path, weights_path, new_scratch_path(spark, "stream")
    )
    return job.catch_up()


NEW_COMMENT_FEATURES_SQL = f"""{WITH_TERMS}, {LEXICON_CTE}, usable AS (
    SELECT DISTINCT *, {TOKENIZE_TEXT_SQL} AS words
    FROM new_comments
    WHERE date IS NOT NULL AND subreddit IS NOT NULL AND isfinite(language_score)
        AND token_count IS NOT NULL
), sums AS (
    SELECT id, sum(share * idf) AS tfidf_total,
        sum(share * idf * lexicon.mean_score) AS score_total
    FROM (SELECT id, 1 / nullif(len(words), 0) AS share, unnest(words) AS token FROM usable)
    JOIN vocabulary USING (token) LEFT JOIN lexicon USING (token)
    GROUP BY id
)
SELECT id, {FEATURE_COLUMNS}
FROM usable LEFT JOIN sums USING (id)
"""


def stream_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, then predict each new comment's score as it arrives."""
    data = DataFolder(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    train_and_evaluate(
        spark, data.archive_path, drop_invalid=True, model_path=model_path
    )
    job = StreamingScoring(
        spark, data.new_comments_path, model_path, new_scratch_path(spark, "stream")
    )
    return job.catch_up().select("id", "score_feature", "prediction")


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the subreddit-mean baseline's daily error as new comments and their scores arrive."""
    data = DataFolder(spark, data_dir)
    paths = data.archive_path, data.new_comments_path, data.feed_path
    return ErrorMonitor(
        spark, *paths, new_scratch_path(spark, "stream"), drop_invalid=True
    ).catch_up()


DAILY_ERRORS_SQL = f"""{WITH_COMMENTS}, posted AS (
    SELECT DISTINCT id, date AS posted_at,
        coalesce(mean, (SELECT avg(score) FROM comments)) AS prediction
    FROM new_comments
    LEFT JOIN (SELECT subreddit, avg(score) AS mean FROM comments GROUP BY ALL) USING (subreddit)
    WHERE date IS NOT NULL
), outcomes AS (
    SELECT id, score AS outcome
    FROM posted JOIN comment_feed USING (id)
    WHERE score IS NOT NULL AND fetched_at BETWEEN posted_at AND posted_at + INTERVAL 7 DAY
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, delivery_id DESC) = 1
)
SELECT posted_at::DATE AS post_day, count(*) AS n_comments, count(outcome) AS n_scored,
    sqrt(avg(pow(prediction - outcome, 2))) AS rmse, avg(prediction - outcome) AS bias
FROM posted LEFT JOIN outcomes USING (id)
GROUP BY ALL
"""


def stream_model_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain as the feed arrives; return one row per candidate model with its promotion status."""
    data = DataFolder(spark, data_dir)
    paths = data.archive_path, data.feed_path
    return ModelRefresh(
        spark, *paths, new_scratch_path(spark, "stream"), drop_invalid=True
    ).catch_up()
