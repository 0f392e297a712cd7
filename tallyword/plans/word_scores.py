"""Queries for mean word scores."""

from pyspark.sql import DataFrame, SparkSession

from tallyword.functions.text import whole_text
from tallyword.jobs import word_scores as jobs
from tallyword.operators import lexicon, profiles
from tallyword.operators.documents import with_split
from tallyword.plans.data_folder import DataFolder
from tallyword.plans.shared_sql import LEXICON_CTE, WITH_COMMENTS, WITH_TERMS
from tallyword.sources.scratch import new_scratch_path


def build_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the mean score of each word in the second corpus, then read it back."""
    corpus_path = DataFolder(spark, data_dir).corpus_path
    return jobs.build_lexicon(
        spark, corpus_path, new_scratch_path(spark, "lexicon")
    ).read()


LEXICON_SQL = f"""
WITH {LEXICON_CTE}
SELECT token, occurrences, score_total, mean_score FROM lexicon
"""


def extreme_score_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top and bottom 50 words by mean score, among those in at least 10 corpus rows."""
    return lexicon.extreme_words(DataFolder(spark, data_dir).corpus())


EXTREME_WORDS_SQL = f"""
WITH {LEXICON_CTE}
SELECT side,
    row_number() OVER (
        PARTITION BY side ORDER BY if(side = 'best', -mean_score, mean_score), token)::INT AS rank,
    token, doc_freq, mean_score
FROM (SELECT *, unnest(['best', 'worst']) AS side FROM lexicon WHERE doc_freq >= 10)
QUALIFY rank <= 50
"""


def token_stats_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute token frequency, IDF and mean score, treating each cleaned comment as one token."""
    documents_df = DataFolder(spark, data_dir).documents("score", tokenizer=whole_text)
    return lexicon.word_statistics(documents_df).select(
        "token", "occurrences", "idf", "mean_score"
    )


WHOLE_TEXT_STATISTICS_SQL = f"""{WITH_COMMENTS}
SELECT whole_text AS token, count(*) AS occurrences,
    ln((SELECT count(*) FROM comments) / count(*)) AS idf, avg(score) AS mean_score
FROM comments
GROUP BY whole_text
"""


def out_of_fold_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute word scores for each fold from the training comments in the other folds."""
    return lexicon.out_of_fold_lexicon(
        with_split(DataFolder(spark, data_dir).comments())
    )


OUT_OF_FOLD_LEXICON_SQL = f"""{WITH_TERMS}, folds AS (
    SELECT fold, token, count(*) AS n, sum(score) AS total
    FROM uses
    WHERE split = 'train'
    GROUP BY fold, token
)
SELECT own.fold, own.token, coalesce(sum(other.n), 0)::BIGINT AS occurrences,
    coalesce(sum(other.total), 0)::BIGINT AS score_total,
    sum(other.total) / sum(other.n) AS mean_score
FROM folds own LEFT JOIN folds other ON other.token = own.token AND other.fold <> own.fold
GROUP BY own.fold, own.token
"""


def token_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unweighted and TF-IDF-weighted mean score of each word in each valid comment."""
    return lexicon.token_scores(DataFolder(spark, data_dir).documents("id", "score"))


TOKEN_SCORES_SQL = f"""{WITH_TERMS}
SELECT id, token, mean_score, tf * idf * mean_score AS token_score
FROM terms JOIN vocabulary USING (token)
"""


def feature_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the weighted word scores and per-comment sums as text, then read both back."""
    data = DataFolder(spark, data_dir)
    export_path = new_scratch_path(spark, "text")
    totals_path = new_scratch_path(spark, "totals")
    jobs.export_word_scores(
        spark,
        data.archive_path,
        export_path,
        drop_invalid=True,
        totals_path=totals_path,
    )
    return jobs.read_word_score_export(spark, export_path, totals_path)


EXPORTED_SCORE_SUMS_SQL = rf"""{WITH_TERMS}
SELECT id, count(token) AS n_lines, coalesce(sum(tf * idf * mean_score), 0) AS score_sum
FROM comments LEFT JOIN terms USING (id) LEFT JOIN vocabulary USING (token)
WHERE NOT regexp_matches(id, '[\n\r]')
GROUP BY id
"""


def document_score_external(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid comment using mean word scores from the second corpus."""
    data = DataFolder(spark, data_dir)
    return lexicon.document_scores(
        data.documents("id", "token_count"), lexicon.fit_lexicon(data.corpus())
    )


_KNOWN_WORD_SUMS = """id, count(mean_score) AS known_words,
    coalesce(sum(mean_score), 0) AS score_sum,
    coalesce(sum(mean_score) / nullif(token_count, 0), 0) AS score_feature"""

SECOND_CORPUS_SCORES_SQL = f"""{WITH_TERMS}, {LEXICON_CTE}
SELECT {_KNOWN_WORD_SUMS}
FROM comments LEFT JOIN terms USING (id) LEFT JOIN lexicon USING (token)
GROUP BY id, token_count
"""


def document_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid comment using archive-wide mean word scores, which include its own score."""
    documents_df = DataFolder(spark, data_dir).documents("id", "score", "token_count")
    return lexicon.document_scores(documents_df, lexicon.word_statistics(documents_df))


ARCHIVE_SCORES_SQL = f"""{WITH_TERMS}
SELECT {_KNOWN_WORD_SUMS}
FROM comments LEFT JOIN terms USING (id) LEFT JOIN vocabulary USING (token)
GROUP BY id, token_count
"""


def point_in_time_word_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid comment using only word scores from before its posting day."""
    documents_df = DataFolder(spark, data_dir).documents(
        "id", "date", "score", "token_count"
    )
    return lexicon.point_in_time_scores(documents_df)


POINT_IN_TIME_SCORES_SQL = f"""{WITH_TERMS}, history AS (
    SELECT token, date::DATE AS day,
        sum(sum(score)) OVER so_far / sum(count(*)) OVER so_far AS mean_score
    FROM uses
    GROUP BY token, date::DATE
    WINDOW so_far AS (PARTITION BY token ORDER BY date::DATE)
), known AS (
    SELECT id, mean_score
    FROM terms ASOF JOIN history ON history.token = terms.token AND history.day < terms.date::DATE
)
SELECT {_KNOWN_WORD_SUMS}
FROM comments LEFT JOIN known USING (id)
GROUP BY id, token_count
"""


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the second corpus's lexicon covers the words in each subreddit."""
    data = DataFolder(spark, data_dir)
    return profiles.lexicon_coverage(
        data.documents("id", "subreddit"), lexicon.fit_lexicon(data.corpus())
    )


LEXICON_COVERAGE_SQL = f"""{WITH_TERMS}, {LEXICON_CTE}
SELECT comments.subreddit, count(DISTINCT id) AS n_comments,
    count(DISTINCT id) - count(DISTINCT id) FILTER (lexicon.token IS NOT NULL) AS n_uncovered,
    count(uses.token) AS occurrences, count(DISTINCT uses.token) AS distinct_words,
    count(DISTINCT lexicon.token) AS covered_words,
    count(lexicon.token) / nullif(count(uses.token), 0) AS coverage
FROM comments LEFT JOIN uses USING (id) LEFT JOIN lexicon ON lexicon.token = uses.token
GROUP BY comments.subreddit
"""
