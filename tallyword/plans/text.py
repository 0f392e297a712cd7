"""Queries for text cleaning, tokenization and TF-IDF weighting."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.functions.text import (
    keep_alphanumeric,
    keep_alphanumeric_and_whitespace,
    unicode_words,
    word_slots,
)
from tallyword.jobs.staged_tfidf import StagedTfidf
from tallyword.operators import documents
from tallyword.operators import tfidf as weighting
from tallyword.plans.data_folder import DataFolder
from tallyword.plans.shared_sql import WITH_COMMENTS, WITH_TERMS
from tallyword.sources.scratch import new_scratch_path


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip each archive row's text to ASCII letters and digits, without and with whitespace."""
    text = F.col("text")
    cleaned_cols = keep_alphanumeric(text).alias(
        "clean_literal"
    ), keep_alphanumeric_and_whitespace(text).alias("clean_spaced")
    return DataFolder(spark, data_dir).raw_archive().select("id", *cleaned_cols)


CLEAN_TEXT_SQL = r"""
SELECT id, regexp_replace(coalesce(text, 'null'), '[^a-zA-Z0-9]', '', 'g') AS clean_literal,
    regexp_replace(coalesce(text, ''), '[^a-zA-Z0-9\t-\r ]', '', 'g') AS clean_spaced
FROM scored_comments
"""


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid comment into one row per token occurrence, with its position."""
    return documents.explode_tokens(DataFolder(spark, data_dir).comments(), "id")


WORD_OCCURRENCES_SQL = f"""{WITH_COMMENTS}
SELECT id, unnest(range(len(words)))::INT AS pos, unnest(words) AS token FROM comments
"""


def document_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each valid comment's computed word count with the source's `token_count`."""
    return documents.document_lengths(DataFolder(spark, data_dir).comments())


DOCUMENT_LENGTHS_SQL = f"""{WITH_COMMENTS}
SELECT id, len(words) AS doc_length, len(list_distinct(words)) AS distinct_words, token_count,
    token_count - len(words) AS length_gap
FROM comments
"""


def term_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and relative frequency of each term in each valid comment."""
    comments = DataFolder(spark, data_dir).comments()
    return documents.explode_terms(documents.to_documents(comments), "id")


TERM_FREQUENCY_SQL = f"""{WITH_TERMS}
SELECT id, token, term_count, doc_length, tf FROM terms
"""


def inverted_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each word's posting list of comment ids, in sorted blocks of up to 1,000 entries."""
    return weighting.inverted_index(DataFolder(spark, data_dir).documents("id"))


INVERTED_INDEX_SQL = f"""{WITH_TERMS}
SELECT token, block, list(id ORDER BY id) AS ids, occurrences
FROM (
    SELECT token, id, (row_number() OVER (PARTITION BY token ORDER BY id) - 1) // 1000 AS block,
        count(*) OVER (PARTITION BY token) AS occurrences
    FROM uses
)
GROUP BY token, block, occurrences
"""


def idf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's document frequency and occurrence count, and the IDF based on each."""
    return weighting.corpus_idf(DataFolder(spark, data_dir).comments())


IDF_SQL = f"""{WITH_TERMS}
SELECT token, (SELECT count(*) FROM comments) AS n_docs, occurrences, doc_freq, idf,
    idf_by_occurrence
FROM vocabulary
"""


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sparse TF-IDF document-term matrix for the valid comments."""
    return weighting.tfidf_matrix(DataFolder(spark, data_dir).documents("id"))


TFIDF_SQL = f"""{WITH_TERMS}
SELECT id, token, tf, idf, tf * idf AS tfidf FROM terms JOIN vocabulary USING (token)
"""


def tfidf_staged_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each valid comment's total TF-IDF weight in three materialized stages."""
    archive_path = DataFolder(spark, data_dir).archive_path
    return StagedTfidf(
        spark, archive_path, new_scratch_path(spark, "tfidf"), drop_invalid=True
    ).run()


TFIDF_SUMS_SQL = f"""{WITH_TERMS}
SELECT id, count(token) AS n_terms, coalesce(sum(tf * idf), 0) AS tfidf_sum,
    coalesce(sum(tf * idf_by_occurrence), 0) AS tfidf_sum_by_occurrence
FROM comments LEFT JOIN terms USING (id) LEFT JOIN vocabulary USING (token)
GROUP BY id
"""


def document_tfidf_unicode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum TF-IDF per comment over lowercased Unicode tokens, preserving non-Latin scripts."""
    staged_docs = DataFolder(spark, data_dir).documents("id", tokenizer=unicode_words)
    return weighting.document_tfidf(staged_docs)


_UNICODE_TOKENIZE_TEXT_SQL = r"""regexp_extract_all(
        regexp_replace(lower(coalesce(text, '')), '[^\pL\pM\p{Nd}\pZ\t-\r\x{85}]', '', 'g'),
        '[\pL\pM\p{Nd}]+')"""

UNICODE_TFIDF_SUMS_SQL = f"""{WITH_COMMENTS}, uses AS (
    SELECT id, unnest({_UNICODE_TOKENIZE_TEXT_SQL}) AS token FROM comments
), vocabulary AS (
    SELECT token, ln((SELECT count(*) FROM comments) / count(DISTINCT id)) AS idf
    FROM uses
    GROUP BY token
)
SELECT id, count(token) AS doc_length, coalesce(avg(idf), 0) AS tfidf_sum
FROM comments LEFT JOIN uses USING (id) LEFT JOIN vocabulary USING (token)
GROUP BY id
"""


def hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the TF-IDF matrix over 262,144 hash buckets, regardless of vocabulary size."""
    staged_docs = DataFolder(spark, data_dir).documents("id", tokenizer=word_slots)
    return weighting.tfidf_matrix(staged_docs).select(
        "id", F.col("token").alias("slot"), "tfidf"
    )


HASHED_TFIDF_SQL = f"""{WITH_TERMS}, slots AS (
    SELECT id, (('0x' || left(md5(token), 8))::BIGINT % 262144)::INT AS slot, sum(tf) AS tf
    FROM terms
    GROUP BY ALL
)
SELECT id, slot,
    tf * ln((SELECT count(*) FROM comments) / count(*) OVER (PARTITION BY slot)) AS tfidf
FROM slots
"""


def top_terms_per_comment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms of each valid comment by TF-IDF weight."""
    return weighting.top_terms_per_document(DataFolder(spark, data_dir).documents("id"))


TOP_TERMS_PER_COMMENT_SQL = f"""
SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(tfidf, 9) DESC, token)::INT AS rank,
    token, tfidf
FROM ({TFIDF_SQL})
QUALIFY rank <= 5
"""


def top_terms_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten terms of each subreddit by mean TF-IDF weight."""
    return weighting.top_terms_per_category(
        DataFolder(spark, data_dir).documents("subreddit")
    )


TOP_TERMS_PER_CATEGORY_SQL = f"""{WITH_TERMS}, sizes AS (
    SELECT subreddit, count(*) AS size FROM comments GROUP BY subreddit
), weights AS (
    SELECT subreddit, token, count(*) AS n_comments, sum(tf * idf) / size AS mean_tfidf
    FROM terms JOIN vocabulary USING (token) JOIN sizes USING (subreddit)
    GROUP BY subreddit, token, size
)
SELECT subreddit,
    row_number() OVER (PARTITION BY subreddit ORDER BY round(mean_tfidf, 9) DESC, token)::INT
        AS rank,
    token, n_comments, mean_tfidf
FROM weights
QUALIFY rank <= 10
"""
