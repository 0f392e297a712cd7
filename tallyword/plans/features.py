"""Queries that build, profile and audit the feature tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.functions.text import whole_text_digest
from tallyword.models.score_model import build_examples
from tallyword.operators import profiles
from tallyword.operators.documents import stage_documents, with_split
from tallyword.operators.features import fit_features, unpack
from tallyword.operators.lexicon import fit_lexicon
from tallyword.plans.data_folder import DataFolder
from tallyword.plans.shared_sql import (
    CALENDAR_DOUBLE_COLUMNS,
    FEATURE_COLUMNS,
    LEXICON_CTE,
    WITH_COMMENTS,
    WITH_TERMS,
)
from tallyword.settings import LITERAL_PRESET
from tallyword.sources.scratch import stage


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid comment's label and eight features, none derived from its own score."""
    return unpack(DataFolder(spark, data_dir).examples(), "id", "split", "label")


_WITH_TRAINING_IDF = f"""{WITH_TERMS}, training_idf AS (
    SELECT token, ln((SELECT count(*) FROM comments WHERE split = 'train') / count(*)) AS idf
    FROM terms
    WHERE split = 'train'
    GROUP BY token
)"""

_EXAMPLES_FROM_SUMS = f"""
SELECT id, split, score::DOUBLE AS label, {FEATURE_COLUMNS}
FROM comments LEFT JOIN sums USING (id)
"""

FEATURE_TABLE_SQL = f"""{_WITH_TRAINING_IDF}, folds AS (
    SELECT token, fold, count(*) AS n, sum(score) AS total
    FROM uses
    WHERE split = 'train'
    GROUP BY token, fold
), means AS (
    SELECT id, terms.token, sum(total) / sum(n) AS mean_score
    FROM terms JOIN folds ON folds.token = terms.token
    WHERE split = 'test' OR folds.fold <> terms.fold
    GROUP BY id, terms.token
), sums AS (
    SELECT id, sum(tf * idf) AS tfidf_total, sum(tf * idf * mean_score) AS score_total
    FROM terms JOIN training_idf USING (token) LEFT JOIN means USING (id, token)
    GROUP BY id
){_EXAMPLES_FROM_SUMS}"""


def feature_table_two_corpora(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table using mean word scores from the lexicon corpus."""
    data = DataFolder(spark, data_dir)
    features = build_examples(data.comments(), lexicon=fit_lexicon(data.corpus()))
    return unpack(features.examples, "id", "split", "label")


TWO_CORPORA_FEATURE_TABLE_SQL = f"""{_WITH_TRAINING_IDF}, {LEXICON_CTE}, sums AS (
    SELECT id, sum(tf * idf) AS tfidf_total, sum(tf * idf * mean_score) AS score_total
    FROM terms JOIN training_idf USING (token) LEFT JOIN lexicon USING (token)
    GROUP BY id
){_EXAMPLES_FROM_SUMS}"""


def feature_table_literal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table with the literal preset, whose score feature leaks the label."""
    features = build_examples(DataFolder(spark, data_dir).comments(), LITERAL_PRESET)
    return unpack(features.examples, "id", "label")


LITERAL_FEATURE_TABLE_SQL = f"""{WITH_COMMENTS}
SELECT id, score::DOUBLE AS label, {CALENDAR_DOUBLE_COLUMNS},
    ln(count(*) OVER () / count(*) OVER same_text) AS tfidf_sum,
    coalesce(avg(score) OVER same_text / nullif(token_count, 0), 0) AS score_feature,
    language_score, token_count::DOUBLE AS token_count
FROM comments
WINDOW same_text AS (PARTITION BY whole_text)
"""


def feature_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's summary statistics and label correlation, per train/test split."""
    return profiles.feature_summary(DataFolder(spark, data_dir).examples())


FEATURE_SUMMARY_SQL = f"""
WITH examples AS ({FEATURE_TABLE_SQL})
SELECT split, feature, count(*) AS n_rows, avg(x) AS mean_value, stddev_pop(x) AS stddev_value,
    min(x) AS min_value, max(x) AS max_value,
    if(min(x) < max(x) AND min(label) < max(label), corr(x, label), NULL) AS label_correlation
FROM (UNPIVOT examples ON COLUMNS(* EXCLUDE (id, split, label)) INTO NAME feature VALUE x)
GROUP BY split, feature
"""


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage for each of the three score feature variants."""
    data = DataFolder(spark, data_dir)
    comments = stage(with_split(data.comments()))
    word_docs = stage_documents(comments)
    whole_text_docs = stage_documents(comments, whole_text_digest)
    variants = {
        "literal": fit_features(whole_text_docs, LITERAL_PRESET.features),
        "out_of_fold": fit_features(word_docs),
        "second_corpus": fit_features(word_docs, lexicon=fit_lexicon(data.corpus())),
    }
    audits = (
        profiles.label_leakage(features.examples).select(
            F.lit(name).alias("variant"), "*"
        )
        for name, features in variants.items()
    )
    return reduce(DataFrame.unionByName, audits)


LABEL_LEAKAGE_SQL = f"""{WITH_COMMENTS}, variants AS (
    SELECT 'literal' AS variant, id, label, score_feature * token_count AS x
    FROM ({LITERAL_FEATURE_TABLE_SQL})
    UNION ALL
    SELECT 'out_of_fold', id, label, score_feature * token_count FROM ({FEATURE_TABLE_SQL})
    UNION ALL
    SELECT 'second_corpus', id, label, score_feature * token_count
    FROM ({TWO_CORPORA_FEATURE_TABLE_SQL})
)
SELECT variant, split, count(*) AS n_comments,
    count(*) FILTER (label <> 0 AND abs(x - label) <= 1e-6) AS n_exposed,
    if(min(x) < max(x) AND min(label) < max(label), corr(x, label), NULL) AS correlation
FROM variants JOIN comments USING (id)
GROUP BY variant, split
"""
