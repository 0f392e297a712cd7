"""Compare every SQL-expressible query with its reference SQL run in DuckDB."""

import pytest

from tallyword.plans import baselines, comments, features, streams, text, word_scores
from tests.comparing import assert_same_rows, physical_plan, recorded_steps, run_sql

QUERIES_WITH_SQL = [
    (comments.ingest_comments, comments.VALID_COMMENTS_SQL),
    (comments.quarantined_comments, comments.QUARANTINED_COMMENTS_SQL),
    (comments.validation_report, comments.VALIDATION_REPORT_SQL),
    (comments.merge_comment_feed, comments.MERGED_COMMENTS_SQL),
    (comments.refresh_text_statistics, comments.MERGED_WORD_STATISTICS_SQL),
    (comments.calendar_features, comments.CALENDAR_FEATURES_SQL),
    (comments.calendar_features_from_text, comments.FEED_CALENDAR_FEATURES_SQL),
    (comments.category_index, comments.CATEGORY_INDEX_SQL),
    (comments.category_index_new_comments, comments.NEW_COMMENT_CATEGORIES_SQL),
    (comments.train_test_split, comments.TRAIN_TEST_SPLIT_SQL),
    (comments.label_stats, comments.LABEL_STATISTICS_SQL),
    (comments.score_by_calendar, comments.SCORE_BY_CALENDAR_SQL),
    (comments.new_comment_drift, comments.DAILY_DRIFT_SQL),
    (text.clean_text, text.CLEAN_TEXT_SQL),
    (text.tokenize, text.WORD_OCCURRENCES_SQL),
    (text.document_lengths, text.DOCUMENT_LENGTHS_SQL),
    (text.term_frequency, text.TERM_FREQUENCY_SQL),
    (text.inverted_index, text.INVERTED_INDEX_SQL),
    (text.idf, text.IDF_SQL),
    (text.tfidf, text.TFIDF_SQL),
    (text.tfidf_staged_job, text.TFIDF_SUMS_SQL),
    (text.document_tfidf_unicode, text.UNICODE_TFIDF_SUMS_SQL),
    (text.hashed_tfidf, text.HASHED_TFIDF_SQL),
    (text.top_terms_per_comment, text.TOP_TERMS_PER_COMMENT_SQL),
    (text.top_terms_per_category, text.TOP_TERMS_PER_CATEGORY_SQL),
    (word_scores.build_lexicon, word_scores.LEXICON_SQL),
    (word_scores.extreme_score_words, word_scores.EXTREME_WORDS_SQL),
    (word_scores.token_stats_literal, word_scores.WHOLE_TEXT_STATISTICS_SQL),
    (word_scores.out_of_fold_lexicon, word_scores.OUT_OF_FOLD_LEXICON_SQL),
    (word_scores.token_scores, word_scores.TOKEN_SCORES_SQL),
    (word_scores.feature_export, word_scores.EXPORTED_SCORE_SUMS_SQL),
    (word_scores.document_score_external, word_scores.SECOND_CORPUS_SCORES_SQL),
    (word_scores.document_score, word_scores.ARCHIVE_SCORES_SQL),
    (word_scores.point_in_time_word_score, word_scores.POINT_IN_TIME_SCORES_SQL),
    (word_scores.lexicon_coverage, word_scores.LEXICON_COVERAGE_SQL),
    (features.feature_table, features.FEATURE_TABLE_SQL),
    (features.feature_table_two_corpora, features.TWO_CORPORA_FEATURE_TABLE_SQL),
    (features.feature_table_literal, features.LITERAL_FEATURE_TABLE_SQL),
    (features.feature_summary, features.FEATURE_SUMMARY_SQL),
    (features.label_leakage_audit, features.LABEL_LEAKAGE_SQL),
    (baselines.baseline_predictions, baselines.MEAN_PREDICTIONS_SQL),
    (baselines.baseline_predictions_literal, baselines.OVERALL_MEAN_PREDICTIONS_SQL),
    (baselines.baseline_comparison, baselines.BASELINE_ERRORS_SQL),
    (streams.stream_ingest_feed, streams.DELIVERY_OUTCOMES_SQL),
    (streams.stream_lexicon, streams.FEED_LEXICON_SQL),
    (streams.stream_idf, streams.NEW_COMMENT_IDF_SQL),
    (streams.stream_features, streams.NEW_COMMENT_FEATURES_SQL),
    (streams.stream_error_monitor, streams.DAILY_ERRORS_SQL),
]

# Physical plan operators that indicate a cross join or Python UDF evaluation.
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

parametrize_queries = pytest.mark.parametrize(
    ("query", "sql"),
    QUERIES_WITH_SQL,
    ids=[query.__name__ for query, _ in QUERIES_WITH_SQL],
)


def assert_query_matches_sql(spark, data_dir, query, sql):
    with recorded_steps() as steps:
        result = query(spark, data_dir)
    assert_same_rows(result, run_sql(sql, data_dir))
    plans = "".join(map(physical_plan, [*steps, result]))
    assert not [name for name in UNSCALABLE_OPERATORS if name in plans]


@parametrize_queries
def test_on_sample_tables(spark, small_dir, query, sql):
    assert_query_matches_sql(spark, small_dir, query, sql)


@parametrize_queries
def test_on_edge_cases_above_broadcast_limit(spark, odd_dir, tight_budget, query, sql):
    assert_query_matches_sql(spark, odd_dir, query, sql)


@parametrize_queries
def test_on_empty_tables(spark, empty_dir, query, sql):
    assert_query_matches_sql(spark, empty_dir, query, sql)
