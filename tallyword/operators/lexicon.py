"""Build a lexicon of mean scores per word and use it to score comments.

Every occurrence of a word is assigned its comment's score. Counts and score totals remain
integers until the final division, so they can be added, subtracted and compared exactly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyword.functions.hashing import is_train
from tallyword.functions.numeric import ratio_or_zero, stable_sum
from tallyword.functions.text import Tokenizer, words
from tallyword.operators.documents import explode_terms, to_documents, explode_tokens
from tallyword.operators.lookup import (
    left_lookup_join,
    lookup_join,
    materialize_with_stats,
)
from tallyword.operators.ranking import top_per_group
from tallyword.operators.tfidf import inverse_frequency


def mean_score() -> Column:
    """Return the mean score for an `aggregate_word_totals` row; null if it has no occurrences."""
    return F.try_divide("score_total", "occurrences")


def aggregate_word_totals(terms: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `doc_freq`, `occurrences` and `score_total` per `group_cols` and token."""
    return terms.groupBy(*group_cols, "token").agg(
        F.count("*").alias("doc_freq"),
        F.sum("term_count").alias("occurrences"),
        F.sum(F.col("term_count") * F.col("score")).alias("score_total"),
    )


def fit_lexicon(corpus: DataFrame, tokenizer: Tokenizer = words) -> DataFrame:
    """Build a lexicon from a table of (text, score), ignoring rows with a null score."""
    return (
        explode_tokens(corpus.dropna(subset="score"), "score", tokenizer=tokenizer)
        .groupBy("token")
        .agg(F.count("*").alias("occurrences"), F.sum("score").alias("score_total"))
        .withColumn("mean_score", mean_score())
    )


def word_statistics(documents: DataFrame, n_docs: int | None = None) -> DataFrame:
    """Compute each token's totals, `mean_score` and `idf` over all documents.

    Pass `n_docs` to avoid an extra scan to count the documents.
    """
    if n_docs is None:
        n_docs = documents.count()
    return aggregate_word_totals(explode_terms(documents, "score")).withColumns(
        {"mean_score": mean_score(), "idf": inverse_frequency(n_docs, "doc_freq")}
    )


def out_of_fold_lexicon(comments: DataFrame) -> DataFrame:
    """For each (fold, token), compute the token's totals over the other training folds."""
    fold_totals = (
        explode_tokens(comments.filter(is_train()), "fold", "score")
        .groupBy("fold", "token")
        .agg(F.count("*").alias("occurrences"), F.sum("score").alias("score_total"))
    )
    window = Window.partitionBy("token")
    return fold_totals.withColumns(
        {
            name: F.sum(name).over(window) - F.col(name)
            for name in ("occurrences", "score_total")
        }
    ).withColumn("mean_score", mean_score())


def token_scores(documents: DataFrame, n_docs: int | None = None) -> DataFrame:
    """Return each document's distinct tokens with their raw and TF-IDF-weighted mean scores."""
    word_stats = word_statistics(documents, n_docs).select(
        "token", "doc_freq", "idf", "mean_score"
    )
    word_stats, totals = materialize_with_stats(word_stats, demand="doc_freq")
    terms = explode_terms(documents, "id")
    token_score = F.col("tf") * F.col("idf") * F.col("mean_score")
    return lookup_join(
        terms, word_stats, ["token"], demand="doc_freq", totals=totals
    ).select("id", "token", "mean_score", token_score.alias("token_score"))


def document_scores(documents: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score each document by the unweighted sum of its distinct words' lexicon mean scores."""
    terms = explode_terms(documents, "id", "token_count", wordless=True)
    return _sum_known_words(
        left_lookup_join(terms, lexicon.select("token", "mean_score"), "token")
    )


def point_in_time_scores(documents: DataFrame) -> DataFrame:
    """Score each document using its words' mean scores from strictly earlier days.

    Running totals are computed over one row per word and day, so each window partition is bounded
    by the number of days, regardless of word frequency.
    """
    day = F.col("date").cast("date").alias("day")
    terms = explode_terms(documents, "id", "token_count", "score", day, wordless=True)
    window = (
        Window.partitionBy("token")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    historical_mean = F.sum("score_total").over(window) / F.sum("occurrences").over(
        window
    )
    history = aggregate_word_totals(terms, "day").select(
        "token", "day", "doc_freq", historical_mean.alias("mean_score")
    )
    history, totals = materialize_with_stats(history, demand="doc_freq")
    scored_terms = lookup_join(
        terms,
        history,
        ["token", "day"],
        "doc_freq",
        how="left",
        spread_by="id",
        totals=totals,
    )
    return _sum_known_words(scored_terms)


def _sum_known_words(terms: DataFrame) -> DataFrame:
    sums = terms.groupBy("id", "token_count").agg(
        F.count("mean_score").alias("known_words"),
        stable_sum(F.col("mean_score")).alias("score_sum"),
    )
    score_per_token = ratio_or_zero(F.col("score_sum"), F.col("token_count"))
    return sums.select(
        "id", "known_words", "score_sum", score_per_token.alias("score_feature")
    )


def extreme_words(
    corpus: DataFrame, top_n: int = 50, min_doc_freq: int = 10
) -> DataFrame:
    """Return the highest ('best') and lowest ('worst') scoring words that meet `min_doc_freq`."""
    terms = explode_terms(to_documents(corpus.dropna(subset="score")), "score")
    frequent_words = aggregate_word_totals(terms).filter(
        F.col("doc_freq") >= min_doc_freq
    )
    candidates = frequent_words.withColumns(
        {"mean_score": mean_score(), "side": F.explode(F.lit(["best", "worst"]))}
    )
    sort_key = F.col("mean_score") * F.when(F.col("side") == "best", 1).otherwise(-1)
    ranked = top_per_group(candidates, "side", [sort_key.desc(), "token"], top_n)
    return ranked.select("side", "rank", "token", "doc_freq", "mean_score")
