"""Inverse document frequencies, the TF-IDF matrix and the inverted index.

No smoothing is applied and the vocabulary is unbounded: it stays a distributed table throughout.
Functions that take `documents` scan them more than once and expect the output of `stage_terms`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.functions.numeric import stable_sum
from tallyword.operators.documents import (
    explode_terms_with_doc_marker,
    terms_with_doc_marker,
    explode_terms,
    to_documents,
)
from tallyword.operators.lookup import (
    lookup_join,
    materialize_with_stats,
    table_stats_aggregates,
)
from tallyword.operators.ranking import top_per_group, with_global_position
from tallyword.sources.scratch import materialize, store_with_metrics

# Round weights to this many decimals when ranking, so floating-point error doesn't break ties.
RANK_DECIMALS = 9


def inverse_frequency(n_docs: int | Column, frequency: str | Column) -> Column:
    """Return ln(n_docs / frequency), or null if the frequency is 0."""
    return F.log(F.try_divide(F.lit(n_docs), frequency))


def idf_table(
    terms: DataFrame, n_docs: int, weight: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each token's document and occurrence counts, and the inverse frequency of both.

    For pre-aggregated input, the `weight` column holds the number of documents each row
    represents. `by` lists additional grouping columns.
    """
    return _with_idf(_aggregate_frequencies(terms, weight, by), n_docs, by)


def corpus_idf(comments: DataFrame) -> DataFrame:
    """Compute the `idf_table` of the comments, counting the documents in the same pass."""
    frequencies = materialize(
        _aggregate_frequencies(explode_terms_with_doc_marker(to_documents(comments)))
    )
    n_docs = (
        frequencies.filter(F.isnull("token")).agg(F.sum("doc_freq")).first()[0] or 0
    )
    return _with_idf(frequencies.dropna(subset="token"), n_docs)


def _aggregate_frequencies(
    terms: DataFrame, weight: str | None = None, by: Sequence[str] = ()
) -> DataFrame:
    doc_freq = F.sum(weight) if weight else F.count("*")
    aggregates = F.sum("term_count").alias("occurrences"), doc_freq.alias("doc_freq")
    return terms.groupBy(*by, "token").agg(*aggregates)


def _with_idf(frequencies: DataFrame, n_docs: int, by: Sequence[str] = ()) -> DataFrame:
    return frequencies.select(
        *by,
        "token",
        F.lit(n_docs).cast("bigint").alias("n_docs"),
        "occurrences",
        "doc_freq",
        inverse_frequency(n_docs, "doc_freq").alias("idf"),
        inverse_frequency(n_docs, "occurrences").alias("idf_by_occurrence"),
    )


def tfidf_matrix(documents: DataFrame) -> DataFrame:
    """Return the sparse TF-IDF matrix as rows of (id, token, tf, idf, tfidf)."""
    terms = explode_terms(documents, "id")
    idfs = idf_table(terms, documents.count()).select("token", "doc_freq", "idf")
    return lookup_join(terms, idfs, ["token"], demand="doc_freq").select(
        "id", "token", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")
    )


def document_tfidf(documents: DataFrame) -> DataFrame:
    """Return each document's length and total TF-IDF weight, which is 0 if it has no tokens."""
    sums = (
        tfidf_matrix(documents)
        .groupBy("id")
        .agg(stable_sum(F.col("tfidf")).alias("total"))
    )
    return documents.join(sums, "id", "left").select(
        "id", "doc_length", F.zeroifnull("total").alias("tfidf_sum")
    )


def top_terms_per_document(documents: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the `top_n` tokens with the highest TF-IDF weight in each document."""
    order_by = [F.round("tfidf", RANK_DECIMALS).desc(), "token"]
    ranked = top_per_group(tfidf_matrix(documents), "id", order_by, top_n)
    return ranked.select("id", "rank", "token", "tfidf")


def top_terms_per_category(documents: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` tokens with the highest mean TF-IDF weight in each subreddit.

    A token's IDF is the same in every document, so term frequencies are pre-aggregated per
    subreddit before the join to the vocabulary. The vocabulary and the subreddit sizes are derived
    from the same aggregates, so the documents are scanned once.
    """
    # Every document has a null marker token, so its frequency is the subreddit's document count.
    terms = explode_terms(
        documents.withColumn("terms", terms_with_doc_marker()),
        "subreddit",
        wordless=True,
    )
    is_marker = F.isnull("token")
    term_stats = terms.groupBy("subreddit", "token").agg(
        F.count("*").alias("n_comments"),
        F.sum("term_count").alias("term_count"),
        F.sum("tf").alias("tf"),
    )
    term_stats, metrics = store_with_metrics(
        materialize, term_stats, n_docs=F.sum(F.when(is_marker, F.col("n_comments")))
    )

    # Aggregate tokens across all subreddits, but keep marker rows grouped by subreddit.
    pooled = term_stats.withColumn("subreddit", F.when(is_marker, F.col("subreddit")))
    frequencies = idf_table(
        pooled, metrics.n_docs or 0, weight="n_comments", by=["subreddit"]
    )
    frequencies = frequencies.select("subreddit", "token", "doc_freq", "idf")
    frequencies, idf_stats = store_with_metrics(
        materialize,
        frequencies,
        **table_stats_aggregates(frequencies.drop("subreddit"), "doc_freq"),
    )
    idfs = frequencies.filter(~is_marker).drop("subreddit")
    sizes = frequencies.filter(is_marker).select(
        "subreddit", F.col("doc_freq").alias("size")
    )
    sizes, size_stats = materialize_with_stats(sizes, demand="size")

    with_sizes = lookup_join(
        term_stats.filter(~is_marker),
        sizes,
        ["subreddit"],
        demand="size",
        totals=size_stats,
    )
    weights = lookup_join(
        with_sizes, idfs, ["token"], demand="doc_freq", totals=idf_stats
    ).withColumn("mean_tfidf", F.col("tf") * F.col("idf") / F.col("size"))
    order_by = [F.round("mean_tfidf", RANK_DECIMALS).desc(), "token"]
    ranked = top_per_group(weights, "subreddit", order_by, top_n)
    return ranked.select("subreddit", "rank", "token", "n_comments", "mean_tfidf")


def inverted_index(documents: DataFrame, block_size: int = 1000) -> DataFrame:
    """Build each token's posting list (sorted ids, one per occurrence) in blocks of `block_size`.

    A single range sort on (token, id) distributes even the most frequent token's list across many
    tasks. A posting's offset in its list is its global position minus the token's start position.
    Repeated occurrences in a comment stay run-length encoded until the blocks are assembled.
    """
    terms = explode_terms(documents, "id").select("token", "id", "term_count")
    postings = with_global_position(terms, ["token", "id"], weight="term_count")
    token_spans = postings.groupBy("token").agg(
        F.min("position").alias("start"), F.sum("term_count").alias("occurrences")
    )
    run_start = F.col("position") - F.col("start")
    block = F.col("block")
    run_end = run_start + F.col("term_count")
    blocks = F.sequence(
        F.floor(run_start / block_size), F.floor((run_end - 1) / block_size)
    )
    n_in_block = F.least(run_end, (block + 1) * block_size) - F.greatest(
        run_start, block * block_size
    )
    expanded = F.transform(
        F.sort_array("runs"), lambda run: F.array_repeat(run["id"], run["n"])
    )
    return (
        lookup_join(postings, token_spans, ["token"], demand="occurrences")
        .withColumn("block", F.explode(blocks))
        .groupBy("token", "block", "occurrences")
        .agg(
            F.collect_list(F.struct("id", n_in_block.cast("int").alias("n"))).alias(
                "runs"
            )
        )
        .select("token", "block", F.flatten(expanded).alias("ids"), "occurrences")
    )
