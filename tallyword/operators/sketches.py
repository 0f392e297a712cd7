"""Single-pass approximate reports using mergeable sketches of fixed size per group and task.

A large group produces one sketch per task. These are merged in two stages, through
`MERGE_GROUPS` intermediate sketches, so that no single task has to receive them all.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyword.functions.text import words
from tallyword.operators.documents import explode_tokens
from tallyword.session import default_setting
from tallyword.sources.scratch import materialize

# 2^14 HyperLogLog registers give distinct counts with a standard error of 0.8%.
DISTINCT_LOG_REGISTERS = 14
# A KLL sketch of this size has a normalized rank error within 0.07% at 99% confidence.
QUANTILE_SKETCH_SIZE = 4096
# A frequent word's count error is at most 3.5 / MAX_TRACKED_WORDS (0.015%) of all occurrences.
MAX_TRACKED_WORDS = 24_000
MERGE_GROUPS = 128

AGG_FALLBACK_THRESHOLD_SETTING = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)


def _group_for_partial_agg(df: DataFrame, *keys: str) -> GroupedData:
    salted = df.withColumn("merge_group", F.spark_partition_id() % MERGE_GROUPS)
    return salted.groupBy(*keys, "merge_group")


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def vocabulary_sizes(comments: DataFrame) -> DataFrame:
    """Return row counts and approximate distinct word counts overall, per year and per subreddit.

    Words are sketched once per (subreddit, year); the three scopes are unions of those sketches.
    """
    spark = comments.sparkSession
    tokens = comments.select(
        "subreddit",
        F.year("date").cast("string").alias("year"),
        F.posexplode_outer(words(F.col("text"))).alias("pos", "token"),
    )
    # By default a task with over 128 sketches falls back to sort-based aggregation. These sketches
    # start small and grow as words are added, so a task's input size bounds their total size.
    with default_setting(spark, AGG_FALLBACK_THRESHOLD_SETTING, "200000"):
        partial = materialize(
            _group_for_partial_agg(tokens, "subreddit", "year").agg(
                F.count_if(F.zeroifnull("pos") == 0).alias("n_rows"),
                F.hll_sketch_agg("token", DISTINCT_LOG_REGISTERS).alias("sketch"),
            )
        )
    scope_map = F.create_map(
        F.lit("all"), F.lit(""), F.lit("year"), "year", F.lit("subreddit"), "subreddit"
    )
    scoped = partial.select(
        F.explode(scope_map).alias("scope", "name"), "n_rows", "sketch"
    )
    # Emit the overall row even when the input is empty.
    overall = spark.sql("SELECT 'all' AS scope, '' AS name, 0L AS n_rows")
    approx_words = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        scoped.dropna(subset="name")
        .unionByName(overall, allowMissingColumns=True)
        .groupBy("scope", "name")
        .agg(_sum_column("n_rows"), approx_words.alias("approx_words"))
    )


def frequent_words(comments: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return all words with at least `min_share` of occurrences, and possibly some just below."""
    count_error = 3.5 / MAX_TRACKED_WORDS
    if min_share <= 2 * count_error:
        raise ValueError(
            f"The sketch cannot resolve shares below {2 * count_error:.5f}."
        )

    def call_top_k(step: str, column: str) -> Column:
        return F.call_function(
            f"approx_top_k_{step}", F.col(column), F.lit(MAX_TRACKED_WORDS)
        )

    partial = _group_for_partial_agg(explode_tokens(comments)).agg(
        F.count("*").alias("total"), call_top_k("accumulate", "token").alias("sketch")
    )
    # Group by a constant so that empty input yields no sketch; a global aggregate would emit one.
    merged = partial.groupBy(F.lit("all")).agg(
        _sum_column("total"), call_top_k("combine", "sketch").alias("sketch")
    )
    return (
        merged.select("total", F.inline(call_top_k("estimate", "sketch")))
        .filter(F.col("count") >= (min_share - count_error) * F.col("total"))
        .select(
            F.col("item").alias("token"),
            F.col("total").alias("total_occurrences"),
            F.col("count").alias("approx_occurrences"),
        )
    )


def score_quantiles(comments: DataFrame) -> DataFrame:
    """Return the mean, maximum and approximate p50, p90 and p99 score of each subreddit."""
    scored = comments.filter(
        F.col("subreddit").isNotNull() & F.col("score").isNotNull()
    )
    partial = _group_for_partial_agg(scored, "subreddit").agg(
        F.count("*").alias("n_rows"),
        F.sum("score").alias("score_total"),
        F.max("score").alias("max_score"),
        F.kll_sketch_agg_bigint("score", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = partial.groupBy("subreddit").agg(
        _sum_column("n_rows"),
        (F.sum("score_total") / F.sum("n_rows")).alias("mean_score"),
        F.max("max_score").alias("max_score"),
        F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    percentiles = {
        f"p{percent}": F.kll_sketch_get_quantile_bigint("sketch", F.lit(percent / 100))
        for percent in (50, 90, 99)
    }
    return merged.withColumns(percentiles).drop("sketch")


def feature_bins(
    examples: DataFrame, features: Sequence[str], n_bins: int
) -> DataFrame:
    """Return the inner edges, numbered from 1, of `n_bins` equal-frequency bins per feature."""
    values = examples.unpivot([], list(features), "feature", "value")
    partial = _group_for_partial_agg(values, "feature").agg(
        F.count("*").alias("n_rows"),
        F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    merged = partial.groupBy("feature").agg(
        _sum_column("n_rows"),
        F.kll_merge_agg_double("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    probabilities = F.lit([edge / n_bins for edge in range(1, n_bins)])
    edges = F.posexplode(F.kll_sketch_get_quantile_double("sketch", probabilities))
    return merged.select("feature", "n_rows", edges.alias("place", "threshold")).select(
        "feature", (F.col("place") + 1).alias("edge"), "n_rows", "threshold"
    )
