"""Check that sketch estimates are within their error bounds of the exact values."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyword.operators.sketches import feature_bins, frequent_words, score_quantiles
from tallyword.plans import sketches
from tallyword.plans.features import FEATURE_TABLE_SQL
from tests.comparing import collect_by_key, run_sql
from tests.made_up import split_words


@pytest.fixture(params=["odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_archive(data_dir):
    return run_sql("SELECT * FROM scored_comments", data_dir)


def assert_near_quantile(estimate, values, quantile):
    values, n = np.asarray(values), len(values)
    is_equal = np.isclose(values, estimate, rtol=1e-9, atol=1e-10)
    n_below = np.sum((values < estimate) & ~is_equal)
    assert is_equal.any()
    assert n_below <= (quantile + 0.002) * n + 1
    assert n_below + is_equal.sum() >= (quantile - 0.002) * n - 1


def assert_frequent_words(result, counts):
    total = counts.total()
    estimates = collect_by_key(result, "token")
    assert {word for word, n in counts.items() if n >= 0.001 * total} <= set(estimates)
    for word, row in estimates.items():
        assert row.total_occurrences == total
        assert counts[word] >= 0.0005 * total
        assert abs(row.approx_occurrences - counts[word]) <= 0.0002 * total


def test_vocabulary_sizes(spark, data_dir):
    n_rows, vocabularies = Counter(), defaultdict(set)
    for row in load_archive(data_dir).to_pylist():
        year = row["date"] and str(row["date"].year)
        for group in (("all", ""), ("year", year), ("subreddit", row["subreddit"])):
            if group[1] is not None:
                n_rows[group] += 1
                vocabularies[group].update(split_words(row["text"]))
    result = collect_by_key(
        sketches.approx_vocabulary_size(spark, data_dir), "scope", "name"
    )
    assert {group: row.n_rows for group, row in result.items()} == n_rows
    for group, words in vocabularies.items():
        tolerance = max(3, 0.05 * len(words)) if words else 0
        assert abs(result[group].approx_words - len(words)) <= tolerance


def test_frequent_words(spark, data_dir):
    counts = Counter(
        w
        for text in load_archive(data_dir)["text"].to_pylist()
        for w in split_words(text)
    )
    assert_frequent_words(sketches.approx_frequent_words(spark, data_dir), counts)


def test_frequent_words_when_vocabulary_exceeds_sketch_capacity(spark, many_partitions):
    n, id_col = 400_000, F.col("id")
    word = F.when(id_col % 999 < 50, id_col % 999).otherwise(id_col + n)
    texts = spark.range(n, numPartitions=3).select(word.cast("string").alias("text"))
    counts = Counter(str(k % 999 if k % 999 < 50 else k + n) for k in range(n))
    assert_frequent_words(frequent_words(texts), counts)


def test_score_quantiles(spark, data_dir):
    groups = (
        load_archive(data_dir)
        .to_pandas()
        .dropna(subset="score")
        .groupby("subreddit")
        .score
    )
    result = collect_by_key(
        sketches.approx_score_quantiles(spark, data_dir), "subreddit"
    )
    assert set(result) == set(groups.groups)
    for name, scores in groups:
        row = result[name]
        assert row[1:4] == (len(scores), pytest.approx(scores.mean()), scores.max())
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert_near_quantile(estimate, scores, quantile)


def test_score_quantiles_for_large_subreddit(spark):
    n = 300_007
    df = spark.range(n).selectExpr("'pets' AS subreddit", f"id * 7919 % {n} AS score")
    row = score_quantiles(df).first()
    for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
        assert_near_quantile(estimate, np.arange(n), quantile)


def test_feature_bins_when_rows_exceed_sketch_capacity(spark):
    n = 300_007
    df = spark.range(n).selectExpr(f"double(id * 7919 % {n}) AS x")
    for row in feature_bins(df, ["x"], 32).collect():
        assert_near_quantile(row.threshold, np.arange(n), row.edge / 32)


def test_feature_bins(spark, data_dir):
    train = run_sql(FEATURE_TABLE_SQL, data_dir).to_pandas().query("split == 'train'")
    result = collect_by_key(
        sketches.approx_feature_bins(spark, data_dir), "feature", "edge"
    )
    names = ("tfidf_sum", "score_feature", "language_score", "token_count")
    assert set(result) == {(name, edge) for name in names for edge in range(1, 32)}
    for (name, edge), row in result.items():
        assert row.n_rows == len(train)
        assert_near_quantile(row.threshold, train[name], edge / 32)


def test_sketches_on_empty_tables(spark, empty_dir):
    sizes = sketches.approx_vocabulary_size(spark, empty_dir).collect()
    assert [tuple(row) for row in sizes] == [("all", "", 0, 0)]
    assert sketches.approx_frequent_words(spark, empty_dir).collect() == []
    assert sketches.approx_score_quantiles(spark, empty_dir).collect() == []
    assert sketches.approx_feature_bins(spark, empty_dir).collect() == []
