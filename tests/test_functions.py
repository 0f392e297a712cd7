"""Tests for column expressions against known values and Python reference implementations."""

import math
import random
from collections import Counter
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyword.functions import hashing, numeric, text
from tallyword.functions.dates import parse_posting_time
from tests import made_up


def evaluate(spark, function, values, data_type="string"):
    df = made_up.create_df(
        spark, [{"value": value} for value in values], {"value": data_type}
    )
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def test_words_strips_special_characters_without_splitting_tokens(spark):
    texts = [
        "Don't re-read, 2x!",
        "Don't  stop\ncafé",
        "a\x0bb\x1cc\u00a0d",
        "日本語",
        "",
        None,
    ]
    expected = [
        ["Dont", "reread", "2x"],
        ["Dont", "stop", "caf"],
        ["a", "bcd"],
        [],
        [],
        [],
    ]
    assert evaluate(spark, text.words, texts) == expected


def test_whole_text_always_returns_one_token(spark):
    texts = ["Don't  stop\ncafé", None, "null", "", "日本語"]
    expected = [["Dontstopcaf"], ["null"], ["null"], [""], [""]]
    assert evaluate(spark, text.whole_text, texts) == expected


def test_unicode_words_uses_default_case_mapping(spark):
    texts = ["ΟΔΟΣ Σ", "İI", "Café\u00a0cafe\u0301", "МИР, мир²\u200b!", None]
    expected = [["οδος", "σ"], ["i\u0307i"], ["café", "cafe\u0301"], ["мир", "мир"], []]
    assert evaluate(spark, text.unicode_words, texts) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab \t\n.é"), min_size=30, max_size=60))
def test_term_counts_match_python_counter(spark, texts):
    term_counts = evaluate(
        spark, lambda value: text.count_terms(text.words(value)), texts
    )
    for terms, source in zip(term_counts, texts, strict=True):
        assert [tuple(term) for term in terms] == sorted(
            Counter(made_up.split_words(source)).items()
        )


def test_count_terms_does_not_truncate_long_text(spark):
    long_text = " ".join(f"w{k % 50_000}" for k in range(200_000))
    df = made_up.create_df(
        spark, [{"text": long_text}], {"text": "string"}
    ).repartition(1)
    terms_df = df.select(text.count_terms(text.words(F.col("text"))).alias("terms"))
    counts = terms_df.select(F.inline("terms")).groupBy("term_count").count().collect()
    assert [tuple(row) for row in counts] == [(4, 50_000)]


def test_posting_times_are_parsed_strictly_to_utc(spark):
    valid_timestamps = {
        "2024-07-03": datetime(2024, 7, 3),
        "2024-02-29": datetime(2024, 2, 29),
        "2024-01-01T23:30:00-05:00": datetime(2024, 1, 2, 4, 30),
        "2024-01-01 00:10:00+00:30": datetime(2023, 12, 31, 23, 40),
        "2024-01-01T00:10:00-00:30": datetime(2024, 1, 1, 0, 40),
        "2024-07-03T18:20:05+18:00": datetime(2024, 7, 3, 0, 20, 5),
        "2024-07-03T18:20:05.123456Z": datetime(2024, 7, 3, 18, 20, 5, 123456),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    parsed = evaluate(spark, parse_posting_time, made_up.EDGE_CASE_DATES)
    assert parsed == [
        valid_timestamps.get(date_str) for date_str in made_up.EDGE_CASE_DATES
    ]


def test_split_and_fold_match_md5_reference(spark):
    ids = made_up.EDGE_CASE_IDS + [f"c{k}" for k in range(200)]
    expected = ["train" if made_up.in_training(id) else "test" for id in ids]
    assert evaluate(spark, hashing.stable_split, ids) == expected
    assert evaluate(spark, hashing.stable_fold, ids) == [
        made_up.expected_fold(id) for id in ids
    ]


def test_random_split_samples_expected_fraction_and_depends_on_seed(spark):
    n, key = 100_000, F.col("id").cast("string")
    first, second = (
        hashing.random_split(key, seed=seed) == "test" for seed in (435, 1)
    )
    n_test, n_overlap = (
        spark.range(n).agg(F.count_if(first), F.count_if(first & second)).first()
    )
    assert abs(n_test - 0.2 * n) < 2 * math.sqrt(n)
    assert abs(n_overlap - 0.04 * n) < math.sqrt(n)


def test_stable_sum_is_accurate_and_order_independent(spark):
    rng = random.Random(0)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-6, 5) for _ in range(2_000)]
    sums = set()
    for n_partitions in (1, 3, 7):
        rng.shuffle(values)
        df = made_up.create_df(spark, [{"x": x} for x in values], {"x": "double"})
        sums.add(
            df.repartition(n_partitions).agg(numeric.stable_sum(F.col("x"))).first()[0]
        )
    assert len(sums) == 1
    assert sums.pop() == pytest.approx(math.fsum(values), rel=1e-15)


def test_is_finite_rejects_null_nan_and_infinity(spark):
    values = [0.0, -1e308, None, math.nan, math.inf, -math.inf]
    assert (
        evaluate(spark, numeric.is_finite, values, "double") == [True] * 2 + [False] * 4
    )
