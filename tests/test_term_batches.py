"""Check that map-side term aggregation gives the same results with far fewer intermediate rows."""

from collections import Counter

import pytest

from tallyword.models.score_model import build_examples
from tallyword.operators import term_batches
from tallyword.operators.documents import stage_documents
from tallyword.operators.lookup import (
    BROADCAST_LIMIT_SETTING,
    hot_key_rule,
    widest_hot_key_rule,
)
from tallyword.session import default_setting
from tallyword.settings import NUM_FOLDS
from tests import made_up
from tests.comparing import (
    collect_by_key,
    physical_plan,
    recorded_steps,
    count_shuffled_rows,
)

SCORED_TEXTS_SCHEMA = {"text": "string", "score": "bigint", "fold": "bigint"}


@pytest.fixture(scope="module")
def comments(spark):
    """Return synthetic comments with common and rare words, plus some with no words."""
    texts = [f" all\tall w{k % 7}\x0bv{k % 31}\r\n\x0conly{k}, é " for k in range(150)]
    texts += [None, "", "?!"]
    rows = [
        made_up.make_comment(f"c{k}", text, k * k % 97 - 20)
        for k, text in enumerate(texts)
    ]
    return made_up.create_df(spark, rows)


def vectors(examples):
    return dict(examples.select("id", "features").collect())


def test_features_do_not_explode_tokens(comments):
    with recorded_steps() as steps:
        steps.append(build_examples(comments).examples)
    plans = "".join(map(physical_plan, steps))
    assert "Generate" not in plans and "lambdafunction" not in plans


def test_fold_totals_match_python_counter(spark, monkeypatch):
    monkeypatch.setattr(term_batches, "BATCH_BYTES", 100)
    texts = [None, " ", "a a\nb", "b c ", "c" * 500] * 9
    folds = [None, *range(NUM_FOLDS)]
    rows = [
        {"text": text, "score": 2**53 - k, "fold": folds[k % len(folds)]}
        for k, text in enumerate(texts)
    ]
    expected = Counter()
    for row in rows:
        for word, count in Counter(made_up.split_words(row["text"])).items():
            expected[word, "demand"] += 1
            if row["fold"] is not None:
                expected[word, "doc_freq"] += 1
                expected[word, f"uses_{row['fold']}"] += count
                expected[word, f"total_{row['fold']}"] += count * row["score"]
    totals = term_batches.totals_by_fold(
        stage_documents(made_up.create_df(spark, rows, SCORED_TEXTS_SCHEMA))
    )
    by_token = collect_by_key(totals, "token")
    actual = {
        (word, name): by_token[word][name]
        for word in by_token
        for name in totals.columns[1:]
    }
    assert Counter(actual) == expected


def test_fold_totals_raise_on_int64_overflow(spark):
    df = made_up.create_df(
        spark, [{"text": "a a", "score": 2**62, "fold": 0}], SCORED_TEXTS_SCHEMA
    )
    with pytest.raises(Exception, match="doesn't fit in 64 bits"):
        term_batches.totals_by_fold(stage_documents(df)).collect()


@pytest.mark.parametrize("budget", [1, 3_000])
def test_features_are_independent_of_batch_size_and_hot_keys(
    spark, comments, budget, monkeypatch
):
    expected = vectors(build_examples(comments).examples)
    monkeypatch.setattr(term_batches, "BATCH_BYTES", 1_000)
    with default_setting(spark, BROADCAST_LIMIT_SETTING, str(budget)):
        assert vectors(build_examples(comments).examples) == expected


def test_comments_without_rare_words_are_not_shuffled(spark, tight_budget):
    texts = ["all of us"] * 400 + [None] * 80 + [f"all only{k}" for k in range(20)]
    rows = [made_up.make_comment(f"c{k}", text, k % 9) for k, text in enumerate(texts)]
    examples = build_examples(made_up.create_df(spark, rows)).examples
    assert sorted(row.id for row in examples.collect()) == sorted(
        row["id"] for row in rows
    )
    # Each rare word shuffles three rows: its weight, its term and its comment's partial sums.
    assert count_shuffled_rows(examples) <= 3 * 20


def test_new_comments_are_scanned_only_twice_above_broadcast_limit(
    comments, tight_budget
):
    fitted = build_examples(comments)
    with recorded_steps() as steps:
        steps.append(fitted.featurizer.transform(comments))
    plan_lines = (line for step in steps for line in physical_plan(step).splitlines())
    assert (
        sum("FileScan" in line and "spaced_tokens#" in line for line in plan_lines) == 2
    )
    actual = vectors(steps[-1])
    expected = vectors(fitted.examples.filter("split = 'test'"))
    assert expected and {id: actual[id] for id in expected} == expected


def test_most_frequent_words_fill_broadcast_limit(spark, tight_budget):
    words = spark.range(1, 2_000).selectExpr("id", "100000 div id AS demand")
    hot_keys, widest_hot_keys = (
        {row.id for row in words.filter(rule(words, "demand")).collect()}
        for rule in (hot_key_rule, widest_hot_key_rule)
    )
    assert hot_keys < widest_hot_keys == set(range(1, len(widest_hot_keys) + 1))
    assert tight_budget / 2 < 24 * len(widest_hot_keys) <= tight_budget
    assert widest_hot_key_rule(words.filter("id < 40"), "demand") is None
