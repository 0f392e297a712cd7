"""Tests for top terms per subreddit: file scan counts and edge-case documents."""

import math

import pytest

from tallyword.operators.documents import stage_terms
from tallyword.operators.tfidf import top_terms_per_category
from tallyword.plans.data_folder import DataFolder
from tests import made_up
from tests.comparing import (
    collect_by_key,
    physical_plan,
    recorded_probes,
    recorded_steps,
)
from tests.made_up import make_comment


def test_terms_are_scanned_once_when_broadcast_budget_is_exceeded(
    spark, odd_dir, tight_budget
):
    documents = DataFolder(spark, odd_dir).documents("subreddit")
    with recorded_steps() as steps:
        steps.append(top_terms_per_category(documents))
    plan_lines = (line for step in steps for line in physical_plan(step).splitlines())
    assert sum("FileScan" in line and "terms#" in line for line in plan_lines) == 1


def test_sizes_and_totals_require_no_extra_scan(spark, odd_dir):
    documents = DataFolder(spark, odd_dir).documents("subreddit")
    with recorded_steps() as steps, recorded_probes() as probes:
        steps.append(top_terms_per_category(documents))
    assert sum(physical_plan(step).count("FileScan") for step in steps) == 1
    assert not probes


@pytest.mark.parametrize("texts", [[], [None, "", "?!"]])
def test_comments_without_words_produce_no_terms(spark, texts):
    # Synthetic test comments.
    rows = [make_comment(None, text, subreddit=None) for text in texts]
    assert (
        top_terms_per_category(stage_terms(made_up.create_df(spark, rows))).collect()
        == []
    )


def test_counts_include_null_subreddits_wordless_comments_and_duplicates(spark):
    # Synthetic test comments.
    rows = [
        *[make_comment("twice", "cat cat dog")] * 2,
        make_comment("silent", None),
        make_comment(None, "cat", subreddit=None),
        make_comment("alone", "?!", subreddit="quiet"),
    ]
    top_terms = top_terms_per_category(stage_terms(made_up.create_df(spark, rows)))
    assert {
        key: row[2:]
        for key, row in collect_by_key(top_terms, "subreddit", "rank").items()
    } == {
        ("pets", 1): ("cat", 2, pytest.approx(4 / 9 * math.log(5 / 3))),
        ("pets", 2): ("dog", 2, pytest.approx(2 / 9 * math.log(5 / 2))),
        (None, 1): ("cat", 1, pytest.approx(math.log(5 / 3))),
    }
