"""Tests for point-in-time word scores: scan counts and edge-case documents."""

from datetime import timedelta

import pytest

from tallyword.operators.documents import stage_terms
from tallyword.operators.lexicon import point_in_time_scores
from tallyword.operators.lookup import materialize_with_stats
from tallyword.plans.word_scores import point_in_time_word_score
from tests import made_up
from tests.comparing import collect_by_key, physical_plan, recorded_probes
from tests.made_up import JULY_START, make_comment


def test_large_history_is_joined_in_one_pass(spark, odd_dir, tight_budget):
    plan = physical_plan(point_in_time_word_score(spark, odd_dir))
    assert plan.count("FileScan") == plan.count("BroadcastExchange") == 1


def test_history_is_not_rescanned_for_size_stats(spark, odd_dir):
    with recorded_probes() as probes:
        point_in_time_word_score(spark, odd_dir)
    assert not probes


@pytest.mark.parametrize(("n_rows", "expected"), [(5, (80, 10)), (0, (None, None))])
def test_stats_are_collected_exactly_once_during_materialization(
    spark, n_rows, expected
):
    df, stats = materialize_with_stats(spark.range(n_rows), demand="id")
    assert (df.count(), stats) == (n_rows, expected)


def test_empty_input_returns_no_scores(spark, empty_dir):
    assert point_in_time_word_score(spark, empty_dir).collect() == []


@pytest.mark.parametrize("fits_budget", [True, False])
def test_handles_nulls_and_duplicate_ids(spark, request, fits_budget):
    if not fits_budget:
        request.getfixturevalue("tight_budget")
    next_day = JULY_START + timedelta(days=1)
    # Synthetic test data.
    rows = [
        make_comment("undated", "cat", 8, date=None),
        *(make_comment(f"c{k}", f"cat dog rare{k}", 2) for k in range(29)),
        *[make_comment("twice", "cat rare1", date=next_day)] * 2,
        make_comment(None, "dog rare2 new", date=next_day, token_count=None),
        make_comment("silent", None, date=next_day),
    ]
    scores = collect_by_key(
        point_in_time_scores(stage_terms(made_up.create_df(spark, rows))), "id"
    )
    assert {id: row[1:] for id, row in scores.items()} == {
        "undated": (0, 0, 0),
        **{f"c{k}": (1, 8, 4) for k in range(29)},
        "twice": pytest.approx((4, 8.4, 4.2)),
        None: (2, 4, 0),
        "silent": (0, 0, 0),
    }
