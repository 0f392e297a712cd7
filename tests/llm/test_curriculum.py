"""Tests that curriculum mixing meets each source's target and follows its schedule."""

import random
from collections import Counter

import pytest

from tallyword.llm import queries
from tallyword.llm.curriculum import (
    Curriculum,
    mix_documents,
    plan_mix,
    linear_schedule,
)
from tests.comparing import assert_same_rows, run_sql
from tests.llm.made_up import make_document, create_df, split_words


def make_source_documents(source, n_docs, first_id, n_words=10):
    return [
        make_document(first_id + i, "w " * n_words, source=source)
        for i in range(n_docs)
    ]


def test_redistributes_excess_until_targets_are_within_limits(spark, tight_budget):
    doc_counts = {"B": 1, "a": 10, "b": 60, "é": 2, None: 27}
    rows = [
        row
        for i, pair in enumerate(doc_counts.items())
        for row in make_source_documents(*pair, 100 * i)
    ]
    plan = plan_mix(create_df(spark, rows), queries.LEVELLING_CURRICULUM).collect()
    expected = {"B": 30, "a": 300, "b": 610 / 3, "é": 60, None: 1220 / 3}
    assert {row.source: row.target for row in plan} == pytest.approx(expected)
    for source, target in expected.items():
        sampled_sizes = [row.taken for row in plan if row.source == source]
        assert abs(sum(sampled_sizes) - target) <= 5
        assert (
            max(sampled_sizes) - min(sampled_sizes) <= 10 and max(sampled_sizes) <= 30
        )


def test_positions_follow_inverse_cdf_of_schedule(spark, many_partitions):
    late_schedule = ((0, 0), (0.5, 0), (0.5, 2), (1, 2))
    schedules = {
        "rising": linear_schedule(0, 2),
        "falling": linear_schedule(4, 0),
        "late": late_schedule,
    }
    rows = [
        r
        for i, source in enumerate([*schedules, "other"])
        for r in make_source_documents(source, 50, 100 * i)
    ]
    mixed = mix_documents(create_df(spark, rows), Curriculum(named=schedules)).collect()
    assert [row.position for row in mixed] == sorted(row.position for row in mixed)
    assert Counter(row.source for row in mixed) == {
        "rising": 50,
        "falling": 100,
        "late": 50,
    }
    inverse_cdfs = {
        "rising": lambda quantile: quantile**0.5,
        "falling": lambda quantile: 1 - (1 - quantile) ** 0.5,
        "late": lambda quantile: (1 + quantile) / 2,
    }
    for source, inverse_cdf in inverse_cdfs.items():
        actual = [row.position for row in mixed if row.source == source]
        assert actual == pytest.approx(
            [inverse_cdf((i + 0.5) / len(actual)) for i in range(len(actual))]
        )


def test_plan_and_mix_are_consistent_on_edge_cases(spark, odd_docs, odd_rows):
    curriculum = Curriculum(rotation=[linear_schedule(1, 1)], share=1.5)
    plan = plan_mix(odd_docs, curriculum).collect()
    expected_sizes = Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in odd_rows
    )
    assert Counter((row.doc_id, row.size) for row in plan) == expected_sizes
    assert all(bool(row.positions) == (row.size > 0) for row in plan)

    mixed_df = mix_documents(odd_docs, curriculum)
    assert mixed_df.columns == odd_docs.columns
    expected_positions = Counter(
        (row.doc_id, position) for row in plan for position in row.positions
    )
    assert (
        Counter(map(tuple, mixed_df.select("doc_id", "position").collect()))
        == expected_positions
    )

    reordered_df = create_df(
        spark, random.Random(1).sample(odd_rows, len(odd_rows)), partitions=5
    )
    assert sorted(map(repr, plan_mix(reordered_df, curriculum).collect())) == sorted(
        map(repr, plan)
    )


def test_handles_empty_input_and_rejects_invalid_schedules(no_docs):
    assert plan_mix(no_docs, queries.LEVELLING_CURRICULUM).collect() == []
    for schedule in (linear_schedule(1, -1), ((0, 1), (0.5, 1))):
        with pytest.raises(ValueError):
            Curriculum(rotation=[schedule])


def test_sample_mix_matches_sql_and_meets_targets(spark, medium_dir):
    result = queries.curriculum_mix(spark, medium_dir).toArrow()
    expected = run_sql(queries.SOURCE_TARGETS_SQL, medium_dir)
    assert_same_rows(result.select(expected.column_names), expected)
    for _, group in result.to_pandas().groupby("source"):
        assert abs(group.taken.sum() - group.target.max()) <= group["size"].max() / 2
