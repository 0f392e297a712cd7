"""Tests for additive paragraph fingerprints: order invariance, updates and similarity."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyword.llm import fingerprints
from tallyword.llm.fingerprints import (
    fingerprint,
    fingerprint_similarity,
    with_fingerprints,
)
from tests.comparing import physical_plan
from tests.llm.made_up import generate_prose


def evaluate(spark, *columns):
    return spark.range(1).select(*columns).first()


def of(text):
    return fingerprint(F.lit(text).cast("string"))


def test_fingerprints_match_iff_paragraph_multisets_match(odd_docs, odd_rows):
    result = with_fingerprints(odd_docs)
    assert sorted(result.columns) == sorted(odd_docs.columns)
    rows = result.select("text", "fingerprint").collect()
    multisets = [
        frozenset(Counter(filter(None, (t or "").split("\n"))).items()) for t, _ in rows
    ]
    vectors = [tuple(row.fingerprint) for row in rows]
    assert len(rows) == len(odd_rows)
    assert len(set(zip(multisets, vectors))) == len(set(multisets)) == len(set(vectors))


def test_fingerprint_ignores_order_but_counts_duplicates(spark):
    texts = ("a\nb\nc", "c\n\na\nb\n", "a\nb\nc\nc", None)
    original, shuffled, duplicated, empty = evaluate(spark, *map(of, texts))
    assert original == shuffled != duplicated
    assert empty == [0] * fingerprints.NUM_LANES


def test_incremental_update_matches_recomputed_fingerprint(spark):
    stored = fingerprints.from_hex(
        fingerprints.to_hex(of("keep\ndrop\ndrop\nkeep too"))
    )
    after_delete = fingerprints.delete_paragraphs(stored, F.lit("drop"))
    updated = fingerprints.insert_paragraphs(after_delete, F.lit("new\nnewer"))
    assert evaluate(spark, updated == of("new\nkeep\ndrop\nnewer\nkeep too"))[0]


def test_lane_overflow_wraps_and_is_reversible(spark):
    max_lanes = F.array_repeat(F.lit(2**31 - 1).cast("bigint"), fingerprints.NUM_LANES)
    overflowed = fingerprints.insert_paragraphs(max_lanes, F.lit("more"))
    wrapped, restored = evaluate(
        spark, overflowed, fingerprints.delete_paragraphs(overflowed, F.lit("more"))
    )
    assert -(2**31) <= min(wrapped) < 0 < max(wrapped) < 2**31
    assert set(restored) == {2**31 - 1}


def test_similarity_approximates_paragraph_overlap(spark):
    rng = random.Random(1)
    lines = [generate_prose(rng, 9) for _ in range(80)]
    texts = ["\n".join(lines[offset : offset + 40]) for offset in (0, 4, 20, 40)]
    scores = evaluate(
        spark, *(fingerprint_similarity(of(texts[0]), of(text)) for text in texts)
    )
    assert scores[0] == 1 and list(scores) == pytest.approx([1, 0.9, 0.5, 0], abs=0.2)
    assert evaluate(
        spark,
        fingerprint_similarity(of(None), of("")),
        fingerprint_similarity(of(""), of("a")),
    ) == (1, 0)


def test_plan_has_no_python_udf_or_shuffle(odd_docs, no_docs):
    plan = physical_plan(with_fingerprints(odd_docs))
    assert not [name for name in ("Python", "Arrow", "Exchange") if name in plan]
    assert with_fingerprints(no_docs).collect() == []
