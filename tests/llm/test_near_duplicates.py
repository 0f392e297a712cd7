"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyword.llm import queries
from tallyword.llm.components import connected_components
from tallyword.llm.minhash import MinHash
from tallyword.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tallyword.session import create_small_df
from tests.comparing import (
    assert_same_rows,
    recorded_steps,
    run_sql,
    count_shuffled_rows,
)
from tests.llm.made_up import (
    make_document,
    replace_random_words,
    create_df,
    generate_prose,
    with_conflicting_columns,
)
from tests.test_executor_loss import simulate_executor_loss


def get_shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, bool(words)))}


def brute_force_groups(rows, threshold_pct):
    """Return each row's shingle set and its group of row indices, using pairwise Jaccard similarity."""
    shingles = [get_shingles(row["text"]) for row in rows]
    group_by_index = {k: {k} for k in range(len(rows))}
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            merged = group_by_index[a] | group_by_index[b]
            group_by_index.update(dict.fromkeys(merged, merged))
    return shingles, group_by_index


def expected_rows(rows, threshold_pct):
    shingles, group_by_index = brute_force_groups(rows, threshold_pct)
    expected = Counter()
    for k, row in enumerate(rows):
        min_doc_id = min(
            {rows[member]["doc_id"] for member in group_by_index[k]} - {None},
            default=None,
        )
        expected[
            row["doc_id"], len(shingles[k]), min_doc_id, row["doc_id"] == min_doc_id
        ] += 1
    return expected


def make_edge_cases():
    """Build near-threshold duplicates, an edit chain, many exact duplicates, and a pair at exactly 85%."""
    rng = random.Random(3)
    original = generate_prose(rng, 130)
    edit_chain = [generate_prose(rng, 130)]
    for _ in range(12):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    words = [f"w{k}" for k in range(25)]
    texts = [
        replace_random_words(rng, original, rng.randint(1, 3)) for _ in range(70)
    ] + edit_chain
    texts += [generate_prose(rng, 40)] * 60 + [
        " ".join(words[:n]) for n in (18, 21, 24)
    ]
    texts += ["Short TEXT É", "short\ttext É", "short text é", "text short É"]
    ids = rng.sample(range(1_000, 9_000), len(texts))
    return [make_document(doc_id, text) for doc_id, text in zip([None, *ids], texts)]


def test_groups_are_exact_when_split_into_blocks(spark, odd_rows, tight_budget):
    rows = make_edge_cases() + odd_rows
    docs = with_conflicting_columns(create_df(spark, rows))
    result = find_near_duplicate_groups(docs, MinHash(threshold=0.85), block_size=8)
    assert Counter(map(tuple, result.collect())) == expected_rows(rows, 85)
    simulate_executor_loss(spark)
    assert Counter(map(tuple, result.collect())) == expected_rows(rows, 85)


def test_finds_near_duplicates_among_texts_sharing_a_template(spark):
    rng = random.Random(4)
    template = generate_prose(rng, 200)
    texts = [
        f"{template} {generate_prose(rng, rng.randint(30, 45))}" for _ in range(120)
    ]
    texts += [replace_random_words(rng, text, 1) for text in texts[:5]] + [
        f"{template} {generate_prose(rng, 3)}"
    ]
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    with recorded_steps() as steps:
        result = find_near_duplicate_groups(
            create_df(spark, rows), MinHash(threshold=0.85), block_size=4
        )
    assert Counter(map(tuple, result.collect())) == expected_rows(rows, 85)
    assert any("in_cover" in step.columns for step in steps)


def test_skewed_duplicates_and_empty_texts_are_labelled_without_shuffle(
    spark, tight_budget
):
    rng = random.Random(6)
    texts = (
        [generate_prose(rng, 20)] * 500
        + [None, ""] * 250
        + [generate_prose(rng, 20) for _ in range(30)] * 2
    )
    rows = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    result = find_near_duplicate_groups(create_df(spark, rows))
    expected = {k: texts.index(text) if text else k for k, text in enumerate(texts)}
    assert {row.doc_id: row.component_id for row in result.collect()} == expected
    assert 0 < count_shuffled_rows(result) < 100


def test_deduplication_keeps_one_row_per_group(odd_docs, odd_rows):
    deduplicated = drop_near_duplicates(odd_docs)
    assert deduplicated.columns == odd_docs.columns
    groups = set(map(frozenset, brute_force_groups(odd_rows, 80)[1].values()))
    expected_ids = [
        min({odd_rows[k]["doc_id"] for k in group} - {None}, default=None)
        for group in groups
    ]
    assert Counter(
        row.doc_id for row in deduplicated.select("doc_id").collect()
    ) == Counter(expected_ids)


def test_sample_document_groups_match_sql(spark, medium_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_GROUPS_SQL, medium_dir)
    assert_same_rows(queries.near_duplicates(spark, medium_dir), expected)


def test_empty_input_returns_no_groups(no_docs):
    assert find_near_duplicate_groups(no_docs).collect() == []


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
@pytest.mark.parametrize("shift", [0, 10, 50, 100])
def test_estimates_are_corrected_for_chance_collisions(bits, shift):
    minhash, estimates = MinHash(bits=bits), []
    for pair in range(20):
        texts = [
            " ".join(f"{pair}w{k + offset}" for k in range(104))
            for offset in (0, shift)
        ]
        _, signatures = minhash.sketch(*minhash.shingle_sets(pa.array(texts)))
        assert signatures[0].nbytes * 8 == minhash.n_minima * bits
        estimates.append(
            minhash.estimates([signature.tobytes() for signature in signatures])[0, 1]
        )
    assert np.mean(estimates) == pytest.approx((100 - shift) / (100 + shift), abs=0.035)


def test_pairs_exactly_at_the_threshold_are_not_missed():
    minhash = MinHash(threshold=0.85)
    texts = [
        " ".join(f"{pair}w{k}" for k in range(n))
        for pair in range(3_000)
        for n in (21, 24)
    ]
    bands, signatures = minhash.sketch(*minhash.shingle_sets(pa.array(texts)))
    assert (bands[::2] == bands[1::2]).any(axis=1).all()
    pairs = zip(signatures[::2], signatures[1::2])
    assert all(
        minhash.may_match([left.tobytes(), right.tobytes()]).all()
        for left, right in pairs
    )


def test_connected_components_of_path_and_star_graphs(spark, tight_budget):
    path = random.Random(0).sample(range(40), 40)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, leaf) for leaf in range(100, 160)] * 2
    actual = connected_components(
        create_small_df(spark, edges, "high bigint, low bigint")
    ).collect()
    expected = [(node, 0) for node in range(40)] + [
        (n, 100) for n in [*range(100, 160), 999]
    ]
    assert sorted(actual) == expected
