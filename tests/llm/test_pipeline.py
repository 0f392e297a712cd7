"""Tests that each stage's output feeds the next and that packing matches the source mix exactly."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tallyword.sources.scratch import stage
from tests.comparing import list_scratch_entries
from tests.llm.made_up import (
    make_document,
    replace_random_words,
    create_df,
    generate_prose,
    with_conflicting_columns,
)


def test_each_stage_produces_expected_output(spark, library_ids):
    rng = random.Random(5)
    clean_texts = {k: generate_prose(rng, 150) for k in range(12)}
    # Synthetic defects: no letters, symbol noise, menu boilerplate, a duplicate and a near-duplicate.
    dirty_texts = {20: "123 456", 21: None, 22: clean_texts[0].replace(" ", "$$$ ")}
    dirty_texts |= {
        1: f"Home | Shop | Help\n{clean_texts[1]}",
        23: clean_texts[2],
        24: replace_random_words(rng, clean_texts[3], 1),
    }
    rows = [
        make_document(k, text, source=f"s{k % 2}")
        for k, text in (clean_texts | dirty_texts).items()
    ]

    docs, outputs = create_df(spark, rows), []
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs.columns == list(rows[0])
        docs = stage(apply_stage(spark, docs, "unused"))
        outputs.append(docs.collect())
    language_filtered, cleaned, deduplicated, mixed, pieces = outputs

    assert sorted(row.doc_id for row in language_filtered) == [*clean_texts, 22, 23, 24]
    assert sorted(row.doc_id for row in cleaned) == [*clean_texts, 23, 24]
    assert sorted((row.doc_id, row.text) for row in deduplicated) == list(
        clean_texts.items()
    )
    assert all(row.n_chars == len(row.text) for row in mixed)
    assert Counter(row.source for row in mixed) == {"s0": 9, "s1": 3}
    packed = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in pieces
    )
    assert packed == Counter((row.doc_id, *library_ids(row.text), 0) for row in mixed)


def test_sequences_follow_source_mix_order(spark, many_partitions):
    rng = random.Random(8)
    docs = create_df(
        spark,
        [
            make_document(k, generate_prose(rng, rng.randint(20, 200)))
            for k in range(160)
        ],
    )
    mixed = corpus_pipeline.mix_sources(spark, docs, "unused")
    pieces = corpus_pipeline.pack_sequences(spark, stage(mixed), "unused")
    sequence_by_doc_id = dict(pieces.select("doc_id", "sequence_id").collect())
    sequences = [sequence_by_doc_id[row.doc_id] for row in mixed.collect()]
    assert all(max(sequences[:k]) < min(sequences[k + 40 :]) for k in range(1, 120))


@pytest.mark.parametrize(
    ("name", "expected_ids"),
    [
        ("language_id", [None, 3, 3, 4]),
        ("quality_rules", [None, 3, 3, 4]),
        ("near_dedup", [None, 1, 2, 3, 4]),
        ("source_mix", [None, 3, 3, 4]),
        ("packing", [None, 1, 2, 3, 3, 4]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, expected_ids):
    rng = random.Random(7)
    rows = [
        make_document(None, generate_prose(rng, 30)),
        make_document(1, None),
        make_document(2, ""),
    ]
    rows += [make_document(3, generate_prose(rng, 30))] * 2 + [
        make_document(4, generate_prose(rng, 30), None, None)
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "unused")
    assert Counter(row.doc_id for row in result.collect()) == Counter(expected_ids)
    assert name == "packing" or result.dtypes == docs.dtypes


def test_pipeline_handles_edge_case_rows_and_cleans_up_scratch_data(
    spark, odd_docs, tmp_path
):
    odd_docs.write.parquet(f"{tmp_path}/documents.parquet")
    entries_before = list_scratch_entries(spark)
    pieces = (
        corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/pieces")
        .drop("ids")
        .collect()
    )
    assert {50, 61} <= {row.doc_id for row in pieces}
    assert all(0 < row.offset + row.length <= 2048 for row in pieces)
    assert list_scratch_entries(spark) <= entries_before


def test_empty_input_returns_no_rows(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
