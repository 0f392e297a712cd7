"""Tests for the quality classifier's gradients, attention weights and held-out accuracy."""

import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tallyword.llm import queries
from tallyword.llm.attention import TrainingConfig, fit_attention
from tallyword.llm.passages import (
    MAX_PASSAGES,
    PASSAGE_WORDS,
    N_WORD_BUCKETS,
    PassageBags,
    encode_passages,
)
from tallyword.llm.quality_classifier import train_quality_model, with_quality_scores
from tallyword.session import create_small_df
from tests.llm.made_up import make_document, create_df, generate_prose

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    bags = PassageBags(rng.normal(size=(9, 5)), np.array([1, 5, 3]))
    labels = np.array([1, 0, 0.5])
    model = fit_attention(
        bags, labels, TrainingConfig(4, 3, steps=5, learning_rate=0.2)
    )

    def compute_loss():
        scores = model.forward(bags).scores
        return -np.mean(labels * np.log(scores) + (1 - labels) * np.log(1 - scores))

    for name, gradient in model.gradients(bags, labels).items():
        for index in np.ndindex(gradient.shape):
            base_loss = compute_loss()
            model.layers[name][index] += 1e-7
            assert (compute_loss() - base_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            model.layers[name][index] -= 1e-7


# Synthetic low-quality passages: all caps with exclamation marks, or one normally formatted spam keyword.
@pytest.mark.parametrize(
    "spoil",
    [
        pytest.param(lambda text: text.upper().replace(" ", "!! "), id="form"),
        pytest.param(
            lambda text: re.sub(r" \w+", " spam", text, count=1), id="wording"
        ),
    ],
)
def test_attention_locates_low_quality_passage_from_document_labels(spark, spoil):
    rng = random.Random(0)
    rows = []
    bad_passage_by_doc_id = {}
    for doc_id in range(300):
        passages = [generate_prose(rng, PASSAGE_WORDS) for _ in range(8)]
        if doc_id % 2:
            index = bad_passage_by_doc_id[doc_id] = rng.randrange(8)
            passages[index] = spoil(passages[index])
        rows.append(make_document(doc_id, " ".join(passages)))
    docs = create_df(spark, rows)
    labels = [(doc_id, 1 - doc_id % 2) for doc_id in range(200)]
    model = train_quality_model(
        docs, create_small_df(spark, labels, LABELS_SCHEMA), max_documents=150
    )
    for row in with_quality_scores(docs.filter("doc_id >= 200"), model).collect():
        assert (row.score < 0.5) == (row.doc_id in bad_passage_by_doc_id)
        assert sum(row.attention) == pytest.approx(1)
        assert (
            row.doc_id not in bad_passage_by_doc_id
            or np.argmax(row.attention) == bad_passage_by_doc_id[row.doc_id]
        )


def test_passages_cover_every_word_of_a_long_text():
    texts = pa.array(["", "w " * 49, "w " * 6_399 + "END"])
    vectors, sizes = encode_passages(texts, np.ones(N_WORD_BUCKETS))
    assert sizes.tolist() == [1, 2, MAX_PASSAGES] and not vectors[0].any()
    assert np.expm1(vectors[:, 0].astype(float)).round().tolist() == [
        0,
        25,
        24,
        *[100] * 64,
    ]
    assert (vectors[-2] == vectors[-3]).all() and (vectors[-1] != vectors[-2]).any()


def test_handles_edge_case_rows_and_labels(spark, odd_docs, odd_rows):
    labels = [(k, k % 2) for k in range(70)] + [
        (60, 1),
        (61, None),
        (None, 1),
        (9_999, 0),
    ]
    labels_df = create_small_df(spark, labels, LABELS_SCHEMA)
    config = TrainingConfig(steps=20)
    partitionings = odd_docs, odd_docs.coalesce(1)
    models = [
        train_quality_model(docs, labels_df, 10, config) for docs in partitionings
    ]
    assert (
        models[0].network.layers["encoder"] == models[1].network.layers["encoder"]
    ).all()
    scores = [
        row.score
        for row in with_quality_scores(odd_docs, models[0]).drop("text").collect()
    ]
    assert len(scores) == len(odd_rows) and all(0 <= score <= 1 for score in scores)


def test_model_trained_without_labels_returns_neutral_score(spark, odd_docs, no_docs):
    model = train_quality_model(no_docs, create_small_df(spark, [], LABELS_SCHEMA))
    assert with_quality_scores(odd_docs, model).select(
        "score"
    ).distinct().collect() == [(0.5,)]
    assert with_quality_scores(no_docs, model).collect() == []


def test_held_out_accuracy_on_sample_documents(spark, medium_dir):
    labels = dict(
        queries.read_corpus_table(spark, medium_dir, "labels").drop("toxic").collect()
    )
    rows = queries.quality_predictions(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [
        r.predicted == labels[r.doc_id]
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert sum(is_correct) >= 0.96 * len(is_correct)
