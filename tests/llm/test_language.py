"""Tests for language identification against a reference naive Bayes and on held-out documents."""

import math
import random
import re
import zlib
from collections import Counter

import pyarrow as pa
import pytest

from tallyword.llm import queries
from tallyword.llm.language import (
    CharNgramHasher,
    filter_by_language_score,
    train_language_model,
    with_language,
)
from tests.llm.made_up import SYLLABLES, make_document, create_df, generate_prose


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(0)
    rows = [
        make_document(i, generate_prose(rng, 60, lang), lang)
        for i, lang in enumerate([*SYLLABLES] * 5)
    ]
    rows += [
        make_document(None, "unlabelled", None),
        make_document(1, None, "xx"),
        make_document(2, "42", "yy"),
    ]
    return train_language_model(create_df(spark, rows))


def has_letter(text):
    return any(character.isalpha() for character in text or "")


def test_scores_match_reference_naive_bayes(spark):
    def extract_ngrams(text):
        padded = " " + " ".join(re.findall("[a-z]+", text.lower())) + " "
        return [
            padded[stop - n : stop]
            for n in (1, 2)
            for stop in range(2, len(padded) + 1)
        ]

    examples = {"p": ["ab, ab!", "Aab"], "q": ["ba bb"]}
    rows = [
        make_document(0, text, lang)
        for lang, texts in examples.items()
        for text in texts
    ]
    model = train_language_model(
        create_df(spark, rows), CharNgramHasher(2, 12), smoothing=0.5
    )
    for text in ("ab", "b-b a"):
        joint = {}
        for lang, texts in examples.items():
            counts = Counter(
                ngram for example in texts for ngram in extract_ngrams(example)
            )
            likelihoods = [
                (counts[ngram] + 0.5) / (counts.total() + 0.5 * 2**12)
                for ngram in extract_ngrams(text)
            ]
            joint[lang] = len(texts) * math.prod(likelihoods) ** 0.5
        predictions = model.predict(pa.array(["zzz", text]))
        expected_lang = max(joint, key=joint.get)
        assert predictions["lang_pred"][1].as_py() == expected_lang
        assert predictions["score"][1] == pytest.approx(
            joint[expected_lang] / sum(joint.values()), rel=1e-4
        )


def test_predicts_language_of_unseen_texts(model):
    rng, langs = random.Random(1), [*SYLLABLES] * 10
    texts = pa.array([generate_prose(rng, 12, lang).upper() for lang in langs])
    assert model.languages == sorted(SYLLABLES)
    assert model.predict(texts)["lang_pred"].to_pylist() == langs


def test_breaks_ties_alphabetically(spark):
    model = train_language_model(
        create_df(spark, [make_document(0, "same", lang) for lang in "ba"])
    )
    predictions = model.predict(pa.array(["same"]))
    assert (predictions["lang_pred"].to_pylist(), predictions["score"].tolist()) == (
        ["a"],
        [0.5],
    )


def test_prediction_and_filtering_handle_edge_cases(model, odd_docs, odd_rows):
    rows = with_language(odd_docs, model).select("text", "lang_pred", "score").collect()
    assert len(rows) == len(odd_rows)
    for text, lang, score in rows:
        if has_letter(text):
            assert lang in SYLLABLES and 0 < score <= 1
        else:
            assert (lang, score) == ("und", 0)
    filtered_df = filter_by_language_score(odd_docs, model, min_score=0.1)
    assert filtered_df.columns == odd_docs.columns
    assert filtered_df.count() == sum(has_letter(row["text"]) for row in odd_rows)


def test_empty_model_predicts_undetermined_and_skips_filtering(
    model, no_docs, odd_docs
):
    empty_model = train_language_model(no_docs)
    predictions = (
        with_language(odd_docs, empty_model)
        .select("lang_pred", "score")
        .distinct()
        .collect()
    )
    assert predictions == [("und", 0)]
    assert filter_by_language_score(odd_docs, empty_model) is odd_docs
    assert with_language(no_docs, model).collect() == []


def test_accuracy_on_held_out_sample_documents(spark, medium_dir):
    langs = dict(
        queries.read_corpus_table(spark, medium_dir).select("doc_id", "lang").collect()
    )
    rows = queries.language_predictions(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang_pred == langs[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(langs) and sum(is_correct) >= 0.98 * len(is_correct)
