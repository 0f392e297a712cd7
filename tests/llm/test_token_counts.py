"""Tests that the caching encoder and the token-counting transducer match the tokenizers library."""

import os
from collections import Counter
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyword.errors import InputError
from tallyword.llm import queries
from tallyword.llm.encoding import CachingEncoder, default_vocabulary, load_tokenizer
from tallyword.llm.token_counts import TokenCounter, with_token_counts
from tallyword.llm.transducer import (
    BREAK_SYMBOL,
    START_STATE,
    Transducer,
    cumulative_token_counts,
)

# Synthetic fragments that cover every branch of the split pattern when concatenated.
FRAGMENTS = [
    *" \n\t\r\u00a0\u3000\x85\x1c\x00'stdmaé1½!.,<=日😀\u0301",
    *["  ", "re", "ll", "ve", " the", "ing", "<|endoftext|>"],
]
edge_case_texts = st.lists(
    st.one_of(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
        st.text(max_size=12),
    ),
    min_size=1,
    max_size=8,
)


@pytest.fixture(scope="module")
def definition():
    return Path(default_vocabulary()).read_text("utf-8")


@pytest.fixture(scope="module")
def encoder(definition):
    return CachingEncoder(definition)


@pytest.fixture(scope="module", params=[3, 61])
def counter(definition, request):
    return TokenCounter(definition, chunk_symbols=request.param)


def encode(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts))
    return [ids[start:stop].tolist() for start, stop in pairwise(offsets)]


@settings(max_examples=300, deadline=None)
@given(edge_case_texts)
def test_token_ids_match_library(encoder, library_ids, texts):
    assert encode(encoder, texts) == list(map(library_ids, texts))


@settings(max_examples=200, deadline=None)
@given(edge_case_texts)
def test_token_counts_match_library_regardless_of_chunk_boundaries(
    counter, library_ids, texts
):
    assert counter.count(pa.array(texts)).tolist() == [
        len(library_ids(text)) for text in texts
    ]


def test_long_repeated_patterns_are_counted_exactly(counter, library_ids):
    texts = [
        "x" + pattern * 701 for pattern in ("a", "ab", "=", "-", "0", " ", "\n", "ÃÂ")
    ]
    assert counter.count(pa.array(texts)).tolist() == [
        len(library_ids(text)) for text in texts
    ]


def test_prefix_scan_matches_sequential_processing(definition):
    transducer = Transducer(load_tokenizer(definition))
    symbols = [*b"internationalization" * 3, BREAK_SYMBOL, *b" unbelievablenesses"]
    chunks = np.array(symbols, np.int16).reshape(-1, 5)
    state, totals = np.array([START_STATE]), [0]
    for chunk in chunks:
        state, emitted = transducer.run(state, chunk[None])
        totals.append(totals[-1] + emitted[0])
    transducer.reset()
    assert cumulative_token_counts(transducer, chunks).tolist() == totals[1:]


def test_special_token_is_not_split_at_punctuation(definition):
    tokenizer = load_tokenizer(definition)
    texts = ["one, two.<end.of,text> three."]
    tokenizer.add_special_tokens(["<end.of,text>"])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode(CachingEncoder(tokenizer.to_str()), texts) == expected


def test_non_byte_level_tokenizer_supports_encoding_but_not_counting(no_docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    definition = Path(path).read_text("utf-8")
    texts = ["Two  WORDS\nmore", ""]
    expected = load_tokenizer(definition).encode_batch(texts, add_special_tokens=False)
    assert encode(CachingEncoder(definition), texts) == [
        encoding.ids for encoding in expected
    ]
    with pytest.raises(InputError, match="plain byte-level BPE"):
        with_token_counts(no_docs, path)


def test_counts_tokens_for_edge_case_rows(odd_docs, odd_rows, no_docs, library_ids):
    actual = (
        with_token_counts(odd_docs).select("doc_id", "n_bytes", "n_tokens").collect()
    )
    texts = [(row["doc_id"], row["text"] or "") for row in odd_rows]
    expected = [
        (doc_id, len(text.encode()), len(library_ids(text))) for doc_id, text in texts
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)
    assert with_token_counts(no_docs).collect() == []


def test_invalid_bytes_count_as_replacement_characters(spark, library_ids):
    # Deliberately corrupted: these bytes are not valid UTF-8.
    docs = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert with_token_counts(docs).drop("text").first().n_tokens == len(
        library_ids("a\ufffdb")
    )


def test_counts_tokens_for_sample_documents(spark, small_dir, library_ids):
    texts = dict(
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    )
    actual = {
        row.doc_id: row[2:] for row in queries.token_counts(spark, small_dir).collect()
    }
    expected_counts = {doc_id: len(library_ids(text)) for doc_id, text in texts.items()}
    assert actual == {doc_id: (n, n > 1024) for doc_id, n in expected_counts.items()}
