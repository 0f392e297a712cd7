"""Tests that the word cache avoids recomputation and always returns correct values."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyword.llm.word_cache import WordCache


def recall(cache, words):
    """Assert that the cache returns each word reversed, and return the cache misses."""
    misses = []

    def reverse_words(uncached):
        misses.extend(uncached.to_pylist())
        return pa.array(
            [word[::-1] for word in uncached.to_pylist()], pa.large_binary()
        )

    values = cache.recall(pa.array(words, pa.large_binary()), reverse_words)
    assert values.to_pylist() == [word[::-1] for word in words]
    return misses


def test_cached_words_are_not_recomputed_regardless_of_adjacent_words():
    cache = WordCache()
    assert recall(cache, [b"a", b"a\0", b"a rather long word"])
    assert recall(cache, [b"a rather long word", b"a\0", b"new", b"a"]) == [b"new"]


def test_values_are_correct_on_hash_collision():
    cache = WordCache()
    words = [b"-" * 10 + letter + b"-" * 50 for letter in (b"a", b"b")]
    assert recall(cache, words[:1]) == words[:1]
    assert recall(cache, words) == words[1:]


@settings(max_examples=200, deadline=None)
@given(
    st.integers(1, 8),
    st.lists(st.lists(st.binary(min_size=1, max_size=40), max_size=12)),
)
def test_values_are_correct_on_cache_overflow(n_entries, batches):
    cache = WordCache(n_entries)
    for words in [*batches, [b"longer than the cache" * 20], *batches]:
        recall(cache, words)
