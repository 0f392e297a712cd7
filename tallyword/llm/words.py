"""Words and sliding word windows (n-grams) for a batch of texts, stored as flat arrays.

A word is a run of characters other than ASCII whitespace. Windows are compared by 64-bit hashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyword.llm.tasks import lengths_to_offsets, positions_within_segments

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch(NamedTuple):
    """The dictionary-encoded words of a batch of texts, in order."""

    vocabulary: pa.Array
    entries: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words and return each word's vocabulary index, hash and text index."""
    word_lists = pc.ascii_split_whitespace(texts)
    parts = word_lists.flatten()
    is_word = pc.binary_length(parts).to_numpy() > 0
    text_indices = pc.list_parent_indices(word_lists).to_numpy()[is_word]
    encoded = parts.dictionary_encode()
    vocab_indices = encoded.indices.to_numpy()[is_word]
    hashes = hash_strings(encoded.dictionary)[vocab_indices]
    word_counts = np.bincount(text_indices, minlength=len(texts))
    return WordBatch(
        encoded.dictionary, vocab_indices, hashes, text_indices, word_counts
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values bijectively so that the low bits depend on all input bits."""
    values = values * _HASH_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def hash_word_windows(
    words: WordBatch, width: int, window_counts: np.ndarray
) -> np.ndarray:
    """Hash the first `window_counts` windows of each text. Windows never cross text boundaries."""
    padded = np.zeros(len(words.hashes) + width * (len(words.per_text) + 1), np.uint64)
    padded[np.arange(len(words.hashes)) + width * words.owners] = words.hashes
    window_hashes = np.zeros(len(padded) - width, np.uint64)
    for offset in range(width):
        window_hashes = mix_hash64(window_hashes + padded[offset : offset - width])
    text_starts = lengths_to_offsets(words.per_text + width)[:-1]
    return window_hashes[
        np.repeat(text_starts, window_counts) + positions_within_segments(window_counts)
    ]


def in_repeated_window(words: WordBatch, width: int) -> np.ndarray:
    """Return a mask of the words covered by a `width`-word window that repeats within its text."""
    window_counts = np.maximum(words.per_text - width + 1, 0)
    starts = np.repeat(
        lengths_to_offsets(words.per_text)[:-1], window_counts
    ) + positions_within_segments(window_counts)
    keys = hash_word_windows(words, width, window_counts) + words.owners[starts].astype(
        np.uint64
    )
    key_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    repeated_starts = starts[np.bincount(key_indices)[key_indices] > 1]
    is_covered = np.zeros(len(words.hashes), bool)
    for offset in range(width):
        is_covered[repeated_starts + offset] = True
    return is_covered


def sum_by_group(
    group_ids: np.ndarray, values: np.ndarray | pa.Array, n_groups: int
) -> np.ndarray:
    """Return the integer sum of the values in each group."""
    return np.bincount(group_ids, np.asarray(values), n_groups).astype(np.int64)
