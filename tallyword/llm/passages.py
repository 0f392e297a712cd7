"""Split texts into bags of passages and encode each passage as a feature vector."""

from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyword.llm.tasks import lengths_to_offsets, positions_within_segments, to_bytes
from tallyword.llm.words import WordBatch, in_repeated_window, split_words, hash_strings

PASSAGE_WORDS = 48
# Beyond this limit passages get longer instead, which bounds the bag size without truncating.
MAX_PASSAGES = 64

N_WORD_BUCKETS = 2**18

# Number of classes for each categorical word-shape feature.
_N_CLASSES = {"first": 8, "last": 8, "length": 12, "case": 4, "repeat": 8}
N_FEATURES = sum(_N_CLASSES.values()) + 4


class PassageBags(NamedTuple):
    """The passage vectors of a batch of texts, in order, and the number of passages per text."""

    vectors: np.ndarray
    sizes: np.ndarray


def hash_words_to_buckets(words: WordBatch) -> np.ndarray:
    """Return each word's hash bucket, ignoring case and surrounding punctuation."""
    normalized = pc.utf8_lower(pc.ascii_trim(words.vocabulary, punctuation))
    return (hash_strings(normalized) % N_WORD_BUCKETS).astype(np.int64)[words.entries]


def encode_passages(texts: pa.Array, log_odds: np.ndarray) -> PassageBags:
    """Split each text into passages of equal word count and encode them as feature vectors.

    The features are the passage's log length; the mean, minimum and maximum of its words'
    `log_odds`, looked up by hash bucket; and the square root of the fraction of words in each
    word-shape class. A text without words yields a single zero vector.
    """
    words = split_words(texts)
    bag_sizes = np.clip(-(-words.per_text // PASSAGE_WORDS), 1, MAX_PASSAGES)
    local_ids = (
        positions_within_segments(words.per_text)
        * bag_sizes[words.owners]
        // words.per_text[words.owners]
    )
    passage_ids = lengths_to_offsets(bag_sizes)[words.owners] + local_ids
    n_passages = int(bag_sizes.sum())
    n_words = np.bincount(passage_ids, minlength=n_passages)[:, None]
    word_scores = log_odds[hash_words_to_buckets(words)]
    score_stats = np.zeros((3, n_passages), log_odds.dtype)
    for row, ufunc in zip(score_stats, (np.add, np.minimum, np.maximum), strict=True):
        ufunc.at(row, passage_ids, word_scores)
    score_stats[0] /= np.maximum(n_words[:, 0], 1)
    features = [np.log1p(n_words), score_stats.T]
    for name, classes in _classify(words, passage_ids).items():
        n_classes = _N_CLASSES[name]
        counts = np.bincount(
            passage_ids * n_classes + classes, minlength=n_passages * n_classes
        )
        features.append(np.sqrt(counts.reshape(-1, n_classes) / np.maximum(n_words, 1)))
    return PassageBags(np.hstack(features).astype(np.float16), bag_sizes)


def _classify(words: WordBatch, passage_ids: np.ndarray) -> dict[str, np.ndarray]:
    vocabulary = words.vocabulary
    word_ids = words.entries
    data, offsets = to_bytes(vocabulary)
    byte_classes = _build_byte_class_table()[data]
    length_classes = (
        np.minimum(pc.utf8_length(vocabulary).to_numpy(), _N_CLASSES["length"]) - 1
    )
    is_upper = pc.utf8_is_upper(vocabulary)
    is_lower = pc.utf8_is_lower(vocabulary)
    passage_word_ids = (
        pa.array(passage_ids * len(vocabulary) + word_ids).dictionary_encode().indices
    )
    repeats_in_passage = np.bincount(passage_word_ids)[passage_word_ids] > 1
    repeats_previous = np.diff(passage_word_ids, prepend=-1) == 0
    return {
        "first": byte_classes[offsets[word_ids]],
        "last": byte_classes[offsets[word_ids + 1] - 1],
        "length": length_classes[word_ids],
        "case": (2 * np.asarray(is_upper) + np.asarray(is_lower))[word_ids],
        "repeat": 4 * in_repeated_window(words, 4)
        + 2 * repeats_in_passage
        + repeats_previous,
    }


def _build_byte_class_table() -> np.ndarray:
    """Build a lookup table from byte value to character class.

    The classes, in order, are: lowercase or non-ASCII, uppercase, digit, period, clause separator,
    exclamation or question mark, quote or bracket or hyphen, and any other symbol.
    """
    classes = np.where(np.arange(256) < 128, 7, 0).astype(np.uint8)
    ranges = [range(ord(first), ord(last) + 1) for first, last in ("az", "AZ", "09")]
    for class_id, byte_values in enumerate([*ranges, b".", b",;:", b"!?", b"\"'()[]-"]):
        classes[list(byte_values)] = class_id
    return classes
