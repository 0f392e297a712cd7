"""Count tokens exactly by compiling a byte-level BPE tokenizer to finite-state machines.

Counting has two stages. The first marks the pre-token boundaries of the tokenizer's split pattern,
which depend on only a few neighbouring characters. The second, in `transducer`, counts the tokens
in each pre-token. Texts are split into fixed-size chunks regardless of those boundaries, and
processing is vectorized across all chunks of a slice, so one long text is counted as fast as many
short ones. Token ids are never materialized.
"""

import re
import sys
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tallyword.errors import InputError
from tallyword.llm.encoding import (
    is_plain_byte_bpe,
    load_tokenizer,
    broadcast_vocabulary,
)
from tallyword.llm.tasks import (
    Columns,
    lengths_to_offsets,
    to_bytes,
    to_code_points,
    with_text_columns,
)
from tallyword.llm.transducer import BREAK_SYMBOL, Transducer, cumulative_token_counts
from tallyword.llm.words import sum_by_group

# A prime, so that chunks of a periodic text start at every phase and their states converge quickly.
CHUNK_SYMBOLS = 61
# A worker resets its transducer once it exceeds this many states (about 100 MB).
MAX_STATES = 2**18

# Suffixes that the byte-level BPE split pattern treats as separate pre-tokens.
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE, _EDGE = range(6)
_BOUNDARY_CODE_POINT = sys.maxunicode + 1


def with_token_counts(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add `n_bytes` and `n_tokens` without a shuffle. Counts match the `tokenizers` library.

    No special tokens are added, and a special token that appears in a text counts as one. Null and
    empty texts get 0 for both columns, and long texts are not truncated. All rows are preserved
    regardless of id, including duplicates, and empty input gives empty output. Existing columns
    with either name are overwritten. Raises `InputError` if the vocabulary is not plain byte-level
    BPE.
    """
    definition = broadcast_vocabulary(docs.sparkSession, vocabulary)
    if not is_plain_byte_bpe(load_tokenizer(definition.value)):
        raise InputError(
            "Only plain byte-level BPE can be compiled to a counting transducer."
        )

    def count_tokens(texts: pa.Array) -> Columns:
        n_tokens = _get_worker_counter(definition.value).count(texts)
        return {"n_bytes": pc.binary_length(texts), "n_tokens": n_tokens}

    return with_text_columns(docs, count_tokens, "n_bytes bigint, n_tokens bigint")


class TokenCounter:
    """Counts tokens for one vocabulary using a pre-tokenizer and a counting transducer."""

    def __init__(self, definition: str, chunk_symbols: int = CHUNK_SYMBOLS):
        tokenizer = load_tokenizer(definition)
        self._chunk_symbols = chunk_symbols
        self._transducer = Transducer(tokenizer)
        self._splitter = tokenizer.pre_tokenizer
        special_tokens = [
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        ]
        self._special = "|".join(
            map(re.escape, sorted(special_tokens, key=len, reverse=True))
        )
        self._classes = np.full(_BOUNDARY_CODE_POINT + 1, _UNSEEN, np.uint8)
        self._classes[_BOUNDARY_CODE_POINT] = _EDGE

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        if self._transducer.n_states > MAX_STATES:
            self._transducer.reset()
        if not self._special:
            return self._count_ordinary(texts)
        parts = pc.split_pattern_regex(texts, self._special)
        text_indices = pc.list_parent_indices(parts).to_numpy()
        return (
            sum_by_group(
                text_indices, self._count_ordinary(parts.flatten()) + 1, len(texts)
            )
            - 1
        )

    def _count_ordinary(self, texts: pa.Array) -> np.ndarray:
        data, offsets = to_bytes(texts)
        character_starts = np.flatnonzero((data & 0xC0) != 0x80)
        breaks = character_starts[self._starts_piece(*to_code_points(texts))]
        # Pad each text's last chunk with breaks so that its count is final at a chunk boundary.
        n_symbols = np.diff(offsets) + np.diff(np.searchsorted(breaks, offsets))
        n_chunks = n_symbols // self._chunk_symbols + 1
        pad_positions = np.repeat(
            offsets[1:], n_chunks * self._chunk_symbols - n_symbols
        )
        symbols = np.insert(
            data.astype(np.int16), np.concatenate([breaks, pad_positions]), BREAK_SYMBOL
        )
        totals = cumulative_token_counts(
            self._transducer, symbols.reshape(-1, self._chunk_symbols)
        )
        return np.diff(totals[lengths_to_offsets(n_chunks)[1:] - 1], prepend=0)

    def _starts_piece(self, code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a pre-token.

        A pre-token is a contraction, a run of one character class with an optional leading space,
        or a run of whitespace. The last whitespace character before a non-whitespace character is
        not part of the preceding run.
        """
        code_points = np.insert(code_points, offsets, _BOUNDARY_CODE_POINT)
        classes = self._classify(code_points)
        prev_classes = np.roll(classes, 1)
        next_classes = np.roll(classes, -1)
        is_start = (classes != prev_classes) & (np.roll(code_points, 1) != ord(" "))
        is_start |= (classes == _SPACE) & (next_classes < _SPACE)
        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for contraction in _CONTRACTIONS:
            matches = apostrophes
            for i, char in enumerate(contraction):
                matches = matches[code_points[matches + i] == ord(char)]
            is_start[matches + 1] = False
            is_start[matches + len(contraction)] = True
        return is_start[classes != _EDGE]

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        """Classify characters, probing the library's pre-tokenizer to match its Unicode version."""
        classes = self._classes.take(code_points)
        is_unseen = classes == _UNSEEN
        for code_point in set(code_points[is_unseen].tolist()):
            matching_classes = (
                char_class
                for probe, char_class in (("a", _LETTER), ("1", _NUMBER), ("!", _OTHER))
                if len(self._splitter.pre_tokenize_str(probe + chr(code_point))) == 1
            )
            self._classes[code_point] = next(matching_classes, _SPACE)
        classes[is_unseen] = self._classes[code_points[is_unseen]]
        return classes


@lru_cache(maxsize=1)
def _get_worker_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)
