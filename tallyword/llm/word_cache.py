"""Fixed-size cache from words to binary values, with vectorized lookups."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyword.llm.tasks import from_bytes, to_bytes
from tallyword.llm.words import mix_hash64

_SLOTS_PER_ENTRY = 4


class WordCache:
    """Direct-mapped cache of up to `n_entries` words, at 72 bytes per entry for any word length.

    Each word hashes to one slot and is compared in full with the word stored there, so a hash
    collision causes a cache miss and never returns a wrong value.
    """

    def __init__(self, n_entries: int = 2**20):
        self._slots = np.zeros(_SLOTS_PER_ENTRY * n_entries, np.int32)
        self._words = _StringBuffer(n_entries, 14)
        self._values = _StringBuffer(n_entries, 26)
        # Entry 0 is an empty-string sentinel that all free slots point to.
        self._n_used = 1

    def recall(
        self, words: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the value of each word, calling `compute` on misses. Words must be non-empty."""
        slots = (_hash_words(words) % len(self._slots)).astype(np.intp)
        entries = self._slots[slots]
        values = self._values.first(self._n_used).take(entries)
        is_miss = pc.not_equal(self._words.first(self._n_used).take(entries), words)
        misses = np.flatnonzero(is_miss)
        if not len(misses):
            return values
        computed = compute(words.take(misses))
        is_free = entries[misses] == 0
        self._remember(
            slots[misses[is_free]],
            words.take(misses[is_free]),
            computed.filter(is_free),
        )
        return pc.replace_with_mask(values, is_miss, computed)

    def _remember(self, slots: np.ndarray, words: pa.Array, values: pa.Array) -> None:
        n_stored = min(
            self._words.put(self._n_used, words), self._values.put(self._n_used, values)
        )
        self._slots[slots[:n_stored]] = self._n_used + np.arange(n_stored)
        self._n_used += n_stored
        if n_stored < len(words):
            # The cache is full. Evict the newer half, since frequent words tend to be seen first.
            self._n_used -= self._n_used // 2
            self._slots[self._slots >= self._n_used] = 0


class _StringBuffer:
    """Preallocated contiguous buffer for `count` byte strings of average length `mean_bytes`."""

    def __init__(self, count: int, mean_bytes: int):
        self._data = np.zeros(count * mean_bytes, np.uint8)
        self._bounds = np.zeros(count + 1, np.int64)

    def first(self, count: int) -> pa.Array:
        return from_bytes(self._data, self._bounds[: count + 1])

    def put(self, index: int, strings: pa.Array) -> int:
        """Write as many strings as fit, starting at `index`, and return the number written."""
        data, offsets = to_bytes(strings[: len(self._bounds) - 1 - index])
        start = self._bounds[index]
        count = int(np.searchsorted(offsets, len(self._data) - start, "right")) - 1
        self._data[start : start + offsets[count]] = data[: offsets[count]]
        self._bounds[index : index + count + 1] = start + offsets[: count + 1]
        return count


def _hash_words(words: pa.Array) -> np.ndarray:
    """Hash each word using its length and its first, middle and last eight bytes."""
    data, offsets = to_bytes(words)
    uint64_view = np.ndarray(len(data), "<u8", np.pad(data, (0, 8)), strides=(1,))
    starts, lengths = offsets[:-1], np.diff(offsets)
    tail_offset = np.maximum(lengths - 8, 0)
    excess_bits = 8 * np.maximum(8 - lengths, 0).astype("u8")
    hashes = lengths.astype(np.uint64)
    for offset in (0, tail_offset // 2, tail_offset):
        hashes = mix_hash64(hashes + (uint64_view[starts + offset] << excess_bits))
    return hashes
