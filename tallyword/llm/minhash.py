"""Shingle sets and their b-bit MinHash signatures (Li and König, 2010)."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyword.llm.tasks import lengths_to_offsets
from tallyword.llm.words import mix_hash64, split_words, hash_word_windows

_SHINGLES_PER_MATMUL = 2048


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH parameters and operations for near-duplicate detection.

    LSH banding and the similarity estimate each have a false negative rate of at most `miss_rate`
    for a pair exactly at `threshold`, and a much lower rate for more similar pairs. The number of
    bands and the estimate cutoff are derived from this bound. Signatures store the lowest `bits`
    bits of each MinHash value.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bits: int = 2
    band_rows: int = 7
    miss_rate: float = 1e-5
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.threshold < 1 or self.bits not in (1, 2, 4, 8):
            raise ValueError(
                "The threshold lies between 0 and 1, and 1, 2, 4 or 8 bits are kept."
            )

    @cached_property
    def n_bands(self) -> int:
        """The minimum number of LSH bands that satisfies `miss_rate`."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**self.band_rows))
        )

    @cached_property
    def n_minima(self) -> int:
        """The number of MinHash values across all bands, rounded up to fill whole 64-bit words."""
        return (
            math.ceil(self.n_bands * self.band_rows * self.bits / 64) * 64 // self.bits
        )

    @cached_property
    def least_estimate(self) -> float:
        """The `miss_rate` quantile of the similarity estimate for a pair at the threshold."""
        n = self.n_minima
        p = self.threshold + (1 - self.threshold) / 2**self.bits
        k = np.arange(n + 1)
        log_binomial = np.concatenate([[0], np.cumsum(np.log((n - k[:-1]) / k[1:]))])
        cdf = np.cumsum(
            np.exp(log_binomial + k * math.log(p) + (n - k) * math.log1p(-p))
        )
        return float(self._corrected(np.searchsorted(cdf, self.miss_rate)))

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array plus offsets.

        ASCII letters are lowercased. A text with fewer than `shingle_words` words produces one
        shingle, or none if it has no words.
        """
        words = split_words(pc.ascii_lower(texts))
        n_shingles = np.maximum(
            words.per_text - self.shingle_words + 1, words.per_text > 0
        )
        shingles = hash_word_windows(words, self.shingle_words, n_shingles)
        offsets = lengths_to_offsets(n_shingles)
        for start, stop in pairwise(offsets.tolist()):
            shingles[start:stop].sort()
        is_first = shingles != np.roll(shingles, 1)
        is_first[offsets[:-1][n_shingles > 0]] = True
        return shingles[is_first], lengths_to_offsets(is_first)[offsets]

    def sketch(
        self, shingles: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each set's band keys (from full MinHash values) and signature (from low bits)."""
        rng = np.random.RandomState(self.seed)
        multipliers = rng.randint(0, 2**32, self.n_minima, np.uint32) | np.uint32(1)
        salts = rng.randint(0, 2**64, (self.n_minima, 1), np.uint64)
        values = shingles.astype(np.uint32)
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((self.n_minima, len(offsets) - 1), np.uint64)
        for row, multiplier in zip(min_hashes, multipliers, strict=True):
            row[non_empty] = np.minimum.reduceat(
                values * multiplier, offsets[non_empty]
            )
        # Mix the hashes, because a product's low bits depend only on the low bits of its factors.
        min_hashes = mix_hash64(min_hashes + salts)
        band_keys = np.zeros((self.n_bands, min_hashes.shape[1]), np.uint64)
        for rows in np.split(
            min_hashes[: self.n_bands * self.band_rows], self.band_rows
        ):
            band_keys = mix_hash64(band_keys + rows)
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)[:, None]
        low_bits = (min_hashes % 2**self.bits).reshape(
            -1, len(shifts), min_hashes.shape[1]
        )
        return (
            band_keys.T.copy(),
            np.bitwise_or.reduce(low_bits << shifts, axis=1).T.copy(),
        )

    def estimates(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Estimate pairwise Jaccard similarities of a signature block using XOR and popcount."""
        packed = np.frombuffer(b"".join(signatures), np.uint64).reshape(
            len(signatures), -1
        )
        differences = packed[:, None] ^ packed
        for shift in (1, 2, 4)[: self.bits.bit_length() - 1]:
            differences |= differences >> np.uint64(shift)
        differences &= np.uint64((2**64 - 1) // (2**self.bits - 1))
        return self._corrected(
            self.n_minima - np.bitwise_count(differences).sum(axis=2)
        )

    def may_match(self, signatures: Sequence[bytes]) -> np.ndarray:
        """Return a mask of the signature pairs in a block whose sets may meet the threshold."""
        return self.estimates(signatures) >= self.least_estimate

    def match(self, texts: Sequence[bytes]) -> np.ndarray:
        """Return a mask of the text pairs whose exact Jaccard similarity meets the threshold."""
        shingles, offsets = self.shingle_sets(pa.array(texts, pa.large_string()))
        sizes = np.diff(offsets)
        intersections = _pairwise_intersection_sizes(shingles, sizes)
        numerator, denominator = Fraction(str(self.threshold)).as_integer_ratio()
        return denominator * intersections >= numerator * (
            sizes[:, None] + sizes - intersections
        )

    def _corrected(self, n_equal: np.ndarray) -> np.ndarray:
        """Convert match counts to similarity estimates, correcting for low-bit collisions."""
        collision_prob = 2.0**-self.bits
        return (n_equal / self.n_minima - collision_prob) / (1 - collision_prob)


def _pairwise_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the intersection size of every pair of sets using incidence matrix products."""
    order = np.argsort(shingles)
    is_first = np.concatenate([[True], np.diff(shingles[order]) > 0, [True]])
    is_shared = ~(is_first[:-1] & is_first[1:])
    set_indices = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    columns = np.cumsum(is_first[:-1][is_shared]) - 1
    n_columns = columns.max(initial=-1) + 1
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, n_columns, _SHINGLES_PER_MATMUL):
        width = min(_SHINGLES_PER_MATMUL, n_columns - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[set_indices[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections
