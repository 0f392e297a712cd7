"""Bin packing by linear grouping (Fernandez de la Vega and Lueker, 1981) on a length histogram.

Pieces of equal length are interchangeable, as are sequences with the same contents. The plan
run-length encodes both, so its size depends on the capacity rather than the number of documents.
"""

from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np

# The LP solver stops once the solution is provably within this gap of the optimum.
_OPTIMALITY_GAP = 1e-4
# Stop trying alternative plans at this fill ratio, since further gains are negligible.
_TARGET_FILL_RATIO = 0.9995


class Slot(NamedTuple):
    """Placement of the pieces of one length with ranks in [`first_rank`, `stop_rank`).

    The pieces fill consecutive sequences, `per_sequence` in each, starting at `first_offset`.
    """

    length: int
    first_rank: int
    stop_rank: int
    first_sequence: int
    per_sequence: int
    first_offset: int

    @property
    def stop_sequence(self) -> int:
        """The exclusive end of the slot's range of sequence ids."""
        return (
            self.first_sequence
            + (self.stop_rank - self.first_rank) // self.per_sequence
        )

    def after(self, n_sequences: int) -> "Slot":
        """Return a copy of the slot with its sequence ids shifted by `n_sequences`."""
        return self._replace(first_sequence=self.first_sequence + n_sequences)


class _SequenceRun(NamedTuple):
    """Consecutive sequences with identical contents."""

    free: int
    first: int
    count: int


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    n_groups: int = 128,
    small_shares: Sequence[float] = (1 / 4, 1 / 8),
) -> list[Slot]:
    """Pack `counts[length]` pieces of each length into a near-minimal number of sequences.

    Lengths above a cutoff fraction of the capacity are rounded up to `n_groups` sizes. The cutting
    stock problem is solved for those sizes, then actual lengths are substituted for rounded ones.
    Small pieces and leftovers from fractional patterns are placed by best-fit decreasing. The best
    cutoff depends on the lengths, so `small_shares` are tried until one meets the target fill ratio.
    """
    n_tokens = sum(length * n for length, n in counts.items())
    plans = []
    for cutoff in small_shares:
        plan = _PackingPlan(counts, capacity)
        large_counts = {
            size: n for size, n in counts.items() if cutoff * capacity < size < capacity
        }
        for sizes, n_sequences in solve_cutting_stock(
            round_up_lengths(large_counts, n_groups), capacity
        ):
            plan.substitute(sizes, n_sequences)
        plan.best_fit_rest()
        plans.append(plan)
        if n_tokens >= _TARGET_FILL_RATIO * capacity * (plan.n_sequences - 1):
            break
    return min(plans, key=lambda plan: plan.n_sequences).slots


def round_up_lengths(counts: Mapping[int, int], n_groups: int) -> Counter[int]:
    """Split the sorted pieces into equal-count groups and round lengths up to the group maximum."""
    lengths = sorted(counts, reverse=True)
    cumulative_counts = np.cumsum([counts[length] for length in lengths])
    total = sum(counts.values())
    rounded: Counter[int] = Counter()
    for group in range(n_groups):
        start = group * total // n_groups
        stop = (group + 1) * total // n_groups
        if start < stop:
            rounded[lengths[bisect_right(cumulative_counts, start)]] += stop - start
    return rounded


def solve_cutting_stock(
    demand: Mapping[int, int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return packing patterns and their usage counts (rounded down), largest sizes first.

    Uses the simplex method with column generation (Gilmore and Gomory, 1961): the pattern that
    enters the basis is the one with the highest value at the current dual prices.
    """
    if not demand:
        return []
    sizes = np.array(sorted(demand, reverse=True))
    # Equal-count groups cause many degenerate pivots. A small fixed perturbation prevents cycling.
    jitter = 1 + 1e-7 * np.random.RandomState(0).random_sample(len(sizes))
    perturbed_demand = np.array([demand[size] for size in sizes]) * jitter
    basis = np.diag(capacity // sizes)
    inverse = np.diag(1 / basis.diagonal())
    while True:
        dual_prices = inverse.sum(axis=0)
        entering = _solve_knapsack(sizes, dual_prices, capacity)
        if dual_prices @ entering <= 1 + _OPTIMALITY_GAP:
            break
        direction = inverse @ entering
        eligible_rows = np.flatnonzero(direction > 1e-9)
        leaving = eligible_rows[
            np.argmin(
                inverse[eligible_rows] @ perturbed_demand / direction[eligible_rows]
            )
        ]
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[leaving] = pivot_row, entering
    pattern_counts = zip(basis, inverse @ perturbed_demand, strict=True)
    return sorted(
        (
            (np.repeat(sizes, row).tolist(), int(n))
            for row, n in pattern_counts
            if n >= 1
        )
    )[::-1]


def _solve_knapsack(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Solve the unbounded knapsack problem and return the count of each size.

    The DP table is filled in blocks as wide as the smallest size, so entries within a block don't
    depend on each other.
    """
    best_values = np.zeros(capacity + 1)
    block_size = sizes.min()

    def compute_candidate_values(remaining: np.ndarray | int) -> np.ndarray:
        return np.where(remaining >= sizes, best_values[remaining - sizes] + prices, 0)

    for start in range(block_size, capacity + 1, block_size):
        capacities = np.arange(start, min(start + block_size, capacity + 1))
        best_values[capacities] = compute_candidate_values(capacities[:, None]).max(
            axis=1, initial=0
        )
    item_counts, remaining = np.zeros(len(sizes), np.int64), capacity
    while best_values[remaining] > 0:
        best_item = compute_candidate_values(remaining).argmax()
        item_counts[best_item] += 1
        remaining -= sizes[best_item]
    return item_counts


class _PackingPlan:
    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.slots: list[Slot] = []
        self._capacity = capacity
        self._counts = counts
        self._left = +Counter(counts)
        self._lengths = sorted(self._left)
        self._runs: list[_SequenceRun] = []
        self.n_sequences = 0

    def substitute(self, sizes: list[int], n_sequences: int) -> None:
        """Fill up to `n_sequences` of one pattern, replacing rounded sizes with actual lengths."""
        while n_sequences and (contents := self._longest_fitting(sizes)):
            count = min(
                n_sequences,
                *(self._left[length] // n for length, n in contents.items()),
            )
            run = self._open(count)
            for length, per_sequence in contents.items():
                run = self._put(run, length, per_sequence)
            insort(self._runs, run)
            n_sequences -= count

    def best_fit_rest(self) -> None:
        """Place the remaining pieces using best-fit decreasing."""
        while self._lengths:
            length = self._lengths[-1]
            n_remaining = self._left[length]
            index = bisect_left(self._runs, (length,))
            if index < len(self._runs):
                run = self._runs.pop(index)
            else:
                run = self._open(max(1, n_remaining // (self._capacity // length)))
            per_sequence = min(run.free // length, n_remaining)
            count = min(run.count, n_remaining // per_sequence)
            insort(
                self._runs, self._put(run._replace(count=count), length, per_sequence)
            )
            if count < run.count:
                insort(
                    self._runs,
                    _SequenceRun(run.free, run.first + count, run.count - count),
                )

    def _longest_fitting(self, sizes: list[int]) -> Counter[int]:
        """For each size, select the longest remaining piece that fits in it plus any unused space.

        Carrying unused space forward recovers most of the capacity lost to rounding up.
        """
        contents: Counter[int] = Counter()
        free_space = self._capacity - sum(sizes)
        for size in sizes:
            free_space += size
            for index in reversed(range(bisect_right(self._lengths, free_space))):
                length = self._lengths[index]
                if contents[length] < self._left[length]:
                    contents[length] += 1
                    free_space -= length
                    break
        return contents

    def _open(self, count: int) -> _SequenceRun:
        self.n_sequences += count
        return _SequenceRun(self._capacity, self.n_sequences - count, count)

    def _put(self, run: _SequenceRun, length: int, per_sequence: int) -> _SequenceRun:
        first_rank = self._counts[length] - self._left[length]
        n_pieces = run.count * per_sequence
        offset = self._capacity - run.free
        self.slots.append(
            Slot(
                length,
                first_rank,
                first_rank + n_pieces,
                run.first,
                per_sequence,
                offset,
            )
        )
        self._left[length] -= n_pieces
        if not self._left[length]:
            self._lengths.pop(bisect_left(self._lengths, length))
        return run._replace(free=run.free - length * per_sequence)
