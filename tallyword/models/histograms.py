"""Histogram-based random forest regression, trained with one Spark job per tree level.

The algorithm follows MLlib: Poisson bootstrap weights, binned features, a random third of the
features as candidates at each node, and the split with the highest variance reduction. It is
cheaper because a row is cached as its label and one byte per feature, whereas MLlib stores a weight
and a node for every tree. Both are recomputed at each level, vectorized over a block of rows.

Each task sums the histograms of its blocks, and a shuffle by tree merges them and selects the
splits. Blocks and random draws depend only on the rows, and scores are integers that sum without
rounding error, so the forest is independent of the number of tasks.
"""

import math
import sys
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.settings import ForestSettings

# Serialize this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sized so that one block's arrays fit in the CPU cache.
BLOCK_ROWS = 25_000
MAX_BLOCKS_PER_TASK = 128
# Bin edges are quantiles of a sample. The sample size matches MLlib's.
EDGE_SAMPLE_ROWS = 10_000
# Up to this depth, splitting a row bitset per node is faster than routing rows individually.
ROW_SET_LEVELS = 6
# There is one bitset (one bit per row) per feature and bin. Cap their number to limit memory use.
MAX_ROW_SETS = 600

NO_SPLIT = -1

# A block ID paired with each row's bins, packed into 64-bit words, and the rows' labels.
# The bitsets from `PartialForest.row_sets` are an optional third array.
Block = tuple[int, tuple[np.ndarray | None, ...]]


@dataclass(frozen=True)
class PartialForest:
    """A forest during training, holding the levels built so far.

    Attributes:
        levels: One array per depth, indexed by tree, then 0 for the split feature index or 1 for
            the last bin that goes left, then node. Node k has children 2k and 2k + 1 on the next
            level. A node without a split sends all its rows to the left child.
    """

    n_trees: int
    n_features: int
    n_bins: int
    seed: int
    levels: tuple[np.ndarray, ...] = ()

    @property
    def n_nodes(self) -> int:
        """The number of nodes per tree in the next level to build."""
        return 2 ** len(self.levels)

    def offered_slots(self, tree: int) -> np.ndarray:
        """Sample candidate feature indices, one column per node. A single-tree forest uses all."""
        n_candidates = (
            math.ceil(self.n_features / 3) if self.n_trees > 1 else self.n_features
        )
        rng = np.random.default_rng([self.seed, 0, tree, len(self.levels)])
        return rng.random((self.n_features, self.n_nodes)).argsort(axis=0)[
            :n_candidates
        ]

    def weights(self, tree: int, block: int, n_rows: int) -> np.ndarray:
        """Return how many times each row of a block appears in the tree's bootstrap sample."""
        random_bits = np.random.PCG64([self.seed, 1, tree, block]).random_raw(
            n_rows // 4 + 1
        )
        return _POISSON_QUANTILES.take(random_bits.view(np.uint16)[:n_rows])

    def histograms(self, tree: int, blocks: list[Block]) -> np.ndarray:
        """Sum weights (real) and weighted labels (imaginary) by candidate feature, node and bin."""
        bit_offsets = self.offered_slots(tree) * self._bin_bits
        totals = np.zeros((len(bit_offsets), self.n_nodes * self.n_bins), complex)
        for words, node, weight, label in self._samples(tree, blocks):
            stats = np.empty(len(node), complex)
            node_offset = node * self.n_bins
            stats.real, stats.imag = weight, weight * label
            for histogram, bit_offset in zip(totals, bit_offsets, strict=True):
                bin_idx = self._bins(words, _take_unchecked(bit_offset, node))
                bin_idx += node_offset
                np.add.at(histogram, bin_idx, stats)
        return totals.reshape(len(bit_offsets), self.n_nodes, self.n_bins)

    def best_splits(self, tree: int, histograms: np.ndarray) -> np.ndarray:
        """Select the splits for the tree's next level from the histograms of all rows."""
        left = histograms.cumsum(axis=2)[:, :, :-1]
        right = histograms[:, :, ::-1].cumsum(axis=2)[:, :, -2::-1]
        gains = variance_reduction(left.real, left.imag, right.real, right.imag)
        gains = gains.swapaxes(0, 1).reshape(self.n_nodes, -1)
        best_candidate, last_bin = np.divmod(gains.argmax(axis=1), self.n_bins - 1)
        is_split = gains.max(axis=1) > 0
        if self.levels:
            is_split &= np.repeat(self.levels[-1][tree, 0] != NO_SPLIT, 2)
        feature_idx = self.offered_slots(tree)[best_candidate, np.arange(self.n_nodes)]
        return np.where(
            is_split, [feature_idx, last_bin], [[NO_SPLIT], [self.n_bins]]
        ).astype(np.int32)

    def moments(self, tree: int, blocks: list[Block]) -> np.ndarray:
        """Return the weighted count, sum and sum of squares of the labels, one column per node."""
        totals = np.zeros((3, self.n_nodes))
        for _, node, weight, label in self._samples(tree, blocks):
            stats = weight, weight * label, weight * label * label
            totals += [np.bincount(node, stat, self.n_nodes) for stat in stats]
        return totals

    @property
    def _bin_bits(self) -> int:
        return 8 * np.min_scalar_type(self.n_bins).itemsize

    def _bins(self, words: np.ndarray, bit_offset: np.ndarray) -> np.ndarray:
        """Overwrite each row's `bit_offset` with the bin there. A shift is faster than a lookup."""
        n_words, word = words.shape[1], words.ravel()
        if n_words > 1:
            word = _take_unchecked(
                word, np.arange(0, len(word), n_words) + (bit_offset >> 6)
            )
            bit_offset &= 63
        bins = np.right_shift(word, bit_offset, out=bit_offset)
        bins &= 2**self._bin_bits - 1
        return bins

    def row_sets(self, words: np.ndarray) -> np.ndarray | None:
        """Build bitsets of the rows that go right, per feature and last bin. Trees share them."""
        if not self.levels or self.n_features * self.n_bins > MAX_ROW_SETS:
            return None
        bins = words.view(f"<u{self._bin_bits // 8}").T[: self.n_features].copy()
        last_bins = np.arange(self.n_bins + 1, dtype=bins.dtype)[:, None]
        return np.concatenate(
            [np.packbits(column > last_bins, axis=1) for column in bins]
        )

    def with_row_sets(self, block: Block) -> Block:
        """Return the block with its `row_sets` appended."""
        block_id, (words, labels) = block
        return block_id, (words, labels, self.row_sets(words))

    def router(self, tree: int) -> Callable[..., np.ndarray]:
        """Return a function that maps rows of packed bins to nodes below the tree's last level.

        The function is faster when given the block's `row_sets`. In that case, if the rows are a
        subset of the block, it also needs their indices within the block as `places`.
        """
        bits = self._bin_bits
        splits = []
        bitset_indices = []
        node_order = np.zeros(1, np.int64)
        for level in self.levels:
            feature_idx, last_bin = np.maximum(level[tree], 0, dtype=np.int64)
            # Store the left child index above the bin bits. A bin past `last_bin` carries into it.
            left = 2 * np.arange(len(feature_idx)) << bits
            splits.append((feature_idx * bits, left + 2**bits - 1 - last_bin))
            if len(bitset_indices) < ROW_SET_LEVELS:
                bitset_indices.append(
                    (feature_idx * (self.n_bins + 1) + last_bin)[node_order]
                )
                node_order = np.concatenate([2 * node_order, 2 * node_order + 1])

        def route(
            words: np.ndarray,
            places: np.ndarray | None = None,
            row_sets: np.ndarray | None = None,
        ) -> np.ndarray:
            if row_sets is None:
                node = np.zeros(len(words), np.int64)
                remaining_splits = splits
            else:
                node = _route_rows_to_nodes(row_sets, bitset_indices)
                node = (
                    node[: len(words)]
                    if places is None
                    else _take_unchecked(node, places)
                )
                node = node.astype(np.int64)
                remaining_splits = splits[len(bitset_indices) :]
            for bit_offset, carry_bias in remaining_splits:
                child = self._bins(words, _take_unchecked(bit_offset, node))
                child += _take_unchecked(carry_bias, node)
                node = np.right_shift(child, bits, out=child)
            return node

        return route

    def _samples(
        self, tree: int, blocks: list[Block]
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the packed bins, nodes, weights and labels of each block's bootstrap sample."""
        route = self.router(tree)
        for block_id, (words, labels, *row_sets) in blocks:
            weights = self.weights(tree, block_id, len(labels))
            in_bag = np.flatnonzero(weights > 0)
            words = _take_unchecked(words, in_bag)
            node = route(words, in_bag, *row_sets)
            yield words, node, _take_unchecked(weights, in_bag).astype(
                float
            ), _take_unchecked(labels, in_bag)


_POISSON_QUANTILES = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(16)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def _take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Return `values[places]`, skipping the bounds check for speed. Indices must be in range."""
    return values.take(places, axis=0, mode="wrap")


def _route_rows_to_nodes(
    row_sets: np.ndarray, bitset_indices: list[np.ndarray]
) -> np.ndarray:
    """Return each row's node after up to eight levels, given the bitset indices of their splits.

    Each level lists all left children before all right children, so no bitset has to be moved.
    """
    node_bitsets = np.empty((2 ** len(bitset_indices), row_sets.shape[1]), np.uint8)
    node_bitsets[0] = 255
    node = np.zeros(8 * row_sets.shape[1], np.uint8)
    for indices in bitset_indices:
        left = node_bitsets[: len(indices)]
        right = node_bitsets[len(indices) : 2 * len(indices)]
        row_sets.take(indices, axis=0, out=right, mode="wrap")
        right &= left
        node += node
        node += np.unpackbits(np.bitwise_or.reduce(right))
        if indices is not bitset_indices[-1]:
            left ^= right
    return node


def variance_reduction(
    left_count: np.ndarray,
    left_sum: np.ndarray,
    right_count: np.ndarray,
    right_sum: np.ndarray,
) -> np.ndarray:
    """Return the reduction in label variance from a split, or 0 if either side is empty."""
    mean_diff = left_sum / left_count.clip(1) - right_sum / right_count.clip(1)
    return (
        left_count * right_count * (mean_diff / (left_count + right_count).clip(1)) ** 2
    )


@dataclass(frozen=True)
class GrownForest:
    """A trained forest, as returned by `grow_forest`.

    Attributes:
        edges: The inclusive upper bound of each bin, indexed by feature and bin.
        levels: The splits, in the same layout as `PartialForest.levels`.
        moments: `PartialForest.moments` of the nodes below the last level, indexed by tree.
    """

    edges: np.ndarray
    levels: tuple[np.ndarray, ...]
    moments: np.ndarray

    def cut_to(self, n_trees: int, depth: int) -> "GrownForest":
        """Truncate to `n_trees` and `depth`. No random draw depends on later trees or levels."""
        levels = tuple(level[:n_trees] for level in self.levels[:depth])
        moments = self.moments[:n_trees].reshape(n_trees, 3, 2**depth, -1).sum(axis=3)
        return GrownForest(self.edges, levels, moments)

    def predict(self, features: str = "features") -> Column:
        """Return the mean tree prediction for a vector column, bit-identical to MLlib's.

        Each batch is routed through one tree at a time, so the tree stays in the CPU cache.
        """
        n_features, n_edges = self.edges.shape
        forest = PartialForest(
            len(self.moments), n_features, n_edges + 1, 0, self.levels
        )
        edges = self.edges
        leaf_means = self.moments[:, 1] / self.moments[:, 0].clip(1)

        @F.arrow_udf("double")
        def average(values: pa.Array) -> pa.Array:
            words = _pack_bins(
                values.flatten().to_numpy().reshape(-1, n_features), edges
            )
            row_sets = forest.row_sets(words)
            leaves = (
                forest.router(tree)(words, None, row_sets)
                for tree in range(forest.n_trees)
            )
            return pa.array(
                sum(map(_take_unchecked, leaf_means, leaves)) / forest.n_trees
            )

        return average(_values(features))


def _values(features: str) -> Column:
    """Convert a vector column to arrays. Dense vectors are read directly to skip the conversion."""
    vector = F.unwrap_udt(features)
    return F.when(vector["indices"].isNull(), vector["values"]).otherwise(
        vector_to_array(features)
    )


def grow_forest(rows: DataFrame, n_rows: int, settings: ForestSettings) -> GrownForest:
    """Train every tree on all `n_rows` rows, which must have `id`, `label` and `features`."""
    rows = rows.withColumn("values", _values("features"))
    row_hash = F.xxhash64(F.lit(settings.seed), "id", "label", "values")
    rows = rows.select(row_hash.alias("key"), "label", "values")
    edges = _compute_bin_edges(rows, n_rows, settings.max_bins)
    blocks = _build_binned_blocks(rows, n_rows, edges).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    forest = PartialForest(
        settings.num_trees, len(edges), settings.max_bins, settings.seed % 2**64
    )
    try:
        for _ in range(settings.max_depth):
            level = _aggregate_by_tree(
                blocks, forest, forest.histograms, forest.best_splits
            )
            forest = replace(forest, levels=(*forest.levels, level))
        moments = _aggregate_by_tree(
            blocks, forest, forest.moments, lambda _, totals: totals
        )
    finally:
        blocks.unpersist()
    return GrownForest(edges, forest.levels, moments)


def _compute_bin_edges(rows: DataFrame, n_rows: int, n_bins: int) -> np.ndarray:
    """Compute approximately equal-frequency bin edges, at midpoints between adjacent values."""
    sample_modulus = max(1, n_rows // max(EDGE_SAMPLE_ROWS, n_bins**2))
    sample = _to_matrix(
        rows.filter(F.col("key") % sample_modulus == 0).select("values").toArrow()
    )
    edges = np.full((sample.shape[1], n_bins - 1), np.inf)
    for feature_idx, column in enumerate(sample.T):
        values, counts = np.unique(column, return_counts=True)
        indices = np.arange(1, n_bins)
        if len(values) > n_bins:
            midranks = counts.cumsum() - counts / 2
            nearest = np.searchsorted(
                midranks, indices * len(column) / n_bins, side="right"
            )
            # A very frequent value would produce duplicate edges, so shift them to the next values.
            indices += np.maximum.accumulate((nearest - indices).clip(0))
        indices = indices[indices < len(values)]
        edges[feature_idx, : len(indices)] = (values[indices - 1] + values[indices]) / 2
    return edges


def _to_matrix(table: pa.Table) -> np.ndarray:
    return table["values"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _pack_bins(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Bin each row's values and pack the bin indices into as few 64-bit words as possible."""
    bin_dtype = np.min_scalar_type(edges.shape[1] + 1).newbyteorder("<")
    bins = np.column_stack(list(map(np.searchsorted, edges, values.T))).astype(
        bin_dtype
    )
    padded = np.pad(bins, [(0, 0), (0, -len(edges) % (8 // bin_dtype.itemsize))])
    return np.ascontiguousarray(padded).view("<i8")


def _build_binned_blocks(rows: DataFrame, n_rows: int, edges: np.ndarray) -> RDD[Block]:
    """Group binned rows into blocks. Use few partitions, as each shuffles a set of histograms."""

    def serialize_block(table: pa.Table) -> pa.Table:
        table = table.sort_by("key")
        arrays = {
            "bins": _pack_bins(_to_matrix(table), edges),
            "labels": table["label"].to_numpy(),
        }
        serialized = {name: [array.tobytes()] for name, array in arrays.items()}
        return pa.table({"block": table["block"][:1], **serialized})

    def deserialize_block(row: tuple) -> Block:
        block_id, bins, labels = row
        labels = np.frombuffer(labels)
        return block_id, (np.frombuffer(bins, "<i8").reshape(len(labels), -1), labels)

    n_blocks = math.ceil(n_rows / BLOCK_ROWS)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(
        n_blocks, n_cores * math.ceil(n_blocks / (n_cores * MAX_BLOCKS_PER_TASK))
    )
    return (
        rows.withColumn("block", F.pmod("key", F.lit(n_blocks)))
        .groupBy("block")
        .applyInArrow(serialize_block, "block bigint, bins binary, labels binary")
        .rdd.map(deserialize_block)
        .partitionBy(n_partitions, int)
    )


def _aggregate_by_tree(
    blocks: RDD[Block],
    forest: PartialForest,
    aggregate_fn: Callable[[int, list[Block]], np.ndarray],
    finalize_fn: Callable[[int, np.ndarray], np.ndarray],
) -> np.ndarray:
    """For each tree, run `aggregate_fn` per partition and apply `finalize_fn` to the sum."""
    n_trees = forest.n_trees

    def aggregate_partition(
        partition_id: int, partition: Iterable[Block]
    ) -> Iterator[tuple]:
        partition = list(map(forest.with_row_sets, partition))
        return (
            ((tree, partition_id), aggregate_fn(tree, partition))
            for tree in range(n_trees)
            if partition
        )

    def merge_partials(sorted_partials: Iterable[tuple]) -> Iterator[tuple]:
        for tree, tree_partials in groupby(
            sorted_partials, lambda partial: partial[0][0]
        ):
            yield tree, finalize_fn(tree, sum(totals for _, totals in tree_partials))

    merged = (
        blocks.mapPartitionsWithIndex(aggregate_partition)
        .repartitionAndSortWithinPartitions(
            min(n_trees, blocks.getNumPartitions()), lambda key: key[0]
        )
        .mapPartitions(merge_partials)
    )
    results = merged.collectAsMap()
    merged.cleanShuffleDependencies()
    return np.stack([results[tree] for tree in range(n_trees)])
