"""Find connected members within groups, with bounded task sizes and without materializing pairs.

Each group is hash-partitioned into blocks, and its most central member, the pivot, is replicated to
every block. Members connected to the pivot within their block are *settled*: they all belong to one
component, so further edges among them are redundant. A very large group of near-duplicates thus
takes linear time. Only blocks of unsettled members are then compared with every other block, so no
connection is missed. The cost of this second phase is proportional to the number of unsettled
members times the group size, but it is distributed across all tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.llm.tasks import SLICE_BYTES, Columns, iter_rows, map_batches
from tallyword.operators.lookup import lookup_join
from tallyword.sources.scratch import stage

# Maps member payloads to a square adjacency matrix of matching pairs.
Matcher = Callable[[Sequence[bytes]], np.ndarray]
# Maps members to a vertex cover: a table of `node`s that includes an endpoint of every edge.
CoverFn = Callable[[DataFrame], DataFrame]

# Computing a vertex cover costs about as much as comparing this many blocks with all others.
_MIN_BLOCKS_FOR_COVER = 8
_TILE_KEYS = ("group", "block", "other_block")
_COMPARISON_SCHEMA = {
    "group": "bigint",
    "node": "bigint",
    "root": "bigint",
    "settled": "boolean",
    "load": "double",
    "payload": "binary",
}


def find_links_within_groups(
    members: DataFrame, match: Matcher, cover: CoverFn | None = None
) -> DataFrame:
    """Return edges (`high`, `low`) with the same connectivity as all within-group matching pairs.

    `members` has the columns `group`, `node`, `centrality`, a binary `payload`, `load` as a
    fraction of one block's capacity, and `group_load`, the group's total load. It is scanned twice.
    `cover` reduces the work when many members are unsettled, and never changes the result.
    """
    members = members.withColumn("n_blocks", F.ceil("group_load"))
    pivots = (
        members.filter("n_blocks > 1")
        .groupBy("group", "n_blocks")
        .agg(F.max(F.struct("centrality", "node", "load", "payload")).alias("pivot"))
        .select(
            "group",
            "pivot.*",
            F.explode(_index_range(F.col("n_blocks"))).alias("block"),
        )
        .withColumn("is_pivot", F.lit(True))
    )
    blocks = members.withColumn("block", _assign_block(F.col("n_blocks")))
    tiles = blocks.unionByName(pivots, allowMissingColumns=True)
    results = stage(
        _match_within_tiles(tiles.withColumn("other_block", F.col("block")), match)
    )
    split_members = results.filter("settled IS NOT NULL")
    unsettled_loads = (
        split_members.filter("NOT settled")
        .groupBy("group")
        .agg(F.sum("load").alias("load"))
    )
    if max_unsettled_load := unsettled_loads.agg(F.max("load")).first()[0]:
        if cover and max_unsettled_load > _MIN_BLOCKS_FOR_COVER:
            split_members = _prune_with_cover(split_members, cover(split_members))
        results = results.union(
            _match_within_tiles(_build_unresolved_tiles(split_members), match)
        )
    return results.filter("node > root").selectExpr("node AS high", "root AS low")


def _prune_with_cover(members: DataFrame, cover: DataFrame) -> DataFrame:
    """Recompute `settled` from the vertex cover in groups where that leaves fewer unsettled.

    Members outside a cover have no edges between them, so they need no pairwise comparison.
    """
    flagged = stage(
        members.join(cover.withColumn("in_cover", F.lit(True)), "node", "left")
    )
    use_cover = (F.count("in_cover") < F.count_if(~F.col("settled"))).alias("is_better")
    groups = flagged.groupBy("group").agg(use_cover, F.count("*").alias("size"))
    settled = F.when(F.col("is_better"), F.isnull("in_cover")).otherwise(
        F.col("settled")
    )
    return lookup_join(flagged, groups, ["group"], demand="size").withColumn(
        "settled", settled
    )


def _build_unresolved_tiles(members: DataFrame) -> DataFrame:
    """Reassign multi-block groups to blocks and pair each unsettled block with every block.

    Blocks of unsettled members are numbered first.
    """
    settled = F.col("settled")
    block = F.col("block")
    partner = F.col("partner")
    n_unsettled = F.col("n_open")
    n_settled = F.col("n_settled")
    groups = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(~settled, F.col("load")))).alias("n_open"),
        F.ceil(F.sum(F.when(settled, F.col("load")))).alias("n_settled"),
        F.count("*").alias("n_members"),
    )
    block_id = F.when(settled, n_unsettled + _assign_block(n_settled)).otherwise(
        _assign_block(n_unsettled)
    )
    partner_blocks = _index_range(
        F.when(settled, n_unsettled).otherwise(n_unsettled + n_settled)
    )
    return (
        lookup_join(
            members, groups.filter(n_unsettled > 0), ["group"], demand="n_members"
        )
        .withColumn("block", block_id)
        .withColumn("partner", F.explode(partner_blocks))
        .withColumns(
            {
                "block": F.least(block, partner),
                "other_block": F.greatest(block, partner),
            }
        )
        .withColumn("is_pivot", F.lit(False))
    )


def _assign_block(n_blocks: Column) -> Column:
    return F.pmod(F.xxhash64("node"), n_blocks)


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0), count - 1)


def _match_within_tiles(tiles: DataFrame, match: Matcher) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        results, n_bytes = [], 0
        for (group, *_), rows in groupby(iter_rows(batches), itemgetter(0, 1, 2)):
            *_, nodes, pivot_flags, loads, payloads = zip(*rows, strict=True)
            roots = [
                nodes[root_index] for root_index in _label_components(match(payloads))
            ]
            pivot_root = roots[pivot_flags.index(True)] if True in pivot_flags else None
            for node, root, is_pivot, *fields in zip(
                nodes, roots, pivot_flags, loads, payloads
            ):
                if pivot_root is not None and not is_pivot:
                    results.append((group, node, root, root == pivot_root, *fields))
                elif node != root:
                    results.append((group, node, root, None, None, None))
            n_bytes += sum(map(len, payloads))
            if n_bytes >= SLICE_BYTES and results:
                yield dict(zip(_COMPARISON_SCHEMA, zip(*results)))
                results, n_bytes = [], 0
        if results:
            yield dict(zip(_COMPARISON_SCHEMA, zip(*results)))

    rows = tiles.select(*_TILE_KEYS, "node", "is_pivot", "load", "payload")
    ordered = rows.repartition(*_TILE_KEYS).sortWithinPartitions(*_TILE_KEYS, "node")
    schema = ", ".join(
        f"`{name}` {dtype}" for name, dtype in _COMPARISON_SCHEMA.items()
    )
    return map_batches(ordered, compare_tiles, schema)


def _label_components(adjacency: np.ndarray) -> list[int]:
    """Label each row of a symmetric adjacency matrix with the lowest index in its component."""
    if adjacency[0].all():
        return [0] * len(adjacency)
    labels = np.full(len(adjacency), -1)
    for seed in range(len(adjacency)):
        frontier = [seed] if labels[seed] < 0 else []
        while len(frontier):
            labels[frontier] = seed
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & (labels < 0))
    return labels.tolist()
