"""Near-duplicate document detection using b-bit MinHash.

1. A single pass computes each text's shingle set digest, LSH band keys and packed signature.
   Documents with identical sets collapse into one node, so exact duplicates add no further work.
2. Nodes that share a band key are candidates. Candidates with similar signatures form clusters.
3. Only the clustered texts are reread, and their edges are verified on the full shingle sets.

Steps 2 and 3 use `group_links`, so no bucket or cluster is truncated or collected in one task.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.llm.components import connected_components
from tallyword.llm.group_links import find_links_within_groups
from tallyword.llm.minhash import MinHash
from tallyword.llm.tasks import (
    Columns,
    document_id,
    map_batches,
    slice_batches,
    temp_column_name,
    text_or_empty,
)
from tallyword.operators.lookup import broadcast_if_small, lookup_join
from tallyword.sources.scratch import materialize, stage

MAX_BLOCK_DOCUMENTS = 256
MAX_BLOCK_SHINGLES = 2**19


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = MAX_BLOCK_DOCUMENTS
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and a `kept` flag for each document.

    Documents are linked when the Jaccard similarity of their shingle sets meets the threshold.
    `component_id` is the smallest id in the connected component, and that document is kept.
    `block_size` limits task memory and doesn't affect the result. Long texts are not truncated.

    Null, empty or blank texts have no shingles and are never linked. All rows are returned: rows
    that share an id are evaluated on their own texts, and duplicate rows get the same result. Null
    ids sort last. Other columns are ignored, and empty input produces empty output.
    """
    is_kept = F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")
    return _assign_duplicate_groups(docs, minhash, block_size).select(
        "doc_id", "n_shingles", "component_id", is_kept
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHash = MinHash(), block_size: int = MAX_BLOCK_DOCUMENTS
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    This holds even when rows are exact duplicates or tie for the smallest id.
    """
    key_col = temp_column_name()
    representatives = (
        _assign_duplicate_groups(docs, minhash, block_size)
        .select(F.col("leader_key").alias(key_col))
        .distinct()
    )
    unique_docs = docs.withColumn(key_col, _row_key()).dropDuplicates([key_col])
    return unique_docs.join(representatives.hint("merge"), key_col, "left_semi").drop(
        key_col
    )


def _row_key() -> Column:
    """Hash the id and text into a key that distinguishes rows with null or duplicate ids."""
    doc_id = F.coalesce(document_id().cast("string"), F.lit(""))
    return F.unhex(F.md5(F.concat_ws(":", doc_id, text_or_empty())))


def _assign_duplicate_groups(
    docs: DataFrame, minhash: MinHash, block_size: int
) -> DataFrame:
    texts = docs.select(document_id(), _row_key().alias("row_key"), text_or_empty())
    sketches = stage(_compute_sketches(texts, minhash))
    sort_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "row_key")
    nodes = stage(
        sketches.filter("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature", "bands")
        .agg(F.min(sort_key).alias("leader"), F.count("*").alias("n_rows"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = stage(_find_lsh_candidates(nodes))
    bucket_members = _build_bucket_members(candidates, block_size)
    clusters = connected_components(
        find_links_within_groups(bucket_members, minhash.may_match)
    )
    cluster_members = stage(
        _build_cluster_members(candidates.join(clusters, "node"), texts, block_size)
    )
    cover_filter = partial(
        _filter_by_shared_shingles,
        sizes=candidates.select("node", "n_shingles"),
        minhash=minhash,
    )
    components = connected_components(
        find_links_within_groups(cluster_members, minhash.match, cover_filter)
    )
    return _join_representatives(sketches, _select_representatives(nodes, components))


def _compute_sketches(texts: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            bands, signatures = minhash.sketch(shingles, offsets)
            yield {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets)
                ],
                "signature": [signature.tobytes() for signature in signatures],
                "bands": list(bands.view(np.int64)),
            }

    schema = (
        "doc_id bigint, row_key binary, n_shingles bigint,"
        " digest binary, signature binary, bands array<bigint>"
    )
    return map_batches(texts, sketch_texts, schema)


def _find_lsh_candidates(nodes: DataFrame) -> DataFrame:
    """Return the nodes that share a band key, each with its `buckets` (at most one per band).

    Very similar texts collide in most bands, so buckets with identical members are deduplicated.
    `centrality` is the total size of a node's buckets. It is highest for the text that the others
    are variants of.
    """
    node_bands = nodes.select("node", F.explode("bands").alias("group"))
    bucket_aggs = [
        F.count("*").alias("size"),
        F.min("node"),
        F.bit_xor(F.xxhash64("node")),
    ]
    buckets = (
        node_bands.groupBy("group")
        .agg(*bucket_aggs)
        .toDF("group", "size", "first", "checksum")
    )
    distinct_buckets = (
        buckets.filter("size > 1").groupBy("size", "first", "checksum").min("group")
    )
    node_buckets = (
        lookup_join(
            node_bands,
            distinct_buckets.drop("first", "checksum").toDF("size", "group"),
            ["group"],
            "size",
        )
        .groupBy("node")
        .agg(
            F.sum("size").alias("centrality"),
            F.collect_list(F.struct("group", "size")).alias("buckets"),
        )
    )
    return node_buckets.join(
        nodes.select("node", "signature", "n_shingles", "leader.row_key"), "node"
    )


def _build_bucket_members(candidates: DataFrame, block_size: int) -> DataFrame:
    members = candidates.selectExpr(
        "node", "centrality", "signature AS payload", "inline(buckets)"
    )
    return members.withColumns(
        {"load": F.lit(1 / block_size), "group_load": F.col("size") / block_size}
    )


def _build_cluster_members(
    clustered_nodes: DataFrame, texts: DataFrame, block_size: int
) -> DataFrame:
    """Join one text to each clustered node. Long texts get a higher load, so fewer fit a block."""
    weight = F.least(F.col("n_shingles") / MAX_BLOCK_SHINGLES, F.lit(1.0))
    load = F.greatest(weight, F.lit(1 / block_size)).alias("load")
    group = F.col("root").alias("group")
    members = materialize(
        clustered_nodes.select(group, "node", "centrality", "row_key", load)
    )
    group_loads = members.groupBy("group").agg(
        F.sum("load").alias("group_load"), F.count("*").alias("n")
    )
    members = materialize(
        lookup_join(members, group_loads, ["group"], demand="n").drop("n")
    )
    payloads = texts.select("row_key", F.col("text").cast("binary").alias("payload"))
    return payloads.join(broadcast_if_small(members), "row_key").dropDuplicates(
        ["row_key"]
    )


def _filter_by_shared_shingles(
    members: DataFrame, sizes: DataFrame, minhash: MinHash
) -> DataFrame:
    """Return members with few enough unshared shingles to be the smaller set of a matching pair.

    At similarity t, the smaller set shares at least 2t / (1 + t) of its shingles. This prunes large
    groups of templated texts, which are similar but each contain a unique section.
    """

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            shingles, offsets = minhash.shingle_sets(batch["text"])
            distinct, first_indices, counts = np.unique(
                shingles, return_index=True, return_counts=True
            )
            node_ids = batch["node"].take(
                np.searchsorted(offsets, first_indices, "right") - 1
            )
            yield {"shingle": distinct.view(np.int64), "node": node_ids, "uses": counts}

    texts = members.select("node", F.col("payload").cast("string").alias("text"))
    unshared_counts = (
        map_batches(texts, count_shingles, "shingle bigint, node bigint, uses bigint")
        .groupBy("shingle")
        .agg(F.sum("uses").alias("uses"), F.min("node").alias("node"))
        .filter("uses = 1")
        .groupBy("node")
        .count()
    )
    max_unshared = F.ceil(
        F.col("n_shingles") * (1 - minhash.threshold) / (1 + minhash.threshold)
    )
    node_counts = sizes.join(unshared_counts, "node", "left")
    return node_counts.filter(F.zeroifnull("count") <= max_unshared).select("node")


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each shingle set in a multi-row group to the id and row key of the group's first row."""
    members = materialize(
        nodes.join(components, "node", "left")
        .filter("root IS NOT NULL OR n_rows > 1")
        .select("digest", "n_rows", "leader", F.coalesce("root", "node").alias("root"))
    )
    representatives = (
        members.groupBy("root")
        .agg(F.min("leader").alias("first"), F.count("*").alias("n_sets"))
        .selectExpr(
            "root", "n_sets", "first.doc_id AS leader_id", "first.row_key AS leader_key"
        )
    )
    joined = lookup_join(members, representatives, ["root"], demand="n_sets")
    return joined.select("digest", "n_rows", "leader_id", "leader_key")


def _join_representatives(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Join each row to its group's representative, defaulting to the row itself.

    To avoid skew, heavily duplicated texts and empty texts (which all share one digest) are not
    shuffled by digest.
    """
    is_empty = F.col("n_shingles") == 0
    joined = lookup_join(
        sketches.filter(~is_empty),
        representatives,
        ["digest"],
        demand="n_rows",
        how="left",
    )
    return joined.unionByName(
        sketches.filter(is_empty), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(leader_key IS NULL, doc_id, leader_id) AS component_id",
        "coalesce(leader_key, row_key) AS leader_key",
    )
