"""Distributed connected components for graphs that are too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyword.operators.lookup import hot_key_rule, hybrid_skew_join
from tallyword.sources.scratch import RollingStage, materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the smallest node in its connected component.

    `links` is an edge list with `high` > `low`. Path halving is repeated until the graph is a star
    forest, and each iteration is checkpointed to shared storage.
    """
    checkpoint = RollingStage(links.sparkSession)
    links = checkpoint.advance(links.distinct)
    while not _is_star_forest(links):
        links = checkpoint.advance(_compress_paths, links)
    roots = links.select("low", "low").distinct()
    return links.union(roots).toDF("node", "root")


def _compress_paths(links: DataFrame) -> DataFrame:
    """Run one round of path compression.

    A node's parent is the minimum of itself and its neighbours. The edge to the parent is
    redirected to the grandparent, and every other edge to the parents of its endpoints. Parents of
    high-degree nodes are broadcast to avoid skew from shuffling all their edges to one task.
    """
    endpoints = links.select(F.explode(F.array("high", "low")).alias("node"), "low")
    parents = materialize(
        endpoints.groupBy("node").agg(
            F.min("low").alias("parent"), F.count("*").alias("degree")
        )
    )
    is_hot_key = hot_key_rule(parents, "degree")
    for endpoint in ("high", "low"):
        endpoint_parents = parents.toDF(endpoint, f"{endpoint}_parent", "degree")
        links = hybrid_skew_join(links, endpoint_parents, [endpoint], is_hot_key).drop(
            "degree"
        )
    src = F.expr("IF(low = high_parent, high, high_parent)")
    dst = F.col("low_parent")
    edge_columns = F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    return links.filter(src != dst).select(*edge_columns).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge, the one to its parent."""
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("has_parent", "node")
    )
    is_inner = (F.max("has_parent") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_inner.alias("is_inner"))
        .filter("is_inner")
        .isEmpty()
    )
