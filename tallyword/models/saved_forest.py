"""Serialize a trained forest in MLlib's persistence format, so MLlib loads it as a native model."""

import io
import json
import time
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tallyword.models.histograms import NO_SPLIT, GrownForest, variance_reduction
from tallyword.session import create_small_df
from tallyword.settings import ForestSettings
from tallyword.sources import files


def write_forest(
    spark: SparkSession, path: str, forest: GrownForest, settings: ForestSettings
) -> None:
    """Write the forest to a new directory in MLlib's format."""
    common_params = {
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "seed": settings.seed,
    }

    def build_metadata(class_name: str, **params: int) -> dict:
        return {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": f"{class_name}_{uuid.uuid4().hex[:12]}",
            "timestamp": round(time.time() * 1000),
            "sparkVersion": spark.version,
            "paramMap": {"impurity": "variance", **common_params, **params},
            "defaultParamMap": {},
            "numFeatures": len(forest.edges),
            **params,
        }

    forest_metadata = build_metadata(
        "RandomForestRegressionModel", numTrees=settings.num_trees
    )
    files.write_json(spark, f"{path}/metadata/part-00000", forest_metadata)
    tree_rows = [
        (tree, json.dumps(build_metadata("DecisionTreeRegressionModel")), 1.0)
        for tree in range(settings.num_trees)
    ]
    tree_metadata_df = create_small_df(
        spark, tree_rows, "treeID int, metadata string, weights double"
    )
    tree_metadata_df.coalesce(1).write.parquet(f"{path}/treesMetadata")

    mean = F.col("total") / F.col("weight")
    threshold = F.when(F.col("slot") != NO_SPLIT, F.array("threshold")).otherwise(
        F.array()
    )
    node_data = F.struct(
        "id",
        mean.alias("prediction"),
        F.greatest(F.col("squares") / F.col("weight") - mean * mean, F.lit(0.0)).alias(
            "impurity"
        ),
        F.array("weight", "total", "squares").alias("impurityStats"),
        F.col("weight").cast("bigint").alias("rawCount"),
        "gain",
        "leftChild",
        "rightChild",
        F.struct(
            F.col("slot").alias("featureIndex"),
            threshold.alias("leftCategoriesOrThreshold"),
            F.lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    nodes_df = spark.createDataFrame(_build_node_table(forest))
    nodes_df.select("treeID", node_data.alias("nodeData")).write.parquet(f"{path}/data")


def write_forest_arrays(spark: SparkSession, path: str, forest: GrownForest) -> None:
    """Write the forest's arrays, used for vectorized batch prediction, to a new `.npz` file."""
    buffer = io.BytesIO()
    np.savez(buffer, forest.edges, forest.moments, *forest.levels)
    files.write_bytes(spark, path, buffer.getvalue())


def read_forest_arrays(spark: SparkSession, path: str) -> GrownForest | None:
    """Read a forest written by `write_forest_arrays`, or return None if the file is missing."""
    if not files.exists(spark, path):
        return None
    with np.load(io.BytesIO(files.read_bytes(spark, path))) as arrays:
        edges, moments, *levels = arrays.values()
    return GrownForest(edges, tuple(levels), moments)


def _build_node_table(forest: GrownForest) -> pa.Table:
    """Build one row per node, with level-order IDs per tree. Leaves use -1 for missing fields."""
    # Concatenating the levels gives a heap layout: index k has children 2k + 1 and 2k + 2.
    moments_by_level = [forest.moments]
    for _ in forest.levels:
        moments_by_level.insert(
            0, moments_by_level[0][:, :, ::2] + moments_by_level[0][:, :, 1::2]
        )
    weight, label_sum, label_sum_sq = np.concatenate(moments_by_level, axis=2).swapaxes(
        0, 1
    )
    leaf_level = np.full(forest.moments[:, :2].shape, NO_SPLIT, np.int32)
    feature_idx, last_bin = np.concatenate(
        [*forest.levels, leaf_level], axis=2
    ).swapaxes(0, 1)

    exists = np.ones(feature_idx.shape, bool)
    exists[:, 1:] = np.repeat(
        feature_idx[:, : feature_idx.shape[1] // 2] != NO_SPLIT, 2, axis=1
    )
    node_id = exists.cumsum(axis=1, dtype=np.int32) - 1
    tree, heap_idx = np.nonzero(exists)
    is_split = feature_idx[exists] != NO_SPLIT
    left, right = (
        (tree, np.where(is_split, 2 * heap_idx + offset, 0)) for offset in (1, 2)
    )
    gain = variance_reduction(
        weight[left], label_sum[left], weight[right], label_sum[right]
    )
    return pa.table(
        {
            "treeID": tree.astype(np.int32),
            "id": node_id[exists],
            "weight": weight[exists],
            "total": label_sum[exists],
            "squares": label_sum_sq[exists],
            "gain": np.where(is_split, gain, -1),
            "leftChild": np.where(is_split, node_id[left], -1),
            "rightChild": np.where(is_split, node_id[right], -1),
            "slot": feature_idx[exists],
            "threshold": forest.edges[
                feature_idx[exists], np.where(is_split, last_bin[exists], 0)
            ],
        }
    )
