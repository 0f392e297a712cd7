"""Root-to-leaf decision paths of a forest, and per-row averages of values derived from them.

A row's leaf determines its whole path through the tree. Any path-dependent value can therefore be
precomputed once per leaf and looked up for each row. The size of the lookup table depends on the
forest, not on the data.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StructField, StructType

from tallyword.models.trees import Forest
from tallyword.sources.scratch import new_scratch_path


@dataclass(frozen=True)
class LeafPaths:
    """The decision paths of a forest, as arrays with one row per leaf.

    Attributes:
        tree: The ID of the leaf's tree.
        means: The mean training label at each depth, starting at the root. Depths beyond the leaf
            are padded with the leaf's mean.
        split_slots: The index of the split feature at each depth, or -1 at and beyond the leaf.
    """

    forest: Forest
    tree: np.ndarray
    means: np.ndarray
    split_slots: np.ndarray

    @classmethod
    def of(cls, spark: SparkSession, forest: Forest) -> "LeafPaths":
        """Extract the paths from the saved model, the only form that exposes internal nodes."""
        path = new_scratch_path(spark, "forest")
        forest.save(path)
        nodes_df = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*")
        columns = (
            "treeID",
            "id",
            "prediction",
            "leftChild",
            "rightChild",
            "split.featureIndex",
        )
        nodes = (
            nodes_df.select(*columns)
            .toArrow()
            .to_pandas()
            .sort_values(["treeID", "id"])
        )
        tree, node_id, mean, left, right, feature_idx = (
            nodes[name].to_numpy() for name in nodes.columns
        )

        # Node IDs are assigned from 0 in pre-order within each tree, so a leaf is in a node's right
        # subtree if and only if its ID is at least the right child's.
        leaves = np.flatnonzero(left < 0)
        root = leaves - node_id[leaves]
        nodes_by_depth = [root]
        for _ in range(forest.getMaxDepth()):
            current = nodes_by_depth[-1]
            child = np.where(
                node_id[leaves] >= right[current], right[current], left[current]
            )
            nodes_by_depth.append(np.where(current == leaves, current, root + child))
        paths = np.column_stack(nodes_by_depth)
        return cls(forest, tree[leaves], mean[paths], feature_idx[paths[:, :-1]])

    def contributions(self, feature_idx: int) -> np.ndarray:
        """Sum the changes in mean label from splits on one feature along each leaf's path."""
        return (np.diff(self.means) * (self.split_slots == feature_idx)).sum(axis=1)

    def average(
        self,
        examples: DataFrame,
        leaf_values: Mapping[str, np.ndarray],
        keep_cols: Sequence[str],
    ) -> DataFrame:
        """Return each example's `id`, `keep_cols` and `leaf_values` averaged over its leaves.

        `keep_cols` may include the forest's `prediction`.
        """
        lookup_table = np.column_stack(list(leaf_values.values()))
        tables_by_tree = np.split(lookup_table, np.flatnonzero(np.diff(self.tree)) + 1)
        tables_bc = examples.sparkSession.sparkContext.broadcast(tables_by_tree)
        leaves_df = self.forest.transform(
            examples, {self.forest.leafCol: "leaves"}
        ).select("id", *keep_cols, vector_to_array("leaves").alias("leaves"))
        average_fields = [StructField(name, DoubleType()) for name in leaf_values]
        schema = StructType(
            [*leaves_df.schema.toNullable().fields[:-1], *average_fields]
        )

        def average_leaf_values(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                leaves = (
                    batch["leaves"]
                    .flatten()
                    .to_numpy()
                    .reshape(len(batch), -1)
                    .T.astype(int)
                )
                total = sum(
                    table[leaf]
                    for table, leaf in zip(tables_bc.value, leaves, strict=True)
                )
                yield pa.record_batch(
                    [*batch.columns[:-1], *total.T / len(leaves)], schema.names
                )

        return leaves_df.mapInArrow(average_leaf_values, schema)
