"""Distributed row numbering and ranking that avoid moving all rows to a single partition."""

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyword.sources.scratch import materialize

# Number of low bits that `monotonically_increasing_id` uses for the row index within a partition.
_ROW_BITS = 33


def with_global_position(
    df: DataFrame, order_by: Sequence[Column | str], weight: str | None = None
) -> DataFrame:
    """Add `position`, each row's zero-based index in a total order over the whole table.

    With a `weight` column, the position is the sum of the weights of all preceding rows. Rows are
    range-partitioned and numbered within each partition. Only the partition sizes are collected
    to the driver, to compute each partition's offset.
    """

    def assign_weighted_positions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_total = 0
        for batch in filter(len, batches):
            end_offsets = pc.cumulative_sum(
                batch[weight].cast(pa.int64()), start=running_total
            )
            column_index = batch.schema.get_field_index("position")
            yield batch.set_column(
                column_index, "position", pc.subtract(end_offsets, batch[weight])
            )
            running_total = end_offsets[-1]

    local_index = F.monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    indexed = (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns({"_partition": F.spark_partition_id(), "position": local_index})
    )
    indexed = materialize(
        indexed.mapInArrow(assign_weighted_positions, indexed.schema)
        if weight
        else indexed
    )
    sizes = dict(indexed.groupBy("_partition").agg(F.sum(weight or F.lit(1))).collect())
    preceding_sizes = (
        sizes.get(partition, 0) for partition in range(max(sizes, default=0))
    )
    offsets_sql = ", ".join(map(str, accumulate(preceding_sizes, initial=0)))
    position = F.expr(f"position + get(array({offsets_sql}), _partition)")
    return indexed.withColumn("position", position).drop("_partition")


def top_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows of each group, with a one-based `rank`.

    Spark applies the limit in each task before the shuffle, so large groups shuffle few rows.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= top_n)
