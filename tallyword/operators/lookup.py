"""Many-to-one lookup joins that handle skewed keys and large lookup tables.

The most common word appears in most comments and one subreddit can hold a third of them, so a
plain shuffle join would send most of the data to a few tasks. The vocabulary grows with the corpus,
so it cannot always be broadcast either. These joins estimate the lookup table's size first:

* If it fits the broadcast limit, it is broadcast and the input rows are not shuffled at all.
* Otherwise, a key is hot when its fraction of the input rows is at least its fraction of the limit.
  The row fractions sum to one, so the hot keys fit the limit and are broadcast. Only rows with cold
  keys are shuffled, and with 100-byte entries each cold key has under 0.0002% of the rows.
"""

import math
from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tallyword.sources.scratch import materialize, store_with_metrics

BROADCAST_LIMIT_SETTING = "spark.tallyword.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 2**20

JoinType = Literal["inner", "left"]


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    demand: str,
    how: JoinType = "inner",
    spread_by: str | None = None,
    totals: Row | None = None,
) -> DataFrame:
    """Join `df` to a lookup table whose `demand` column holds each key's row count in `df`.

    The join is null-safe. `df` may be scanned twice, so it should be cheap to read. Keys missing
    from the table are treated as cold.

    If most rows have cold keys and are shuffled anyway, pass a non-skewed column as `spread_by`.
    `df` is then scanned once, and rows with hot keys are salted by that column.

    If `totals` is given (see `materialize_with_stats`), the table is not materialized again and its
    statistics are not recomputed.
    """
    if totals is None:
        table = materialize(table)
        totals = _compute_table_stats(table, demand)
    is_hot = hot_key_rule(table, demand, totals)
    if spread_by is None or is_hot is None:
        return hybrid_skew_join(df, table, keys, is_hot, how)
    joined = _salted_join(df, table, keys, is_hot, spread_by, totals["size"])
    return joined if how == "left" else joined.dropna(subset=demand)


def materialize_with_stats(table: DataFrame, demand: str) -> tuple[DataFrame, Row]:
    """Materialize a table for `lookup_join`, collecting its statistics during the write."""
    return store_with_metrics(
        materialize, table, **table_stats_aggregates(table, demand)
    )


def table_stats_aggregates(table: DataFrame, demand: str) -> dict[str, Column]:
    """Return the aggregates `lookup_join` uses to pick a strategy: total bytes and total demand."""
    return {"size": F.sum(_estimate_row_bytes(table)), "demand": F.sum(demand)}


def left_lookup_join(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join `df` to a lookup table built from a different dataset.

    Such a table has no information on key skew in `df`, so the rows are first counted per key.
    Only keys present in `df` are then candidates for the broadcast.
    """
    key_counts = df.groupBy(key).agg(F.count("*").alias("_demand"))
    return lookup_join(df, key_counts.join(table, key, "left"), [key], "_demand").drop(
        "_demand"
    )


def hot_key_rule(
    table: DataFrame, demand: str, totals: Row | None = None
) -> Column | None:
    """Size the table and return a predicate for the rows to broadcast, or None if all fit."""
    row_bytes = _estimate_row_bytes(table)
    limit_bytes = _get_broadcast_limit(table)
    total_bytes, total_demand = totals or _compute_table_stats(table, demand)
    if (total_bytes or 0) <= limit_bytes:
        return None
    return F.col(demand) / max(total_demand, 1) >= row_bytes / limit_bytes


def widest_hot_key_rule(table: DataFrame, demand: str) -> Column | None:
    """Like `hot_key_rule`, but fill the broadcast limit, for joins where shuffling is expensive.

    Keys are selected in descending power-of-two buckets of demand per byte, which must be positive.
    """
    row_bytes = _estimate_row_bytes(table)
    remaining_bytes = _get_broadcast_limit(table)
    bucket = F.floor(F.log2(F.col(demand) / row_bytes))
    for bucket_id, size in sorted(
        table.groupBy(bucket).agg(F.sum(row_bytes)).collect(), reverse=True
    ):
        remaining_bytes -= size
        if remaining_bytes < 0:
            return bucket > bucket_id
    return None


def hybrid_skew_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    is_hot: Column | None,
    how: JoinType = "inner",
) -> DataFrame:
    """Use a broadcast join for keys chosen by `hot_key_rule` and a sort-merge join for the rest."""
    key_aliases = {key: f"_table_{key}" for key in keys}
    condition = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    if is_hot is None:
        joined = df.join(
            F.broadcast(table.withColumnsRenamed(key_aliases)), condition, how
        )
    else:
        hot = table.filter(is_hot).withColumnsRenamed(key_aliases)
        cold = table.filter(~is_hot).withColumnsRenamed(key_aliases)
        cold_rows = df.join(
            F.broadcast(hot.select(*key_aliases.values())), condition, "left_anti"
        )
        joined = df.join(F.broadcast(hot), condition).unionByName(
            cold_rows.join(cold.hint("merge"), condition, how)
        )
    return joined.drop(*key_aliases.values())


def _salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    spread_by: str,
    table_bytes: int,
) -> DataFrame:
    """Left-join in one pass: a broadcast join for hot keys, then a shuffle hash join for cold keys.

    A row that matched a hot key is shuffled by a salt instead of its key, and matches nothing in
    the second join. That join probes a per-partition hash table without sorting. The hash table
    cannot spill, so the partition count is chosen to keep each one within the broadcast limit.
    """
    value_cols = [name for name in table.columns if name not in keys]
    hot = table.filter(is_hot).withColumn("_is_hot", F.lit(True))
    cold = table.filter(~is_hot).toDF(*(f"_cold_{name}" for name in table.columns))
    salted = hybrid_skew_join(df, hot, keys, None, "left").select(
        *df.columns,
        *value_cols,
        *(
            F.when(F.isnull("_is_hot"), F.col(key)).alias(f"_open_{key}")
            for key in keys
        ),
        F.when(F.col("_is_hot"), F.hash(spread_by)).alias("_salt"),
    )

    def build_join_key(prefix: str, salt: Column) -> Column:
        # Wrapping the keys in a struct makes the comparison null-safe.
        return F.struct(
            *(F.col(prefix + key).alias(key) for key in keys), salt.alias("_salt")
        )

    left_key = build_join_key("_open_", F.col("_salt"))
    right_key = build_join_key("_cold_", F.lit(None).cast("int"))
    min_partitions = int(table.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(
        min_partitions, math.ceil(table_bytes / max(_get_broadcast_limit(table), 1))
    )
    joined = salted.repartition(n_partitions, left_key).join(
        cold.repartition(n_partitions, right_key).hint("shuffle_hash"),
        left_key == right_key,
        "left",
    )
    return joined.select(
        *df.columns,
        *(F.coalesce(name, f"_cold_{name}").alias(name) for name in value_cols),
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Size the table and hint a broadcast join if it fits the limit, else a sort-merge join."""
    return F.broadcast(table) if fits_budget(table) else table.hint("merge")


def fits_budget(table: DataFrame) -> bool:
    """Scan the table and return whether its estimated size is within the broadcast limit."""
    return (
        table.agg(F.sum(_estimate_row_bytes(table))).first()[0] or 0
    ) <= _get_broadcast_limit(table)


def _compute_table_stats(table: DataFrame, demand: str) -> Row:
    return table.agg(
        F.sum(_estimate_row_bytes(table)).alias("size"), F.sum(demand)
    ).first()


def _get_broadcast_limit(table: DataFrame) -> int:
    return int(
        table.sparkSession.conf.get(
            BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
        )
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate a row's in-memory size: 8 bytes per column and header, plus its padded values."""
    fields = table.schema.fields
    if not all(isinstance(field.dataType, AtomicType) for field in fields):
        raise TypeError(
            "Only a table without nested columns can be measured for broadcast."
        )
    varlen_cols = [
        f.name for f in fields if isinstance(f.dataType, StringType | BinaryType)
    ]
    fixed_bytes = F.lit(8 * (1 + len(fields) + len(varlen_cols)))
    return sum(
        (F.coalesce(F.octet_length(name), F.lit(0)) for name in varlen_cols),
        fixed_bytes,
    )
