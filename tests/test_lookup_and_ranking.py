"""Tests for joins and rankings that avoid overloading one task with hot keys or large tables."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyword.operators.lookup import (
    broadcast_if_small,
    hot_key_rule,
    left_lookup_join,
    lookup_join,
)
from tallyword.operators.ranking import top_per_group, with_global_position
from tests import made_up
from tests.comparing import assert_same_rows, physical_plan


@pytest.fixture(scope="module")
def skewed_rows(spark):
    """Return a DataFrame where a third of the keys are 'hot', a sixth null and the rest rare."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 500).cast("string")
    )
    return spark.range(3_000, numPartitions=3).withColumn("key", key)


def test_small_lookup_table_is_fully_broadcast(skewed_rows):
    joined_df = lookup_join(
        skewed_rows, skewed_rows.groupBy("key").count(), ["key"], demand="count"
    )
    assert "hashpartitioning" not in physical_plan(joined_df)
    assert joined_df.count() == 3_000


def test_large_lookup_table_broadcasts_only_hot_keys(skewed_rows, tight_budget):
    lookup_df = skewed_rows.groupBy("key").count()
    assert {
        row.key for row in lookup_df.filter(hot_key_rule(lookup_df, "count")).collect()
    } == {"hot", None}
    plan = physical_plan(lookup_join(skewed_rows, lookup_df, ["key"], demand="count"))
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" in plan


def test_long_hot_keys_respect_broadcast_limit(spark, tight_budget):
    rows = [{"key": letter * 400, "demand": 1_000} for letter in "abc"]
    rows.append({"key": "d", "demand": 500})
    lookup_df = made_up.create_df(spark, rows, {"key": "string", "demand": "bigint"})
    assert [
        row.key for row in lookup_df.filter(hot_key_rule(lookup_df, "demand")).collect()
    ] == ["d"]


def test_left_lookup_join_handles_unmatched_hot_key(spark, skewed_rows, tight_budget):
    lookup_df = spark.range(0, 900, 2).selectExpr("string(id) AS key", "id AS x")
    expected = skewed_rows.join(lookup_df, "key", "left").select("id", "key", "x")
    assert_same_rows(left_lookup_join(skewed_rows, lookup_df, "key"), expected)


@pytest.mark.parametrize("least_count", [5, 100])
def test_left_join_preserves_unmatched_rows(skewed_rows, tight_budget, least_count):
    lookup_df = (
        skewed_rows.groupBy("key")
        .count()
        .dropna()
        .filter(F.col("count") >= least_count)
    )
    joined_df = lookup_join(skewed_rows, lookup_df, ["key"], demand="count", how="left")
    assert_same_rows(
        joined_df, skewed_rows.join(lookup_df, "key", "left").select(joined_df.columns)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("null_demand", [1, 500])
def test_salting_hot_keys_preserves_join_result(
    skewed_rows, tight_budget, how, null_demand
):
    frequency = F.when(F.isnull("key"), null_demand).otherwise(F.col("count"))
    lookup_df = (
        skewed_rows.groupBy("key")
        .count()
        .filter("count > 2")
        .withColumn("count", frequency)
    )
    lookup_df = lookup_df.withColumn("value", F.nullif("key", F.lit("hot")))
    salted_df = lookup_join(
        skewed_rows, lookup_df, ["key"], "count", how, spread_by="id"
    )
    assert physical_plan(salted_df).count("Range") == 1
    assert_same_rows(
        salted_df, lookup_join(skewed_rows, lookup_df, ["key"], "count", how)
    )


def test_salted_join_partitions_are_balanced_and_scale_with_lookup_size(
    skewed_rows, tight_budget
):
    lookup_df = skewed_rows.groupBy("key").count()
    joined_df = lookup_join(
        skewed_rows, lookup_df, ["key"], "count", "left", spread_by="id"
    )
    assert physical_plan(joined_df).count("Exchange hashpartitioning") == 2
    sizes = Counter(
        row.task
        for row in joined_df.withColumn("task", F.spark_partition_id()).collect()
    )
    assert len(sizes) >= 32 * lookup_df.count() / tight_budget
    assert max(sizes.values()) < 2 * sizes.total() / len(sizes)


def test_binary_columns_count_toward_broadcast_limit(spark, tight_budget):
    lookup_df = spark.range(3).withColumn("payload", F.lit(bytes(tight_budget)))
    assert "Broadcast" not in physical_plan(
        spark.range(999).join(broadcast_if_small(lookup_df), "id")
    )


def test_broadcast_if_small_respects_broadcast_limit(spark, tight_budget):
    df = spark.range(10_000)
    assert "Broadcast" in physical_plan(
        df.join(broadcast_if_small(spark.range(10)), "id")
    )
    assert "Broadcast" not in physical_plan(
        df.join(broadcast_if_small(spark.range(999)), "id")
    )


def test_global_positions_are_consecutive_across_partitions(spark, many_partitions):
    names = [f"{k % 3}-{k}" for k in range(500)] + made_up.EDGE_CASE_IDS
    random.Random(0).shuffle(names)
    df = made_up.create_df(
        spark, [{"name": name} for name in names], {"name": "string"}
    )
    indexed_df = with_global_position(df, ["name"])
    assert indexed_df.select(F.spark_partition_id()).distinct().count() > 1
    assert dict(indexed_df.collect()) == {
        name: index for index, name in enumerate(sorted(names))
    }


def test_top_per_group_applies_partial_limit_before_shuffle(skewed_rows):
    top_df = top_per_group(skewed_rows, "key", [F.desc("id")], 2)
    assert "Partial" in physical_plan(top_df)
    assert {(r.id, r.rank) for r in top_df.collect() if r.key == "hot"} == {
        (2997, 1),
        (2994, 2),
    }
