"""Tests that results can be recomputed after executor loss."""

import pytest

from tallyword.plans import comments, features, text
from tests.comparing import assert_same_rows, run_sql


def simulate_executor_loss(spark):
    """Simulate executor loss by removing its shuffle outputs and cached blocks."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().removeRdd(rdd_id)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            comments.category_index, comments.CATEGORY_INDEX_SQL, id="category_index"
        ),
        pytest.param(text.inverted_index, text.INVERTED_INDEX_SQL, id="inverted_index"),
        pytest.param(
            features.feature_table, features.FEATURE_TABLE_SQL, id="feature_table"
        ),
    ],
)
def test_result_is_unchanged_after_executor_loss(
    spark, odd_dir, many_partitions, query, sql
):
    result = query(spark, odd_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert_same_rows(result, run_sql(sql, odd_dir))
