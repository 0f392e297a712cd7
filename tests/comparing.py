"""Helpers for comparing Spark results with DuckDB or expected rows, and for inspecting plans."""

import io
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.classic.dataframe import DataFrame as ClassicFrame

from tallyword.sources import files
from tallyword.sources.scratch import get_checkpoint_dir


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.null_count == expected_col.null_count, name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-10, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def _sort_table(rows: DataFrame | pa.Table) -> pa.Table:
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    scalar_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def collect_by_key(rows: DataFrame, *key_cols: str) -> dict:
    """Collect rows into a dictionary keyed by `key_cols`, asserting that the key is unique."""
    collected = rows.collect()
    by_key = {
        row[key_cols[0]] if len(key_cols) == 1 else tuple(row[c] for c in key_cols): row
        for row in collected
    }
    assert len(by_key) == len(collected), f"{key_cols} is not unique"
    return by_key


def physical_plan(rows: DataFrame) -> str:
    """Return the physical plan as printed by `explain`."""
    with redirect_stdout(io.StringIO()) as stdout:
        rows.explain()
    return stdout.getvalue()


@contextmanager
def recorded_steps() -> Iterator[list[DataFrame]]:
    """Capture and eagerly plan every DataFrame written or checkpointed inside the block."""
    captured = []
    write = ClassicFrame.write.fget
    checkpoint = ClassicFrame.checkpoint

    def record(rows: DataFrame) -> DataFrame:
        captured.append(rows.select("*"))
        physical_plan(captured[-1])
        return rows

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicFrame, "write", property(lambda rows: write(record(rows))))
        patch.setattr(ClassicFrame, "checkpoint", lambda rows: checkpoint(record(rows)))
        yield captured


@contextmanager
def recorded_probes() -> Iterator[list[DataFrame]]:
    """Capture every DataFrame on which `count` or `collect` is called inside the block."""
    captured = []
    count = ClassicFrame.count
    collect = ClassicFrame.collect

    def record(rows: DataFrame) -> DataFrame:
        captured.append(rows)
        return rows

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicFrame, "count", lambda rows: count(record(rows)))
        patch.setattr(ClassicFrame, "collect", lambda rows: collect(record(rows)))
        yield captured


def iter_plan_nodes(rows: DataFrame) -> Iterator[tuple[JavaObject, list[str]]]:
    """Yield each physical plan node with the names of its ancestors, nearest first."""
    stack = [(rows._jdf.queryExecution().executedPlan(), [])]
    while stack:
        node, ancestors = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.initialPlan()
        yield node, ancestors
        children = node.children()
        stack += [
            (children.apply(i), [node.nodeName(), *ancestors])
            for i in range(children.size())
        ]


def count_shuffled_rows(rows: DataFrame) -> int:
    """Return the number of shuffle records written when the DataFrame was collected."""
    stack = [rows._jdf.queryExecution().executedPlan().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            node = node.plan()
        if node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        children = node.children()
        stack += [children.apply(i) for i in range(children.size())]
    return total


def count_scanned_files(rows: DataFrame, path_substring: str) -> int:
    """Count the files read by Parquet scans whose root paths contain `path_substring`."""
    return sum(
        node.selectedPartitions().totalNumberOfFiles()
        for node, _ in iter_plan_nodes(rows)
        if node.nodeName().startswith("Scan parquet")
        and path_substring in node.relation().location().rootPaths().toString()
    )


def list_scratch_entries(spark: SparkSession) -> set[str]:
    """Return the names of the tables and checkpoints in the session's scratch directory."""
    return {
        name
        for name in files.list_names(spark, get_checkpoint_dir(spark))
        if "." not in name
    }


def rank_correlation(x: pd.Series, y: pd.Series) -> float:
    """Return Spearman's rank correlation coefficient."""
    return x.rank().corr(y.rank())


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))
