"""Scratch storage for intermediate results that must survive executor loss.

Results are stored in an application-specific directory under `spark.checkpoint.dir`.
"""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from tallyword.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the application's checkpoint directory. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir:
        if not (current_dir and files.is_subpath(spark, current_dir, configured_dir)):
            sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="tallyword-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active scratch scope or the checkpoint directory."""
    return f"{_scope_folder.get() or get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch paths in a new directory that is deleted on exit."""
    scope_dir = new_scratch_path(spark, "scope")
    reset_token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(reset_token)
        files.remove_folder(spark, scope_dir)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, truncating its lineage.

    The directory cannot be set per checkpoint, so `stage` is used instead inside a scratch scope.
    """
    if _scope_folder.get():
        return stage(rows)
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write the DataFrame to a scratch table and read it back, using the `reader` session if given.

    Prefer this to `materialize` for corpus-sized tables: Parquet is slower to write than a
    checkpoint, but it is smaller and allows column pruning on later reads.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store_with_metrics(
    store_fn: Callable[[DataFrame], DataFrame], rows: DataFrame, **totals: Column
) -> tuple[DataFrame, Row]:
    """Return `store_fn(rows)` and the named aggregate metrics, observed in the same pass.

    `store_fn` must write the rows once and without a shuffle, as `materialize` does. Spark only
    deduplicates metrics from retried tasks in the final stage of a job.
    """
    observation = Observation()
    stored_df = store_fn(
        rows.observe(observation, *(expr.alias(name) for name, expr in totals.items()))
    )
    metrics = observation.get
    return stored_df, Row(**{name: metrics[name] for name in totals})


class RollingStage:
    """Stages the state of an iterative computation, retaining only the latest iteration."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self._path: str | None = None

    def advance(self, step_fn: Callable[..., DataFrame], *args: Any) -> DataFrame:
        """Stage the result of `step_fn`, then delete its scratch tables and the previous state."""
        previous_path, self._path = self._path, new_scratch_path(self.spark, "state")
        with scratch_scope(self.spark):
            state_df = step_fn(*args)
            state_df.write.parquet(self._path)
        if previous_path:
            files.remove_folder(self.spark, previous_path)
        return self.spark.read.schema(state_df.schema).parquet(self._path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame and unpersist it on exit. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
