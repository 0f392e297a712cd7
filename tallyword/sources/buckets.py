"""Parquet directories hash-bucketed by a join key, so joins can read them without a shuffle.

Spark reads bucketing metadata only from its catalog, so the directory is temporarily registered as
an external table while writing it or resolving a DataFrame.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.sources import files, schemas

_LAYOUT_FILE = "_buckets.json"


class BucketedFolder:
    """A Parquet directory with one file per bucket, sorted by the bucketing key."""

    def __init__(self, spark: SparkSession, path: str, key: str):
        self.spark = spark
        self.path = path
        self.key = key

    def write(self, df: DataFrame) -> None:
        """Write a new directory with one bucket per shuffle partition, up to Spark's bucket limit.

        Matching the partition count avoids another shuffle if `df` was aggregated by the key.
        """
        conf_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.bucketing.maxBuckets",
        )
        n_buckets = min(int(self.spark.conf.get(conf_key)) for conf_key in conf_keys)
        writer = df.repartition(n_buckets, self.key).write.bucketBy(n_buckets, self.key)
        with self._catalog_name() as table_name:
            location = files.qualify_path(self.spark, self.path)
            writer.sortBy(self.key).saveAsTable(table_name, "parquet", path=location)
        files.write_json(self.spark, f"{self.path}/{_LAYOUT_FILE}", n_buckets)

    def read(self, schema: schemas.Schema) -> DataFrame:
        """Read the directory as a bucketed table."""
        with self._catalog_name() as table_name:
            self.spark.sql(
                f"CREATE TABLE {table_name} ({schemas.to_ddl(schema)}) USING parquet"
                f" CLUSTERED BY ({self.key}) INTO {self._n_buckets()} BUCKETS LOCATION {{path}}",
                path=files.qualify_path(self.spark, self.path),
            )
            return self.spark.table(table_name)

    def may_hold(self, keys_df: DataFrame) -> Column:
        """Return a predicate that prunes bucket files that cannot contain the given keys."""
        buckets = (
            keys_df.select(F.pmod(F.hash(self.key), self._n_buckets()))
            .distinct()
            .collect()
        )
        bucket_ids = ", ".join(["-1", *(str(bucket) for (bucket,) in buckets)])
        return F.expr(
            f"int(regexp_extract(_metadata.file_name, '_([0-9]+)[.]')) IN ({bucket_ids})"
        )

    def _n_buckets(self) -> int:
        return files.read_json(self.spark, f"{self.path}/{_LAYOUT_FILE}")

    @contextmanager
    def _catalog_name(self) -> Iterator[str]:
        table_name = f"tallyword_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
