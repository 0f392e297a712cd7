"""Deduplication for sources with at-least-once delivery."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, assuming rows with the same key are identical.

    In batch mode, Spark drops duplicates within each task before the shuffle. In streaming mode it
    doesn't, so a heavily duplicated key would skew one task. To avoid that, each Arrow batch is
    deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(key)
            yield batch.take(pc.index_in(keys.unique(), value_set=keys))

    if df.isStreaming:
        df = df.mapInArrow(deduplicate_batches, df.schema)
    return df.dropDuplicates([key])
