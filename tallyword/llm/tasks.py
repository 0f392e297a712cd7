"""Running Arrow and NumPy code on texts inside Spark tasks, in bounded memory."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyword.sources import files
from tallyword.sources.scratch import get_checkpoint_dir

# NumPy needs tens of bytes per byte of text, so Spark's batches are worked on in slices this large.
SLICE_BYTES = 2**20
# A batch is held several times over, outside the JVM's heap and in Python. Spark's limit is 64 MB.
BATCH_BYTES = 3 * SLICE_BYTES
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Values by column name, each an Arrow array, a NumPy array or a list.
Columns = dict[str, pa.Array | np.ndarray | list]

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_shipped_app_ids: set[str] = set()


def text_or_empty(name: str = "text") -> Column:
    """A text column as valid UTF-8, with null as the empty text."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit("")).alias(
        name
    )


def document_id() -> Column:
    """The `doc_id` column as a 64-bit integer."""
    return F.col("doc_id").cast("bigint").alias("doc_id")


def temp_column_name() -> str:
    """A name for a working column that no input can have."""
    return f"_{uuid.uuid4().int}"


def shuffle_partitions(rows: DataFrame) -> int:
    """The number of partitions that the session has chosen for its shuffles."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_text_columns(
    docs: DataFrame, compute: Callable[[pa.Array], Columns], schema: str
) -> DataFrame:
    """Add the columns that `compute` derives from slices of text. Only the text leaves the JVM."""
    fields = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(fields)

    def from_texts(texts: pa.Array) -> pa.Array:
        parts = [
            pa.record_batch(compute(texts[span]), arrow_schema)
            for span in iter_text_slices(texts)
        ]
        return pa.concat_arrays([part.to_struct_array() for part in parts])

    _configure_workers(docs.sparkSession)
    # Catalyst would copy a deterministic function into any later filter, and so run it twice.
    once = F.arrow_udf(from_texts, fields).asNondeterministic()
    result = temp_column_name()
    return (
        docs.withColumn(result, once(text_or_empty()))
        .withColumns({name: F.col(result)[name] for name in fields.names})
        .drop(result)
    )


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """`mapInArrow` for a function that yields plain columns, which get the schema's types."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def typed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield pa.record_batch(columns, arrow_schema)
        # Workers outlive their tasks, and would otherwise keep the peak of every operator they ran.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()

    typed.__name__ = work.__name__
    _configure_workers(rows.sparkSession)
    return rows.mapInArrow(typed, schema)


def iter_text_slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Cover the texts by runs of at most `size` bytes. A longer text is a run of its own."""
    bounds = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + size, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterator[pa.RecordBatch], size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices by their `text` column."""
    return (
        batch[span]
        for batch in batches
        for span in iter_text_slices(batch["text"], size)
    )


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the batches as Python values."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns), strict=True)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several adjoining runs starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """For each element of several adjoining runs, its place in its own run."""
    bounds = lengths_to_offsets(lengths)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], lengths)


def to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary array without nulls, and its values' offsets in them."""
    wide = values.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    bounds = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def from_bytes(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The binary array whose values lie between the byte offsets `bounds` of the data."""
    offsets = np.ascontiguousarray(bounds, np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.ravel())]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all texts, and each text's offset in them."""
    wide = str(to_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(wide, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def _configure_workers(spark: SparkSession) -> None:
    """Ask for small batches, unless the session has chosen a size, and supply the package."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, unless it came as an archive."""
    context = spark.sparkContext
    if context.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_checkpoint_dir(spark)}/{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, content.getvalue())
    context.addPyFile(path)
    _shipped_app_ids.add(context.applicationId)
