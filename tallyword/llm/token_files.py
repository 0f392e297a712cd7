"""Read and write token ids as compressed bit or byte planes, with a chunk index.

    tokens/shards/00000-<attempt>.planes    chunked token ids for one range of documents
    tokens/index/                           Parquet, one row per chunk

Each chunk holds a fixed number of ids, except that the last in a shard may hold fewer. The ids are
transposed into planes, least significant bit or byte first, and each plane is one Zstandard frame.
High-order planes not needed for the chunk's largest id are omitted. All integers are little-endian:

    "TWP1" | u32 id count | u32 CRC-32 of the ids | u8 bits per plane | u8 plane count
    u32 size of each frame | frames

Each task attempt writes a uniquely named shard. The index is committed last, atomically, and only
references shards from successful attempts, so orphaned files from a lost executor are never read.
"""

import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.errors import InputError
from tallyword.llm.encoding import ENCODER_SLICE_BYTES, ID_TYPE, make_document_encoder
from tallyword.llm.tasks import (
    Columns,
    iter_rows,
    document_id,
    from_bytes,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    text_or_empty,
)
from tallyword.session import create_small_df
from tallyword.sources import files
from tallyword.sources.scratch import scratch_scope, stage

# `start` is the chunk's global token offset. The arrays describe the documents that start in the
# chunk, and `carried` is the number of leading ids that belong to an earlier document.
INDEX_SCHEMA = (
    "shard string, byte_offset bigint, start bigint, n_ids int,"
    " carried int, doc_ids array<bigint>, doc_lengths array<bigint>"
)

_MAGIC = b"TWP1"
_HEADER = struct.Struct("<4sIIBB")
_ZSTD_LEVEL = 1


def write_token_files(
    docs: DataFrame,
    path: str,
    end_id: int,
    vocabulary: str | None = None,
    chunk_ids: int = 2**16,
    plane_bits: int = 8,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids in `doc_id` order.

    `path` must not exist and must be accessible to both Spark and PyArrow. The texts are shuffled
    once, to range-partition them by `doc_id`. A null or empty text is encoded as just `end_id`, and
    a long text spans multiple chunks. Null `doc_id`s sort first, and rows with a duplicate `doc_id`
    are all written, ordered by text hash. Other columns are ignored, and empty input produces an
    empty index.
    """
    if plane_bits not in (1, 8) or chunk_ids < 1:
        raise ValueError(
            "A plane is 1 or 8 bits wide, and a chunk holds at least one id."
        )
    spark = docs.sparkSession
    files.require_path_absent(spark, path)
    shards_uri = files.to_uri(spark, f"{path}/shards")
    encode = make_document_encoder(spark, vocabulary, end_id)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        slices = slice_batches(batches, ENCODER_SLICE_BYTES)
        chunks = _split_into_chunks(
            ((batch["doc_id"], *encode(batch["text"])) for batch in slices), chunk_ids
        )
        if (first_chunk := next(chunks, None)) is None:
            return
        file_system, shards_dir = FileSystem.from_uri(shards_uri)
        file_system.create_dir(shards_dir)
        shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.planes"
        with file_system.open_output_stream(f"{shards_dir}/{shard}") as output:
            for chunk_index, (ids, doc_metadata) in enumerate(
                chain([first_chunk], chunks)
            ):
                location = {
                    "shard": shard,
                    "byte_offset": output.tell(),
                    "start": chunk_index * chunk_ids,
                }
                output.write(compress_chunk(ids, plane_bits))
                index_row = location | {"n_ids": len(ids)} | doc_metadata
                yield {name: [value] for name, value in index_row.items()}

    sort_keys = ["doc_id", F.xxhash64("text")]
    texts = docs.select(document_id(), text_or_empty())
    sorted_texts = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    with scratch_scope(spark):
        index = _to_global_offsets(
            stage(map_batches(sorted_texts, write_shard, INDEX_SCHEMA))
        )
        files.publish_once(spark, f"{path}/index", index.write.parquet)


def read_chunk_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index of the token files at `path`, with one row per chunk."""
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_files(
    spark: SparkSession, path: str, start: int = 0, stop: int = 2**63 - 1
) -> DataFrame:
    """Read the documents whose starting token offset is in [`start`, `stop`), by default all.

    Each row has `doc_id`, `start`, `n_tokens` and `ids`, packed as little-endian uint32 values.
    Only the chunks containing those documents are read, and a corrupt chunk raises an error.
    """
    shards_uri = files.to_uri(spark, f"{path}/shards")

    def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        file_system, shards_dir = FileSystem.from_uri(shards_uri)
        for shard, index_rows in groupby(iter_rows(batches), itemgetter(0)):
            with file_system.open_input_file(f"{shards_dir}/{shard}") as source:
                for (
                    _,
                    byte_offset,
                    chunk_start,
                    _,
                    n_carried,
                    doc_ids,
                    lengths,
                ) in index_rows:
                    source.seek(byte_offset)
                    offsets = n_carried + lengths_to_offsets(np.array(lengths))
                    yield {
                        "doc_id": doc_ids,
                        "start": chunk_start + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": from_bytes(
                            _read_ids(source, offsets[-1]), offsets * ID_TYPE.itemsize
                        ),
                    }

    start_col = F.col("start")
    chunk_filter = (
        (F.size("doc_ids") > 0)
        & (start_col < stop)
        & (start_col + F.col("n_ids") > start)
    )
    # Derive the task count from the shard size, since the index is tiny compared to the token data.
    n_tasks = max(
        spark.sparkContext.defaultParallelism, _total_shard_bytes(spark, path) // 2**27
    )
    chunks = (
        read_chunk_index(spark, path)
        .filter(chunk_filter)
        .repartitionByRange(n_tasks, "start")
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    documents = map_batches(
        chunks.sortWithinPartitions("start"), read_documents, schema
    )
    return documents.filter((start_col >= start) & (start_col < stop))


def compress_chunk(ids: np.ndarray, plane_bits: int) -> bytes:
    """Transpose token ids into 1-bit or 8-bit planes and compress each plane."""
    compressor = zstandard.ZstdCompressor(_ZSTD_LEVEL)
    frames = []
    for shift in range(0, int(ids.max()).bit_length(), plane_bits):
        plane = (ids >> shift).astype(np.uint8)
        frames.append(
            compressor.compress(np.packbits(plane & 1) if plane_bits == 1 else plane)
        )
    header = _HEADER.pack(_MAGIC, len(ids), zlib.crc32(ids), plane_bits, len(frames))
    return b"".join(
        [header, struct.pack(f"<{len(frames)}I", *map(len, frames)), *frames]
    )


def read_chunk(source: BinaryIO) -> np.ndarray:
    """Decode the chunk at the current file position. Data loaders can call this without Spark."""
    magic, n_ids, checksum, plane_bits, n_planes = _HEADER.unpack(
        source.read(_HEADER.size)
    )
    if magic != _MAGIC:
        raise InputError("No chunk of token ids starts here.")
    ids = np.zeros(n_ids, ID_TYPE)
    for plane_index, frame_size in enumerate(
        struct.unpack(f"<{n_planes}I", source.read(4 * n_planes))
    ):
        plane = np.frombuffer(zstandard.decompress(source.read(frame_size)), np.uint8)
        values = np.unpackbits(plane, count=n_ids) if plane_bits == 1 else plane
        ids |= values.astype(ID_TYPE) << (plane_index * plane_bits)
    if zlib.crc32(ids) != checksum:
        raise InputError("A chunk of token ids doesn't match its checksum.")
    return ids


def _read_ids(source: BinaryIO, min_ids: int) -> np.ndarray:
    chunks = []
    while min_ids > 0:
        chunks.append(read_chunk(source))
        min_ids -= len(chunks[-1])
    return np.concatenate(chunks)


def _split_into_chunks(
    encoded_batches: Iterator[tuple[pa.Array, np.ndarray, np.ndarray]], chunk_size: int
) -> Iterator[tuple[np.ndarray, dict]]:
    """Rebatch (doc ids, token ids, lengths) into chunks, each with the documents starting in it."""
    ids, doc_ids = np.empty(0, ID_TYPE), []
    starts = lengths = np.empty(0, np.int64)
    for batch in chain(encoded_batches, [None]):
        if batch is not None:
            new_doc_ids, new_ids, new_lengths = batch
            doc_ids += new_doc_ids.to_pylist()
            starts = np.concatenate(
                [starts, len(ids) + lengths_to_offsets(new_lengths)[:-1]]
            )
            ids = np.concatenate([ids, new_ids])
            lengths = np.concatenate([lengths, new_lengths])
        while len(ids) >= (1 if batch is None else chunk_size):
            chunk = ids[:chunk_size]
            n_docs = int(np.searchsorted(starts, chunk_size))
            n_carried = starts[0] if n_docs else len(chunk)
            yield chunk, {
                "carried": n_carried,
                "doc_ids": doc_ids[:n_docs],
                "doc_lengths": lengths[:n_docs],
            }
            ids = ids[chunk_size:]
            starts = starts[n_docs:] - chunk_size
            doc_ids = doc_ids[n_docs:]
            lengths = lengths[n_docs:]


def _to_global_offsets(index: DataFrame) -> DataFrame:
    """Convert `start` to a global offset. Only one sum per shuffle partition is collected."""
    shard_starts, total = [], 0
    for shard, n_ids in sorted(index.groupBy("shard").sum("n_ids").collect()):
        shard_starts.append((shard, total))
        total += n_ids
    shard_offsets = create_small_df(
        index.sparkSession, shard_starts, "shard string, earlier bigint"
    )
    joined = index.join(F.broadcast(shard_offsets), "shard")
    return joined.withColumn("start", F.col("start") + F.col("earlier")).drop("earlier")


def _total_shard_bytes(spark: SparkSession, path: str) -> int:
    shards_dir = f"{path}/shards"
    return (
        files.size_in_bytes(spark, shards_dir) if files.exists(spark, shards_dir) else 0
    )
