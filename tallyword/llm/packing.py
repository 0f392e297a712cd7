"""Pack tokenized documents into training sequences, splitting only those that don't fit in one.

Texts are encoded and split once. The planner receives only the piece count for each length and
assigns a position to the n-th piece of each length. Pieces get their positions by joining the plan.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyword.llm.encoding import ENCODER_SLICE_BYTES, ID_TYPE, make_document_encoder
from tallyword.llm.packing_plan import Slot, plan_packing
from tallyword.llm.tasks import (
    Columns,
    document_id,
    from_bytes,
    map_batches,
    lengths_to_offsets,
    positions_within_segments,
    slice_batches,
    text_or_empty,
)
from tallyword.operators.lookup import broadcast_if_small
from tallyword.session import create_small_df
from tallyword.sources.scratch import materialize, stage


def pack_documents(
    docs: DataFrame,
    capacity: int,
    end_id: int,
    vocabulary: str | None = None,
    progress: Column | None = None,
    n_phases: int = 8,
) -> DataFrame:
    """Pack documents into sequences of at most `capacity` tokens, returning one row per piece.

    The output columns are `doc_id`, `piece`, `start`, `length`, `sequence_id`, `offset` and `ids`.
    Each document is encoded as its token ids followed by `end_id`. Only documents longer than
    `capacity` are split, and all pieces but the first are full length. `ids` holds little-endian
    unsigned 32-bit integers. Sequences are numbered from 0, with contiguous pieces from offset 0.

    `progress` preserves curriculum order by giving each document's position from 0 to 1. The range
    is divided into `n_phases` equal phases, which are packed independently and numbered
    consecutively. Nulls are treated as 0, and out-of-range values are clamped.

    A null or empty text produces a one-token piece. All rows are packed, including duplicates and
    rows with null ids, and pieces of equal length are placed in input order. Other columns are
    ignored, and empty input produces empty output.
    """
    if capacity < 1 or n_phases < 1:
        raise ValueError(
            "A sequence holds at least one token, and there is at least one phase."
        )
    phase = F.lit(0) if progress is None else F.floor(F.zeroifnull(progress) * n_phases)
    phase = F.least(F.greatest(phase, F.lit(0)), F.lit(n_phases - 1)).alias("phase")
    texts = docs.select(document_id(), text_or_empty(), phase)
    pieces = stage(_split_into_pieces(texts, capacity, end_id, vocabulary))
    # One row per (phase, length, task), so each window partition is bounded by the number of tasks.
    group_keys = ["phase", "length"]
    rank_offset = F.sum("count").over(
        Window.partitionBy(group_keys).orderBy("task")
    ) - F.col("count")
    task_counts = materialize(
        pieces.groupBy(*group_keys, "task").count().withColumn("earlier", rank_offset)
    )
    return (
        pieces.join(
            broadcast_if_small(task_counts.drop("count")), [*group_keys, "task"]
        )
        .join(F.broadcast(_plan_slots(task_counts, capacity)), group_keys)
        .filter("earlier + rank_in_task BETWEEN first_rank AND stop_rank - 1")
        .withColumn("turn", F.expr("earlier + rank_in_task - first_rank"))
        .selectExpr(
            "doc_id",
            "piece",
            "start",
            "length",
            "first_sequence + turn div per_sequence AS sequence_id",
            "first_offset + turn % per_sequence * length AS offset",
            "ids",
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate packed pieces into each sequence's `ids`, with `doc_ids` and `lengths` for masking."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.length").alias("lengths"),
        )
    )


def _plan_slots(task_counts: DataFrame, capacity: int) -> DataFrame:
    """Plan the slots for all phases, collecting at most `capacity` counts per phase."""
    counts: dict[int, dict[int, int]] = defaultdict(dict)
    for phase, length, count in (
        task_counts.groupBy("phase", "length").sum("count").collect()
    ):
        counts[phase][length] = count
    rows, n_sequences = [], 0
    for phase in sorted(counts):
        slots = [
            slot.after(n_sequences) for slot in plan_packing(counts[phase], capacity)
        ]
        rows += [(phase, *slot) for slot in slots]
        n_sequences = max(slot.stop_sequence for slot in slots)
    schema = ", ".join(f"{name} bigint" for name in ("phase", *Slot._fields))
    return create_small_df(task_counts.sparkSession, rows, schema)


def _split_into_pieces(
    texts: DataFrame, capacity: int, end_id: int, vocabulary: str | None
) -> DataFrame:
    """Encode and split texts into pieces, ranked within each (task, phase, length) group."""
    encode = make_document_encoder(texts.sparkSession, vocabulary, end_id)

    def encode_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        running_counts = defaultdict(lambda: np.zeros(capacity + 1, np.int64))
        for phase, batch in _split_batches_by_phase(
            slice_batches(batches, ENCODER_SLICE_BYTES)
        ):
            ids, doc_lengths = encode(batch["text"])
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(doc_lengths)), n_pieces)
            piece_indices = positions_within_segments(n_pieces)
            stop = (
                doc_lengths[doc_indices]
                - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
            )
            length = np.minimum(stop, capacity)
            length_counts = np.bincount(length, minlength=capacity + 1)
            rank = running_counts[phase][length]
            rank[np.argsort(length, kind="stable")] += positions_within_segments(
                length_counts
            )
            running_counts[phase] += length_counts
            yield {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices,
                "start": stop - length,
                "length": length,
                "phase": np.full(len(piece_indices), phase),
                "task": np.full(len(piece_indices), TaskContext.get().partitionId()),
                "rank_in_task": rank,
                "ids": from_bytes(ids, lengths_to_offsets(length) * ID_TYPE.itemsize),
            }

    schema = (
        "doc_id bigint, piece int, start bigint, length bigint,"
        " phase bigint, task int, rank_in_task bigint, ids binary"
    )
    return map_batches(texts, encode_and_split, schema)


def _split_batches_by_phase(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        for phase in batch["phase"].unique().to_pylist():
            yield phase, batch.filter(pc.equal(batch["phase"], phase))
