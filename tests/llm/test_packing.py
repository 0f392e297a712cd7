"""Tests that sequence packing is complete, contiguous and near-optimal."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyword.llm import queries
from tallyword.llm.packing import assemble_sequences, pack_documents
from tallyword.llm.packing_plan import (
    solve_cutting_stock,
    plan_packing,
    round_up_lengths,
)
from tallyword.session import create_small_df


def count_sequences(placements, capacity):
    """Validate (sequence, offset, length) placements and return the number of sequences.

    Sequences must be numbered consecutively from 0, filled contiguously and within capacity.
    """
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence]
        sequence_lengths[sequence] += length
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values(), default=0) <= capacity
    return len(sequence_lengths)


def count_planned_sequences(counts, capacity, **options):
    placements, ranks = [], defaultdict(list)
    for slot in plan_packing(counts, capacity, **options):
        for index, rank in enumerate(range(slot.first_rank, slot.stop_rank)):
            sequence_index, position = divmod(index, slot.per_sequence)
            offset = slot.first_offset + position * slot.length
            placements.append(
                (slot.first_sequence + sequence_index, offset, slot.length)
            )
            ranks[slot.length].append(rank)
    assert ranks == {length: list(range(n)) for length, n in counts.items()}
    return count_sequences(placements, capacity)


@settings(max_examples=150, deadline=None)
@given(st.dictionaries(st.integers(1, 60), st.integers(1, 30)), st.integers(1, 20))
def test_every_plan_places_each_piece_once(counts, n_groups):
    count_planned_sequences(counts, 60, n_groups=n_groups)


def test_lengths_round_up_to_max_of_equal_sized_groups():
    assert round_up_lengths({9: 1, 8: 2, 7: 1, 5: 4, 4: 1}, n_groups=3) == {
        9: 3,
        7: 3,
        5: 3,
    }


def test_cutting_stock_outperforms_best_fit_on_its_worst_case():
    counts = {510: 60, 270: 60, 260: 60, 230: 120}
    optimal_patterns = [([510, 260, 230], 60), ([270, 270, 230, 230], 30)]
    assert solve_cutting_stock(counts, 1000) == optimal_patterns
    assert count_planned_sequences(counts, 1000, n_groups=5) == 90
    assert count_planned_sequences(counts, 1000, small_shares=[1]) == 110


def test_plans_are_near_optimal_and_bounded_in_size():
    rng = random.Random(0)
    counts = Counter(int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(20_000))
    lower_bound = sum(length * n for length, n in counts.items()) / 2048
    assert count_planned_sequences(counts, 2048) <= 1.002 * lower_bound
    assert (
        len(plan_packing({length: n * 10**7 for length, n in counts.items()}, 2048))
        < 10_000
    )


def test_edge_case_rows_are_split_packed_and_assembled(
    odd_docs, odd_rows, library_ids, tight_budget
):
    expected = Counter()
    for row in odd_rows:
        ids = np.array([*library_ids(row["text"]), 7], "<u4")
        stops = list(range(len(ids), 0, -200))[::-1]
        for piece, (start, stop) in enumerate(zip([0, *stops], stops)):
            expected[
                row["doc_id"], piece, start, stop - start, ids[start:stop].tobytes()
            ] += 1

    packed = pack_documents(odd_docs, capacity=200, end_id=7)
    pieces = sorted(packed.collect(), key=lambda row: (row.sequence_id, row.offset))
    assert Counter((*row[:4], bytes(row.ids)) for row in pieces) == expected
    count_sequences([(row.sequence_id, row.offset, row.length) for row in pieces], 200)
    sequences = sorted(assemble_sequences(packed).collect())
    assert b"".join(row.ids for row in sequences) == b"".join(row.ids for row in pieces)
    assert all(len(row.ids) == 4 * sum(row.lengths) for row in sequences)


def test_empty_input_returns_no_pieces(no_docs):
    assert pack_documents(no_docs, 2048, end_id=0).collect() == []


def test_packs_sample_documents(spark, small_dir, library_ids):
    texts = dict(
        queries.read_corpus_table(spark, small_dir).select("doc_id", "text").collect()
    )
    ids = {
        doc_id: np.array([*library_ids(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    pieces = queries.packed_pieces(spark, small_dir).collect()
    n_ids = sum(map(len, ids.values()))
    assert sum(row.length for row in pieces) == n_ids
    for row in pieces:
        assert row.ids_crc32 == zlib.crc32(
            ids[row.doc_id][row.start : row.start + row.length]
        )
    placements = [(row.sequence_id, row.offset, row.length) for row in pieces]
    assert count_sequences(placements, 2048) <= math.ceil(1.02 * n_ids / 2048)


def test_phases_are_packed_into_separate_sequences_in_order(spark):
    phase_by_progress = {
        None: 0,
        -1.0: 0,
        0.1: 0,
        0.5: 2,
        0.7: 2,
        0.75: 3,
        1.0: 3,
        9.0: 3,
    }
    progress_values = list(phase_by_progress) * 10
    rows = [
        (k, " word" * (k % 23), progress) for k, progress in enumerate(progress_values)
    ]
    docs = create_small_df(
        spark, rows, "doc_id bigint, text string, phase double"
    ).repartition(3)
    pieces = pack_documents(
        docs, 16, end_id=0, progress=F.col("phase"), n_phases=4
    ).collect()

    phase_sequences = sorted(
        {
            (phase_by_progress[progress_values[row.doc_id]], row.sequence_id)
            for row in pieces
        }
    )
    assert [sequence for _, sequence in phase_sequences] == list(
        range(len(phase_sequences))
    )
    assert sum(row.length for row in pieces) == sum(
        k % 23 + 1 for k in range(len(rows))
    )
    placements = [(row.sequence_id, row.offset, row.length) for row in pieces]
    assert count_sequences(placements, 16) == len(phase_sequences)
