"""Tests that token files round-trip losslessly, ordered by document ID."""

import io
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tallyword.errors import InputError
from tallyword.llm import queries
from tallyword.llm.token_files import (
    compress_chunk,
    read_chunk,
    read_chunk_index,
    read_token_files,
    write_token_files,
)


@pytest.mark.parametrize("plane_bits", [1, 8])
@pytest.mark.parametrize(
    ("n_ids", "limit"), [(1, 1), (9, 2), (1001, 50_257), (64, 2**32)]
)
def test_chunk_round_trips(plane_bits, n_ids, limit):
    ids = np.random.default_rng(0).integers(limit, size=n_ids, dtype=np.uint32)
    assert (
        read_chunk(io.BytesIO(compress_chunk(ids, plane_bits))).tolist() == ids.tolist()
    )


def test_detects_corrupted_chunk():
    # Deliberately corrupted: one bit of an incompressible plane is flipped.
    compressed = bytearray(
        compress_chunk(np.random.default_rng(0).integers(256, size=99, dtype="u4"), 8)
    )
    compressed[-1] ^= 1
    with pytest.raises(InputError, match="checksum"):
        read_chunk(io.BytesIO(compressed))
    with pytest.raises(InputError, match="No chunk"):
        read_chunk(io.BytesIO(compressed[1:]))


def test_edge_case_rows_round_trip(
    spark, odd_docs, odd_rows, library_ids, tmp_path, many_partitions
):
    path = f"{tmp_path}/token files"
    write_token_files(odd_docs, path, end_id=70_000, chunk_ids=500, plane_bits=1)
    (tmp_path / "token files/shards/00000000-lost.planes").write_bytes(b"half a shard")

    rows = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    actual = Counter(
        (row.doc_id, *np.frombuffer(row.ids, "<u4").tolist()) for row in rows
    )
    assert actual == Counter(
        (r["doc_id"], *library_ids(r["text"]), 70_000) for r in odd_rows
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    sort_keys = [(row.doc_id is not None, row.doc_id or 0) for row in rows]
    assert sort_keys == sorted(sort_keys)

    index = read_chunk_index(spark, path).collect()
    assert (
        sum(chunk.n_ids != 500 for chunk in index)
        <= len({chunk.shard for chunk in index})
        > 1
    )
    rows_in_range = read_token_files(
        spark, path, rows[4].start, rows[9].start + 1
    ).collect()
    assert sorted(rows_in_range, key=lambda row: row.start) == rows[4:10]


def test_empty_input_round_trips_and_overwrite_is_rejected(spark, no_docs, tmp_path):
    write_token_files(no_docs, f"{tmp_path}/tokens", end_id=2)
    assert read_token_files(spark, f"{tmp_path}/tokens").collect() == []
    with pytest.raises(InputError, match="exists already"):
        write_token_files(no_docs, f"{tmp_path}/tokens", end_id=2)


def test_sample_document_offsets_and_checksums(spark, small_dir, library_ids):
    expected, start = [], 0
    for row in sorted(queries.read_corpus_table(spark, small_dir).collect()):
        ids = np.array([*library_ids(row.text), 2], "<u4")
        expected.append((row.doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert sorted(queries.token_file_checksums(spark, small_dir).collect()) == expected
