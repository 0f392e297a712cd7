"""Map-side term aggregation over Arrow batches of staged documents.

Exploding to one row per (document, token) is the most expensive step in a feature plan. These two
operators aggregate without materializing those rows: one by token, the other by document. Spark
shuffles and joins only the reduced output.
"""

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyword.functions.numeric import COARSE_SCALE, FINE_SCALE
from tallyword.operators.documents import SPACED_TOKENS
from tallyword.settings import NUM_FOLDS

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Larger batches mean fewer tokens repeated across batches. A task needs about 20x this much memory.
BATCH_BYTES = 6 * 2**20


class _EncodedTerms(NamedTuple):
    """A batch's distinct tokens, and three parallel arrays with one entry per (document, token)."""

    tokens: pa.Array
    document: np.ndarray
    token: np.ndarray
    uses: np.ndarray


def _encode_terms(batch: pa.RecordBatch) -> _EncodedTerms:
    token_lists = pc.ascii_split_whitespace(batch[SPACED_TOKENS])
    flat_tokens = token_lists.flatten()
    is_nonempty = pc.not_equal(pc.binary_length(flat_tokens), 0)
    encoded = flat_tokens.filter(is_nonempty).dictionary_encode()
    doc_idx = pc.list_parent_indices(token_lists).filter(is_nonempty).to_numpy()
    pairs, term_counts = np.unique(
        doc_idx << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    return _EncodedTerms(
        encoded.dictionary, pairs >> 32, pairs & (2**32 - 1), term_counts
    )


def _vocabulary_indices(tokens: pa.Array, vocabulary: pa.ChunkedArray) -> pa.Array:
    """Return each distinct token's vocabulary index or null. Builds the hash table on `tokens`."""
    token_idx = pc.index_in(vocabulary, value_set=tokens).fill_null(-1).to_numpy()
    matched_idx = np.flatnonzero(token_idx >= 0)
    vocab_idx = np.full(len(tokens), -1)
    vocab_idx[token_idx[matched_idx]] = matched_idx
    return pa.array(vocab_idx, mask=vocab_idx < 0)


def _resize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split and concatenate batches so that each is about `BATCH_BYTES` in size."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        rows_per_chunk = max(1, len(batch) * BATCH_BYTES // batch.nbytes)
        for start in range(0, len(batch), rows_per_chunk):
            chunk = batch.slice(start, rows_per_chunk)
            if buffer and buffered_bytes + chunk.nbytes > BATCH_BYTES:
                yield pa.concat_batches(buffer)
                buffer, buffered_bytes = [], 0
            buffer.append(chunk)
            buffered_bytes += chunk.nbytes
    if buffer:
        yield pa.concat_batches(buffer)


def totals_by_fold(documents: DataFrame) -> DataFrame:
    """Aggregate documents with a `score` and a nullable `fold` into one row per token.

    `demand` counts all documents containing the token, and `doc_freq` those with a fold. For each
    fold k, `uses_k` counts the token's occurrences and `total_k` sums their scores.
    """
    fold_cols = (f"{name}_{k}" for name in ("uses", "total") for k in range(NUM_FOLDS))
    agg_cols = ["demand", "doc_freq", *fold_cols]

    def aggregate_by_token(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _resize_batches(batches):
            tokens, doc_idx, token_idx, term_counts = _encode_terms(batch)
            fold = (
                batch["fold"].fill_null(NUM_FOLDS).to_numpy().astype(np.int64)[doc_idx]
            )
            score = batch["score"].fill_null(0).to_numpy()[doc_idx]
            flat_idx = fold * len(tokens) + token_idx
            if (
                abs(np.bincount(flat_idx, term_counts * score.astype(float))) >= 2.0**63
            ).any():
                raise OverflowError("The total score of a word doesn't fit in 64 bits.")
            totals = np.zeros((3, NUM_FOLDS + 1, len(tokens)), np.int64)
            for acc, increment in zip(
                totals, (1, term_counts, term_counts * score), strict=True
            ):
                np.add.at(acc.ravel(), flat_idx, increment)
            doc_counts, occurrences, score_sums = totals[:, :NUM_FOLDS]
            columns = [
                totals[0].sum(axis=0),
                doc_counts.sum(axis=0),
                *occurrences,
                *score_sums,
            ]
            yield pa.record_batch([tokens, *columns], ["token", *agg_cols])

    schema = ", ".join(["token string", *(f"{name} bigint" for name in agg_cols)])
    partial = documents.select(SPACED_TOKENS, "score", "fold").mapInArrow(
        aggregate_by_token, schema
    )
    return partial.groupBy("token").agg(*(F.sum(name).alias(name) for name in agg_cols))


def sum_known_terms(
    documents: DataFrame, weights: DataFrame, weight_by_tfidf: bool
) -> DataFrame:
    """Sum each document's terms found in `weights`, leaving only unmatched terms in `terms`.

    The result also has `comment`, `doc_length` and `known`, which holds the TF-IDF and token score
    sums as `to_fixed_point` components.

    Args:
        documents: Rows of `comment`, the space-separated tokens and `mean`, a mean column's index.
        weights: A table of `token`, `idf` and the mean columns. Must fit the broadcast limit.
    """
    weights_bc = documents.sparkSession.sparkContext.broadcast(
        weights.toArrow().combine_chunks()
    )
    sum_fields = [
        f"{name}_{scale}"
        for name in ("tfidf", "token_score")
        for scale in ("coarse", "fine")
    ]

    def aggregate_by_document(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _resize_batches(batches):
            tokens, doc_idx, token_idx, term_counts = _encode_terms(batch)
            vocab_idx = _vocabulary_indices(tokens, weights_bc.value["token"])
            idf, *means = (
                column.take(vocab_idx).to_numpy()
                for column in weights_bc.value.columns[1:]
            )
            doc_lengths = np.bincount(doc_idx, term_counts, len(batch)).astype(np.int64)
            tfidf = term_counts / doc_lengths[doc_idx] * idf[token_idx]
            mean = np.stack(means)[batch["mean"].to_numpy()[doc_idx], token_idx]

            sums = []
            for value in (tfidf, tfidf * mean if weight_by_tfidf else mean):
                scaled = np.where(np.isnan(value), 0, value * COARSE_SCALE)
                coarse = np.rint(scaled)
                for component in (coarse, np.rint((scaled - coarse) * FINE_SCALE)):
                    sums.append(
                        np.bincount(doc_idx, component, len(batch)).astype(float)
                    )

            unmatched = np.flatnonzero(
                vocab_idx.is_null().to_numpy(zero_copy_only=False)[token_idx]
            )
            term_arrays = [tokens.take(token_idx[unmatched]), term_counts[unmatched]]
            terms = pa.ListArray.from_arrays(
                np.searchsorted(doc_idx[unmatched], np.arange(len(batch) + 1)),
                pa.StructArray.from_arrays(term_arrays, ["token", "term_count"]),
            )
            columns = [
                doc_lengths,
                terms,
                pa.StructArray.from_arrays(sums, sum_fields),
                batch["comment"],
            ]
            yield pa.record_batch(columns, schema.names)

    schema = StructType.fromDDL(
        "doc_length bigint, terms array<struct<token: string, term_count: bigint>>, "
        f"known struct<{', '.join(f'{name}: double' for name in sum_fields)}>"
    ).add("comment", documents.schema["comment"].dataType)
    return documents.mapInArrow(aggregate_by_document, schema)
