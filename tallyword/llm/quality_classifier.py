"""Document quality classifier that uses attention pooling over each document's passages.

Labels are only available per document. The attention weights learn which passages determine the
label, so a low-quality section is not averaged out by the surrounding prose. Each passage is
represented by word-shape features and by its words' log odds of the label.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyword.llm.attention import AttentionModel, TrainingConfig, fit_attention
from tallyword.llm.passages import (
    N_FEATURES,
    N_WORD_BUCKETS,
    PassageBags,
    encode_passages,
    hash_words_to_buckets,
)
from tallyword.llm.tasks import (
    Columns,
    document_id,
    from_bytes,
    map_batches,
    lengths_to_offsets,
    slice_batches,
    to_bytes,
    text_or_empty,
    with_text_columns,
)
from tallyword.llm.words import split_words
from tallyword.sources.scratch import scratch_scope, stage

# Word log odds are derived from labels, so training uses out-of-fold values to avoid target leakage.
_N_FOLDS = 5
# Smoothing for rare words: each word gets this many pseudo-documents of average quality.
_PRIOR_DOCUMENTS = 8
_VECTOR_BYTES = N_FEATURES * np.dtype(np.float16).itemsize


@dataclass(frozen=True)
class QualityModel:
    """The attention network and each word bucket's log odds of label 1, relative to the prior."""

    evidence: np.ndarray
    network: AttentionModel


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 10_000,
    config: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train on the `labels` (`doc_id`, `quality` 0 or 1) of at most `max_documents` documents.

    Sampling is deterministic, based on a hash of the id. Full texts are counted and encoded on the
    executors; only the bucket counts and the vectors (at most 6 KB per document) are collected to
    the driver. Labels with a null in either column or no matching document are ignored. For
    duplicate ids, the labels are averaged and the first text in sort order is used.
    """
    with scratch_scope(docs.sparkSession):
        examples = stage(
            _sample_labelled_documents(docs, labels, max_documents, config.seed)
        )
        fold_counts = _count_document_frequencies(examples)
        totals = fold_counts.sum(axis=0)
        bags, targets = _encode_examples(
            examples, [_compute_log_odds(totals - counts) for counts in fold_counts]
        )
    return QualityModel(_compute_log_odds(totals), fit_attention(bags, targets, config))


def with_quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add `score`, the probability of label 1, and `attention`, the passage weights in order.

    Both are computed from the row's full text alone, without a shuffle. A null or empty text is
    scored as one empty passage, and a model trained on no data returns 0.5. All rows are preserved
    regardless of id, including duplicates, and empty input gives empty output. Existing columns
    with either name are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> Columns:
        bags = encode_passages(texts, broadcast_model.value.evidence)
        result = broadcast_model.value.network.forward(bags)
        weights = pa.ListArray.from_arrays(
            lengths_to_offsets(bags.sizes), result.weights[:, 0]
        )
        # Round because the low-order bits of a matrix product depend on the other rows in the batch.
        return {"score": result.scores.round(9), "attention": weights}

    return with_text_columns(docs, score_texts, "score double, attention array<double>")


def _sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    sampled_labels = (
        labels.select(document_id(), "quality")
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .join(docs.select(document_id()).distinct(), "doc_id", "left_semi")
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id")
        .limit(sample_size)
    )
    return (
        docs.select(document_id(), text_or_empty())
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), _N_FOLDS))
    )


def _count_document_frequencies(examples: DataFrame) -> np.ndarray:
    """Count the documents containing each word bucket, indexed by (fold, label, bucket)."""

    def explode_word_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            words = split_words(batch["text"])
            keys = (
                pa.array(words.owners * N_WORD_BUCKETS + hash_words_to_buckets(words))
                .unique()
                .to_numpy()
            )
            doc_indices, buckets = np.divmod(keys, N_WORD_BUCKETS)
            folds = batch["fold"].take(doc_indices)
            labels = batch["label"].take(doc_indices)
            yield {"fold": folds, "label": labels, "bucket": buckets}

    doc_buckets = map_batches(
        examples, explode_word_buckets, "fold int, label double, bucket int"
    )
    sums = (
        doc_buckets.groupBy("fold", "bucket")
        .agg(F.sum(1 - F.col("label")), F.sum("label"))
        .toArrow()
    )
    folds, buckets, *label_counts = (column.to_numpy() for column in sums.columns)
    counts = np.zeros((_N_FOLDS, 2, N_WORD_BUCKETS), np.float32)
    counts[folds, :, buckets] = np.column_stack(label_counts)
    return counts


def _compute_log_odds(counts: np.ndarray) -> np.ndarray:
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_negative, log_positive = np.log1p(
        counts / (_PRIOR_DOCUMENTS * totals / totals.sum())
    )
    return log_positive - log_negative


def _encode_examples(
    examples: DataFrame, log_odds_by_fold: list[np.ndarray]
) -> tuple[PassageBags, np.ndarray]:
    broadcast_log_odds = examples.sparkSession.sparkContext.broadcast(log_odds_by_fold)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slice_batches(batches):
            folds = batch["fold"].to_numpy()
            for fold in np.unique(folds):
                fold_batch = batch.filter(folds == fold)
                vectors, sizes = encode_passages(
                    fold_batch["text"], broadcast_log_odds.value[fold]
                )
                bags = from_bytes(vectors, lengths_to_offsets(sizes) * _VECTOR_BYTES)
                yield {
                    "doc_id": fold_batch["doc_id"],
                    "label": fold_batch["label"],
                    "bag": bags,
                }

    encoded = map_batches(
        examples, encode_batches, "doc_id bigint, label double, bag binary"
    )
    table = encoded.toArrow().sort_by("doc_id")
    data, offsets = to_bytes(table["bag"].combine_chunks())
    bags = PassageBags(
        data.view(np.float16).reshape(-1, N_FEATURES), np.diff(offsets) // _VECTOR_BYTES
    )
    return bags, table["label"].to_numpy()
