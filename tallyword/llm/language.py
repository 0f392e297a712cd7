"""Language identification by multinomial naive Bayes over hashed character n-grams."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyword.errors import InputError
from tallyword.llm.tasks import (
    Columns,
    map_batches,
    slice_batches,
    to_code_points,
    text_or_empty,
    with_text_columns,
)
from tallyword.sources.scratch import scratch_scope, stage

UNDETERMINED = "und"
# Size limit for the collected and broadcast model matrix: 128 MB, or 512 languages by default.
MAX_MODEL_CELLS = 2**25

# 2**32 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)
_SPACE_CODE_POINT = ord(" ")


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes character n-grams of length 1 to `longest` into 2**`bucket_bits` feature buckets."""

    longest: int = 4
    bucket_bits: int = 16

    def hashed(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield a sparse matrix of (bucket indices, row offsets) for each n-gram length.

        Letters are lowercased, and each run of non-letters is collapsed to one space. Texts are
        implicitly left-padded with spaces. A text with no letters produces no n-grams.
        """
        codes, offsets = to_code_points(pc.utf8_lower(texts))
        codes = np.insert(codes, offsets[1:], _SPACE_CODE_POINT)
        offsets = offsets + np.arange(len(offsets))
        is_letter = _build_letter_table().take(codes)
        retained = np.flatnonzero(is_letter | np.roll(is_letter, 1))
        codes = np.where(is_letter, codes, _SPACE_CODE_POINT).take(retained)
        offsets = np.searchsorted(retained, offsets)
        text_starts = offsets[:-1][np.diff(offsets) > 0]
        hashes = np.zeros(len(codes), np.uint32)
        padding_hash = np.zeros(1, np.uint32)
        for _ in range(self.longest):
            prefix_hashes = np.roll(hashes, 1)
            prefix_hashes[text_starts] = padding_hash
            hashes = _extend_ngram_hashes(prefix_hashes, codes)
            padding_hash = _extend_ngram_hashes(padding_hash, _SPACE_CODE_POINT)
            yield (hashes >> (32 - self.bucket_bits)).astype(np.intp), offsets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes model with a log prior and a row of log probabilities per sorted language."""

    grams: CharNgramHasher
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        log_likelihoods = np.zeros((len(self.languages), len(texts)))
        for buckets, offsets in self.grams.hashed(texts):
            has_letter = np.diff(offsets) > 0
            starts = offsets[:-1][has_letter]
            for sums, log_probs in zip(
                log_likelihoods, self.log_probabilities, strict=True
            ):
                sums[has_letter] += np.add.reduceat(
                    log_probs.take(buckets), starts, dtype=np.float64
                )
        # All n-gram lengths cover the same characters, so average them to avoid overcounting.
        log_joint = log_likelihoods / self.grams.longest + self.log_priors[:, None]
        posterior = 1 / np.exp(log_joint - log_joint.max(axis=0)).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED])
        label_indices = np.where(
            has_letter, log_joint.argmax(axis=0), len(self.languages)
        )
        return {
            "lang_pred": labels.take(label_indices),
            "score": posterior * has_letter,
        }


def train_language_model(
    docs: DataFrame, hasher: CharNgramHasher = CharNgramHasher(), smoothing: float = 0.1
) -> LanguageModel:
    """Train a model from full-text n-gram counts per `lang`, pre-aggregated within each task.

    Rows with a null `lang` or no letters are skipped, and duplicate rows are counted each time.
    Other columns are ignored. Empty input produces a model with no languages.
    """
    n_buckets = 2**hasher.bucket_bits

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # An extra trailing bucket holds the document count.
        counts_by_lang: dict[str, np.ndarray] = {}
        for batch in slice_batches(batches):
            for lang in batch["lang"].unique().to_pylist():
                counts = counts_by_lang.setdefault(
                    lang, np.zeros(n_buckets + 1, np.int64)
                )
                _validate_model_size(len(counts_by_lang), n_buckets)
                texts = batch["text"].filter(pc.equal(batch["lang"], lang))
                for buckets, offsets in hasher.hashed(texts):
                    counts += np.bincount(buckets, minlength=n_buckets + 1)
                counts[n_buckets] += np.count_nonzero(np.diff(offsets))
        for lang, counts in counts_by_lang.items():
            nonzero = np.flatnonzero(counts)
            yield {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "n": counts[nonzero],
            }

    labelled = docs.filter("lang IS NOT NULL").select(
        text_or_empty("lang"), text_or_empty()
    )
    partial_counts = map_batches(
        labelled, count_ngrams, "lang string, bucket int, n bigint"
    )
    with scratch_scope(docs.sparkSession):
        bucket_counts = stage(
            partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
        )
        _validate_model_size(bucket_counts.select("lang").distinct().count(), n_buckets)
        bucket_counts = bucket_counts.toArrow()
    languages = bucket_counts["lang"].unique().sort()
    counts = np.zeros((len(languages), n_buckets + 1), np.float32)
    lang_indices = pc.index_in(bucket_counts["lang"], languages).to_numpy()
    counts[lang_indices, bucket_counts["bucket"].to_numpy()] = bucket_counts[
        "n"
    ].to_numpy()
    n_docs = counts[:, n_buckets]
    smoothed = counts[:, :n_buckets] + smoothing
    log_probabilities = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
    log_priors = np.log(n_docs / n_docs.sum())
    return LanguageModel(hasher, languages.to_pylist(), log_priors, log_probabilities)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` (0 to 1), using only the full text and without a shuffle.

    The prediction is `und` with score 0 if the text is null or has no letters, or if the model has
    no languages. Ties resolve to the first language in sort order. All rows are preserved
    regardless of id, including duplicates, and empty input produces empty output. Existing
    `lang_pred` and `score` columns are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double"
    return with_text_columns(
        docs, lambda texts: broadcast_model.value.predict(texts), schema
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the documents whose `with_language` score is at least `min_score`, unchanged.

    A model with no languages cannot score documents, so in that case nothing is filtered out.
    """
    if not model.languages:
        return docs
    scored = with_language(docs.select(F.struct("*").alias("row"), "text"), model)
    return scored.filter(F.col("score") >= min_score).select("row.*")


def _extend_ngram_hashes(hashes: np.ndarray, codes: np.ndarray | int) -> np.ndarray:
    return ((hashes ^ (hashes >> 15)) + codes) * _HASH_MULTIPLIER


def _validate_model_size(n_languages: int, n_buckets: int) -> None:
    if n_languages * n_buckets > MAX_MODEL_CELLS:
        raise InputError(
            f"{n_languages} languages are too many for {n_buckets} buckets each."
        )


@cache
def _build_letter_table() -> np.ndarray:
    return np.strings.isalpha(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))
