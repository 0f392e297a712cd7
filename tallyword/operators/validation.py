"""Comment validation, deduplication and rejection reporting.

A comment is valid if it has all required values and its id has only one version. Exact duplicates
count once. If an id has conflicting versions, all are rejected, as the correct one is unknown.
All checks use aggregates, so heavily duplicated ids are reduced before the shuffle.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyword.errors import InputError
from tallyword.functions.numeric import is_finite
from tallyword.operators.copies import deduplicate_by_key
from tallyword.operators.lookup import fits_budget, lookup_join
from tallyword.sources.schemas import COMMENTS_SCHEMA
from tallyword.sources.scratch import materialize

# Maps each required column to its rejection reason, in the order the columns are checked.
NULL_REASONS = {
    "id": "null_id",
    "date": "null_date",
    "subreddit": "null_subreddit",
    "score": "null_score",
    "language_score": "bad_language_score",
    "token_count": "null_token_count",
}
DUPLICATE_ROW = "repeated_row"
CONFLICTING_ID = "conflicting_id"
VALID = "valid"


def _is_present(name: str) -> Column:
    return (
        is_finite(F.col(name)) if name == "language_score" else F.col(name).isNotNull()
    )


def first_null_reason(reasons: dict[str, str] = NULL_REASONS) -> Column:
    """Return the rejection reason for the row's first missing value, or null if it is complete."""
    return F.coalesce(
        *(F.when(~_is_present(name), reason) for name, reason in reasons.items())
    )


def is_complete(df: DataFrame) -> Column:
    """Check that a row has all required values, skipping absent columns (`score` if unscored)."""
    columns = df.columns
    return reduce(and_, (_is_present(name) for name in NULL_REASONS if name in columns))


def get_valid_comments(raw: DataFrame) -> DataFrame:
    """Return one row per valid comment, using a single shuffle that moves each text once.

    An id's rows are exact duplicates if their minimum and maximum 64-bit hashes are equal. Columns
    that the caller doesn't use, notably the text, are pruned before the shuffle.
    """
    value_cols = [name for name in COMMENTS_SCHEMA if name != "id"]
    return (
        raw.filter(is_complete(raw))
        .withColumn("digest", _content_hash())
        .groupBy("id")
        .agg(
            (F.min("digest") == F.max("digest")).alias("is_unanimous"),
            *(F.any_value(name).alias(name) for name in value_cols),
        )
        .filter("is_unanimous")
        .select(*COMMENTS_SCHEMA)
    )


def get_valid_comments_low_shuffle(raw: DataFrame) -> DataFrame:
    """Return the same rows as `get_valid_comments`, shuffling less for jobs that use every text.

    Ids are first counted by hash, and only rows with duplicate hashes are shuffled and compared.
    Falls back to a full shuffle if there are too many to broadcast or input parallelism is too low.
    """
    if not _has_enough_parallelism(raw):
        return get_valid_comments(raw)
    keyed = raw.filter(is_complete(raw)).withColumn("key", F.xxhash64("id"))
    duplicate_keys = materialize(
        keyed.groupBy("key").count().filter(F.col("count") > 1).select("key")
    )
    if not fits_budget(duplicate_keys):
        return get_valid_comments(raw)
    unique, duplicates = (
        keyed.join(F.broadcast(duplicate_keys), "key", how) for how in ("anti", "semi")
    )
    return unique.select(*COMMENTS_SCHEMA).unionByName(get_valid_comments(duplicates))


def _has_enough_parallelism(df: DataFrame) -> bool:
    """Return whether the current partitioning keeps more than half of the cores busy."""
    partition_sizes = (
        df.select(F.spark_partition_id().alias("task")).groupBy("task").count()
    )
    effective_parallelism = (
        partition_sizes.agg(F.sum("count") / F.max("count")).first()[0] or 0
    )
    return effective_parallelism > max(
        1, df.sparkSession.sparkContext.defaultParallelism / 2
    )


def _content_hash() -> Column:
    """Hash a complete row's non-id columns. `xxhash64` skips nulls, so null text is flagged."""
    return F.xxhash64(
        F.isnull("text"), *(name for name in COMMENTS_SCHEMA if name != "id")
    )


def get_rejected_rows(raw: DataFrame) -> DataFrame:
    """Return the rejected rows, each with its `reason`.

    Identical rows rejected for the same reason are listed once and counted in `n_rows`. Ids are
    counted without the text, which is read once and compared only for duplicate ids.
    """
    n_rows = F.col("n_rows")
    id_rows = F.col("id_rows")
    # All incomplete rows share the null key, so one join finds both them and the duplicate ids.
    keyed = raw.withColumn("key", F.when(is_complete(raw), F.col("id")))
    key_counts = keyed.groupBy("key").agg(F.count("*").alias("id_rows"))
    versions = (
        lookup_join(
            keyed,
            key_counts.filter(F.isnull("key") | (id_rows > 1)),
            ["key"],
            demand="id_rows",
        )
        .groupBy(*COMMENTS_SCHEMA, id_rows)
        .agg(F.count("*").alias("n_rows"))
    )
    # One row per version is not a duplicate, but it is still rejected if the id has other versions.
    n_conflicting = (n_rows < id_rows).cast("bigint")
    duplicate_counts = F.create_map(
        F.lit(DUPLICATE_ROW), n_rows - 1, F.lit(CONFLICTING_ID), n_conflicting
    )
    rejections = F.when(is_complete(raw), duplicate_counts).otherwise(
        F.create_map(first_null_reason(), n_rows)
    )
    rejected = versions.select(
        *COMMENTS_SCHEMA, F.explode(rejections).alias("reason", "n_rows")
    )
    return rejected.filter(n_rows > 0)


def count_outcomes(raw: DataFrame) -> DataFrame:
    """Count rows for each of the nine validation outcomes; counts sum to the input row count."""
    versions = (
        raw.select(
            first_null_reason().alias("defect"),
            F.when(is_complete(raw), F.struct("id", _content_hash())).alias("comment"),
        )
        .groupBy("defect", "comment")
        .count()
    )
    id_counts = versions.groupBy("defect", "comment.id").agg(
        F.sum("count").alias("n_rows"), F.count("*").alias("n_versions")
    )
    null_reason = F.col("defect")
    n_rows = F.col("n_rows")
    n_versions = F.col("n_versions")
    counts = {
        reason: F.when(null_reason == reason, n_rows)
        for reason in NULL_REASONS.values()
    }
    counts[DUPLICATE_ROW] = F.when(null_reason.isNull(), n_rows - n_versions)
    counts[CONFLICTING_ID] = F.when(null_reason.isNull() & (n_versions > 1), n_versions)
    counts[VALID] = F.when(null_reason.isNull() & (n_versions == 1), n_versions)
    totals = id_counts.agg(
        *(F.zeroifnull(F.sum(expr)).alias(name) for name, expr in counts.items())
    )
    return totals.unpivot([], list(counts), "outcome", "n_rows")


def require_all_valid(raw: DataFrame, source: str) -> int:
    """Raise `InputError` with invalid row counts by reason, or return the exact duplicate count.

    Exact duplicates are not an error, since they are simply deduplicated.
    """
    counts = dict(count_outcomes(raw).collect())
    n_duplicates = counts.pop(DUPLICATE_ROW)
    errors = [
        f"{outcome}: {n}" for outcome, n in counts.items() if n and outcome != VALID
    ]
    if errors:
        raise InputError(
            f"{source} has invalid rows ({', '.join(errors)}). "
            "Ingest it first, or ask for invalid rows to be dropped."
        )
    return n_duplicates


def deduplicate_comments(new_comments: DataFrame) -> DataFrame:
    """Deduplicate a batch or stream of comments by id to handle at-least-once delivery."""
    return deduplicate_by_key(new_comments, "id")


def filter_scorable_comments(new_comments: DataFrame) -> DataFrame:
    """Return the deduplicated unscored comments that have all values required by the features."""
    return deduplicate_comments(new_comments.filter(is_complete(new_comments)))
