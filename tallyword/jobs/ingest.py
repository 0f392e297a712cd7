"""Comment ingestion: validate raw files, merge the feed and refresh the word counts."""

from pyspark.sql import DataFrame, SparkSession

from tallyword.errors import InputError
from tallyword.jobs.stores import CommentTable, WordCountTable
from tallyword.operators import validation
from tallyword.operators.feed import filter_valid_fetches
from tallyword.sources.readers import conform_to_schema, read_parquet, read_table
from tallyword.sources.schemas import COMMENTS_SCHEMA, FEED_SCHEMA
from tallyword.sources.scratch import scratch_scope
from tallyword.sources.tables import StoredTable

QUARANTINE_SCHEMA = {**COMMENTS_SCHEMA, "reason": "string", "n_rows": "bigint"}


def read_comment_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows from an ingested table or from raw Parquet files."""
    table = CommentTable(spark, path)
    if table.exists():
        return table.read().select(*COMMENTS_SCHEMA)
    raw_df = read_parquet(spark, path)
    if raw_df.columns == list(CommentTable.SCHEMA):
        raise InputError(
            f"{path} is only a part of an ingested table. Name the table's folder."
        )
    return conform_to_schema(raw_df, COMMENTS_SCHEMA, path)


def load_comments(
    spark: SparkSession, path: str, drop_invalid: bool = False
) -> DataFrame:
    """Load the valid comments from an ingested table or from raw files.

    Invalid rows in raw files raise an error unless `drop_invalid` is set. No shuffle is needed for
    an ingested table or for files that pass validation and contain no duplicates.
    """
    df = read_comment_rows(spark, path)
    if CommentTable(spark, path).exists():
        return df
    needs_filtering = drop_invalid or validation.require_all_valid(df, path) > 0
    return validation.get_valid_comments_low_shuffle(df) if needs_filtering else df


def ingest_comments(
    spark: SparkSession, raw_path: str, table_path: str, quarantine_path: str
) -> tuple[CommentTable, StoredTable]:
    """Write valid comments from raw files to a table and quarantine the rejected rows.

    A rerun overwrites both outputs. The quarantine is written first, so a new table always has a
    matching quarantine. The input may also be an ingested table, in which case all rows and their
    fetch metadata are preserved.
    """
    source_table = CommentTable(spark, raw_path)
    target_table = CommentTable(spark, table_path)
    quarantine = StoredTable(spark, quarantine_path, QUARANTINE_SCHEMA)
    with scratch_scope(spark):
        if source_table.exists():
            quarantine.replace(quarantine.read_commits([]))
            target_table.replace(source_table.read())
        else:
            raw_df = read_comment_rows(spark, raw_path)
            quarantine.replace(validation.get_rejected_rows(raw_df))
            target_table.load_archive(validation.get_valid_comments(raw_df))
    return target_table, quarantine


def _open_ingested_table(spark: SparkSession, table_path: str) -> CommentTable:
    table = CommentTable(spark, table_path)
    if not table.exists():
        raise InputError(f"There is no ingested comment table at {table_path}.")
    return table


def merge_feed(spark: SparkSession, feed_path: str, table_path: str) -> CommentTable:
    """Upsert new and refetched comments from the feed into an ingested table."""
    table = _open_ingested_table(spark, table_path)
    table.upsert(filter_valid_fetches(read_table(spark, feed_path, FEED_SCHEMA)))
    return table


def refresh_word_counts(
    spark: SparkSession, table_path: str, counts_path: str
) -> WordCountTable:
    """Incrementally update the stored word counts from an ingested table.

    The first run scans the full table. Later runs read only the changes merged since the last run.
    """
    counts = WordCountTable(spark, counts_path)
    counts.follow(_open_ingested_table(spark, table_path))
    return counts
