"""The comment and word count tables, both updated incrementally from the feed."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyword.operators.documents import explode_terms_with_doc_marker, to_documents
from tallyword.operators.feed import get_latest_fetches, fetch_order_key
from tallyword.operators.lexicon import mean_score
from tallyword.operators.lookup import broadcast_if_small
from tallyword.operators.tfidf import inverse_frequency
from tallyword.sources.buckets import BucketedFolder
from tallyword.sources.schemas import COMMENTS_SCHEMA
from tallyword.sources.scratch import scratch_scope, stage
from tallyword.sources.tables import BATCH, SNAPSHOT, StoredTable

# Identifies a row's source file. Filtering on this expression lets Spark prune entire files.
_FILE_HASH_EXPR = "xxhash64(_metadata.file_name)"


class CommentTable(StoredTable):
    """Merge-on-read table holding the current version of every comment.

    An upsert writes only the changed comments, and readers merge them with the latest snapshot,
    so merging a day's feed doesn't rewrite the archive. The snapshot is bucketed by id, so only
    the changes are shuffled, regardless of their size. `origin` records whether an id came from
    the 'archive', the 'feed' or 'both'. An updated row also stores its previous text and score in
    `replaced`, which is used to update the word counts incrementally.
    """

    SCHEMA = {
        **COMMENTS_SCHEMA,
        "origin": "string",
        "fetched_at": "timestamp_ntz",
        "delivery_id": "bigint",
        "replaced": "struct<text: string, score: bigint>",
    }

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, self.SCHEMA)

    def load_archive(self, comments: DataFrame) -> None:
        """Overwrite the table with the given validated comments."""
        null_fetch_columns = {
            name: F.lit(None).cast(self.SCHEMA[name])
            for name in ("fetched_at", "delivery_id", "replaced")
        }
        self.replace(
            comments.withColumns({"origin": F.lit("archive"), **null_fetch_columns})
        )

    def read(self) -> DataFrame:
        """Return the latest row for each id."""
        parts = self._parts()
        if BATCH not in parts:
            return parts[SNAPSHOT] if parts else self.read_commits([])
        latest_changes = get_latest_fetches(parts[BATCH])
        if SNAPSHOT not in parts:
            return latest_changes
        changed_ids = broadcast_if_small(parts[BATCH].select("id").distinct())
        return (
            parts[SNAPSHOT]
            .join(changed_ids, "id", "left_anti")
            .unionByName(latest_changes)
        )

    def upsert(self, fetches: DataFrame, commit_number: int | None = None) -> None:
        """Upsert each id's latest fetch, unless the table already has that fetch or a newer one."""
        with scratch_scope(self.spark):
            latest_fetches = get_latest_fetches(fetches)
            if self.exists():
                changes = self._changes(stage(latest_fetches))
            else:
                null_replaced = F.lit(None).cast(self.SCHEMA["replaced"])
                changes = latest_fetches.withColumns(
                    {"origin": F.lit("feed"), "replaced": null_replaced}
                )
            self.append(changes, commit_number)

    def _changes(self, latest_fetches: DataFrame) -> DataFrame:
        """Return the fetches that insert or update a row, with `origin` and `replaced` added.

        The buckets for the incoming ids are first scanned without the text column to find the
        files containing the previous versions. Text is then read from those files only.
        """
        parts = self._parts(holding=latest_fetches)
        ids = broadcast_if_small(latest_fetches.select("id"))
        probe_columns = [
            "id",
            "origin",
            "fetched_at",
            "delivery_id",
            F.expr(_FILE_HASH_EXPR).alias("file"),
        ]
        versions = (
            part.select(probe_columns).join(ids, "id", "left_semi")
            for part in parts.values()
        )
        stored = get_latest_fetches(reduce(lambda acc, df: acc.union(df), versions))
        changes = stage(
            latest_fetches.join(
                stored.select("id", F.struct("*").alias("stored")), "id", "left"
            ).filter(
                F.col("stored.fetched_at").isNull()
                | (fetch_order_key() > fetch_order_key("stored."))
            )
        )
        file_hashes = changes.select(F.zeroifnull("stored.file")).distinct().collect()
        file_filter = f"{_FILE_HASH_EXPR} IN ({', '.join(['0', *(f'{file_hash}L' for (file_hash,) in file_hashes)])})"
        for kind, part in parts.items():
            existing = part.filter(file_filter).select(
                "id", "text", "score", "fetched_at", "delivery_id"
            )
            existing = existing.join(ids, "id", "left_semi")
            current = get_latest_fetches(existing) if kind == BATCH else existing
            previous_values = current.select(
                "id", F.struct("text", "score").alias(kind)
            )
            changes = changes.join(previous_values.hint("merge"), "id", "left")
        origin = F.when(
            F.col("stored.origin").isin("archive", "both"), "both"
        ).otherwise("feed")
        return changes.withColumns({"origin": origin, "replaced": F.coalesce(*parts)})

    def _parts(self, holding: DataFrame | None = None) -> dict[str, DataFrame]:
        """Read any live batches and snapshot, pruning snapshot buckets by the ids in `holding`."""
        live_commits, parts = self.live_commits(), {}
        if batches := [commit for commit in live_commits if commit.kind == BATCH]:
            parts[BATCH] = self.read_commits(batches)
        if len(batches) < len(live_commits):
            folder = BucketedFolder(self.spark, live_commits[0].path, "id")
            snapshot_df = folder.read(self.SCHEMA)
            parts[SNAPSHOT] = (
                snapshot_df
                if holding is None
                else snapshot_df.filter(folder.may_hold(holding))
            )
        return parts

    def _write(self, kind: str, df: DataFrame, path: str) -> None:
        if kind == SNAPSHOT:
            BucketedFolder(self.spark, path, "id").write(df)
        else:
            df.write.parquet(path)


class WordCountTable(StoredTable):
    """Per-word totals, stored as deltas that are summed on read.

    The null-token row holds the comment count, so it is committed atomically with the word totals.
    """

    TOTALS = ("doc_freq", "occurrences", "score_total")

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark, path, {"token": "string", **dict.fromkeys(self.TOTALS, "bigint")}
        )

    def add(self, comments: DataFrame, commit_number: int | None = None) -> None:
        """Append the word counts for the given (text, score) rows."""
        self.append(self._count(comments.withColumn("sign", F.lit(1))), commit_number)

    def follow(self, comment_table: CommentTable) -> None:
        """Apply the comment table's commits that are not yet reflected in these counts.

        The cost of an upsert is proportional to the number of changed comments. A snapshot is fully
        recounted only if it is a new archive or the commits preceding it are no longer retained.
        """
        last_applied = self.last_number()
        pending_commits = (
            comment_table.commits_after(last_applied) if last_applied >= 0 else []
        )
        is_contiguous = (
            pending_commits and pending_commits[0].number == last_applied + 1
        )
        for commit in (
            pending_commits if is_contiguous else comment_table.live_commits()
        ):
            if commit.number <= last_applied:
                continue
            commit_df = comment_table.read_commits([commit])
            additions = commit_df.select("text", "score", F.lit(1).alias("sign"))
            if commit.kind == SNAPSHOT:
                self.replace(self._count(additions), commit.number)
            else:
                retractions = commit_df.dropna(subset="replaced").select(
                    "replaced.*", F.lit(-1)
                )
                self.append(self._count(additions.union(retractions)), commit.number)
            last_applied = commit.number

    def read(self) -> DataFrame:
        """Sum the deltas per token, omitting tokens whose occurrences were all retracted."""
        totals = (
            super()
            .read()
            .groupBy("token")
            .agg(*(F.sum(name).alias(name) for name in self.TOTALS))
        )
        return totals.filter(F.col("doc_freq") > 0)

    def statistics(self) -> DataFrame:
        """Return one row per word with its totals, `mean_score`, `idf` and corpus size `n_docs`."""
        totals = self.read()
        is_word = F.col("token").isNotNull()
        n_docs = totals.filter(~is_word).agg(F.sum("doc_freq")).scalar()
        return (
            totals.filter(is_word)
            .withColumns({"n_docs": n_docs, "mean_score": mean_score()})
            .withColumn("idf", inverse_frequency(F.col("n_docs"), "doc_freq"))
        )

    @staticmethod
    def _count(signed_comments: DataFrame) -> DataFrame:
        terms = explode_terms_with_doc_marker(
            to_documents(signed_comments), "sign", "score"
        )
        signed_count = F.col("sign") * F.col("term_count")
        return terms.groupBy("token").agg(
            F.sum("sign").alias("doc_freq"),
            F.sum(signed_count).alias("occurrences"),
            F.sum(signed_count * F.col("score")).alias("score_total"),
        )
