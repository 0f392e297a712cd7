"""Versioned outputs stored as immutable, numbered commit directories.

    comments/snapshot-000000    all rows as of commit 0
    comments/batch-000001       rows added by commit 1
    comments/snapshot-000001    all rows as of commit 1; supersedes the two above
    comments/from-000100/...    commits 100 to 199; grouping by range keeps listings short

Readers never see partial writes, reruns never destroy the last successful output, and a replayed
micro-batch is skipped if its commit already exists. Each output supports one writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tallyword.errors import InputError
from tallyword.session import create_small_df
from tallyword.sources import files, schemas

BATCH = "batch"
SNAPSHOT = "snapshot"

_RANGE_PREFIX = "from"
# How many commit numbers a range directory spans at each nesting level.
_RANGE_SIZES = (10_000, 100)
_ENTRY_PATTERN = re.compile(rf"({BATCH}|{SNAPSHOT}|{_RANGE_PREFIX})-(\d{{6,}})")


class Commit(NamedTuple):
    """A single commit directory. A snapshot sorts after the batch with the same number."""

    number: int
    kind: str
    path: str


class CommitFolder:
    """A directory of numbered commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def newest_first(self, directory: str | None = None) -> Iterator[Commit]:
        """Yield commits from newest to oldest, listing range directories lazily."""
        directory = directory or self.path
        matches = filter(
            None, map(_ENTRY_PATTERN.fullmatch, files.list_names(self.spark, directory))
        )
        entries = (
            Commit(int(match[2]), match[1], f"{directory}/{match[0]}")
            for match in matches
        )
        for entry in sorted(entries, reverse=True):
            yield from (
                self.newest_first(entry.path)
                if entry.kind == _RANGE_PREFIX
                else [entry]
            )

    def commits_after(self, number: int) -> list[Commit]:
        """Return the commits numbered above `number`, oldest first."""
        return sorted(
            takewhile(lambda commit: commit.number > number, self.newest_first())
        )

    def live_commits(self) -> list[Commit]:
        """Return the latest snapshot, if any, and all subsequent batches."""
        commits = []
        for commit in self.newest_first():
            commits.append(commit)
            if commit.kind == SNAPSHOT:
                break
        return commits[::-1]

    def last_number(self) -> int:
        """Return the latest commit number, or -1 if there are no commits."""
        return next((commit.number for commit in self.newest_first()), -1)

    def exists(self) -> bool:
        """Return whether any commit exists."""
        return self.last_number() >= 0

    def latest(self, before: int | None = None) -> Commit:
        """Return the latest commit, or the latest one numbered below `before` if given."""
        for commit in self.newest_first():
            if before is None or commit.number < before:
                return commit
        raise InputError(f"Nothing has been saved at {self.path}.")

    def commit(
        self, kind: str, write: Callable[[str], None], number: int | None = None
    ) -> None:
        """Let `write` fill the next commit, or the numbered one unless it exists already."""
        number = self.last_number() + 1 if number is None else number
        range_starts = dict.fromkeys(number - number % size for size in _RANGE_SIZES)
        range_dirs = "".join(
            f"/{_RANGE_PREFIX}-{start:06d}" for start in range_starts if start
        )
        files.publish_once(
            self.spark, f"{self.path}{range_dirs}/{kind}-{number:06d}", write
        )


class StoredTable(CommitFolder):
    """A Parquet table with a declared schema that supports atomic overwrites and appends."""

    def __init__(self, spark: SparkSession, path: str, schema: schemas.Schema):
        super().__init__(spark, path)
        self.schema = schema

    def replace(self, df: DataFrame, number: int | None = None) -> None:
        """Overwrite the table by committing `df` as a new snapshot."""
        self.commit(
            SNAPSHOT, partial(self._write, SNAPSHOT, df.select(*self.schema)), number
        )

    def append(self, df: DataFrame, number: int | None = None) -> None:
        """Append `df` to the table, then compact if needed."""
        self.commit(BATCH, partial(self._write, BATCH, df.select(*self.schema)), number)
        self.compact()

    def read(self) -> DataFrame:
        """Read the current table contents, which are empty before the first commit."""
        return self.read_commits(self.live_commits())

    def read_commits(self, commits: Sequence[Commit]) -> DataFrame:
        """Read the rows stored in the given commits."""
        ddl = schemas.to_ddl(self.schema)
        if not commits:
            return create_small_df(self.spark, [], ddl)
        paths = (commit.path for commit in commits)
        return self.spark.read.schema(ddl).parquet(*paths, recursiveFileLookup=True)

    def compact(self, min_batches: int = 20, min_size_ratio: float = 0.25) -> None:
        """Compact into a new snapshot once the batches reach `min_size_ratio` of the current one.

        The ratio threshold keeps total rewrite cost proportional to the data appended, regardless
        of snapshot size. Sizes are checked every `min_batches` batches.
        """
        commits = self.live_commits()
        n_batches = sum(commit.kind == BATCH for commit in commits)
        if not n_batches or n_batches % min_batches:
            return
        bytes_by_kind = {BATCH: 0, SNAPSHOT: 0}
        for commit in commits:
            bytes_by_kind[commit.kind] += files.size_in_bytes(self.spark, commit.path)
        if bytes_by_kind[BATCH] >= min_size_ratio * bytes_by_kind[SNAPSHOT]:
            self.replace(self.read(), commits[-1].number)

    def _write(self, kind: str, df: DataFrame, path: str) -> None:
        """Write a new commit's data files. Subclasses override this to customize the layout."""
        df.write.parquet(path)
