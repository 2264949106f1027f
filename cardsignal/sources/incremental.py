"""Incrementally updated tables. Each update is a single atomic commit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, max_by, struct

from cardsignal.session import map_concurrently
from cardsignal.sources.workspace import MAIN_TABLE, Commit, Entry, read_commits

COMMIT_SEQUENCE_COLUMN = "_commit"

# Reads merge every delta commit since the last snapshot, so keep this limit low.
MAX_DELTA_COMMITS = 16


class UpsertTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus delta commits.

    An upsert writes only the incoming rows. After ``max_patches`` delta commits, the next upsert
    compacts the table into a new snapshot. Concurrent writers are not supported.
    """

    def __init__(
        self, entry: Entry, keys: Sequence[str], max_patches: int = MAX_DELTA_COMMITS
    ):
        self.entry = entry
        self.keys = list(keys)
        self.max_patches = max_patches

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        commits = self._since_full_copy()
        if not commits:
            raise FileNotFoundError(f"Nothing is stored in {self.entry.folder}.")
        *delta_commits, snapshot_commit = commits
        snapshot_df = snapshot_commit.read()
        if not delta_commits:
            return snapshot_df
        values = struct(
            *[name for name in snapshot_df.columns if name not in self.keys]
        )
        latest_values = max_by(values, COMMIT_SEQUENCE_COLUMN).alias("newest")
        updates_df = read_commits(delta_commits).groupBy(*self.keys).agg(latest_values)
        return self._overlay(snapshot_df, updates_df.select(*self.keys, "newest.*"))

    def upsert(self, df: DataFrame) -> None:
        """Update existing keys and insert new ones. This operation is idempotent."""
        with self.entry.commit() as commit:
            self.upsert_in(commit, df)

    def upsert_in(self, commit: Commit, df: DataFrame) -> None:
        """Upsert within an open commit, to which the caller may also write other tables."""
        prior_commits = self._since_full_copy()
        commit.notes["is_patch"] = 0 < len(prior_commits) <= self.max_patches
        if commit.notes["is_patch"]:
            commit.write(df.withColumn(COMMIT_SEQUENCE_COLUMN, lit(commit.serial)))
        else:
            commit.write(self._overlay(self.read(), df) if prior_commits else df)

    def _overlay(self, base_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return base_df.join(updates_df, self.keys, "left_anti").unionByName(updates_df)

    def _since_full_copy(self) -> list[Commit]:
        commits = []
        for commit in self.entry.commits():
            commits.append(commit)
            if not commit.notes["is_patch"]:
                break
        return commits


class AppendLog:
    """Append-only tables committed together per batch. Replayed batches are skipped."""

    def __init__(self, entry: Entry):
        self.entry = entry

    def append(self, batch_id: int, **tables: DataFrame) -> None:
        """Append a batch to the named tables. Batch IDs must be strictly increasing."""
        latest = self.entry.latest()
        if latest and latest.notes["batch_id"] >= batch_id:
            return
        with self.entry.commit(batch_id=batch_id) as commit:
            map_concurrently(
                self.entry.spark, lambda name: commit.write(tables[name], name), tables
            )

    def read(self, table: str = MAIN_TABLE) -> DataFrame:
        """Read a table across all committed batches."""
        commits = list(self.entry.commits())
        if not commits:
            raise FileNotFoundError(f"Nothing is stored in {self.entry.folder}.")
        return read_commits(commits, table)
