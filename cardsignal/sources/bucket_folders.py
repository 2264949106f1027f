"""Hash-partitioned tables that support reading and overwriting individual buckets.

Each bucket is a partition directory. A commit contains only the buckets it replaced, and readers
resolve each bucket to the latest commit that wrote it (copy-on-write). Update cost therefore scales
with the affected buckets, and reads never have to merge row versions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from cardsignal.operators.small import collect_distinct_values
from cardsignal.sources.files import Files
from cardsignal.sources.workspace import Commit

BUCKET = "bucket"


class BucketFolders:
    """Tables backed by ``commits``, ordered newest first. The oldest records the bucket count."""

    def __init__(self, commits: Sequence[Commit]):
        self._commits = commits
        self.all_buckets = range(commits[-1].notes["buckets"])

    def buckets_of(self, rows: DataFrame, key: str) -> list[int]:
        """Return the distinct bucket ids that the keys in ``rows`` hash to."""
        return collect_distinct_values(rows.select(self._bucket(key)), BUCKET)

    def read(self, table: str, buckets: Sequence[int] | None = None) -> DataFrame:
        """Read the given buckets (all by default) without listing other bucket directories."""
        remaining_buckets = set(self.all_buckets if buckets is None else buckets)
        paths = []
        for commit in self._commits:
            if bucket_metadata := commit.notes.get(f"{table}_buckets"):
                non_empty_buckets = sorted(
                    remaining_buckets.intersection(bucket_metadata["filled"])
                )
                paths += [
                    f"{commit.path(table)}/{BUCKET}={bucket}"
                    for bucket in non_empty_buckets
                ]
                remaining_buckets.difference_update(bucket_metadata["replaced"])
        base_commit = self._commits[-1]
        return (
            base_commit.spark.read.schema(base_commit.schema(table))
            .parquet(*paths)
            .drop(BUCKET)
        )

    def write(
        self,
        table: str,
        rows: DataFrame,
        key: str,
        buckets: Sequence[int] | None = None,
    ) -> None:
        """Overwrite the given buckets with ``rows`` in the newest commit, which must be open."""
        commit = self._commits[0]
        # Unlike a plain shuffle, a rebalance splits the bucket of a hot key over several tasks.
        rebalanced_df = rows.select("*", self._bucket(key)).hint(
            "rebalance", col(BUCKET)
        )
        commit.write(rebalanced_df, table, partition_by=[BUCKET])
        names = Files(commit.spark, commit.folder).names(commit.path(table))
        commit.notes[f"{table}_buckets"] = {
            "replaced": list(self.all_buckets if buckets is None else buckets),
            "filled": [
                int(name.split("=")[1]) for name in names if name.startswith(BUCKET)
            ],
        }

    def _bucket(self, key: str) -> Column:
        return pmod(xxhash64(key), lit(len(self.all_buckets))).cast("int").alias(BUCKET)
