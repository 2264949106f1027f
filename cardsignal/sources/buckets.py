"""Bucketed tables that can be joined repeatedly on the same key without a shuffle or full scan.

With Spark bucketing, only the other side of a join is shuffled. Each bucket is sorted and split
into small files, and an index of each file's min and max key enables file pruning.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, struct

from cardsignal.sources.workspace import Commit, Entry

FILE_ROWS = 500_000
FILE_NAME = "_metadata.file_name"


@dataclass(frozen=True)
class BucketedTable:
    """A table's ``rows``, with a ``ranges`` index of each file's bucket, min key and max key."""

    rows: DataFrame
    ranges: DataFrame
    keys: Sequence[str]
    buckets: int

    def near(self, probe_df: DataFrame) -> DataFrame:
        """Read only the files whose key range contains a key from ``probe_df``.

        Matching file names are collected to the driver, which already holds the full file listing.
        """
        probe_keys = (
            _with_key_and_bucket(probe_df, self.keys, self.buckets)
            .select("bucket", "key")
            .distinct()
        )
        matching_ranges = probe_keys.join(self.ranges, "bucket").filter(
            "key BETWEEN first_key AND last_key"
        )
        file_names = (
            matching_ranges.select("file").distinct().toArrow()["file"].to_pylist()
        )
        file_names_sql = ", ".join(f"'{name}'" for name in file_names)
        return self.rows.filter(
            f"{FILE_NAME} IN ({file_names_sql})" if file_names else "false"
        )


@contextmanager
def bucketed(
    entry: Entry, rows: DataFrame, keys: Sequence[str]
) -> Iterator[BucketedTable]:
    """Yield the entry's table bucketed by ``keys``, creating it from ``rows`` if it is missing."""
    spark = entry.spark
    if entry.latest() is None:
        num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        with entry.commit(buckets=num_buckets) as commit, _temporary_bucketed_table(
            commit, rows, keys
        ) as table_name:
            rows.repartition(num_buckets, *keys).write.insertInto(table_name)
    commit = entry.latest()
    with _temporary_bucketed_table(commit, rows, keys) as table_name:
        table_df, num_buckets = spark.table(table_name), commit.notes["buckets"]
        ranges = Entry(spark, commit.path("ranges")).load_or_build(
            lambda: _with_key_and_bucket(
                table_df.selectExpr("*", f"{FILE_NAME} AS file"), keys, num_buckets
            )
            .groupBy("file", "bucket")
            .agg(F.min("key").alias("first_key"), F.max("key").alias("last_key"))
        )
        yield BucketedTable(table_df, ranges, keys, num_buckets)


def _with_key_and_bucket(
    rows: DataFrame, keys: Sequence[str], buckets: int
) -> DataFrame:
    """Add a ``key`` struct and the ``bucket`` id that Spark assigns to it."""
    bucket = pmod(F.hash(*keys), lit(buckets))
    return rows.withColumns({"bucket": bucket, "key": struct(*keys)})


@contextmanager
def _temporary_bucketed_table(
    commit: Commit, rows: DataFrame, keys: Sequence[str]
) -> Iterator[str]:
    """Temporarily register an external bucketed table and yield its name.

    Spark reads bucketing metadata only from the catalog. Dropping the table keeps its data files.
    """
    table_name = f"cardsignal_{uuid4().hex}"
    keys_sql = ", ".join(keys)
    location = commit.path().replace("\\", "\\\\").replace("'", "\\'")
    commit.spark.sql(
        f"CREATE TABLE {table_name} ({rows.schema.toNullable().toDDL()}) USING parquet "
        f"OPTIONS (maxRecordsPerFile {FILE_ROWS}) "
        f"CLUSTERED BY ({keys_sql}) SORTED BY ({keys_sql}) INTO {commit.notes['buckets']} BUCKETS "
        f"LOCATION '{location}'"
    )
    try:
        yield table_name
    finally:
        commit.spark.sql(f"DROP TABLE {table_name}")
