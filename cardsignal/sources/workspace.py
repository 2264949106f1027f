"""Versioned storage for job outputs shared across stages and runs.

An *entry* is an output keyed by its name and all its parameters. Each write creates a new *commit*
directory and writes a manifest last; readers only see commits that have a manifest. A failed job
therefore leaves the previous version current, and a rerun supersedes it atomically. Commits are
never deleted or overwritten, so readers of an older commit are unaffected.

    <root>/<name>/<parameters>/<serial>-<token>/<table>/part-*.parquet
                                               /_manifest.json

An *export* is CSV output for external consumers that need a stable path:

    <root>/<name>/<parameters>/current/part-*.csv
"""

import json
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from typing import Any, NamedTuple
from urllib.parse import urlencode
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardsignal.session import get_shared_folder
from cardsignal.sources.csv_files import (
    write_empty_partitions,
    csv_writer,
    read_exported_csv,
)
from cardsignal.sources.files import Files

log = logging.getLogger(__name__)

MANIFEST = "_manifest.json"
MAIN_TABLE = "rows"
CURRENT_EXPORT = "current"

# Exported CSV may have multiline values and is not splittable, so each file must fit in one task.
ROWS_PER_FILE = 5_000_000


class BucketSpec(NamedTuple):
    """A table's bucketing configuration: the ``number`` of buckets and the ``key`` to hash."""

    number: int
    key: str


@dataclass
class Commit:
    """A single version of an entry: any number of tables, plus small metadata in ``notes``."""

    spark: SparkSession
    folder: str
    serial: int
    notes: dict[str, Any] = field(default_factory=dict)
    tables: dict[str, dict] = field(default_factory=dict)

    def path(self, table: str = MAIN_TABLE) -> str:
        """Return the path of a table in this commit."""
        return f"{self.folder}/{table}"

    def write(
        self,
        rows: DataFrame,
        table: str = MAIN_TABLE,
        *,
        partition_by: Sequence[str] = (),
        csv: bool = False,
        rows_per_file: int = ROWS_PER_FILE,
        buckets: BucketSpec | None = None,
    ) -> None:
        """Write a table to an open commit, as Parquet or as CSV with a header."""
        if buckets:
            # Spark skips this shuffle if the data is already partitioned this way.
            rows = rows.repartition(*buckets)
        parquet_writer = rows.write.format("parquet").option("compression", "zstd")
        writer = csv_writer(rows) if csv else parquet_writer
        writer.option("maxRecordsPerFile", min(rows_per_file, ROWS_PER_FILE))
        writer.partitionBy(*partition_by)
        if buckets:
            with _temporary_table_name(self.spark) as name:
                writer.bucketBy(*buckets).saveAsTable(name, path=self._location(table))
        else:
            writer.save(self.path(table))
        schema = rows.schema.jsonValue()
        layout = {"buckets": buckets, "partition_by": partition_by} if buckets else {}
        self.tables[table] = {
            "csv": csv,
            "bytes": self._size(table),
            "schema": schema,
            **layout,
        }

    def adopt(self, name: str) -> None:
        """Register a directory written externally to ``path(name)`` so ``is_intact`` checks it."""
        self.tables[name] = {"bytes": self._size(name)}

    def is_intact(self) -> bool:
        """Return whether every table's size in bytes matches the size recorded at write time."""
        return all(
            self._size(name) == table["bytes"] for name, table in self.tables.items()
        )

    def schema(self, table: str = MAIN_TABLE) -> StructType:
        """Return the schema a table was written with."""
        return StructType.fromJson(self.tables[table]["schema"])

    def read(self, table: str = MAIN_TABLE) -> DataFrame:
        """Read a table with its original schema and column order."""
        schema = self.schema(table)
        if self.tables[table]["csv"]:
            df = read_exported_csv(self.spark, self.path(table), schema)
        else:
            df = self.spark.read.schema(schema).parquet(self.path(table))
        return df.select(*schema.names)

    def has_buckets(self, table: str = MAIN_TABLE) -> bool:
        """Return whether a table was written with a ``BucketSpec``."""
        return "buckets" in self.tables[table]

    @contextmanager
    def read_buckets(self, table: str = MAIN_TABLE) -> Iterator[DataFrame]:
        """Yield a bucketed table for shuffle-free joins on its key, valid within the context."""
        schema = self.schema(table)
        layout = self.tables[table]
        (num_buckets, key), partition_cols = layout["buckets"], ", ".join(
            layout["partition_by"]
        )
        partition_clause = (
            f"PARTITIONED BY ({partition_cols})" if partition_cols else ""
        )
        location = self._location(table).replace("\\", "\\\\").replace("'", "\\'")
        with _temporary_table_name(self.spark) as name:
            self.spark.sql(
                f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
                f"CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
            )
            if partition_cols:
                self.spark.catalog.recoverPartitions(name)
            yield self.spark.table(name).select(*schema.names)

    def _location(self, table: str) -> str:
        """Fully qualify a table's path, as the catalog resolves relative paths in its warehouse."""
        return Files(self.spark, self.folder).qualified(self.path(table))

    def _size(self, table: str) -> int:
        return Files(self.spark, self.folder).size(self.path(table))


class Entry:
    """The commit history of one stored output. Concurrent writers each get a separate commit."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._files = Files(spark, folder)

    def commits(self) -> Iterator[Commit]:
        """Yield completed commits, newest first."""
        for name in reversed(self._commit_names()):
            commit_dir = f"{self.folder}/{name}"
            if self._files.exists(f"{commit_dir}/{MANIFEST}"):
                manifest = json.loads(self._files.read_text(f"{commit_dir}/{MANIFEST}"))
                yield Commit(
                    self.spark, commit_dir, _parse_commit_sequence(name), **manifest
                )

    def latest(self) -> Commit | None:
        """Return the latest completed commit, or None if there is none."""
        return next(self.commits(), None)

    def reusable(self) -> Commit | None:
        """Return the latest commit, or None if it is damaged or a later write is incomplete."""
        commit = self.latest()
        if commit and commit.serial == self._last_serial() and commit.is_intact():
            return commit
        return None

    @contextmanager
    def commit(self, **notes: Any) -> Iterator[Commit]:
        """Open a new commit that becomes visible when the context exits without an error."""
        serial = self._last_serial() + 1
        commit = Commit(
            self.spark, f"{self.folder}/{serial:08d}-{uuid4().hex[:8]}", serial, notes
        )
        yield commit
        manifest = json.dumps({"notes": commit.notes, "tables": commit.tables})
        self._files.write_text(f"{commit.folder}/{MANIFEST}", manifest)
        log.info("Stored %s", commit.folder)

    def replace(self, rows: DataFrame, csv: bool = False) -> DataFrame:
        """Commit ``rows`` as the entry's new version and read the result back."""
        with self.commit() as commit:
            commit.write(rows, csv=csv)
        return commit.read()

    @property
    def export_path(self) -> str:
        """The directory containing only the latest completed export."""
        return f"{self.folder}/{CURRENT_EXPORT}"

    def export(
        self, rows: DataFrame, by: str | None = None, expected: Iterable[int] = ()
    ) -> DataFrame:
        """Publish ``rows`` as CSV at ``export_path`` and read the result back.

        Output is partitioned by the ``by`` column, and ``expected`` partitions are created even if
        empty. Files are written to a hidden staging directory and swapped in once complete. The
        previous export is archived in another hidden directory. If the job fails between these two
        renames, no export is available until it is rerun.
        """
        token = uuid4().hex[:8]
        staging_dir = f"{self.folder}/_draft-{token}"
        writer = csv_writer(rows).option("maxRecordsPerFile", ROWS_PER_FILE)
        writer.save(staging_dir, partitionBy=by)
        if by:
            write_empty_partitions(rows, staging_dir, by, expected)
        if self._files.exists(self.export_path):
            self._files.rename(self.export_path, f"{self.folder}/_superseded-{token}")
        self._files.rename(staging_dir, self.export_path)
        log.info("Exported %s", self.export_path)
        return read_exported_csv(self.spark, self.export_path, rows.schema).select(
            *rows.columns
        )

    def holds(self, source: str) -> Commit | None:
        """Return the reusable commit if it was built from this ``source`` version, else None."""
        commit = self.reusable()
        return commit if commit and commit.notes.get("source", "") == source else None

    def load_or_build(
        self,
        build: Callable[[], DataFrame],
        *,
        recompute: bool = False,
        source: str = "",
        partition_by: Sequence[str] = (),
        buckets: Callable[[], BucketSpec | None] = lambda: None,
    ) -> DataFrame:
        """Return the stored table if it is reusable and matches the ``source`` version.

        Otherwise, or if ``recompute`` is set, store and return the result of ``build``. The
        ``buckets`` callback is only invoked when the table is built.
        """
        if commit := None if recompute else self.holds(source):
            log.info("Reusing %s", commit.folder)
        else:
            df = build()
            with self.commit(source=source) as commit:
                commit.write(df, partition_by=partition_by, buckets=buckets())
        return commit.read()

    def _commit_names(self) -> list[str]:
        return [name for name in self._files.names(self.folder) if name[0].isdigit()]

    def _last_serial(self) -> int:
        return max(map(_parse_commit_sequence, self._commit_names()), default=0)


class Workspace:
    """Storage for the outputs derived from one data directory.

    ``root`` defaults to a new, empty directory under the cluster's shared directory. Pass the same
    root to later jobs to reuse features, folds and predictions.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            root or f"{get_shared_folder(spark)}/workspace-{uuid4().hex}"
        ).rstrip("/")

    def entry(self, name: str, **parameters: Any) -> Entry:
        """Return the entry keyed by ``name`` and all parameters that affect its content."""
        key = urlencode(sorted(parameters.items())).replace("&", ",") or "all"
        return Entry(self.spark, f"{self.root}/{name}/{key}")

    def report(
        self,
        name: str,
        summary: dict[str, Any],
        details: dict[str, Any] | None = None,
        **parameters: Any,
    ) -> None:
        """Log a job's summary and save it, with any details, as commit metadata."""
        with self.entry(f"reports/{name}", **parameters).commit(
            **summary, **(details or {})
        ):
            log.info("%s %s: %s", name, parameters, json.dumps(summary))

    def report_rows(self, name: str, rows: DataFrame, **parameters: Any) -> None:
        """Save rows that need review as a report, and log a warning if there are any."""
        entry = self.entry(f"reports/{name}", **parameters)
        if count := entry.replace(rows).count():
            log.warning("%s: %d rows, listed in %s", name, count, entry.latest().path())


def read_commits(commits: Sequence[Commit], table: str = MAIN_TABLE) -> DataFrame:
    """Read an unpartitioned Parquet table across multiple commits in a single scan."""
    reader = commits[0].spark.read.schema(commits[0].schema(table))
    return reader.parquet(*[commit.path(table) for commit in commits])


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit.

    Spark only reads bucketing metadata from the catalog. Dropping an external table keeps its
    data files.
    """
    name = f"cardsignal_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _parse_commit_sequence(commit_name: str) -> int:
    return int(commit_name.split("-")[0])
