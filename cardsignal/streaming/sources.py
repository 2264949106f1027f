"""Streaming file sources for the input tables."""

import math

from pyspark.sql import DataFrame

from cardsignal.schemas import TABLE_SCHEMAS, to_ddl
from cardsignal.sources.csv_files import read_csv
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import Commit, Entry, Workspace

# Split the file backlog into several micro-batches to limit the work lost on failure.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 5_000
MIN_TASK_ROWS = 150_000

# By default, Spark ignores files more than a week older than the latest file it has read.
MAX_FILE_AGE = "36500d"


def read_table_stream(
    tables: Tables, name: str, workspace: Workspace, num_batches: int = BACKLOG_BATCHES
) -> DataFrame:
    """Read a whole table as a stream of several micro-batches.

    A Parquet or CSV directory is streamed in place, so the next run picks up new files. Files must
    be immutable once added. A single-file table is split into staging files in the workspace once.
    If it later changes, a ``ValueError`` is raised because new rows cannot be distinguished from
    those already processed.
    """
    spark = tables.spark
    if tables.is_folder(name):
        input_dir = tables.path(name)
        backlog_df = tables.read(name)
    else:
        entry = workspace.entry("stream_input", table=name)
        version = tables.version([name])
        commit = entry.latest() or _stage_stream_files(
            tables.read(name), entry, num_batches, version
        )
        if commit.notes.get("source") != version:
            raise ValueError(
                f"{tables.path(name)} has changed since this workspace streamed it. Deliver "
                "further rows as new files in a folder, or start again in a new workspace."
            )
        input_dir = commit.path()
        backlog_df = commit.read()

    files_per_batch = min(
        max(len(backlog_df.inputFiles()) // num_batches, 1), MAX_FILES_PER_BATCH
    )
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=MAX_FILE_AGE
    )
    if input_dir.endswith(".csv"):
        return read_csv(spark, input_dir, TABLE_SCHEMAS[name], reader)
    return reader.schema(to_ddl(TABLE_SCHEMAS[name])).parquet(input_dir)


def _stage_stream_files(
    df: DataFrame, entry: Entry, num_batches: int, version: str
) -> Commit:
    """Write the rows in order, across enough files to parallelize each micro-batch."""
    rows_per_batch = math.ceil(df.count() / num_batches)
    rows_per_task = math.ceil(
        rows_per_batch / df.sparkSession.sparkContext.defaultParallelism
    )
    with entry.commit(source=version) as commit:
        commit.write(
            df, rows_per_file=min(max(rows_per_task, MIN_TASK_ROWS), rows_per_batch)
        )
    return commit
