"""Streaming sinks with exactly-once semantics.

Spark replays a micro-batch if the job stops before checkpointing it. Upserts are idempotent and
appends track the batch ID, so neither loses nor duplicates rows. Each function processes all
available input and returns; the next run resumes from the checkpoint.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from cardsignal.sources.incremental import AppendLog, UpsertTable
from cardsignal.sources.workspace import Entry


def upsert_stream(agg_df: DataFrame, entry: Entry, keys: Sequence[str]) -> UpsertTable:
    """Upsert the updated rows of a streaming aggregation after each micro-batch."""
    table = UpsertTable(entry, keys)
    _run_to_completion(
        agg_df, entry, "update", lambda batch_df, _: table.upsert(batch_df)
    )
    return table


def append_stream(
    stream_df: DataFrame,
    entry: Entry,
    route: Callable[[DataFrame], Mapping[str, DataFrame]],
) -> AppendLog:
    """Apply ``route`` to each micro-batch and append its outputs to the named tables."""
    append_log = AppendLog(entry)

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            append_log.append(batch_id, **route(batch_df))
        finally:
            batch_df.unpersist()

    _run_to_completion(stream_df, entry, "append", append_batch)
    return append_log


def _run_to_completion(
    stream_df: DataFrame,
    entry: Entry,
    mode: str,
    write_batch: Callable[[DataFrame, int], None],
) -> None:
    query = (
        stream_df.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{entry.folder}/progress")
        .trigger(availableNow=True)
        .foreachBatch(write_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
