"""Streaming jobs that incrementally update stored tables from purchase data.

Each job processes the available input in micro-batches and returns its table. A rerun on the same
``workspace`` resumes where the previous run stopped, without dropping or duplicating rows.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsignal.functions.money import cents_to_decimal
from cardsignal.functions.purchases import IS_AUTHORIZED
from cardsignal.operators.prepare import decode_transactions, union_segments
from cardsignal.operators.snapshots import (
    HORIZON_MONTHS,
    CARD_MERCHANT_KEY,
    without_known_pairs,
)
from cardsignal.schemas import PURCHASE_TABLES
from cardsignal.session import map_concurrently
from cardsignal.sources.buckets import bucketed
from cardsignal.sources.deliveries import (
    select_accepted_rows,
    parse_lines,
    select_rejected_lines,
)
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import MAIN_TABLE, Workspace
from cardsignal.streaming import aggregates
from cardsignal.streaming.sinks import append_stream, upsert_stream
from cardsignal.streaming.sources import read_table_stream


def stream_ingest_deliveries(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Validate incoming lines and route them to a typed table or a quarantine table.

    Returns line statistics per file. A file whose amount or total overflows ``decimal(18,2)`` is
    still ingested, but has a null spend and is reported.
    """
    store = Workspace(spark, workspace)
    lines = read_table_stream(Tables(spark, data_dir), "transaction_lines", store)

    def route_batch(parsed_df: DataFrame) -> dict[str, DataFrame]:
        return {
            "accepted": select_accepted_rows(parsed_df),
            "quarantine": select_rejected_lines(parsed_df),
            "tallies": aggregates.aggregate_line_stats(parsed_df),
        }

    deliveries = append_stream(
        parse_lines(lines), store.entry("streamed_deliveries"), route_batch
    )
    file_stats = aggregates.merge_line_stats(deliveries.read("tallies"))
    store.report_rows(
        "oversized_file_spend", file_stats.filter("spend IS NULL").select("file_name")
    )
    return file_stats


def stream_monthly_spend(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Incrementally upsert each card's monthly purchase count, spend and decline rate."""
    store = Workspace(spark, workspace)
    monthly_spend = aggregates.monthly_spend(
        _read_history_stream(Tables(spark, data_dir), store)
    )
    entry = store.entry("streamed_monthly_spend")
    return upsert_stream(monthly_spend, entry, ["card_id", "month_lag"]).read()


def stream_amount_profile(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert amount statistics per card and segment without rereading earlier purchases."""
    tables = Tables(spark, data_dir)
    store = Workspace(spark, workspace)
    segments = map_concurrently(
        spark, lambda name: read_table_stream(tables, name, store), PURCHASE_TABLES
    )
    profiles = aggregates.amount_profile(decode_transactions(union_segments(*segments)))
    entry = store.entry("streamed_amount_profile")
    return upsert_stream(profiles, entry, ["card_id", "segment"]).read()


def stream_new_merchant_purchases(
    spark: SparkSession, data_dir: str, workspace: str | None = None, shift: int = -2
) -> DataFrame:
    """Select authorised purchases after ``shift`` at merchants that are new to the card.

    Known card-merchant pairs come from the history up to ``shift``. They are snapshotted on the
    first run and bucketed by the join key, so each join shuffles only the micro-batch. A batch
    scans only the snapshot files whose key range contains one of its pairs.
    """
    tables = Tables(spark, data_dir)
    store = Workspace(spark, workspace)
    history_pairs = tables.history.filter(f"month_lag <= {shift}").select(
        *CARD_MERCHANT_KEY
    )
    purchases = _read_history_stream(tables, store)
    in_horizon = f"month_lag > {shift} AND month_lag <= {shift + HORIZON_MONTHS}"
    candidates = purchases.filter(f"{IS_AUTHORIZED} AND {in_horizon}").selectExpr(
        *CARD_MERCHANT_KEY,
        "month_lag",
        "purchase_date",
        f"{cents_to_decimal('cents')} AS amount",
    )
    with bucketed(
        store.entry("known_pairs", shift=shift),
        history_pairs.distinct(),
        CARD_MERCHANT_KEY,
    ) as known_pairs:
        output_table = append_stream(
            candidates,
            store.entry("streamed_new_merchant_purchases", shift=shift),
            lambda batch_df: {
                MAIN_TABLE: without_known_pairs(batch_df, known_pairs.near(batch_df))
            },
        )
    return output_table.read()


def stream_active_day_gaps(
    spark: SparkSession, data_dir: str, workspace: str | None = None
) -> DataFrame:
    """Upsert each card's active-day gap statistics, allowing arbitrarily late purchases."""
    store = Workspace(spark, workspace)
    gaps = aggregates.active_day_gaps(
        _read_history_stream(Tables(spark, data_dir), store)
    )
    return upsert_stream(
        gaps, store.entry("streamed_active_day_gaps"), ["card_id"]
    ).read()


def _read_history_stream(tables: Tables, store: Workspace) -> DataFrame:
    return decode_transactions(
        read_table_stream(tables, "historical_transactions", store)
    )
