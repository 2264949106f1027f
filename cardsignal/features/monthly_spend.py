"""The persisted table of spend per card and month, updated incrementally with late-arriving data."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cardsignal.functions.money import (
    strict_sum,
    try_cents_to_decimal,
    try_decode_cents,
)
from cardsignal.operators.wide import aggregate
from cardsignal.sources.deliveries import select_accepted_rows, claim_files, parse_lines
from cardsignal.sources.incremental import UpsertTable
from cardsignal.sources.workspace import Workspace

CARD_MONTH_KEY = ["card_id", "month_lag"]

INCOMING_AGGREGATES = {
    "purchases": "count(*)",
    "cents": strict_sum(try_decode_cents("purchase_amount")),
    "late_purchases": "count(delivered_at)",
    "last_delivered_at": "max(delivered_at)",
}
MERGE_AGGREGATES = {
    "purchases": "sum(purchases)",
    "cents": strict_sum("cents"),
    "late_purchases": "sum(late_purchases)",
    "last_delivered_at": "max(last_delivered_at)",
}


class MonthlySpend:
    """Purchase counts and spend per card and lag, with a record of the files already merged.

    A merge commits its changed rows and source file names atomically, so each file is counted
    exactly once, even if it is submitted twice or the job is interrupted.
    """

    def __init__(self, workspace: Workspace):
        self._entry = workspace.entry("monthly_spend")
        self._table = UpsertTable(self._entry, CARD_MONTH_KEY)

    def read(self) -> DataFrame:
        """Read the table as of the last committed merge. Spend is null if any amount overflowed."""
        df = self._table.read().withColumn("cents", expr(try_cents_to_decimal("cents")))
        return df.withColumnRenamed("cents", "spend")

    def create_if_missing(self, log: DataFrame) -> None:
        """Initialize the table from the purchase log if needed. Merges never reread the log."""
        if self._entry.latest() is None:
            on_time_df = log.withColumn("delivered_at", lit(None).cast("timestamp_ntz"))
            self._table.upsert(
                aggregate(on_time_df, CARD_MONTH_KEY, INCOMING_AGGREGATES)
            )

    def merge(self, lines: DataFrame, delivered_by: datetime | None = None) -> None:
        """Merge the accepted lines of whole files, skipping files that were already merged.

        Files whose delivery began after ``delivered_by`` are deferred to a later merge.
        """
        with self._entry.commit() as commit:
            claimed_df = claim_files(lines, self._entry, commit, delivered_by)
            purchases_df = select_accepted_rows(parse_lines(claimed_df))
            commit.write(
                aggregate(purchases_df, CARD_MONTH_KEY, INCOMING_AGGREGATES),
                "delivered",
            )

            incoming_df = commit.read("delivered")
            matched_df = self._table.read().join(
                incoming_df, CARD_MONTH_KEY, "left_semi"
            )
            updates_df = aggregate(
                matched_df.unionByName(incoming_df), CARD_MONTH_KEY, MERGE_AGGREGATES
            )
            self._table.upsert_in(commit, updates_df)
