"""Jobs that rebuild the historical/new-merchant purchase split as of earlier months."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cardsignal.features.spending import amount_contrast, amount_profile
from cardsignal.functions.money import cents_to_decimal
from cardsignal.operators import snapshots
from cardsignal.operators.prepare import fill_unknown_categories
from cardsignal.operators.snapshots import (
    ALL_SHIFTS,
    LOOKBACK_MONTHS,
    MODEL_SHIFTS,
    CARD_MERCHANT_KEY,
)
from cardsignal.operators.wide import project
from cardsignal.schemas import TRANSACTION_SCHEMA
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import Workspace


def replay_shifted_new_purchases(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    shifts: Sequence[int] = ALL_SHIFTS,
    lookback: int | None = LOOKBACK_MONTHS,
) -> DataFrame:
    """Export new-merchant purchases as of each shift to CSV, partitioned by shift.

    Overwrites any previous export at
    ``<workspace>/shifted_new_purchases/lookback=<lookback>/current`` and returns the data read back.
    """
    transactions_df = Tables(spark, data_dir).log.select(*TRANSACTION_SCHEMA)
    purchases_df = fill_unknown_categories(
        snapshots.find_new_merchant_purchases(transactions_df, shifts, lookback)
    )
    entry = Workspace(spark, workspace).entry(
        "shifted_new_purchases", lookback=lookback
    )
    # Rebalance by shift to avoid writing one small file per task per shift.
    return entry.export(
        purchases_df.hint("rebalance", "shift"), by="shift", expected=shifts
    )


def shifted_snapshot(spark: SparkSession, data_dir: str, shift: int = -2) -> DataFrame:
    """Return a snapshot of both segments as of ``shift``, with lags relative to that month."""
    return snapshots.build_snapshot(
        Tables(spark, data_dir).log.select("segment", *TRANSACTION_SCHEMA), shift
    )


def first_time_merchant_purchases(
    spark: SparkSession, data_dir: str, shifts: Sequence[int] = MODEL_SHIFTS
) -> DataFrame:
    """Aggregate each card's purchases at first-time merchants in the two months after each shift."""
    return snapshots.aggregate_first_time_visits(
        Tables(spark, data_dir).log, shifts
    ).selectExpr(
        "shift",
        *CARD_MERCHANT_KEY,
        "purchases",
        f"{cents_to_decimal('cents')} AS spend",
        "first_purchase",
    )


def shifted_spend_contrast(
    spark: SparkSession, data_dir: str, shifts: Sequence[int] = MODEL_SHIFTS
) -> DataFrame:
    """Compare each card's new-merchant spend with its historical spend as of each shift."""
    totals_df = snapshots.aggregate_snapshot_totals(Tables(spark, data_dir).log, shifts)
    profile_exprs = amount_profile().columns
    output_cols = ["his_count", "new_count", "his_amount_sum", "new_amount_sum"]
    required_exprs = {
        name: profile_exprs[name]
        for name in [*output_cols, "his_amount_mean", "new_amount_mean"]
    }
    keys = ["shift", "card_id"]
    return project(
        project(totals_df, keys, required_exprs),
        [*keys, *output_cols],
        amount_contrast(),
    )
