"""Transaction aggregates that can be updated incrementally.

No watermark is set, because late transactions must always be counted. State grows with the number
of cards rather than transactions, and partial aggregation reduces hot keys before each shuffle.
Results are identical in batch and streaming mode.
"""

from pyspark.sql import DataFrame

from cardsignal.features.gaps import FIRST_GAP_LAG
from cardsignal.features.spending import amount_statistics
from cardsignal.functions.conditional import count_where, only_if
from cardsignal.functions.money import (
    cents_to_decimal,
    strict_sum,
    try_cents_to_decimal,
    try_decode_cents,
)
from cardsignal.functions.numbers import safe_ratio
from cardsignal.functions.purchases import IS_DECLINED
from cardsignal.operators.wide import aggregate, project, summarize
from cardsignal.sources.deliveries import IS_ACCEPTED, IS_REJECTED, IS_SKIPPED


def monthly_spend(transactions_df: DataFrame) -> DataFrame:
    """Compute purchase count, spend, decline count and decline rate per card and month lag."""
    agg_exprs = {
        "purchases": "count(*)",
        "spend": cents_to_decimal("sum(cents)"),
        "declines": count_where(IS_DECLINED),
        "decline_rate": safe_ratio(count_where(IS_DECLINED), "count(*)"),
    }
    return aggregate(transactions_df, ["card_id", "month_lag"], agg_exprs)


def amount_profile(transactions_df: DataFrame) -> DataFrame:
    """Compute purchase count and amount statistics per card and segment."""
    profile_df = summarize(transactions_df, ["card_id", "segment"], amount_statistics())
    return profile_df.withColumnRenamed("count", "purchases")


def active_day_gaps(
    transactions_df: DataFrame, first_lag: int = FIRST_GAP_LAG
) -> DataFrame:
    """Summarize each card's distinct active days and the gaps between them.

    A late transaction can split any earlier gap, so the state holds each card's full set of active
    dates. This is bounded at 366 dates per year.
    """
    recent_df = transactions_df.filter(f"month_lag >= {first_lag}")
    days_df = aggregate(
        recent_df, ["card_id"], {"days": "sort_array(collect_set(date(purchase_date)))"}
    )
    next_days = "slice(days, 2, size(days))"
    gap_exprs = {
        "gaps": f"transform({next_days}, (day, before) -> datediff(day, days[before]))"
    }

    count = "size(gaps)"
    span = "bigint(datediff(array_max(days), days[0]))"
    sum_of_squares = "aggregate(gaps, 0L, (total, gap) -> total + bigint(gap) * gap)"
    variance = (
        f"({sum_of_squares} * {count} - {span} * {span}) / {count} / ({count} - 1)"
    )
    columns = {
        "active_days": "bigint(size(days))",
        "first_day": "days[0]",
        "last_day": "array_max(days)",
        "gap_mean": f"try_divide({span}, {count})",
        "gap_min": "array_min(gaps)",
        "gap_max": "array_max(gaps)",
        "gap_std": only_if(f"{count} >= 2", f"sqrt({variance})"),
    }
    return project(project(days_df, ["*"], gap_exprs), ["card_id"], columns)


def aggregate_line_stats(parsed_df: DataFrame) -> DataFrame:
    """Compute per-file line counts by status, plus the spend and time range of accepted lines."""
    cents = f"IF({IS_ACCEPTED}, {try_decode_cents('purchase_amount')}, 0)"
    agg_exprs = {
        "skipped_lines": count_where(IS_SKIPPED),
        "accepted_lines": count_where(IS_ACCEPTED),
        "rejected_lines": count_where(IS_REJECTED),
        "cents": strict_sum(cents),
        "first_purchase": "min(purchase_date)",
        "last_purchase": "max(purchase_date)",
    }
    return aggregate(parsed_df, ["file_name"], agg_exprs)


def merge_line_stats(batch_stats_df: DataFrame) -> DataFrame:
    """Merge ``aggregate_line_stats`` across batches. Spend is null if any component overflows."""
    agg_exprs = {
        "skipped_lines": "sum(skipped_lines)",
        "accepted_lines": "sum(accepted_lines)",
        "rejected_lines": "sum(rejected_lines)",
        "spend": try_cents_to_decimal(strict_sum("cents")),
        "first_purchase": "min(first_purchase)",
        "last_purchase": "max(last_purchase)",
    }
    return aggregate(batch_stats_df, ["file_name"], agg_exprs)
