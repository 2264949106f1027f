"""Per-card spending features: amounts, monthly trends, instalments and declines.

Each feature family is a ``Summary`` over ``partial_sums``, so any combination needs only one
aggregation. ``first_lag`` is the earliest lag the log can contain, or a SQL expression for it.
Features that look further back keep their column and are null, so all snapshots share one schema.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from cardsignal.features.domain import DEFAULT_DOMAIN
from cardsignal.functions.conditional import count_where, only_if, sum_where
from cardsignal.functions.money import cents_to_double
from cardsignal.functions.numbers import (
    safe_ratio,
    row_count_nonzero,
    row_sum,
    sample_skew,
    sample_std,
)
from cardsignal.functions.purchases import (
    HISTORY_LAGS,
    SEGMENTS,
    in_segment,
    lag_suffix,
)
from cardsignal.operators.joins import get_card_keys
from cardsignal.operators.wide import Summary

FIRST_LAG = HISTORY_LAGS[0]

# Trailing windows: their widths in months, and how many months before lag 0 they end.
TRAILING_WIDTHS = (3, 6, 9)
TRAILING_OFFSETS = (0, 1, 2)
TRAILING_LAGS = range(1 - max(TRAILING_OFFSETS) - max(TRAILING_WIDTHS), 1)

SEGMENT_TOTALS = {
    **{
        f"{segment}_rows": sum_where(in_segment(segment), "purchases")
        for segment in SEGMENTS
    },
    **{
        f"{segment}_cents": sum_where(in_segment(segment), "cents")
        for segment in SEGMENTS
    },
}


def amount_statistics(prefix: str = "", condition: str = "true") -> Summary:
    """Compute count, sum, mean, min, max, stddev and skewness of amounts; null if no rows match."""
    cents = only_if(condition, "cents")
    count_col = f"{prefix}rows"
    sum_col = f"{prefix}cents"
    min_col = f"{prefix}least_cents"
    max_col = f"{prefix}most_cents"
    std_col = f"{prefix}cents_std"
    skew_col = f"{prefix}cents_skew"
    aggregates = {
        count_col: count_where(condition),
        sum_col: sum_where(condition, "cents"),
        min_col: f"min({cents})",
        max_col: f"max({cents})",
        std_col: f"stddev_samp({cents})",
        skew_col: f"skewness({cents})",
    }
    has_rows = f"{count_col} > 0"
    columns = {
        f"{prefix}count": only_if(has_rows, count_col),
        f"{prefix}amount_sum": only_if(has_rows, cents_to_double(sum_col)),
        f"{prefix}amount_mean": only_if(
            has_rows, cents_to_double(f"double({sum_col}) / {count_col}")
        ),
        f"{prefix}amount_min": cents_to_double(min_col),
        f"{prefix}amount_max": cents_to_double(max_col),
        f"{prefix}amount_std": sample_std(
            count_col, min_col, max_col, cents_to_double(std_col)
        ),
        f"{prefix}amount_skew": sample_skew(count_col, min_col, max_col, skew_col),
    }
    return Summary(aggregates, columns)


def amount_profile() -> Summary:
    """Compute amount statistics for the history and new-merchant segments."""
    return Summary.of(
        amount_statistics(f"{segment}_", in_segment(segment)) for segment in SEGMENTS
    )


def with_mean_offsets(sums: DataFrame) -> DataFrame:
    """Add an ``offset`` column: each row's mean minus the overall mean for its card and segment."""
    window = Window.partitionBy(*get_card_keys(sums), "segment")
    cents = expr("double(cents)")
    mean = F.sum(cents).over(window) / F.sum("purchases").over(window)
    return sums.withColumn("offset", cents / col("purchases") - mean)


def merged_amount_profile() -> Summary:
    """Compute ``amount_profile`` from partial sums, recentring their moments on the segment mean.

    The input must have the ``offset`` column added by ``with_mean_offsets``.
    """
    aggregates = dict(SEGMENT_TOTALS)
    for segment in SEGMENTS:
        condition = in_segment(segment)
        count = aggregates[f"{segment}_rows"]
        squares = sum_where(condition, "squares + purchases * offset * offset")
        cubes = sum_where(
            condition, "cubes + offset * (3 * squares + purchases * offset * offset)"
        )
        aggregates |= {
            f"{segment}_least_cents": f"min({only_if(condition, 'least_cents')})",
            f"{segment}_most_cents": f"max({only_if(condition, 'most_cents')})",
            f"{segment}_cents_std": f"sqrt(try_divide({squares}, {count} - 1))",
            f"{segment}_cents_skew": f"try_divide(sqrt({count}) * {cubes}, pow({squares}, 1.5))",
        }
    return Summary(aggregates, amount_profile().columns)


def monthly_profile(
    first_lag: int | str = FIRST_LAG, lags: Sequence[int] = DEFAULT_DOMAIN.lags
) -> Summary:
    """Compute count, spend and mean amount per lag; all three are 0 for an empty month."""
    columns = {}
    for lag in lags:
        suffix = lag_suffix(lag)
        month_columns = {
            f"month_count_{suffix}": f"rows_{suffix}",
            f"month_sum_{suffix}": cents_to_double(f"cents_{suffix}"),
            f"month_mean_{suffix}": cents_to_double(
                f"double(cents_{suffix}) / greatest(rows_{suffix}, 1)"
            ),
        }
        columns |= _mask_unobserved_lag(lag, first_lag, month_columns)
    return Summary(
        _monthly_count_aggregates(lags) | _monthly_cents_aggregates(lags), columns
    )


def trailing_spend(
    first_lag: int | str = FIRST_LAG,
    widths: Sequence[int] = TRAILING_WIDTHS,
    offsets: Sequence[int] = TRAILING_OFFSETS,
) -> Summary:
    """Compute spend features for each trailing window.

    These are total spend, the number of months with spend, the average over those months, and the
    ratio of the last month to that average.
    """
    aggregates, columns = {}, {}
    for width, offset in product(widths, offsets):
        lags = range(1 - offset - width, 1 - offset)
        monthly_cents = _monthly_cents_aggregates(lags)
        spend = cents_to_double(row_sum(monthly_cents))
        active_months = row_count_nonzero(monthly_cents)
        average = safe_ratio(spend, active_months)
        last_month = cents_to_double(f"cents_{lag_suffix(lags[-1])}")
        window_columns = {
            f"trail_sum_w{width}_o{offset}": spend,
            f"trail_months_w{width}_o{offset}": active_months,
            f"trail_avg_w{width}_o{offset}": average,
            f"trail_ratio_w{width}_o{offset}": safe_ratio(last_month, average),
        }
        aggregates |= monthly_cents
        columns |= _mask_unobserved_lag(lags[0], first_lag, window_columns)
    return Summary(aggregates, columns)


def decline_profile(
    first_lag: int | str = FIRST_LAG, lags: Sequence[int] = DEFAULT_DOMAIN.history_lags
) -> Summary:
    """Compute monthly and overall decline counts and rates; all null for cards with no declines."""
    aggregates = {
        **SEGMENT_TOTALS,
        **_monthly_count_aggregates(lags),
        "declined": "sum(declines)",
    }
    counts, rates = {}, {}
    for lag in lags:
        suffix = lag_suffix(lag)
        aggregates[f"declined_{suffix}"] = sum_where(f"month_lag = {lag}", "declines")
        rate = safe_ratio(f"declined_{suffix}", f"rows_{suffix}")
        counts |= _mask_unobserved_lag(
            lag, first_lag, {f"declines_{suffix}": f"declined_{suffix}"}
        )
        rates |= _mask_unobserved_lag(lag, first_lag, {f"decline_rate_{suffix}": rate})
    counts["declines_total"] = "declined"
    rates["decline_rate_total"] = _share_of_history_rows("declined")
    columns = {
        name: only_if("declined > 0", value) for name, value in (counts | rates).items()
    }
    return Summary(aggregates, columns)


def installment_profile() -> Summary:
    """Compute the frequency and spend of instalment purchases across both segments."""
    aggregates = {
        **SEGMENT_TOTALS,
        "installment_rows": "sum(installment_purchases)",
        "installment_cents": "sum(installment_cents)",
    }
    spend = cents_to_double("installment_cents")
    other_spend = cents_to_double("his_cents + new_cents - installment_cents")
    columns = {
        "installment_count": "installment_rows",
        "installment_spend": spend,
        "other_spend": other_spend,
        "installment_spend_ratio": safe_ratio(spend, other_spend),
        "installment_mean": safe_ratio(spend, "installment_rows"),
        "installment_frequency": _share_of_history_rows("installment_rows"),
    }
    return Summary(aggregates, columns)


def amount_contrast() -> dict[str, str]:
    """Compare new-merchant purchases with the history, using the ``amount_profile`` columns."""
    return {
        "count_ratio": safe_ratio("new_count", "his_count"),
        "spend_ratio": safe_ratio("new_amount_sum", "his_amount_sum"),
        "mean_amount_diff": "new_amount_mean - his_amount_mean",
    }


def _monthly_count_aggregates(lags: Sequence[int]) -> dict[str, str]:
    return {
        f"rows_{lag_suffix(lag)}": sum_where(f"month_lag = {lag}", "purchases")
        for lag in lags
    }


def _monthly_cents_aggregates(lags: Sequence[int]) -> dict[str, str]:
    return {
        f"cents_{lag_suffix(lag)}": sum_where(f"month_lag = {lag}", "cents")
        for lag in lags
    }


def _share_of_history_rows(count: str) -> str:
    return only_if("his_rows > 0", safe_ratio(count, "his_rows"))


def _mask_unobserved_lag(
    lag: int, first_lag: int | str, columns: dict[str, str]
) -> dict[str, str]:
    return {
        name: only_if(f"{lag} >= {first_lag}", value) for name, value in columns.items()
    }
