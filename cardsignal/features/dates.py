"""Date features that describe a card's activity relative to its history cutoff date."""

from itertools import product

from pyspark.sql import Column, DataFrame

from cardsignal.features.gaps import (
    GAP_KINDS,
    GAP_STATISTICS,
    segment_gap_summary,
    gap_statistics,
    history_start,
)
from cardsignal.features.partials import Partials
from cardsignal.functions.conditional import only_if
from cardsignal.functions.numbers import safe_ratio
from cardsignal.functions.purchases import HISTORY, SEGMENTS, in_segment
from cardsignal.functions.times import (
    cutoff_date,
    elapsed_days,
    from_microseconds,
    to_microseconds,
)
from cardsignal.operators.joins import get_card_keys, join_on_card
from cardsignal.operators.wide import aggregate, project

# Each span is a (start, end) pair of columns from ``activity_bounds``.
DATE_SPANS = {
    "his_new_range": ("his_first", "new_last"),
    "his_new_gap": ("his_last", "new_first"),
    "his_cutoff_range": ("his_first", "cutoff_date"),
    "his_cutoff_gap": ("his_last", "cutoff_date"),
    "new_cutoff_range": ("cutoff_date", "new_last"),
    "new_cutoff_gap": ("cutoff_date", "new_first"),
}

SEGMENT_BOUND_COLUMNS = tuple(
    f"{segment}_{bound}" for segment, bound in product(SEGMENTS, ("first", "last"))
)

GAP_RATIO_FEATURES = {
    "day_gap_ratio": safe_ratio("new_day_gap_mean", "his_day_gap_mean")
}


def activity_bounds(sums: DataFrame) -> DataFrame:
    """Return each card's first and last purchase per segment, max history lag and cutoff date."""
    aggregates = {}
    for segment, (bound, agg_func) in product(
        SEGMENTS, [("first", "min"), ("last", "max")]
    ):
        micros_expr = f"{agg_func}({only_if(in_segment(segment), bound)})"
        aggregates[f"{segment}_{bound}"] = from_microseconds(micros_expr)
    aggregates["his_max_lag"] = f"max({only_if(in_segment(HISTORY), 'month_lag')})"
    bounds_df = aggregate(sums, get_card_keys(sums), aggregates)
    return project(
        bounds_df, ["*"], {"cutoff_date": cutoff_date("his_last", "his_max_lag")}
    )


def date_spans(sums: DataFrame) -> DataFrame:
    """Return ``cutoff_date`` and the ``DATE_SPANS`` in days for each card with history."""
    return _with_date_spans(activity_bounds(sums))


def gap_pivot_aggregates(kinds: tuple[str, ...] = GAP_KINDS) -> dict[str, str]:
    """Return the aggregate expressions that pivot a card's gap statistics by segment."""
    aggregates = {}
    for kind, segment, statistic in product(kinds, SEGMENTS, GAP_STATISTICS):
        name = f"{kind}_gap_{statistic}"
        aggregates[f"{segment}_{name}"] = f"max({only_if(in_segment(segment), name)})"
    return aggregates


def gaps_per_card(
    hourly_tallies: DataFrame,
    kinds: tuple[str, ...] = GAP_KINDS,
    origin: Column | None = None,
) -> DataFrame:
    """Return the gap statistics of both segments for each card with recent purchases."""
    stats_df = gap_statistics(hourly_tallies, kinds, origin=origin)
    return aggregate(
        stats_df, get_card_keys(hourly_tallies), gap_pivot_aggregates(kinds)
    )


def date_features(partials: Partials, origin: Column | None = None) -> DataFrame:
    """Return ``cutoff_date``, 30 gap statistics and six spans for each card with history.

    Days are counted from ``origin``, which defaults to the log's ``history_start``.
    """
    if origin is None:
        origin = history_start(partials.at_shifts(partials.sums))
    joined_df = join_on_card(
        partials.per_card("sums", date_spans),
        partials.per_card("hours", lambda df: gaps_per_card(df, origin=origin)),
    )
    return joined_df.select(
        *get_card_keys(joined_df), "cutoff_date", *gap_pivot_aggregates(), *DATE_SPANS
    )


def date_features_from_totals(totals: DataFrame) -> DataFrame:
    """Derive the ``date_features`` from the output of ``card_totals``."""
    stat_exprs = segment_gap_summary().columns
    gap_exprs = {name: stat_exprs[name] for name in gap_pivot_aggregates()}
    bounds = {name: from_microseconds(name) for name in SEGMENT_BOUND_COLUMNS}
    cutoff = {"cutoff_date": cutoff_date(bounds["his_last"], "his_max_lag")}
    return _with_date_spans(
        project(totals, get_card_keys(totals), gap_exprs | bounds | cutoff), *gap_exprs
    )


def _with_date_spans(bounds_df: DataFrame, *extra_columns: str) -> DataFrame:
    with_history_df = bounds_df.filter("his_first IS NOT NULL")
    micros_exprs = {
        f"{bound}_at": to_microseconds(bound)
        for span in DATE_SPANS.values()
        for bound in span
    }
    span_exprs = {
        name: elapsed_days(f"{start}_at", f"{end}_at")
        for name, (start, end) in DATE_SPANS.items()
    }
    passthrough = [*get_card_keys(bounds_df), "cutoff_date", *extra_columns]
    return project(
        project(with_history_df, passthrough, micros_exprs), passthrough, span_exprs
    )
