"""Statistics of the time gaps between a card's consecutive purchases.

There are four kinds of gap, of which the feature matrix uses the first three:

* ``day``: whole 24-hour periods between consecutive purchases;
* ``hour``: the remaining whole hours, 0 to 23;
* ``active``: days between consecutive distinct day numbers, counted from a table-wide origin;
* ``total_hour``: whole hours between consecutive purchases.

Computing gaps requires a sort, and a hot card's purchases must not be sorted in a single task.
All gaps are floored to hours or coarser, so gaps within one clock hour are 0. Purchases are
therefore pre-aggregated to one row per card and clock hour before sorting. This is exact, and caps
each card at 8,784 rows per segment and calendar year, regardless of its purchase count.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, when

from cardsignal.functions.conditional import only_if, sum_where
from cardsignal.functions.numbers import sample_skew, sample_std
from cardsignal.functions.purchases import HISTORY, NEW, SEGMENTS, in_segment
from cardsignal.functions.times import MICROS_PER_HOUR, elapsed_days, whole_periods
from cardsignal.operators.joins import get_card_keys
from cardsignal.operators.wide import (
    Summary,
    aggregate,
    aggregate_across_shifts,
    project,
    summarize,
)

GAP_KINDS = ("day", "hour", "active")
GAP_STATISTICS = ("mean", "min", "max", "std", "skew")

# History before this lag is too old to reflect a card's current purchase frequency.
FIRST_GAP_LAG = -8


class HourlyGaps(NamedTuple):
    """The gaps represented by one hourly row.

    Each row contributes one ``outer`` gap to the previous row, unless that gap is null, and
    ``inner_count`` gaps of length ``inner`` between the purchases within its hour.
    """

    outer: str
    inner: int = 0
    inner_count: str = "purchases - 1"


GAP_DEFINITIONS = {
    "day": HourlyGaps("pause div 24"),
    "hour": HourlyGaps("pause % 24"),
    # Days start at the origin's time of day, so a day boundary can fall within a clock hour.
    "active": HourlyGaps(
        only_if("first_day > previous_day", "first_day - previous_day"),
        1,
        "last_day - first_day",
    ),
    "total_hour": HourlyGaps("pause"),
}


def history_start(sums: DataFrame) -> Column:
    """Return the earliest purchase time in the history, in microseconds, as a scalar subquery.

    If the table holds multiple snapshots, each row gets the value for its own snapshot.
    """
    history_df = sums.filter(in_segment(HISTORY))
    earliest_expr = "min(first)"
    if "shift" not in sums.columns:
        return history_df.selectExpr(earliest_expr).scalar()
    origins_df = aggregate(history_df, ["shift"], {"origin": earliest_expr})
    origin_map_df = origins_df.selectExpr(
        "map_from_entries(collect_set(struct(shift, origin)))"
    )
    return origin_map_df.scalar()[col("shift")]


def gap_statistics(
    tallies: DataFrame,
    kinds: Sequence[str] = GAP_KINDS,
    first_lag: int = FIRST_GAP_LAG,
    origin: Column | None = None,
) -> DataFrame:
    """Compute ``<kind>_gaps`` and ``<kind>_gap_<statistic>`` for each kind, per card and segment.

    If the hourly ``tallies`` cover a subset of cards, pass the global ``history_start`` as origin.
    """
    card_keys = get_card_keys(tallies)
    group_keys = [*card_keys, "segment"]
    recent_df = tallies.filter(f"{in_segment(NEW)} OR month_lag >= {first_lag}")
    aggregates = {
        "purchases": "sum(purchases)",
        "first": "min(first)",
        "last": "max(last)",
    }
    window = Window.partitionBy(*card_keys).orderBy("segment", "hour")
    same_segment = lag("segment").over(window) == col("segment")
    previous_time = when(same_segment, lag("last").over(window))
    hourly_df = (
        aggregate_across_shifts(recent_df, [*group_keys, "hour"], aggregates)
        .withColumn("previous", previous_time)
        .withColumn("origin", history_start(tallies) if origin is None else origin)
    )
    day_exprs = {
        f"{name}_day": elapsed_days("origin", name)
        for name in ("previous", "first", "last")
    }
    gap_hours = whole_periods("first - previous", MICROS_PER_HOUR)
    gaps_df = project(
        hourly_df, [*group_keys, "purchases"], {"pause": gap_hours, **day_exprs}
    )
    return summarize(gaps_df, group_keys, Summary.of(map(_describe, kinds)))


def segment_gap_summary() -> Summary:
    """Return the ``GAP_KINDS`` statistics for each segment, with names prefixed by the segment."""
    return Summary.of(
        _describe(kind, f"{segment}_") for kind in GAP_KINDS for segment in SEGMENTS
    )


def _describe(kind: str, prefix: str = "") -> Summary:
    """Build the statistics for one gap kind. Gaps are small integers, so power sums are exact."""
    outer_gap, inner_gap, inner_count = GAP_DEFINITIONS[kind]
    kind = prefix + kind
    count = f"{kind}_count"
    min_gap = f"{kind}_least"
    max_gap = f"{kind}_most"
    s1, s2, s3 = (f"{kind}_power_{power}" for power in (1, 2, 3))
    inner_expr = only_if(f"{inner_count} > 0", str(inner_gap))
    aggregates = {
        count: f"count({outer_gap}) + {sum_where(f'{inner_count} > 0', inner_count)}",
        min_gap: f"min(least({outer_gap}, {inner_expr}))",
        max_gap: f"max(greatest({outer_gap}, {inner_expr}))",
    }
    for power, name in enumerate((s1, s2, s3), start=1):
        power_expr = " * ".join([f"double(coalesce({outer_gap}, 0))"] * power)
        aggregates[name] = f"sum({power_expr} + ({inner_count}) * {inner_gap**power})"

    # The second and third central moments, scaled by the count squared and cubed respectively.
    scaled_m2 = f"({s2} * {count} - {s1} * {s1})"
    scaled_m3 = f"({s3} * {count} * {count} - 3 * {s1} * {s2} * {count} + 2 * {s1} * {s1} * {s1})"
    std = f"sqrt({scaled_m2} / {count} / ({count} - 1))"
    skew = f"try_divide({scaled_m3}, pow({scaled_m2}, 1.5))"
    columns = {
        f"{kind}_gaps": count,
        f"{kind}_gap_mean": f"try_divide({s1}, {count})",
        f"{kind}_gap_min": f"int({min_gap})",
        f"{kind}_gap_max": f"int({max_gap})",
        f"{kind}_gap_std": sample_std(count, min_gap, max_gap, std),
        f"{kind}_gap_skew": sample_skew(count, min_gap, max_gap, skew),
    }
    return Summary(aggregates, columns)
