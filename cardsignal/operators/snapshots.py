"""Point-in-time snapshots that recompute the history/new-merchant split for earlier months.

A *shift* is the month lag (0 or negative) of the last month included in the history. A purchase in
the next ``horizon`` months is *new* if the card did not use that merchant in the ``lookback``
months ending at the shift. A lookback of ``None`` extends to the start of the log. Declined
transactions count as prior use of a merchant.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from cardsignal.functions.conditional import count_where, only_if, sum_where
from cardsignal.functions.purchases import HISTORY, IS_AUTHORIZED, NEW, in_segment
from cardsignal.operators.joins import join_hot_keys, join_lookup
from cardsignal.operators.wide import aggregate
from cardsignal.session import cut_lineage

# Shifts used for model training, and all shifts supported by the length of the history.
MODEL_SHIFTS = (0, -1, -2, -3, -4)
ALL_SHIFTS = tuple(range(-12, 1))

LOOKBACK_MONTHS = 2
HORIZON_MONTHS = 2

CARD_MERCHANT_KEY = ("card_id", "merchant_id")
MASK_BITS = 63


def find_new_merchant_purchases(
    log: DataFrame,
    shifts: Sequence[int],
    lookback: int | None = LOOKBACK_MONTHS,
    horizon: int = HORIZON_MONTHS,
    visits: DataFrame | None = None,
) -> DataFrame:
    """Return the log rows that are new at each shift, with an added ``shift`` column.

    All shifts share one join: each card-merchant pair is aggregated to a bitmask of the shifts at
    which it is new, and rows are exploded by shift only after the join. Pass ``visits``
    (``purchases`` counts per pair and lag) to build the bitmasks without scanning the log.
    """
    shifts = sorted(set(shifts))
    if not 0 < len(shifts) <= MASK_BITS:
        raise ValueError(f"Give between 1 and {MASK_BITS} shifts, not {len(shifts)}.")
    horizon_mask = _bitmask_expr(
        [_horizon_predicate(shift, horizon) for shift in shifts]
    )
    lookback_mask = _bitmask_expr(
        [_lookback_predicate(shift, lookback) for shift in shifts]
    )
    is_candidate = _horizon_predicate(shifts[0], shifts[-1] - shifts[0] + horizon)

    visits = log.withColumn("purchases", lit(1)) if visits is None else visits
    relevant_visits = visits.filter(
        f"{is_candidate} OR {_lookback_predicate(shifts[0], lookback)}"
    )
    agg_exprs = {
        "new_at": f"bit_or({horizon_mask}) & ~bit_or({lookback_mask})",
        "candidates": sum_where(is_candidate, "purchases"),
    }
    pairs = aggregate(relevant_visits, CARD_MERCHANT_KEY, agg_exprs).filter(
        "candidates > 0"
    )

    shift_exprs = [
        only_if(
            f"{_horizon_predicate(shift, horizon)} AND getbit(new_at, {bit}) = 1",
            str(shift),
        )
        for bit, shift in enumerate(shifts)
    ]
    return (
        join_hot_keys(
            log.filter(is_candidate), pairs, CARD_MERCHANT_KEY, weight="candidates"
        )
        .selectExpr(f"explode(array({', '.join(shift_exprs)})) AS shift", *log.columns)
        .filter("shift IS NOT NULL")
    )


def build_snapshot(log: DataFrame, shift: int) -> DataFrame:
    """Return the log as of ``shift``, with lags rebased to that month.

    Shift 0 is the log itself. Earlier snapshots contain the history up to the shift, and use the
    authorised rows from ``find_new_merchant_purchases`` as their new segment.
    """
    new_purchases = find_new_merchant_purchases(log, [shift]) if shift < 0 else None
    return expand_snapshots(build_timeline(log, new_purchases), [shift]).drop("shift")


def build_timeline(log: DataFrame, new_purchases: DataFrame | None) -> DataFrame:
    """Combine the rows of several snapshots in one table without duplicating the history.

    Rows from ``log`` get ``shift`` 0. ``new_purchases`` adds the new segments of earlier shifts.
    """
    base_df = log.withColumn("shift", lit(0))
    return (
        base_df
        if new_purchases is None
        else base_df.unionByName(select_earlier_new_segments(new_purchases))
    )


def select_earlier_new_segments(new_purchases: DataFrame) -> DataFrame:
    """Select the new segments of negative shifts from ``find_new_merchant_purchases`` output."""
    return new_purchases.filter(f"shift < 0 AND {IS_AUTHORIZED}").withColumn(
        "segment", lit(NEW)
    )


def expand_snapshots(timeline: DataFrame, shifts: Sequence[int]) -> DataFrame:
    """Expand ``build_timeline`` output into snapshots tagged by ``shift``, in a single scan."""
    if max(shifts) > 0:
        raise ValueError(f"A shift is 0 or negative, not {max(shifts)}.")
    predicates = {
        shift: f"shift = {shift} OR ({in_segment(HISTORY)} AND month_lag <= {shift})"
        for shift in shifts
    }
    shift_exprs = ", ".join(
        only_if(condition, str(shift)) for shift, condition in predicates.items()
    )
    tagged = timeline.filter(" OR ".join(predicates.values())).withColumn(
        "shift",
        (
            expr(f"explode(array({shift_exprs}))")
            if len(predicates) > 1
            else lit(shifts[0])
        ),
    )
    rebased = tagged.filter("shift IS NOT NULL").withColumn(
        "month_lag", expr("month_lag - shift")
    )
    return rebased.withMetadata("shift", {"shifts": list(predicates)})


def aggregate_snapshot_totals(log: DataFrame, shifts: Sequence[int]) -> DataFrame:
    """Compute ``<segment>_rows`` and ``<segment>_cents`` for each card in each shift's snapshot.

    New merchants are identified within the card-merchant aggregation, so the totals avoid the join
    that ``build_snapshot`` needs.
    """
    agg_exprs, stack_args = {}, []
    for index, shift in enumerate(shifts):
        is_history = in_segment(HISTORY)
        is_candidate = in_segment(NEW)
        is_new_merchant = "true"
        if shift < 0:
            is_history = f"{is_history} AND month_lag <= {shift}"
            is_candidate = (
                f"{IS_AUTHORIZED} AND {_horizon_predicate(shift, HORIZON_MONTHS)}"
            )
            is_new_merchant = (
                f"NOT bool_or({_lookback_predicate(shift, LOOKBACK_MONTHS)})"
            )
        shift_aggs = {
            f"his_rows_{index}": count_where(is_history),
            f"his_cents_{index}": sum_where(is_history, "cents"),
            f"new_rows_{index}": f"IF({is_new_merchant}, {count_where(is_candidate)}, 0)",
            f"new_cents_{index}": f"IF({is_new_merchant}, {sum_where(is_candidate, 'cents')}, 0)",
        }
        agg_exprs |= shift_aggs
        stack_args.append(f"{shift}, {', '.join(shift_aggs)}")
    pair_totals = aggregate(log, CARD_MERCHANT_KEY, agg_exprs)
    card_totals = aggregate(
        pair_totals, ["card_id"], {name: f"sum({name})" for name in agg_exprs}
    )
    stack_expr = f"stack({len(shifts)}, {', '.join(stack_args)})"
    return card_totals.selectExpr(
        "card_id", f"{stack_expr} AS (shift, his_rows, his_cents, new_rows, new_cents)"
    ).filter("his_rows > 0 OR new_rows > 0")


def aggregate_first_time_visits(
    log: DataFrame, shifts: Sequence[int], horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Aggregate authorised purchases in each shift's horizon per first-time card-merchant pair.

    Returns the purchase count, total ``cents`` and first timestamp. All shifts share one aggregation.
    """
    agg_exprs = {"first_lag": "min(month_lag)"}
    stack_args = []
    for index, shift in enumerate(shifts):
        is_candidate = f"{IS_AUTHORIZED} AND {_horizon_predicate(shift, horizon)}"
        agg_exprs[f"purchases_{index}"] = count_where(is_candidate)
        agg_exprs[f"cents_{index}"] = sum_where(is_candidate, "cents")
        agg_exprs[f"first_{index}"] = f"min({only_if(is_candidate, 'purchase_date')})"
        stack_args.append(f"{shift}, purchases_{index}, cents_{index}, first_{index}")
    stack_expr = f"stack({len(stack_args)}, {', '.join(stack_args)})"
    return (
        aggregate(
            log.filter(f"month_lag <= {max(shifts) + horizon}"),
            CARD_MERCHANT_KEY,
            agg_exprs,
        )
        .selectExpr("*", f"{stack_expr} AS (shift, purchases, cents, first_purchase)")
        .filter("purchases > 0 AND first_lag > shift")
        .select("shift", *CARD_MERCHANT_KEY, "purchases", "cents", "first_purchase")
    )


def flag_known_pairs(pairs: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Add an ``is_known`` flag to card-merchant pairs. Both inputs must be deduplicated.

    Uses a shuffle hash join with ``pairs`` as the build side and ``known_pairs`` as the stream
    side. If ``known_pairs`` is bucketed by the join key, it is neither shuffled nor sorted.
    """
    flagged = known_pairs.withColumn("is_known", lit(True))
    return (
        pairs.hint("shuffle_hash")
        .join(flagged, list(CARD_MERCHANT_KEY), "left")
        .fillna({"is_known": False})
    )


def with_known_flag(purchases: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Add ``is_known``: whether the card-merchant pair is in the deduplicated ``known_pairs``."""
    flags = cut_lineage(
        flag_known_pairs(
            aggregate(purchases, CARD_MERCHANT_KEY, {"visits": "count(*)"}), known_pairs
        )
    )
    flagged = join_lookup(purchases, flags, CARD_MERCHANT_KEY, weight="visits")
    return flagged.select(*purchases.columns, "is_known")


def without_known_pairs(purchases: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Drop purchases whose card-merchant pair is in the deduplicated ``known_pairs``."""
    return (
        with_known_flag(purchases, known_pairs).filter("NOT is_known").drop("is_known")
    )


def _horizon_predicate(shift: int, horizon: int) -> str:
    return f"(month_lag > {shift} AND month_lag <= {shift + horizon})"


def _lookback_predicate(shift: int, lookback: int | None) -> str:
    return (
        f"month_lag <= {shift}"
        if lookback is None
        else _horizon_predicate(shift - lookback, lookback)
    )


def _bitmask_expr(conditions: Sequence[str]) -> str:
    """Build a SQL bitmask expression with one bit set for each true condition."""
    return " | ".join(
        f"IF({condition}, {1 << bit}L, 0L)" for bit, condition in enumerate(conditions)
    )
