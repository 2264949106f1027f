"""Features for recurring purchase amounts, which can indicate subscriptions."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from cardsignal.functions.conditional import only_if, sum_where
from cardsignal.functions.money import cents_to_double
from cardsignal.functions.purchases import HISTORY, in_segment
from cardsignal.operators.joins import get_card_keys
from cardsignal.operators.ordering import top_n_per_group
from cardsignal.operators.wide import aggregate, aggregate_across_shifts

# Lookback windows in months, and the number of amounts reported for each.
LOOKBACKS = (1, 2, 3, 5, 8)
TOP_N_AMOUNTS = 3


def recurring_amounts(
    amounts: DataFrame,
    lookbacks: Sequence[int] = LOOKBACKS,
    places: int = TOP_N_AMOUNTS,
) -> DataFrame:
    """Return each card's most frequent amounts and their counts per lookback window.

    Only cards with recent history are included. Ties go to the smaller amount. Unfilled ranks are
    0, and a window with no rows is null.
    """
    card_keys = get_card_keys(amounts)
    recent = amounts.filter(f"{in_segment(HISTORY)} AND month_lag > {-max(lookbacks)}")
    count_exprs = {
        f"last{months}": sum_where(f"month_lag > {-months}", "purchases")
        for months in lookbacks
    }
    stack_args = ", ".join(f"{months}, last{months}" for months in lookbacks)
    counts = (
        aggregate_across_shifts(recent, [*card_keys, "cents"], count_exprs)
        .selectExpr(
            *card_keys,
            "cents",
            f"stack({len(lookbacks)}, {stack_args}) AS (months, repeats)",
        )
        .filter("repeats > 0")
    )
    top_amounts = top_n_per_group(
        counts, [*card_keys, "months"], [desc("repeats"), "cents"], places
    )
    return aggregate(
        top_amounts, card_keys, recurring_pivot_aggregates(lookbacks, places)
    )


def recurring_pivot_aggregates(
    lookbacks: Sequence[int] = LOOKBACKS, places: int = TOP_N_AMOUNTS
) -> dict[str, str]:
    """Build the aggregate expressions that pivot a card's ranked amounts into columns."""
    columns = {}
    for months, rank in product(lookbacks, range(1, places + 1)):
        cents, repeats = (
            only_if(f"months = {months}", f"IF(place = {rank}, {value}, 0)")
            for value in ("cents", "repeats")
        )
        columns[f"rec_amount_{rank}_last{months}"] = cents_to_double(f"sum({cents})")
        columns[f"rec_count_{rank}_last{months}"] = f"sum({repeats})"
    return columns
