"""Log-level statistics that are required before per-card features can be computed."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit

from cardsignal.features import partials
from cardsignal.functions.conditional import to_select_exprs, only_if
from cardsignal.functions.purchases import HISTORY, in_segment

IS_INCOMPLETE = "card_id IS NULL OR month_lag IS NULL OR cents IS NULL OR first IS NULL"


def profile_log(log: DataFrame) -> DataFrame:
    """Return one row per lag, plus one per card that ``card_totals`` cannot handle.

    Such cards have too many purchases, nulls in required columns, or amounts that could overflow.
    """
    aggregates = {
        "is_card": "grouping(card_id) = 0",
        "purchases": "count(*)",
        "origin": f"min({only_if(in_segment(HISTORY), 'first')})",
        "is_odd": f"bool_or(is_incomplete) OR sum(abs(double(cents))) > {partials.MAX_SAFE_TURNOVER}D",
    }
    partials_df = partials.as_single_row_partials(log).withColumn(
        "is_incomplete", expr(IS_INCOMPLETE)
    )
    grouped = partials_df.groupingSets(
        [["card_id"], ["month_lag"]], "card_id", "month_lag"
    )
    profile_df = grouped.agg(*map(expr, to_select_exprs(aggregates)))
    return profile_df.filter(
        f"NOT is_card OR is_odd OR purchases > {partials.HEAVY_PURCHASES}"
    )


@dataclass(frozen=True)
class Census:
    """The per-lag rows of ``profile_log``, the isolated card IDs and the total purchase count.

    Cards in ``apart`` are processed separately. If there are too many to list, all are isolated.
    """

    lags: DataFrame
    apart: Sequence[str | None]
    purchases: int

    @classmethod
    def of(cls, profile_df: DataFrame) -> "Census":
        """Build a ``Census`` from the output of ``profile_log``."""
        isolated_cards = (
            profile_df.filter("is_card").limit(partials.HEAVY_CARDS + 1).collect()
        )
        lags_df = profile_df.filter("NOT is_card")
        (purchase_count,) = lags_df.selectExpr("coalesce(sum(purchases), 0)").first()
        return cls(lags_df, [card.card_id for card in isolated_cards], purchase_count)

    @property
    def is_apart(self) -> Column:
        """Whether a row belongs to an isolated card; never null."""
        if len(self.apart) > partials.HEAVY_CARDS:
            return lit(True)
        card_ids = [card_id for card_id in self.apart if card_id is not None]
        return isnull("card_id") | col("card_id").isin(card_ids)

    def origins(self, shifts: Sequence[int]) -> dict[int, int | None]:
        """Return the ``history_start`` of each shift."""
        conditions = [f"{shift} = 0 OR month_lag <= {shift}" for shift in shifts]
        origins_df = self.lags.selectExpr(
            *(f"min({only_if(cond, 'origin')})" for cond in conditions)
        )
        return dict(zip(shifts, origins_df.first(), strict=True))
