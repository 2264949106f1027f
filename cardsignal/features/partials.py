"""Partial aggregates of the purchase log per card, segment and lag.

All features for all shifts are derived from two tables, each built in one scan of the log:

* ``sums`` holds the counts, spend, min/max values and moments of each combination of categories;
* ``tallies`` counts the purchases by merchant, amount and clock hour.

Neither depends on the shift or on the feature domain. Keys need not be unique, so the partial
aggregates of two logs can be merged with a union.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, lit

from cardsignal.functions.purchases import IS_DECLINED, IS_INSTALLMENT
from cardsignal.functions.times import MICROS_PER_HOUR, to_microseconds, whole_periods
from cardsignal.operators.joins import get_card_keys
from cardsignal.operators.snapshots import expand_snapshots
from cardsignal.operators.wide import aggregate, project, union_all
from cardsignal.schemas import CATEGORY_COLUMNS

# The grouping columns of each tally kind. Each kind reads only its own columns.
TALLY_KEYS = {
    "visits": ("merchant_id", "merchant_category_id", "subsector_id"),
    "amounts": ("cents",),
    "hours": ("hour",),
}
ALL_KINDS = "all"

# Up to HEAVY_CARDS cards with over HEAVY_PURCHASES purchases stay distributed across all tasks.
HEAVY_PURCHASES = 500_000
HEAVY_CARDS = 10_000

# Money is stored as high-precision decimals. Summing 64-bit integers is much faster, and cannot
# overflow for a card whose absolute amounts total less than MAX_SAFE_TURNOVER cents.
MONEY_COLUMNS = ("cents", "installment_cents")
MAX_SAFE_TURNOVER = 4e18


def as_single_row_partials(log: DataFrame) -> DataFrame:
    """Convert each purchase to its own partial aggregate, for jobs that need a single family."""
    purchase_micros = to_microseconds("purchase_date")
    exprs = {
        "purchases": "1L",
        "declines": f"IF({IS_DECLINED}, 1L, 0L)",
        "installment_purchases": f"IF({IS_INSTALLMENT}, 1L, 0L)",
        "installment_cents": f"IF({IS_INSTALLMENT}, cents, 0L)",
        "first": purchase_micros,
        "last": purchase_micros,
    }
    return project(
        project(log, ["*"], exprs),
        ["*"],
        {"hour": whole_periods("first", MICROS_PER_HOUR)},
    )


def partial_sums(log: DataFrame) -> DataFrame:
    """Aggregate the log by card, segment, lag and combination of categories.

    ``squares`` and ``cubes`` sum the squared and cubed deviations from the group's mean amount,
    which preserves precision for large amounts. ``first`` and ``last`` are in microseconds.
    """
    aggregates = {
        **{
            name: f"sum({name})"
            for name in ("purchases", "declines", "installment_purchases")
        },
        **{name: f"sum(CAST({name} AS DECIMAL(38, 0)))" for name in MONEY_COLUMNS},
        "least_cents": "min(cents)",
        "most_cents": "max(cents)",
        "squares": "sum(purchases) * var_pop(cents)",
        "cubes": "sum(purchases) * coalesce(skewness(cents), 0D) * pow(var_pop(cents), 1.5)",
        "first": "min(first)",
        "last": "max(last)",
    }
    return aggregate(
        as_single_row_partials(log), [*_month_keys(log), *CATEGORY_COLUMNS], aggregates
    )


def partial_tallies(log: DataFrame) -> DataFrame:
    """Count ``purchases`` by card, segment, lag and all ``TALLY_KEYS`` columns.

    Each row is tagged ``ALL_KINDS``. A typical card rarely repeats a value within a month, so
    separate rows per ``kind`` would shuffle and store almost every purchase three times.
    """
    columns = [column for tally_keys in TALLY_KEYS.values() for column in tally_keys]
    aggregates = {"purchases": "count(*)", "first": "min(first)", "last": "max(last)"}
    tallies = aggregate(
        as_single_row_partials(log), [*_month_keys(log), *columns], aggregates
    )
    return tallies.withColumn("kind", lit(ALL_KINDS))


class SkewProfile(NamedTuple):
    """The cards with very high purchase counts or amounts, and whether all sums fit in 64 bits."""

    heavy_cards: Sequence[str]
    fits_64_bits: bool

    @property
    def is_heavy(self) -> Column:
        """Whether a row belongs to one of the ``heavy_cards``; never null."""
        return col("card_id").isin(self.heavy_cards).eqNullSafe(True)


def profile_skew(sums: DataFrame) -> SkewProfile:
    """Find the heaviest cards. Those that could overflow sort first, so the risk is not missed."""
    turnover = (
        "sum(purchases * greatest(abs(double(least_cents)), abs(double(most_cents))))"
    )
    aggregates = {
        "is_wide": f"{turnover} > {MAX_SAFE_TURNOVER}D",
        "purchases": "sum(purchases)",
    }
    heavy_df = aggregate(sums, ["card_id"], aggregates).filter(
        f"is_wide OR purchases > {HEAVY_PURCHASES}"
    )
    heaviest = heavy_df.orderBy(*map(desc, aggregates)).limit(HEAVY_CARDS).collect()
    return SkewProfile(
        [card.card_id for card in heaviest], not any(card.is_wide for card in heaviest)
    )


@dataclass(frozen=True)
class Partials:
    """A log's two partial aggregate tables, and the strategy for computing per-card features.

    With ``shifts``, the tables use the ``build_timeline`` layout and features are computed for
    every card at each shift.
    """

    sums: DataFrame
    tallies: DataFrame
    shifts: Sequence[int] = ()
    weights: SkewProfile | None = None

    @classmethod
    def of(cls, log: DataFrame) -> "Partials":
        """Build the partial aggregates of a log."""
        return cls(partial_sums(log), partial_tallies(log))

    def apply(self, transform: Callable[[DataFrame], DataFrame]) -> "Partials":
        """Return a copy with ``transform`` applied to both tables."""
        return replace(self, sums=transform(self.sums), tallies=transform(self.tallies))

    def merged(self, other: "Partials") -> "Partials":
        """Return the union of the partial aggregates of both logs."""
        sums = self.sums.unionByName(other.sums)
        tallies = self.tallies.unionByName(other.tallies)
        return replace(self, sums=sums, tallies=tallies)

    def weighed(self) -> "Partials":
        """Return a copy with a skew profile in ``weights``. It affects the plan, not the result."""
        return replace(self, weights=profile_skew(self.sums))

    def compacted(self) -> "Partials":
        """Re-aggregate the tallies of heavy cards separately per kind. Call ``weighed`` first.

        Heavy cards often repeat values, so they shrink from one row per purchase to one per month
        and value. This pays off when their features are computed repeatedly.
        """
        if not self.weights.heavy_cards:
            return self
        aggregates = {
            "purchases": "sum(purchases)",
            "first": "min(first)",
            "last": "max(last)",
        }
        keys = _month_keys(self.tallies)
        tally_dfs = [self.tallies.filter(~self.weights.is_heavy)]
        for kind, tally_keys in TALLY_KEYS.items():
            heavy_df = (
                self.table(kind)
                .filter(self.weights.is_heavy)
                .withColumn("kind", lit(kind))
            )
            tally_dfs.append(
                aggregate(heavy_df, ["kind", *keys, *tally_keys], aggregates)
            )
        return replace(self, tallies=union_all(tally_dfs))

    def table(self, name: str) -> DataFrame:
        """Return ``sums``, or the tallies for one of the kinds in ``TALLY_KEYS``."""
        if name in TALLY_KEYS:
            unused_columns = [
                column
                for kind in TALLY_KEYS
                if kind != name
                for column in TALLY_KEYS[kind]
            ]
            return self.tallies.filter(col("kind").isin(name, ALL_KINDS)).drop(
                "kind", *unused_columns
            )
        if self.weights and self.weights.fits_64_bits:
            return self.sums.withColumns(
                {column: col(column).cast("long") for column in MONEY_COLUMNS}
            )
        return self.sums

    def at_shifts(self, rows: DataFrame) -> DataFrame:
        """Expand the rows of a ``table`` into one snapshot per shift, if there are any shifts."""
        return expand_snapshots(rows, self.shifts) if self.shifts else rows

    def per_card(
        self, name: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``transform``, which must process each card independently, to a ``table``.

        With a skew profile (see ``weighed``), non-heavy cards are repartitioned by card, so their
        snapshot expansion, aggregations and windows need no further shuffle. Heavy cards are
        shuffled at each of those steps, which keeps them distributed across tasks.
        """
        rows = self.table(name)
        if self.weights is None:
            branches = [rows]
        elif self.weights.heavy_cards:
            is_heavy = self.weights.is_heavy
            branches = [
                rows.filter(~is_heavy).repartition("card_id"),
                rows.filter(is_heavy),
            ]
        else:
            branches = [rows.repartition("card_id")]
        return union_all(transform(self.at_shifts(branch)) for branch in branches)


def _month_keys(log: DataFrame) -> list[str]:
    return [*get_card_keys(log), "segment", "month_lag"]
