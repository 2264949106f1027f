"""Compute all feature aggregates for non-skewed cards, at every shift, in a single shuffle.

A typical card rarely repeats a value within a month, so partial aggregation does not reduce its
row count, and each feature family would shuffle the same purchases again. Instead, cards are
hash-partitioned into buckets of bounded size, and a task reduces each bucket to one row per card
and shift. The output columns match the totals of each family's ``Summary``, so the same feature
expressions apply to all cards.
"""

import math
import sys
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsignal.features import gaps, recurring, spending
from cardsignal.features.categories import get_categories, rare_value_aggregates
from cardsignal.features.dates import SEGMENT_BOUND_COLUMNS
from cardsignal.features.domain import Domain
from cardsignal.features.gaps import FIRST_GAP_LAG
from cardsignal.features.matrix import aggregate_families
from cardsignal.features.merchants import DIVERSITY_COLUMNS, FAVOURITE_COLUMNS
from cardsignal.features.partials import as_single_row_partials
from cardsignal.features.recurring import LOOKBACKS, TOP_N_AMOUNTS
from cardsignal.functions.purchases import NEW, SEGMENTS, in_segment, lag_suffix
from cardsignal.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR
from cardsignal.operators.packed_rows import apply_to_buckets
from cardsignal.operators.wide import Summary, project
from cardsignal.schemas import to_ddl

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PURCHASES_PER_BUCKET = 200_000

# These counts are 0 or 1 for a single purchase, so each is shuffled as one bit.
FLAG_COUNT_COLUMNS = ("declines", "installment_purchases")


def card_totals(
    timeline: DataFrame,
    origins: Mapping[int, int | None],
    domain: Domain,
    purchases: int,
    having: str | None = None,
) -> DataFrame:
    """Aggregate ``timeline`` to one row per card and shift.

    ``purchases`` is the approximate row count, used to choose the number of buckets. ``origins``
    maps each shift to its ``history_start``. The caller must exclude skewed cards, which are
    handled separately. If the SQL predicate ``having`` is given, only cards with at least one
    matching row are aggregated.
    """
    categories = get_categories(domain)
    exprs = {"is_new": in_segment(NEW), **({"is_wanted": having} if having else {})}
    for category in categories:
        exprs[category.prefix] = f"smallint({category.slot})"
        exprs[f"{category.prefix}_rare"] = category.rare_text
    exprs |= {flag: f"{flag} = 1" for flag in FLAG_COUNT_COLUMNS}
    num_buckets = max(math.ceil(purchases / PURCHASES_PER_BUCKET), 1)
    exprs["bucket"] = f"int(pmod(xxhash64(card_id), {num_buckets}))"
    base_columns = ["card_id", "shift", "month_lag", "first", "cents"]
    is_history = f"NOT ({in_segment(NEW)}) AND month_lag <= {max(origins)}"
    filtered = timeline.where(
        f"shift IN ({', '.join(map(str, origins))}) OR {is_history}"
    )
    rows = project(
        as_single_row_partials(filtered),
        [*base_columns, *DIVERSITY_COLUMNS.values()],
        exprs,
    )

    lags = {
        lag: lag_suffix(lag) for lag in sorted({*domain.lags, *spending.TRAILING_LAGS})
    }
    cells = {category.prefix: list(category.cells(NEW)) for category in categories}
    column_types, origins = _output_column_types(domain), dict(origins)
    schema = to_arrow_schema(StructType.fromDDL(to_ddl(column_types)))

    def reduce_bucket(bucket: pa.Table) -> pa.Table:
        if having:
            matching_ids = bucket["card_id"].filter(bucket["is_wanted"]).unique()
            if not len(matching_ids):
                return schema.empty_table()
            bucket = bucket.filter(pc.is_in(bucket["card_id"], matching_ids))
        return _aggregate_bucket(bucket, origins, lags, cells).select(
            list(column_types)
        )

    return apply_to_buckets(rows, num_buckets, reduce_bucket, to_ddl(column_types))


def _output_column_types(domain: Domain) -> dict[str, str]:
    summary_aggs = Summary.of(
        [*aggregate_families(domain).values(), gaps.segment_gap_summary()]
    ).totals
    other_columns = [
        *rare_value_aggregates(domain),
        *recurring.recurring_pivot_aggregates(),
        *DIVERSITY_COLUMNS,
        *FAVOURITE_COLUMNS,
        *SEGMENT_BOUND_COLUMNS,
    ]
    moments = [
        f"{segment}_cents_{name}" for segment in SEGMENTS for name in ("std", "skew")
    ]
    power_sums = [
        name for name in gaps.segment_gap_summary().totals if "_power_" in name
    ]
    return {
        "card_id": "string",
        "shift": "int",
        **dict.fromkeys([*summary_aggs, *other_columns], "bigint"),
        **dict.fromkeys([*moments, *power_sums], "double"),
        "favourite_merchant": "string",
        "his_max_lag": "int",
    }


class _SortedGroups:
    """Grouped aggregations over rows sorted by ``group_ids``, which must be in ``[0, size)``."""

    def __init__(self, group_ids: np.ndarray, size: int):
        self.owners, self.size = group_ids, size
        self.counts = np.bincount(group_ids, minlength=size)
        self._starts = (np.cumsum(self.counts) - self.counts)[self.counts > 0]

    def total(self, values: np.ndarray, reducer: np.ufunc = np.add) -> np.ndarray:
        totals = np.zeros(self.size, values.dtype)
        totals[self.counts > 0] = reducer.reduceat(values, self._starts)
        return totals

    def least(self, values: np.ndarray) -> pa.Array:
        return pa.array(self.total(values, np.minimum), mask=self.counts == 0)

    def most(self, values: np.ndarray) -> pa.Array:
        return pa.array(self.total(values, np.maximum), mask=self.counts == 0)

    def spread(
        self, prefix: str, names: list[str], slots: np.ndarray, values: np.ndarray
    ) -> dict:
        """Pivot ``values`` into one sum column per named slot. Rows in slot -1 are ignored."""
        totals = np.zeros((len(names) + 1) * self.size, np.int64)
        np.add.at(totals, (slots + np.int64(1)) * self.size + self.owners, values)
        by_slot = totals.reshape(-1, self.size)[1:]
        return {
            f"{prefix}_{name}": total
            for name, total in zip(names, by_slot, strict=True)
        }


class _Values(NamedTuple):
    """A column's distinct ``values`` per card, sorted ascending, and each row's index into them."""

    values: pa.Array
    cards: _SortedGroups
    of_row: np.ndarray

    @classmethod
    def of(cls, column: pa.ChunkedArray, cards: _SortedGroups) -> "_Values":
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        order = pc.sort_indices(encoded.dictionary).to_numpy()
        ranks = np.argsort(order)[encoded.indices.to_numpy()]
        pairs, inverse = np.unique(
            cards.owners * len(order) + ranks, return_inverse=True
        )
        values = encoded.dictionary.take(order[pairs % len(order)])
        return cls(values, _SortedGroups(pairs // len(order), cards.size), inverse)

    def repeats(self, rows: np.ndarray) -> np.ndarray:
        """Count occurrences of each value in the selected rows. Nulls get a count of 0."""
        is_valid = self.values.is_valid().to_numpy(zero_copy_only=False)
        return np.bincount(self.of_row[rows], minlength=len(self.values)) * is_valid

    def distinct(self, rows: np.ndarray) -> np.ndarray:
        return self.cards.total(np.sign(self.repeats(rows)))

    def top(self, rows: np.ndarray, n: int) -> list[tuple[pa.Array, np.ndarray]]:
        """Return each card's ``n`` most frequent values as one (values, counts) pair per rank.

        Ties go to the smaller value. The value is null if a card has none at that rank.
        """
        size, ranked = len(self.values), []
        sort_keys = self.repeats(rows) * size + np.arange(size)[::-1]
        for _ in range(n):
            counts, reverse_idx = np.divmod(
                self.cards.total(sort_keys, np.maximum), size
            )
            top_idx = size - 1 - reverse_idx
            ranked.append(
                (self.values.take(pa.array(top_idx, mask=counts == 0)), counts)
            )
            sort_keys[top_idx[counts > 0]] = 0
        return ranked


def _aggregate_bucket(
    bucket: pa.Table, origins: dict, lags: dict, cells: dict
) -> pa.Table:
    """Sort and dictionary-encode a bucket once, then aggregate the snapshot for each shift."""
    ids = bucket["card_id"].combine_chunks().dictionary_encode()
    card, size = ids.indices.to_numpy().astype(np.int64), len(ids.dictionary)
    order = np.lexsort((bucket["first"].to_numpy(), card))
    bucket, card = bucket.drop_columns("card_id").take(order), card[order]
    categoricals = [
        *DIVERSITY_COLUMNS.values(),
        *(f"{prefix}_rare" for prefix in cells),
    ]
    values = {
        name: _Values.of(bucket[name], _SortedGroups(card, size))
        for name in [*categoricals, "cents"]
    }
    columns = {
        name: bucket[name].to_numpy()
        for name in bucket.column_names
        if name not in categoricals
    }
    columns |= {flag: columns[flag].astype(np.int64) for flag in FLAG_COUNT_COLUMNS}

    snapshots = []
    for shift, origin in origins.items():
        lag = columns["month_lag"] - shift
        in_snapshot = (columns["shift"] == shift) | (~columns["is_new"] & (lag <= 0))
        cards = _SortedGroups(card[in_snapshot], size)
        segment_masks = (~columns["is_new"], columns["is_new"])
        totals = {"card_id": ids.dictionary, "shift": np.full(size, shift, np.int32)}
        totals |= _monthly_totals(
            cards, _filter_rows(columns, in_snapshot), shift, lags
        )
        totals |= _recurring_amount_totals(
            values, in_snapshot, in_snapshot & ~columns["is_new"], lag
        )
        for segment, segment_mask in zip(SEGMENTS, segment_masks, strict=True):
            mask = in_snapshot & segment_mask
            segment_totals = _segment_totals(
                _SortedGroups(card[mask], size),
                _filter_rows(columns, mask),
                shift,
                cells,
            )
            is_recent = mask & (columns["is_new"] | (lag >= FIRST_GAP_LAG))
            segment_totals |= _gap_totals(
                card[is_recent], columns["first"][is_recent], size, origin
            )
            totals |= {
                f"{segment}_{name}": total for name, total in segment_totals.items()
            }
            for prefix in cells:
                rare_values = values[f"{prefix}_rare"]
                totals[f"rare_{segment}_distinct_{prefix}"] = rare_values.distinct(mask)
        snapshots.append(pa.table(totals).filter(cards.counts > 0))
    return pa.concat_tables(snapshots)


def _filter_rows(columns: dict, mask: np.ndarray) -> dict:
    indices = np.flatnonzero(mask)
    return {name: column[indices] for name, column in columns.items()}


def _monthly_totals(
    cards: _SortedGroups, columns: dict, shift: int, lags: dict
) -> dict:
    pivot_lags = np.array(list(lags))
    lag = columns["month_lag"] - shift
    cents = columns["cents"]
    lag_idx = np.searchsorted(pivot_lags, lag).clip(max=len(pivot_lags) - 1)
    slots = np.where(pivot_lags[lag_idx] == lag, lag_idx, -1)
    totals = {
        "declined": cards.total(columns["declines"]),
        "installment_rows": cards.total(columns["installment_purchases"]),
        "installment_cents": cards.total(columns["installment_purchases"] * cents),
    }
    measures = {
        "rows": np.ones_like(cents),
        "cents": cents,
        "declined": columns["declines"],
    }
    for name, measure in measures.items():
        totals |= cards.spread(name, list(lags.values()), slots, measure)
    return totals


def _segment_totals(
    cards: _SortedGroups, columns: dict, shift: int, cells: dict
) -> dict:
    cents = columns["cents"]
    count = cards.counts
    spend = cards.total(columns["cents"])
    # Subtract the integer part of the mean first to avoid losing precision on large amounts.
    int_mean, remainder = np.divmod(spend, count.clip(min=1))
    deviations = (cents - int_mean[cards.owners]) - (remainder / count.clip(min=1))[
        cards.owners
    ]
    sum_squares = cards.total(deviations * deviations)
    sum_cubes = cards.total(deviations * deviations * deviations)
    totals = {
        "rows": count,
        "cents": spend,
        "least_cents": cards.least(cents),
        "most_cents": cards.most(cents),
        "cents_std": np.sqrt(sum_squares / (count - 1).clip(min=1)),
        "cents_skew": np.sqrt(count)
        * sum_cubes
        / np.where(sum_squares > 0, sum_squares, 1) ** 1.5,
        "first": cards.least(columns["first"]),
        "last": cards.most(columns["first"]),
        "max_lag": cards.most(columns["month_lag"] - shift),
    }
    for prefix, names in cells.items():
        totals |= cards.spread("rows", names, columns[prefix], np.ones_like(cents))
        totals |= cards.spread("cents", names, columns[prefix], cents)
    return totals


def _gap_totals(
    card: np.ndarray, timestamps: np.ndarray, size: int, origin: int | None
) -> dict:
    same_card = card[1:] == card[:-1]
    card_idx = card[1:][same_card]
    hours = np.diff(timestamps)[same_card] // MICROS_PER_HOUR
    days = (
        np.zeros_like(hours)
        if origin is None
        else np.diff((timestamps - origin) // MICROS_PER_DAY)[same_card]
    )
    gaps_by_kind = {
        "day": (card_idx, hours // 24),
        "hour": (card_idx, hours % 24),
        "active": (card_idx[days > 0], days[days > 0]),
    }
    totals = {}
    for kind, (group_ids, durations) in gaps_by_kind.items():
        cards = _SortedGroups(group_ids, size)
        gap = durations.astype(float)
        totals |= {
            f"{kind}_count": cards.counts,
            f"{kind}_least": cards.least(durations),
            f"{kind}_most": cards.most(durations),
            f"{kind}_power_1": cards.total(gap),
            f"{kind}_power_2": cards.total(gap * gap),
            f"{kind}_power_3": cards.total(gap * gap * gap),
        }
    return totals


def _recurring_amount_totals(
    values: dict, rows: np.ndarray, history: np.ndarray, lag: np.ndarray
) -> dict:
    totals = {
        name: values[column].distinct(rows)
        for name, column in DIVERSITY_COLUMNS.items()
    }
    for name, column in FAVOURITE_COLUMNS.items():
        [(totals[name], _)] = values[column].top(rows, 1)
    for months in LOOKBACKS:
        ranked = values["cents"].top(history & (lag > -months), TOP_N_AMOUNTS)
        is_empty = ranked[0][1] == 0
        for rank, (cents, counts) in enumerate(ranked, start=1):
            amounts = cents.fill_null(0).to_numpy()
            totals[f"rec_amount_{rank}_last{months}"] = pa.array(amounts, mask=is_empty)
            totals[f"rec_count_{rank}_last{months}"] = pa.array(counts, mask=is_empty)
    return totals
