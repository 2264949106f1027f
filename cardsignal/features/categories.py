"""Features describing the distribution of a card's purchases over the three category columns."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import product

from pyspark.sql import DataFrame

from cardsignal.features.domain import (
    DEFAULT_DOMAIN,
    Domain,
    DomainValue,
    literal,
    column_suffix,
)
from cardsignal.features.spending import SEGMENT_TOTALS
from cardsignal.functions.conditional import only_if, sum_where
from cardsignal.functions.money import cents_to_double
from cardsignal.functions.numbers import safe_ratio, row_count_nonzero
from cardsignal.functions.purchases import SEGMENTS, in_segment
from cardsignal.operators.joins import get_card_keys, join_on_card
from cardsignal.operators.wide import Summary, aggregate, project, value_counts
from cardsignal.schemas import CATEGORY_COLUMNS, TRANSACTION_SCHEMA


@dataclass(frozen=True)
class Category:
    """A category column and its common values from a ``Domain``. All other values are *rare*."""

    prefix: str
    column: str
    values: tuple[DomainValue, ...]

    def cells(self, segment: str) -> dict[str, str]:
        """Map each common value's column suffix to a predicate for its rows in the segment."""
        return {
            f"{self.prefix}_{column_suffix(value)}": f"{in_segment(segment)} AND {self._equals(value)}"
            for value in self.values
        }

    @property
    def is_rare(self) -> str:
        """SQL predicate matching rows whose value is not one of the common values."""
        return f"NOT ({' OR '.join(map(self._equals, self.values)) or 'false'})"

    @property
    def slot(self) -> str:
        """SQL expression for the index of a row's value in the common values, or -1 if rare."""
        cases = [
            f"WHEN {self._equals(value)} THEN {i}"
            for i, value in enumerate(self.values)
        ]
        return f"CASE {' '.join(cases)} ELSE -1 END" if cases else "-1"

    @property
    def rare_text(self) -> str:
        """SQL expression for a rare value as a string, else null. Adding 0 normalizes -0.0."""
        value = (
            f"{self.column} + 0D"
            if TRANSACTION_SCHEMA[self.column] == "double"
            else self.column
        )
        return only_if(self.is_rare, f"string({value})")

    def _equals(self, value: DomainValue) -> str:
        return f"{self.column} <=> {literal(value)}"


def get_categories(domain: Domain) -> list[Category]:
    """Return the three categories, with their common values taken from ``domain``."""
    numbered = enumerate(CATEGORY_COLUMNS, start=1)
    return [
        Category(f"c{number}", name, getattr(domain, name)) for number, name in numbered
    ]


def category_count_share(domain: Domain = DEFAULT_DOMAIN) -> Summary:
    """Define each common value's share of a segment's rows; 0 for an absent value or segment."""
    aggs, columns = dict(SEGMENT_TOTALS), {}
    for segment, suffix, condition in _iter_category_conditions(domain):
        count_column = f"{segment}_rows_{suffix}"
        aggs[count_column] = sum_where(condition, "purchases")
        columns[f"{segment}_row_share_{suffix}"] = safe_ratio(
            count_column, f"{segment}_rows"
        )
    return Summary(aggs, columns)


def category_amount_share(domain: Domain = DEFAULT_DOMAIN) -> Summary:
    """Define each common value's share of a segment's spend; 0 for an absent value or segment."""
    aggs, columns = dict(SEGMENT_TOTALS), {}
    for segment, suffix, condition in _iter_category_conditions(domain):
        cents_column = f"{segment}_cents_{suffix}"
        aggs[cents_column] = sum_where(condition, "cents")
        share = safe_ratio(
            cents_to_double(cents_column), cents_to_double(f"{segment}_cents")
        )
        columns[f"{segment}_spend_share_{suffix}"] = share
    return Summary(aggs, columns)


def common_value_counts(domain: Domain = DEFAULT_DOMAIN) -> Summary:
    """Define the distinct count of common values per segment and category.

    Use ``add_rare_value_counts`` to include rare values.
    """
    columns = {
        _distinct_column_name(segment, category): row_count_nonzero(
            f"{segment}_rows_{suffix}" for suffix in category.cells(segment)
        )
        for segment, category in product(SEGMENTS, get_categories(domain))
    }
    return Summary(category_count_share(domain).totals, columns)


def add_rare_value_counts(
    features: DataFrame, partials: DataFrame, domain: Domain = DEFAULT_DOMAIN
) -> DataFrame:
    """Add rare value counts to the ``common_value_counts`` columns to get exact distinct counts.

    The expensive distinct count runs only on the few rows that have a rare value.
    """
    card_keys = get_card_keys(partials)
    categories = get_categories(domain)
    rare_rows = project(
        partials.filter(" OR ".join(category.is_rare for category in categories)),
        [*card_keys, "segment", "purchases"],
        {
            category.column: only_if(category.is_rare, category.column)
            for category in categories
        },
    )
    rare_counts = value_counts(rare_rows, [*card_keys, "segment"], CATEGORY_COLUMNS)
    joined = join_on_card(
        features, aggregate(rare_counts, card_keys, rare_value_aggregates(domain))
    )
    return project(
        joined,
        [],
        with_rare_value_counts({name: name for name in features.columns}, domain),
    )


def rare_value_aggregates(domain: Domain = DEFAULT_DOMAIN) -> dict[str, str]:
    """Return aggregates that count a card's distinct rare values by segment and category."""
    aggs = {}
    for segment, category in product(SEGMENTS, get_categories(domain)):
        value = only_if(in_segment(segment), category.column)
        aggs[f"rare_{_distinct_column_name(segment, category)}"] = f"count({value})"
    return aggs


def with_rare_value_counts(
    columns: Mapping[str, str], domain: Domain = DEFAULT_DOMAIN
) -> dict[str, str]:
    """Return ``columns`` with ``rare_value_aggregates`` added to the ``common_value_counts``."""
    rare_aggs = rare_value_aggregates(domain)
    return {
        name: (
            f"{expr} + coalesce(rare_{name}, 0)"
            if f"rare_{name}" in rare_aggs
            else expr
        )
        for name, expr in columns.items()
    }


def _iter_category_conditions(domain: Domain) -> Iterator[tuple[str, str, str]]:
    for segment, category in product(SEGMENTS, get_categories(domain)):
        for suffix, condition in category.cells(segment).items():
            yield segment, suffix, condition


def _distinct_column_name(segment: str, category: Category) -> str:
    return f"{segment}_distinct_{category.prefix}"
