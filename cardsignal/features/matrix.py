"""The feature matrix: 281 features for every train and test card.

Large families are packed into one ``array<double>`` column each, which keeps plans and files
narrow. ``families`` names their elements and ``unpack_features`` expands them back into columns.
A non-default ``Domain`` produces the same columns, but changes the lengths of four of the arrays.
"""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from cardsignal.features import categories, spending
from cardsignal.features.cards import (
    INTERACTION_FEATURES,
    OUTLIER_RATE_COLUMNS,
    TENURE_FEATURES,
    with_first_activation,
    with_outlier_rates,
    with_attribute_combination_counts,
)
from cardsignal.features.dates import (
    GAP_RATIO_FEATURES,
    DATE_SPANS,
    date_features,
    date_features_from_totals,
    gap_pivot_aggregates,
)
from cardsignal.features.domain import DEFAULT_DOMAIN, Domain
from cardsignal.features.merchants import (
    DIVERSITY_COLUMNS,
    FAVOURITE_COLUMNS,
    merchant_profile,
    with_favourite_popularity,
)
from cardsignal.features.partials import Partials
from cardsignal.features.recurring import recurring_amounts, recurring_pivot_aggregates
from cardsignal.functions.money import cents_to_double
from cardsignal.functions.numbers import MISSING_SENTINEL, double_array, fill_non_finite
from cardsignal.operators.joins import get_card_keys, repartition_for_join, join_on_card
from cardsignal.operators.wide import Summary, project, summarize
from cardsignal.schemas import ATTRIBUTES, CARD_KEY
from cardsignal.session import cut_lineage, run_concurrently

NON_FEATURE_COLUMNS = (*CARD_KEY, "target")
CONTRAST_FEATURES = spending.amount_contrast() | GAP_RATIO_FEATURES

CARD_FEATURES = (
    *ATTRIBUTES,
    *TENURE_FEATURES,
    *OUTLIER_RATE_COLUMNS,
    *INTERACTION_FEATURES,
    "triple_cards",
    *CONTRAST_FEATURES,
)
TRANSACTION_FAMILIES = (
    "amount_profile",
    "monthly_profile",
    "trailing_spend",
    "recurring_amounts",
    "decline_profile",
    "category_count_share",
    "category_amount_share",
    "category_diversity",
    "installment_profile",
    "merchant_diversity",
)
FAMILIES = ("date_features", *TRANSACTION_FAMILIES)
FAVOURITE_FEATURES = (
    "favourite_merchant_category",
    "favourite_subsector",
    "favourite_merchant_cards",
)


def aggregate_families(domain: Domain, shifted: bool = False) -> dict[str, Summary]:
    """Return the eight feature families computed in a single aggregation of the partial sums."""
    first_lag = f"{min(domain.lags, default=0)}{' - shift' if shifted else ''}"
    return {
        "amount_profile": spending.merged_amount_profile(),
        "monthly_profile": spending.monthly_profile(first_lag, domain.lags),
        "trailing_spend": spending.trailing_spend(first_lag),
        "decline_profile": spending.decline_profile(first_lag, domain.history_lags),
        "category_count_share": categories.category_count_share(domain),
        "category_amount_share": categories.category_amount_share(domain),
        "category_diversity": categories.common_value_counts(domain),
        "installment_profile": spending.installment_profile(),
    }


@cache
def families(domain: Domain = DEFAULT_DOMAIN) -> dict[str, tuple[str, ...]]:
    """Return the element names of each array column, in matrix order."""
    elements = {
        name: summary.columns for name, summary in aggregate_families(domain).items()
    } | {
        "date_features": (*gap_pivot_aggregates(), *DATE_SPANS),
        "recurring_amounts": recurring_pivot_aggregates(),
        "merchant_diversity": DIVERSITY_COLUMNS,
    }
    return {family: tuple(elements[family]) for family in FAMILIES}


@cache
def features(domain: Domain = DEFAULT_DOMAIN) -> dict[str, str]:
    """Map each feature name, in matrix order, to the expression that reads it from a packed row."""
    return {
        **{name: name for name in CARD_FEATURES},
        **{
            name: f"{family}[{index}]"
            for family, names in families(domain).items()
            for index, name in enumerate(names)
        },
        **{name: name for name in FAVOURITE_FEATURES},
    }


FEATURES = features()
FEATURE_NAMES = tuple(FEATURES)


class Description(NamedTuple):
    """Features from each card's own purchases: packed spending, ``merchant_profile`` and dates."""

    spent: DataFrame
    merchants: DataFrame
    dates: DataFrame

    @classmethod
    def of_partials(
        cls, partials: Partials, domain: Domain, origin: Column
    ) -> "Description":
        """Compute the features from partial aggregates. Supports cards with any purchase count."""
        feature_dfs = run_concurrently(
            partials.sums.sparkSession,
            lambda: _spending_features(partials, domain),
            lambda: partials.per_card("visits", merchant_profile),
            lambda: date_features(partials, origin),
        )
        return cls(*feature_dfs)

    @classmethod
    def of_totals(cls, totals: DataFrame, domain: Domain) -> "Description":
        """Derive the features row by row from the output of ``card_totals``."""
        keys = get_card_keys(totals)
        summaries = aggregate_families(domain, "shift" in totals.columns)
        columns = categories.with_rare_value_counts(
            Summary.of(summaries.values()).columns, domain
        )
        for name in recurring_pivot_aggregates():
            columns[name] = (
                cents_to_double(name) if name.startswith("rec_amount") else name
            )
        spending_df = _pack_families(
            project(totals, keys, columns), [*summaries, "recurring_amounts"], domain
        )
        return cls(
            spending_df,
            totals.select(*keys, *DIVERSITY_COLUMNS, *FAVOURITE_COLUMNS),
            date_features_from_totals(totals),
        )

    def dealt(self, num_snapshots: int = 1) -> "Description":
        """Repartition the wide tables to bound the task size when joining a single snapshot."""
        num_cards = self.merchants.count() / num_snapshots
        wide_dfs = {"spent": self.spent, "dates": self.dates}
        repartitioned = {
            name: repartition_for_join(df, ["card_id"], num_cards)
            for name, df in wide_dfs.items()
        }
        return self._replace(**repartitioned)

    def at(self, shift: int) -> "Description":
        """Select the snapshot for the given shift."""
        return Description(
            *(df.filter(f"shift = {shift}").drop("shift") for df in self)
        )

    def purchase_profiles(self) -> DataFrame:
        """Return ``transaction_features`` without merchant popularity, which needs other cards."""
        return _join_merchant_features(self.spent, self.merchants)

    def transaction_features(self, popularity_df: DataFrame | None = None) -> DataFrame:
        """Return ``transaction_features``, computing popularity from these cards if not given."""
        return _join_merchant_features(
            self.spent, with_favourite_popularity(self.merchants, popularity_df)
        )


def purchase_profiles(partials: Partials, domain: Domain = DEFAULT_DOMAIN) -> DataFrame:
    """Return ``transaction_features`` without merchant popularity, which needs other cards."""
    merchants_df = partials.per_card("visits", merchant_profile)
    return _join_merchant_features(_spending_features(partials, domain), merchants_df)


def transaction_features(
    partials: Partials,
    domain: Domain = DEFAULT_DOMAIN,
    popularity_df: DataFrame | None = None,
) -> DataFrame:
    """Return the packed ``TRANSACTION_FAMILIES`` and favourites for each card with purchases.

    ``favourite_merchant`` is not a feature, but is kept so that its popularity can be recomputed.
    """
    # The merchant profiles are used twice, so materialize them while the rest is being planned.
    spending_df, merchants_df = run_concurrently(
        partials.sums.sparkSession,
        lambda: _spending_features(partials, domain),
        lambda: cut_lineage(partials.per_card("visits", merchant_profile)),
    )
    return _join_merchant_features(
        spending_df, with_favourite_popularity(merchants_df, popularity_df)
    )


def encode_cards(cards: DataFrame) -> DataFrame:
    """Add the features that do not depend on purchases, and so are the same for every shift."""
    return with_outlier_rates(
        with_attribute_combination_counts(with_first_activation(cards))
    )


def feature_matrix(
    encoded_cards: DataFrame,
    transactions: DataFrame,
    dates: DataFrame,
    domain: Domain = DEFAULT_DOMAIN,
) -> DataFrame:
    """Join ``encode_cards``, ``transaction_features`` and ``date_features`` into the matrix.

    A card without purchases keeps its row, with arrays of nulls.
    """
    contrast_inputs = (*families()["amount_profile"], *gap_pivot_aggregates(("day",)))
    element_exprs = {name: FEATURES[name] for name in contrast_inputs}
    packed_dates_df = _pack_families(dates, ["date_features"])
    joined_df = project(
        join_on_card(encoded_cards, packed_dates_df, transactions), ["*"], element_exprs
    )

    derived = TENURE_FEATURES | INTERACTION_FEATURES | CONTRAST_FEATURES
    for family, names in families(domain).items():
        derived[family] = (
            f"coalesce({family}, array_repeat(double(NULL), {len(names)}))"
        )
    columns = (*CARD_FEATURES, *FAMILIES, *FAVOURITE_FEATURES)
    return project(
        joined_df,
        NON_FEATURE_COLUMNS,
        {name: derived.get(name, name) for name in columns},
    )


def fill_missing(matrix: DataFrame, fill_value: float = MISSING_SENTINEL) -> DataFrame:
    """Cast features to double and fill null or non-finite values; other columns are unchanged."""
    fill_exprs = {
        name: fill_non_finite(name, fill_value)
        for name in (*CARD_FEATURES, *FAVOURITE_FEATURES)
    }
    for family in FAMILIES:
        fill_exprs[family] = (
            f"transform({family}, value -> {fill_non_finite('value', fill_value)})"
        )
    return project(
        matrix, [], {name: fill_exprs.get(name, name) for name in matrix.columns}
    )


def unpack_features(matrix: DataFrame, domain: Domain = DEFAULT_DOMAIN) -> DataFrame:
    """Expand the matrix into one named column per feature."""
    return project(matrix, NON_FEATURE_COLUMNS, features(domain))


def raw_vector_expr(extras: Sequence[str] = ()) -> str:
    """Return SQL for a row's features followed by ``extras``, as one array of nullable doubles."""
    arrays = [
        double_array(CARD_FEATURES),
        *FAMILIES,
        double_array([*FAVOURITE_FEATURES, *extras]),
    ]
    return f"concat({', '.join(arrays)})"


def model_vector_expr(extras: Sequence[str] = (), element_type: str = "double") -> str:
    """Return SQL for ``raw_vector_expr`` as an array of finite ``element_type`` values."""
    return f"transform({raw_vector_expr(extras)}, value -> {element_type}({fill_non_finite('value')}))"


def _spending_features(partials: Partials, domain: Domain) -> DataFrame:
    """Compute the nine packed non-merchant feature families per card."""
    summaries = aggregate_families(domain, shifted=bool(partials.shifts))

    def summarize_sums(sums: DataFrame) -> DataFrame:
        centred_df = spending.with_mean_offsets(sums)
        summary_df = summarize(
            centred_df, get_card_keys(sums), Summary.of(summaries.values())
        )
        return categories.add_rare_value_counts(summary_df, sums, domain)

    spending_df = join_on_card(
        partials.per_card("sums", summarize_sums),
        partials.per_card("amounts", recurring_amounts),
    )
    return _pack_families(spending_df, [*summaries, "recurring_amounts"], domain)


def _join_merchant_features(
    spending_df: DataFrame, merchants_df: DataFrame
) -> DataFrame:
    joined_df = join_on_card(
        spending_df, _pack_families(merchants_df, ["merchant_diversity"])
    )
    favourites = [name for name in FAVOURITE_FEATURES if name in merchants_df.columns]
    output_columns = [*get_card_keys(merchants_df), *TRANSACTION_FAMILIES, *favourites]
    return joined_df.select(*output_columns, "favourite_merchant")


def _pack_families(
    df: DataFrame, family_names: Sequence[str], domain: Domain = DEFAULT_DOMAIN
) -> DataFrame:
    """Replace the columns of each given family with a single array column."""
    array_exprs = {
        family: double_array(families(domain)[family]) for family in family_names
    }
    packed_columns = {
        name for family in family_names for name in families(domain)[family]
    }
    return project(
        df, [name for name in df.columns if name not in packed_columns], array_exprs
    )
