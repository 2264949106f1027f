"""Features that are generated for each lag or category value in a domain."""

from pyspark.sql import DataFrame

from cardsignal.features.categories import get_categories
from cardsignal.features.domain import Domain, literal, column_suffix
from cardsignal.features.matrix import aggregate_families
from cardsignal.functions.purchases import SEGMENTS, lag_suffix
from cardsignal.operators.wide import Summary, project, summarize

FAMILIES = (
    "monthly_profile",
    "decline_profile",
    "category_count_share",
    "category_amount_share",
)
COUNT_SERIES = ("month_count", "declines")


def series_feature_names(domain: Domain) -> dict[str, list[str]]:
    """Return the feature names of each series, in domain order."""
    months, history = (
        list(map(lag_suffix, lags)) for lags in (domain.lags, domain.history_lags)
    )
    values = [
        f"{category.prefix}_{column_suffix(v)}"
        for category in get_categories(domain)
        for v in category.values
    ]
    series_suffixes = {
        **{f"month_{statistic}": months for statistic in ("count", "sum", "mean")},
        **dict.fromkeys(("declines", "decline_rate"), history),
        **{
            f"{segment}_{measure}_share": values
            for measure in ("row", "spend")
            for segment in SEGMENTS
        },
    }
    return {
        name: [f"{name}_{suffix}" for suffix in suffixes]
        for name, suffixes in series_suffixes.items()
    }


def domain_features(sums: DataFrame, domain: Domain) -> DataFrame:
    """Compute all series features per card, named as in the domain's feature matrix."""
    summaries = aggregate_families(domain)
    # Shuffle before aggregating: a card has few partial sums regardless of its purchase count,
    # and those rows are narrower than the aggregated ones.
    summary_df = summarize(
        sums.repartition("card_id"),
        ["card_id"],
        Summary.of(summaries[name] for name in FAMILIES),
    )
    return summary_df.select("card_id", *_flat_feature_names(domain))


def pack_series(df: DataFrame, domain: Domain) -> DataFrame:
    """Pack the feature columns into one array per series, and add the domain's lags and values."""
    arrays = {
        "lags": (map(str, domain.lags), "int"),
        "category_values": (map(literal, domain.category_values), "string"),
    }
    for name, features in series_feature_names(domain).items():
        arrays[name] = (features, "bigint" if name in COUNT_SERIES else "double")
    array_exprs = {
        name: f"CAST(array({', '.join(elements)}) AS array<{element_type}>)"
        for name, (elements, element_type) in arrays.items()
    }
    packed_columns = set(_flat_feature_names(domain))
    return project(
        df, [name for name in df.columns if name not in packed_columns], array_exprs
    )


def _flat_feature_names(domain: Domain) -> list[str]:
    return [
        name for features in series_feature_names(domain).values() for name in features
    ]
