"""Merchant features per card: distinct counts and most frequent values."""

from pyspark.sql import DataFrame

from cardsignal.functions.conditional import only_if
from cardsignal.operators.joins import get_card_keys, join_hot_keys
from cardsignal.operators.wide import aggregate, value_counts

DIVERSITY_COLUMNS = {
    "distinct_merchants": "merchant_id",
    "distinct_merchant_categories": "merchant_category_id",
    "distinct_subsectors": "subsector_id",
}
FAVOURITE_COLUMNS = {
    "favourite_merchant": "merchant_id",
    "favourite_merchant_category": "merchant_category_id",
    "favourite_subsector": "subsector_id",
}

POPULARITY_COLUMN = "favourite_merchant_cards"

# A sketch has up to 2 ** HLL_PRECISION registers: about 2 KB, for a standard error of 1.6%.
HLL_PRECISION = 12


def merchant_profile(visits: DataFrame) -> DataFrame:
    """Compute the exact ``DIVERSITY_COLUMNS`` counts and the ``FAVOURITE_COLUMNS`` per card.

    Visits are first counted per card and value, which distributes a hot card across all tasks.
    Each resulting row populates one of the three columns, so the profile needs only fixed-size
    aggregates. Ties for a favourite go to the smallest value.
    """
    counts_df = value_counts(
        visits, get_card_keys(visits), list(DIVERSITY_COLUMNS.values())
    )
    aggregates = {
        name: f"count({column})" for name, column in DIVERSITY_COLUMNS.items()
    }
    for name, column in FAVOURITE_COLUMNS.items():
        sort_key = only_if(f"{column} IS NOT NULL", f"struct(-count, {column})")
        aggregates[name] = f"min({sort_key}).{column}"
    return aggregate(counts_df, get_card_keys(visits), aggregates)


def compute_merchant_popularity(profile_df: DataFrame) -> DataFrame:
    """Count, for each merchant, the cards that have it as their favourite."""
    # Reference every column so both uses of the profile share a plan and Spark computes it once.
    return aggregate(
        profile_df,
        _popularity_keys(profile_df),
        {POPULARITY_COLUMN: f"count({', '.join(profile_df.columns)})"},
    )


def with_favourite_popularity(
    profile_df: DataFrame, popularity_df: DataFrame | None = None
) -> DataFrame:
    """Add each card's favourite merchant popularity, computed from these cards if not given."""
    popularity_df = (
        compute_merchant_popularity(profile_df)
        if popularity_df is None
        else popularity_df
    )
    return join_hot_keys(
        profile_df,
        popularity_df,
        _popularity_keys(popularity_df),
        weight=POPULARITY_COLUMN,
    )


def approx_diversity(log: DataFrame) -> DataFrame:
    """Compute per-card ``purchases`` and HyperLogLog diversity estimates in a single shuffle."""
    estimates = {
        name: f"hll_sketch_estimate(hll_sketch_agg(xxhash64({column}), {HLL_PRECISION}))"
        for name, column in DIVERSITY_COLUMNS.items()
    }
    return aggregate(log, ["card_id"], {"purchases": "count(*)", **estimates})


def _popularity_keys(df: DataFrame) -> list[str]:
    return [name for name in ("favourite_merchant", "shift") if name in df.columns]
