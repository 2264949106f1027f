"""Jobs that compute per-card spending features, one feature family per job.

Unless noted otherwise, each job returns one row per card with a purchase in either transaction
table, and includes declined and duplicate purchases.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsignal.evaluation.distributions import quantile_bin_edges
from cardsignal.features import categories, merchants, recurring, spending
from cardsignal.features.dates import gaps_per_card
from cardsignal.features.matrix import CONTRAST_FEATURES
from cardsignal.features.partials import as_single_row_partials
from cardsignal.functions.money import cents_to_decimal
from cardsignal.operators.joins import join_on_card
from cardsignal.operators.wide import Summary, aggregate, project, summarize
from cardsignal.sources.tables import Tables


def amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, mean, min, max, stddev and skewness of amounts per card and segment."""
    return _summarize_per_card(spark, data_dir, spending.amount_profile())


def monthly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's purchase count, spend and mean amount for each of 16 months."""
    return _summarize_per_card(spark, data_dir, spending.monthly_profile())


def trailing_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's spend and active months in nine trailing windows, and its latest trend."""
    return _summarize_per_card(spark, data_dir, spending.trailing_spend())


def decline_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's decline count and decline rate, by month and overall."""
    return _summarize_per_card(spark, data_dir, spending.decline_profile())


def installment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and amount of each card's instalment purchases."""
    return _summarize_per_card(spark, data_dir, spending.installment_profile())


def category_count_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each common category value's share of purchases, per card and segment."""
    return _summarize_per_card(spark, data_dir, categories.category_count_share())


def category_amount_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each common category value's share of spend, per card and segment."""
    return _summarize_per_card(spark, data_dir, categories.category_amount_share())


def category_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct values of each category per card and segment; unknown counts as one value."""
    log = _load_purchases(spark, data_dir)
    common_counts = summarize(log, ["card_id"], categories.common_value_counts())
    return categories.add_rare_value_counts(common_counts, log)


def recurring_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each card's three most frequent amounts over five lookback windows."""
    log = _load_purchases(spark, data_dir)
    return join_on_card(
        log.select("card_id").distinct(), recurring.recurring_amounts(log)
    )


def merchant_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact distinct counts of merchants, merchant categories and subsectors per card."""
    profile = merchants.merchant_profile(_load_purchases(spark, data_dir))
    return profile.select("card_id", *merchants.DIVERSITY_COLUMNS)


def approx_merchant_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ``merchant_diversity`` with bounded-size sketches in a single shuffle."""
    return merchants.approx_diversity(Tables(spark, data_dir).log)


def favourite_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each card's most used merchant, category and subsector, and the merchant's popularity."""
    profile = merchants.merchant_profile(_load_purchases(spark, data_dir))
    return merchants.with_favourite_popularity(
        profile.select("card_id", *merchants.FAVOURITE_COLUMNS)
    )


def segment_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each card's new and history segments by count, spend, amount and purchase interval."""
    log = _load_purchases(spark, data_dir)
    amount_stats = summarize(log, ["card_id"], spending.amount_profile())
    return project(
        join_on_card(amount_stats, gaps_per_card(log, ("day",))),
        ["card_id"],
        CONTRAST_FEATURES,
    )


def approx_feature_bins(
    spark: SparkSession, data_dir: str, bands: int = 10
) -> DataFrame:
    """Estimate equal-frequency bin edges for four historical spending features."""
    scaled_aggs = {
        "his_count": "count(*) * 100",
        "his_amount_sum": "sum(cents)",
        "his_amount_min": "min(cents)",
        "his_amount_max": "max(cents)",
    }
    per_card = aggregate(Tables(spark, data_dir).history, ["card_id"], scaled_aggs)
    edges = quantile_bin_edges(
        per_card.unpivot([], list(scaled_aggs), "feature", "value"), bands
    )
    return edges.selectExpr(
        "feature", "edge_no", "cards", f"{cents_to_decimal('edge')} AS edge"
    )


def _summarize_per_card(
    spark: SparkSession, data_dir: str, summary: Summary
) -> DataFrame:
    return summarize(_load_purchases(spark, data_dir), ["card_id"], summary)


def _load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return as_single_row_partials(Tables(spark, data_dir).log)
