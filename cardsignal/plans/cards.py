"""Card-level jobs: tenure, attribute encodings, labels and cross-validation folds."""

from pyspark.sql import DataFrame, SparkSession

from cardsignal.features.cards import (
    INTERACTION_FEATURES,
    OUTLIER_RATE_COLUMNS,
    TENURE_FEATURES,
    with_first_activation,
    with_outlier_rates,
    with_attribute_combination_counts,
)
from cardsignal.features.dates import activity_bounds
from cardsignal.features.partials import as_single_row_partials
from cardsignal.features.store import FeatureStore
from cardsignal.functions.labels import META_OUTLIER_THRESHOLD, bin_label, outlier_label
from cardsignal.models.baseline import predict_group_means
from cardsignal.operators.folds import (
    FOLD_COUNT,
    FOLD_SEED,
    build_query_groups,
    with_recorded_folds,
)
from cardsignal.operators.joins import join_on_card
from cardsignal.operators.small import collect_distinct_values
from cardsignal.operators.wide import project
from cardsignal.schemas import ATTRIBUTES, CARD_KEY
from cardsignal.session import cut_lineage
from cardsignal.sources.tables import Tables


def card_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's activation offset, cutoff offset and age at cutoff, all in days."""
    tables = Tables(spark, data_dir)
    return project(
        _with_activity_bounds(with_first_activation(tables.cards), tables),
        CARD_KEY,
        TENURE_FEATURES,
    )


def attribute_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interactions of each card's three attributes with its age and with each other."""
    tables = Tables(spark, data_dir)
    return project(
        _with_activity_bounds(tables.cards, tables), CARD_KEY, INTERACTION_FEATURES
    )


def attribute_count_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-encode each card's attribute combination across train and test cards."""
    encoded = with_attribute_combination_counts(Tables(spark, data_dir).cards)
    return encoded.select(*CARD_KEY, *ATTRIBUTES, "triple_cards")


def target_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive classification labels from the train cards' loyalty scores."""
    labels = {
        "outlier": outlier_label(),
        "meta_outlier": outlier_label(below=META_OUTLIER_THRESHOLD),
        "target_bin": bin_label(),
    }
    return project(
        Tables(spark, data_dir).read("train_cards"), ["card_id", "target"], labels
    )


def outlier_rate_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each attribute as the outlier rate of all train cards with the same value."""
    return with_outlier_rates(Tables(spark, data_dir).cards).select(
        *CARD_KEY, *OUTLIER_RATE_COLUMNS
    )


def out_of_fold_outlier_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute outlier rates excluding each card's recorded fold to prevent target leakage."""
    tables = Tables(spark, data_dir)
    cards = _with_recorded_folds(tables.cards, tables)
    encoded = with_outlier_rates(cards, collect_distinct_values(cards, "fold"))
    return encoded.select(*CARD_KEY, "fold", *OUTLIER_RATE_COLUMNS)


def stratified_folds(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    recompute: bool = False,
    folds: int = FOLD_COUNT,
    seed: int = FOLD_SEED,
) -> DataFrame:
    """Assign train cards to shuffled folds stratified by outlier label, and store them for reuse."""
    return FeatureStore(spark, data_dir, workspace, recompute).folds(folds, seed)


def ranking_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build ranking query groups for the training and validation cards of each recorded fold."""
    tables = Tables(spark, data_dir)
    train = tables.train.select(*CARD_KEY)
    cards = _with_recorded_folds(train, tables).filter("fold IS NOT NULL")
    return build_query_groups(cards, collect_distinct_values(cards, "fold"))


def out_of_fold_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate baseline predictions from a group-mean model on the recorded folds."""
    tables = Tables(spark, data_dir)
    return predict_group_means(_with_recorded_folds(tables.cards, tables))


def _with_activity_bounds(cards: DataFrame, tables: Tables) -> DataFrame:
    return join_on_card(cards, activity_bounds(as_single_row_partials(tables.history)))


def _with_recorded_folds(cards: DataFrame, tables: Tables) -> DataFrame:
    """Add recorded folds, truncating lineage to avoid rescanning the far larger prediction table."""
    return cut_lineage(with_recorded_folds(cards, tables.read("oof_predictions")))
