"""Assign cross-validation folds and split them into query groups for ranking models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, when, xxhash64

from cardsignal.operators.ordering import with_even_groups, with_position

FOLD_COUNT = 5
FOLD_SEED = 42

# Number of query groups per fold in a ranker's training and validation sets.
TRAIN_GROUPS = 40
VALID_GROUPS = 10


def assign_stratified_folds(
    cards: DataFrame, stratify_col: str, folds: int = FOLD_COUNT, seed: int = FOLD_SEED
) -> DataFrame:
    """Randomly assign cards to folds whose sizes differ by at most 1 within each stratum.

    Cards are ordered by a seeded hash of ``card_id``, so the assignment is deterministic for the
    same cards and seed, regardless of input order or partitioning.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least 2 folds, not {folds}.")
    hashed = cards.select(
        "card_id", stratify_col, xxhash64(lit(seed), "card_id").alias("lot")
    )
    return with_position(hashed, [stratify_col], ["lot", "card_id"]).selectExpr(
        "card_id", stratify_col, f"int(position % {folds}) AS fold"
    )


def with_recorded_folds(cards: DataFrame, oof_predictions: DataFrame) -> DataFrame:
    """Add each train card's lowest validation ``fold`` from earlier runs, or null if none."""
    recorded_folds = oof_predictions.groupBy("card_id").agg(F.min("fold").alias("fold"))
    return with_folds(cards, recorded_folds)


def with_folds(cards: DataFrame, folds: DataFrame) -> DataFrame:
    """Add ``fold`` to train cards. Test cards get null even if a train card has the same ID."""
    joined = cards.join(folds.select("card_id", "fold"), "card_id", "left")
    return joined.withColumn("fold", expr("IF(is_train, fold, NULL)"))


def with_query_groups(
    cards: DataFrame, folds: DataFrame, num_folds: int, num_partitions: int
) -> DataFrame:
    """Add a ``groups`` array with each train card's query group ID for every fold.

    ``cards`` is not shuffled again if already partitioned by ``card_id`` into ``num_partitions``.
    """
    group_ids = [
        F.max(when(col("fold") == fold, col("group_no"))) for fold in range(num_folds)
    ]
    grouped = (
        build_query_groups(folds, range(num_folds))
        .repartition(num_partitions, "card_id")
        .groupBy("card_id")
    )
    return cards.join(grouped.agg(array(*group_ids).alias("groups")), "card_id", "left")


def build_query_groups(
    cards: DataFrame,
    folds: Sequence[int],
    train_groups: int = TRAIN_GROUPS,
    valid_groups: int = VALID_GROUPS,
) -> DataFrame:
    """Split each fold's training and validation sets into near-equal groups by ``card_id``."""
    fold_splits = cards.select(
        "card_id",
        col("fold").alias("own_fold"),
        explode(lit(list(folds)).cast("array<int>")).alias("fold"),
    ).selectExpr("fold", "card_id", "IF(own_fold = fold, 'valid', 'train') AS side")
    positioned = with_position(fold_splits, ["fold", "side"], ["card_id"])
    return with_even_groups(
        positioned, f"IF(side = 'valid', {valid_groups}, {train_groups})"
    )
