"""Evaluation metrics, computed per group from ``label`` and ``prediction`` columns."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from cardsignal.functions.conditional import count_where, only_if
from cardsignal.operators.folds import VALID_GROUPS
from cardsignal.operators.ordering import (
    RANGE_ID,
    partition_by_range,
    top_n_per_group,
    sum_preceding_ranges,
    with_even_groups,
    with_position,
)
from cardsignal.operators.wide import aggregate

NDCG_DEPTH = 5

# Approximate AUC summarizes each class with QUANTILES score quantiles, computed with a rank error
# of 1 / QUANTILE_ACCURACY. The AUC error is at most 1 / QUANTILES + 2 / QUANTILE_ACCURACY = 0.002.
QUANTILES = 1_000
QUANTILE_ACCURACY = 2_000

CLASS_COUNTS = {
    "positives": count_where("label = 1"),
    "negatives": count_where("label = 0"),
}


def rmse(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the root mean squared error (``rmse``) and number of ``cards`` per group."""
    error = "(label - prediction)"
    return aggregate(
        scored, by, {"cards": "count(*)", "rmse": f"sqrt(avg({error} * {error}))"}
    )


def roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``cards``, ``positives`` and the exact ``auc`` (null if a class is absent) per group.

    AUC is the fraction of concordant positive-negative pairs, with ties counting as half. To avoid
    materializing the pairs, the negatives below each distinct score are counted, first within its
    range partition and then across partitions.
    """
    scores = partition_by_range(
        aggregate(scored, [*by, "prediction"], CLASS_COUNTS), by, ["prediction"]
    )
    partials = _count_concordant_pairs(scores, [*by, RANGE_ID])
    aggs = {
        "cards": "sum(positives + negatives)",
        "positives": "sum(positives)",
        "auc": _auc_expr("sum(wins + double(positives) * lower)"),
    }
    return aggregate(
        partials.withColumn("lower", sum_preceding_ranges("negatives", by)), by, aggs
    )


def approx_roc_auc(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ``roc_auc`` with fixed-size sketches instead of a sort. Counts are exact."""
    quantiles = (
        f"array({', '.join(f'{(i + 0.5) / QUANTILES}D' for i in range(QUANTILES))})"
    )
    aggs = {"cards": "count(*)", "all_positives": CLASS_COUNTS["positives"]}
    for label in (0, 1):
        class_score = only_if(f"label = {label}", "prediction")
        aggs[f"class_{label}"] = (
            f"percentile_approx({class_score}, {quantiles}, {QUANTILE_ACCURACY})"
        )

    keys = [*by, "cards", "all_positives"]
    quantile_scores = (
        aggregate(scored, by, aggs)
        .selectExpr(*keys, "stack(2, 0, class_0, 1, class_1) AS (label, scores)")
        .selectExpr(*keys, "label", "explode(scores) AS prediction")
    )
    pair_counts = _count_concordant_pairs(
        aggregate(quantile_scores, [*keys, "prediction"], CLASS_COUNTS), keys
    )
    return aggregate(
        pair_counts, keys, {"auc": _auc_expr("sum(wins)")}
    ).withColumnRenamed("all_positives", "positives")


def ndcg(
    scored: DataFrame,
    by: Sequence[str],
    groups: int = VALID_GROUPS,
    depth: int = NDCG_DEPTH,
) -> DataFrame:
    """Compute each group's mean ``ndcg`` at ``depth`` over its ``group_count`` query groups.

    Query groups are contiguous ``card_id`` ranges of near-equal size. Tied predictions are ordered
    by ``card_id``, and a query group without positives scores 1.
    """
    cards = scored.select(*by, "card_id", "label", "prediction")
    return grouped_ndcg(
        with_even_groups(with_position(cards, by, ["card_id"]), groups), by, depth
    )


def grouped_ndcg(
    grouped: DataFrame, by: Sequence[str], depth: int = NDCG_DEPTH
) -> DataFrame:
    """Compute ``ndcg`` using an existing ``group_no``. Only each group's top cards are shuffled."""
    query_keys = [*by, "group_no"]
    top_cards = top_n_per_group(
        grouped, query_keys, [desc("prediction"), "card_id"], depth
    )
    dcg = aggregate(top_cards, query_keys, {"gain": "sum(label / log2(place + 1))"})
    positives = aggregate(
        grouped, query_keys, {"found": f"int(least(sum(label), {depth}))"}
    )

    ideal_gains = accumulate(1 / math.log2(rank + 1) for rank in range(1, depth + 1))
    idcg = f"element_at(array({', '.join(f'{gain}D' for gain in ideal_gains)}), found)"
    aggs = {
        "group_count": "int(count(*))",
        "ndcg": f"avg(IF(found = 0, 1D, gain / {idcg}))",
    }
    return aggregate(dcg.join(positives, query_keys), by, aggs)


def _count_concordant_pairs(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate distinct scores into class counts and concordant pairs (``wins``) per group."""
    cumulative_negatives = F.sum("negatives").over(
        Window.partitionBy(*by).orderBy("prediction")
    )
    aggs = {
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "wins": "sum(positives * (up_to_here - negatives / 2))",
    }
    return aggregate(scores.withColumn("up_to_here", cumulative_negatives), by, aggs)


def _auc_expr(concordant_pairs: str) -> str:
    return f"try_divide({concordant_pairs}, double(sum(positives)) * sum(negatives))"
