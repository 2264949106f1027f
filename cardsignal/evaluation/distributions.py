"""Distributions of per-card features: quantiles and train/test drift."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsignal.functions.conditional import count_where
from cardsignal.operators.ordering import (
    RANGE_ID,
    partition_by_range,
    sum_preceding_ranges,
)
from cardsignal.operators.small import create_small_df
from cardsignal.operators.wide import aggregate

# Approximate bin edges have a relative rank error of at most 1 / BIN_EDGE_ACCURACY.
BIN_EDGE_ACCURACY = 1_000

SPLIT_COUNTS = {"train": count_where("is_train"), "test": count_where("NOT is_train")}


def walk_rows(measured: DataFrame, train_cards: int, test_cards: int) -> DataFrame:
    """Compute partial aggregates for ``compute_drift`` per feature and value range.

    Uses one row per distinct feature value.
    """
    values = measured.selectExpr("is_train", "posexplode(values) AS (slot, value)")
    deltas = aggregate(values, ["slot", "value"], SPLIT_COUNTS).selectExpr(
        "*", f"train * {test_cards}D - test * {train_cards}D AS step"
    )

    cdf_diff = F.sum("step").over(Window.partitionBy("slot", RANGE_ID).orderBy("value"))
    range_aggs = {
        "move": "sum(step)",
        "peak": "max(walk)",
        "trough": "min(walk)",
        "train_sum": "sum(value * train)",
        "test_sum": "sum(value * test)",
    }
    cumulative = partition_by_range(deltas, ["slot"], ["value"]).withColumn(
        "walk", cdf_diff
    )
    return aggregate(cumulative, ["slot", RANGE_ID], range_aggs)


def compute_drift(
    measured: DataFrame,
    features: Sequence[str],
    compute_partials: Callable[[DataFrame, int, int], DataFrame] = walk_rows,
) -> DataFrame:
    """Compute each feature's train and test means and exact Kolmogorov-Smirnov (KS) distance.

    ``measured`` has one row per card, with ``is_train`` and an array of feature ``values``. A
    running sum over a feature's sorted values adds the test set size for each train card and
    subtracts the train set size for each test card. This is the scaled difference between the
    empirical CDFs, and its normalized maximum absolute value is the KS distance. Each value range
    reports its local extrema and net change, and is then offset by the preceding ranges.
    """
    sizes = aggregate(measured, [], SPLIT_COUNTS).first()
    partials = compute_partials(measured, sizes.train, sizes.test)

    max_abs_diff = "max(greatest(abs(start + peak), abs(start + trough)))"
    feature_aggs = {
        "train_mean": f"try_divide(sum(train_sum), {sizes.train}D)",
        "test_mean": f"try_divide(sum(test_sum), {sizes.test}D)",
        "max_distance": f"try_divide({max_abs_diff}, {sizes.train * sizes.test}D)",
    }
    with_offsets = partials.withColumn("start", sum_preceding_ranges("move", ["slot"]))
    names = create_small_df(
        measured.sparkSession, enumerate(features), "slot int, feature string"
    )
    return names.join(
        aggregate(with_offsets, ["slot"], feature_aggs), "slot", "left"
    ).drop("slot")


def quantile_bin_edges(values: DataFrame, num_bins: int) -> DataFrame:
    """Compute approximate equal-frequency bin edges of ``value`` for each ``feature``.

    Each edge is an observed value. Also returns the 1-based ``edge_no`` and the ``cards`` count.
    """
    quantiles = ", ".join(f"{edge / num_bins}D" for edge in range(1, num_bins))
    aggs = {
        "cards": "count(*)",
        "edges": f"percentile_approx(value, array({quantiles}), {BIN_EDGE_ACCURACY})",
    }
    return (
        aggregate(values, ["feature"], aggs)
        .selectExpr("feature", "cards", "posexplode(edges) AS (position, edge)")
        .selectExpr("feature", "position + 1 AS edge_no", "cards", "edge")
    )
