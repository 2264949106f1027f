"""Extract the tree nodes of a saved boosting run and compute split-count feature importance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit

from cardsignal.features.cards import OUTLIER_RATE_COLUMNS
from cardsignal.functions.numbers import MISSING_SENTINEL
from cardsignal.models.ensemble import (
    OUTLIER_RATES_NAME,
    FeatureImportance,
    rank_features,
)
from cardsignal.models.saved_trees import BOOSTER_MODEL_TYPES, SavedTrees
from cardsignal.operators.small import collect_small, create_small_df
from cardsignal.operators.wide import project, union_all
from cardsignal.session import map_concurrently
from cardsignal.sources.workspace import Commit

# When features are rounded to float32, the effective threshold on unrounded values is the midpoint
# of the two float32 values around the stored threshold. A float32 has 23 mantissa bits.
FLOAT32_ULP = "pow(2, floor(log2(abs(threshold))) - 23)"
UNROUNDED_THRESHOLD = (
    f"coalesce((floor(threshold / {FLOAT32_ULP}) + 0.5D) * {FLOAT32_ULP}, 0D)"
)


def extract_tree_nodes(commit: Commit) -> DataFrame:
    """Return one row per ``fold``, ``tree`` (1-based) and ``node`` of the saved boosted models.

    Each split references a ``feature`` of the feature matrix. Values at or below its ``threshold``
    go to the child flagged ``is_left``, as do missing values if ``missing_left`` is true. Summing
    ``leaf_value`` over a card's leaves gives its prediction, or half the log-odds for a classifier.
    """
    folds = range(commit.notes["folds"])
    nodes = union_all(
        map_concurrently(
            commit.spark, lambda fold: _read_fold_nodes(commit, fold), folds
        )
    )
    children_expr = "stack(2, left_child, true, right_child, false) AS (node, is_left)"
    edges = nodes.filter("slot IS NOT NULL").selectExpr(
        "fold", "tree", "node AS parent", children_expr
    )

    unrounded_features = (
        OUTLIER_RATE_COLUMNS if OUTLIER_RATES_NAME in commit.tables else ()
    )
    feature_rows = [
        (slot, name, commit.notes["kind"] == "float" and name not in unrounded_features)
        for slot, name in enumerate(commit.notes["features"])
    ]
    features = create_small_df(
        commit.spark, feature_rows, "slot int, feature string, is_rounded boolean"
    )
    columns = {
        "node": "bigint(node)",
        "parent": "bigint(parent)",
        "is_left": "is_left",
        "feature": "feature",
        "threshold": f"IF(is_rounded, {UNROUNDED_THRESHOLD}, threshold)",
        "missing_left": f"{MISSING_SENTINEL}D <= threshold",
        "leaf_value": "leaf_value",
    }
    joined = nodes.join(edges, ["fold", "tree", "node"], "left")
    return project(
        joined.join(broadcast(features), "slot", "left"), ["fold", "tree"], columns
    )


def count_feature_splits(
    nodes: DataFrame, features: Sequence[str], num_folds: int
) -> list[FeatureImportance]:
    """Rank all features by split count in ``extract_tree_nodes`` output; unused ones count as 0."""
    counts_df = nodes.filter("feature IS NOT NULL").groupBy("fold", "feature").count()
    counts = {
        (fold, name): count for fold, name, count in collect_small(counts_df, ["fold"])
    }
    fold_counts = [
        [counts.get((fold, name), 0) for name in features] for fold in range(num_folds)
    ]
    return rank_features(features, fold_counts)


def _read_fold_nodes(commit: Commit, fold: int) -> DataFrame:
    if not commit.notes.get("batched"):
        trees = SavedTrees.in_pipeline(commit.spark, commit.path(f"fold_{fold}"))
        if trees.kind in BOOSTER_MODEL_TYPES:
            return trees.nodes().withColumns(
                {"fold": lit(fold), "tree": col("tree") + 1}
            )
    raise ValueError(f"The models in {commit.folder} are not boosted trees.")
