"""Vectorized traversal of trees stored as flat arrays, for scoring batches of cards."""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Per-node arrays of feature slots, right child indices and values. The value is the threshold for
# a split and the leaf value for a leaf. Leaves have slot -1.
FlatTree = tuple[np.ndarray, np.ndarray, np.ndarray]

# Maps a feature matrix to the model's output for each row.
Scorer = Callable[[np.ndarray], np.ndarray]

# Unused features are pruned from the input when the trees split on at most this many features.
MAX_PRUNED_SLOTS = 100

# Up to this node count, evaluating every split on all rows is faster than tracing each row's path.
SMALL_TREE_MAX_NODES = 31


def features_as_array(df: DataFrame) -> Column:
    """Return the ``features`` column for ``as_matrix``, converting MLlib vectors to arrays."""
    is_vector = isinstance(df.schema["features"].dataType, VectorUDT)
    return vector_to_array("features") if is_vector else col("features")


def select_feature_slots(slots: Sequence[int]) -> Column:
    """Select ``slots`` from ``features``, preserving its ``FeatureLayout.parts`` struct format."""
    slot_template = (
        "coalesce(get(features.rates, {0} - features.slot), features.values[{0}])"
    )
    values_expr = f"array({', '.join(map(slot_template.format, slots))}) AS values"
    empty_rates = "CAST(array() AS array<double>) AS rates"
    return expr(
        f"struct({values_expr}, {empty_rates}, 0 AS slot, features.log_scale AS log_scale)"
    )


def split_slots(trees: Sequence[FlatTree]) -> list[int]:
    """Return the sorted feature slots used by any split, always including slot 0."""
    return np.unique(
        np.concatenate([slots for slots, _, _ in trees]).clip(min=0)
    ).tolist()


def remap_tree_slots(
    trees: Sequence[FlatTree], selected_slots: Sequence[int]
) -> list[FlatTree]:
    """Reindex the trees for input that contains only ``selected_slots``, which must be sorted."""
    return [
        (np.where(slots < 0, -1, np.searchsorted(selected_slots, slots)), *rest)
        for slots, *rest in trees
    ]


def prune_scorer_features(
    scorers: Sequence[Scorer], required_slots: Iterable[int]
) -> tuple[Sequence[Scorer], list[int] | None]:
    """Remap tree scorers to read only the slots they split on plus ``required_slots``.

    Returns the remapped scorers and the selected slots. If any scorer is not tree-based or more
    than ``MAX_PRUNED_SLOTS`` slots are needed, returns the original scorers and None.
    """
    models = [
        scorer.keywords.get("trees")
        for scorer in scorers
        if isinstance(scorer, partial)
    ]
    if len(models) < len(scorers) or not all(models):
        return scorers, None
    slots = sorted(set(required_slots).union(*map(split_slots, models)))
    if len(slots) > MAX_PRUNED_SLOTS:
        return scorers, None
    pairs = zip(scorers, models, strict=True)
    return [
        partial(scorer, trees=remap_tree_slots(trees, slots)) for scorer, trees in pairs
    ], slots


def as_matrix(lists: pa.Array) -> np.ndarray:
    """Convert equal-length lists or ``FeatureLayout.parts`` to matrix rows. Nulls become NaN."""
    if not pa.types.is_struct(lists.type):
        return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)
    matrix = as_matrix(lists.field("values")).astype(float)
    first_row = lists[0].as_py()
    if rates := first_row["rates"]:
        matrix[:, first_row["slot"] : first_row["slot"] + len(rates)] = as_matrix(
            lists.field("rates")
        )
    return log_scaled(matrix) if first_row["log_scale"] else matrix


def iter_matrix_columns(lists: pa.Array) -> Iterator[np.ndarray]:
    """Iterate over the columns of ``as_matrix`` as doubles, copying only one column at a time."""
    if not pa.types.is_struct(lists.type):
        return (column.astype(float) for column in as_matrix(lists).T)
    columns = list(as_matrix(lists.field("values")).T)
    first_row = lists[0].as_py()
    if rates := first_row["rates"]:
        columns[first_row["slot"] : first_row["slot"] + len(rates)] = as_matrix(
            lists.field("rates")
        ).T
    double_columns = (column.astype(float) for column in columns)
    return map(log_scaled, double_columns) if first_row["log_scale"] else double_columns


def log_scaled(values: np.ndarray) -> np.ndarray:
    """Apply a signed log1p transform to compress heavy tails."""
    return np.copysign(np.log1p(np.abs(values)), values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def leaf_values(cards: np.ndarray, trees: Sequence[FlatTree]) -> np.ndarray:
    """Return a matrix of leaf values with one row per card and one column per tree."""
    return np.column_stack([predict_tree(cards, tree) for tree in trees])


def sum_of_trees(
    cards: np.ndarray, trees: Sequence[FlatTree], classifies: bool
) -> np.ndarray:
    """Return a boosted model's predictions. A classifier's leaf values sum to half the log-odds."""
    margins = sum(predict_tree(cards, tree) for tree in trees)
    return 1 / (1 + np.exp(-2 * margins)) if classifies else margins


def mean_of_trees(cards: np.ndarray, trees: Sequence[FlatTree]) -> np.ndarray:
    """Return a random forest regressor's predictions by averaging its trees."""
    return sum_of_trees(cards, trees, classifies=False) / len(trees)


def predict_tree(cards: np.ndarray, tree: FlatTree) -> np.ndarray:
    """Return each card's leaf value. Nodes are in preorder, so the left child is ``node + 1``."""
    slots, right_children, node_values = tree
    if len(slots) <= SMALL_TREE_MAX_NODES:
        current_nodes = np.zeros(len(cards), np.uint8)
        for node in np.flatnonzero(slots >= 0).tolist():
            is_right = ~(cards[:, slots[node]] <= node_values[node : node + 1])
            left_subtree_size = np.uint8(right_children[node] - node - 1)
            current_nodes += (current_nodes == node) * (
                is_right * left_subtree_size + 1
            )
        return node_values.take(current_nodes)
    current_nodes = np.zeros(len(cards), np.int32)
    active_rows = np.arange(len(cards))
    while len(active_rows := active_rows[slots[current_nodes[active_rows]] >= 0]):
        nodes = current_nodes[active_rows]
        is_left = cards[active_rows, slots[nodes]] <= node_values[nodes]
        current_nodes[active_rows] = np.where(is_left, nodes + 1, right_children[nodes])
    return node_values[current_nodes]
