"""Deep regression trees choose the best split at every node, in top levels and subtrees alike."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from cardsignal.models import deep_trees
from cardsignal.models.deep_trees import BinnedCards
from cardsignal.models.learners import DeepForest
from cardsignal.operators.small import create_small_df

CARD_SCHEMA = "card_id string, is_train boolean, label double, x array<double>"


@pytest.mark.parametrize(
    ("subtree_cards", "depth", "leaf_rows"), [(1_000, 30, 1), (120, 30, 3), (1, 1, 1)]
)
def test_every_node_has_best_split(spark, monkeypatch, subtree_cards, depth, leaf_rows):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(300, 4)).round(1)
    labels = (
        features[:, 0] + features[:, 1] * features[:, 2] + rng.normal(size=300)
    ).round()
    rows = [(f"{n:03d}", True, labels[n], features[n]) for n in range(300)]
    train_df = (
        create_small_df(spark, rows, CARD_SCHEMA)
        .coalesce(2)
        .withColumn("features", array_to_vector("x"))
    )
    row_hashes = np.array(
        train_df.selectExpr("xxhash64(card_id, is_train)").collect()
    ).ravel()

    monkeypatch.setattr(deep_trees, "SUBTREE_CARDS", subtree_cards)
    binned = BinnedCards.of(train_df, 8, depth, leaf_rows)
    top_trees = binned.crowns([1, 2])
    with binned.nodes(top_trees) as nodes_df:
        nodes = {(row.tree, row.node): row for row in nodes_df.collect()}

    def compute_gain(indices, feature_idx, threshold):
        is_left = features[indices, feature_idx] <= threshold
        sides = [labels[indices[is_left]], labels[indices[~is_left]]]
        if min(map(len, sides)) < leaf_rows:
            return 0
        return labels[indices].var() - sum(
            side.var() * len(side) for side in sides
        ) / len(indices)

    def check_subtree(tree_id, node_id, indices, level):
        node = nodes.pop((tree_id, node_id))
        expected = (len(indices), labels[indices].mean(), labels[indices].var())
        assert (node.cards, node.mean, node.variance) == pytest.approx(expected)
        best_gain = max(
            compute_gain(indices, i, threshold)
            for i in range(4)
            for threshold in binned.thresholds[i]
        )
        if node.slot is None:
            assert level == depth or best_gain < 1e-9
            return
        assert (
            node.gain
            == pytest.approx(best_gain)
            == compute_gain(indices, node.slot, node.threshold)
        )
        is_left = features[indices, node.slot] <= node.threshold
        check_subtree(tree_id, node_id + 1, indices[is_left], level + 1)
        check_subtree(tree_id, node.right_child, indices[~is_left], level + 1)

    for tree_id, top_tree in enumerate(top_trees):
        assert bool(top_tree.nodes) == (subtree_cards < 300)
        bootstrap_indices = np.repeat(
            np.arange(300),
            deep_trees._compute_bootstrap_counts(row_hashes, top_tree.seed),
        )
        assert 160 < len(set(bootstrap_indices)) < 220
        check_subtree(tree_id, 0, bootstrap_indices, 0)
    assert not nodes


def test_regression_forest_trains_one_tree_per_batch_on_large_input():
    assert DeepForest(trees=24).batch_trees(4_000_000) == 1
