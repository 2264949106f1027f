"""Test node tables, blockwise scoring and batched forests against reference implementations."""

import gc
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor, RandomForestRegressionModel

from cardsignal.evaluation.metrics import grouped_ndcg
from cardsignal.models import learners, running_scores
from cardsignal.models.batched_forest import BatchedForest
from cardsignal.models.learners import Boosting, DeepForest
from cardsignal.models.running_scores import RunningScores
from cardsignal.models.saved_trees import SavedTrees
from cardsignal.models.tasks import LOYALTY, OUTLIER, OUTLIER_RANK
from cardsignal.operators.small import create_small_df
from tests import brute_force

CARD_SCHEMA = (
    "card_id string, is_train boolean, group_no int, label double, x array<double>"
)


@pytest.fixture(scope="module")
def sides(spark):
    """Return synthetic training and validation DataFrames with a binary label."""
    rng = np.random.default_rng(0)
    features = rng.normal(size=(400, 4))
    labels = features[:, 0] * features[:, 1] + rng.normal(size=400) / 2 > 0.4
    rows = [
        (f"{n:03d}", True, n // 20, float(labels[n]), features[n]) for n in range(400)
    ]
    return [
        create_small_df(spark, split_rows, CARD_SCHEMA)
        .coalesce(1)
        .withColumn("features", array_to_vector("x"))
        for split_rows in (rows[:300], rows[300:])
    ]


@pytest.fixture(scope="module")
def booster(spark, sides, tmp_path_factory):
    model = GBTRegressor(maxIter=7, maxDepth=3, seed=1).fit(sides[0])
    return SavedTrees.of(spark, model, str(tmp_path_factory.mktemp("booster")))


def mllib_tree_predictions(model, cards_df):
    """Return MLlib's per-tree predictions as an array with one row per tree."""
    return np.array(
        [tree.transform(cards_df).toPandas().prediction for tree in model.trees]
    )


def test_node_table_matches_preorder_traversal(booster):
    def traverse(node):
        if node.subtreeDepth() == 0:
            return [(None, None, node.prediction())]
        split = (node.split().featureIndex(), node.split().threshold(), None)
        return [split, *traverse(node.leftChild()), *traverse(node.rightChild())]

    model = booster.load()
    expected = [
        (tree_index, feature_index, threshold, value and weight * value)
        for tree_index, (tree, weight) in enumerate(zip(model.trees, model.treeWeights))
        for feature_index, threshold, value in traverse(tree._java_obj.rootNode())
    ]
    nodes_df = booster.nodes().orderBy("tree", "node")
    assert (
        nodes_df.select("tree", "slot", "threshold", "leaf_value").collect() == expected
    )


@pytest.mark.parametrize(
    "task", [LOYALTY, OUTLIER, OUTLIER_RANK], ids=lambda task: task.metric
)
def test_blockwise_scores_match_staged_prediction_scores(
    booster, sides, tmp_path, task
):
    scorer = RunningScores(sides[1], task)
    for block in booster.blocks(0, 3, str(tmp_path)):
        scorer.add(block)

    model = booster.load()
    valid_pdf = sides[1].toPandas()
    margins = np.cumsum(
        mllib_tree_predictions(model, sides[1]).T * model.treeWeights, axis=1
    ).T
    metric_fn = getattr(brute_force, task.metric)
    metric_args = [5] if task.ranks else []
    assert scorer.scores == pytest.approx(
        [metric_fn(valid_pdf.label, m, *metric_args) for m in margins]
    )


def test_rounds_are_scored_once_up_to_early_stopping_block(sides, monkeypatch):
    original_add, block_sizes = RunningScores.add, []

    def spy_add(scorer, block):
        block_sizes.append(block.count)
        original_add(scorer, block)

    learner = Boosting(60, 0.6, 2, 5, 1.0, 1.0, patience=3)
    expected = replace(learner, opening_rounds=30).fit(*sides, OUTLIER, 0).curve
    monkeypatch.setattr(RunningScores, "add", spy_add)
    monkeypatch.setattr(learners, "BLOCK_TREES", 4)
    curve = replace(learner, opening_rounds=3).fit(*sides, OUTLIER, 0).curve
    assert (curve.valid, curve.best_round) == (
        pytest.approx(expected.valid),
        expected.best_round,
    )
    assert len(block_sizes) > 2 and max(block_sizes) <= 4
    assert sum(block_sizes[:-1]) < len(curve.valid) <= sum(block_sizes)


def test_features_are_checkpointed_only_while_rounds_remain(sides, monkeypatch):
    original_cut_lineage = running_scores.cut_lineage
    has_features = []

    def spy_cut_lineage(df):
        has_features.append("features" in df.columns)
        return original_cut_lineage(df)

    monkeypatch.setattr(running_scores, "cut_lineage", spy_cut_lineage)
    monkeypatch.setattr(learners, "BLOCK_TREES", 2)
    Boosting(3, 0.5, 2, 5, 1.0, 1.0, patience=3).fit(*sides, LOYALTY, 0)
    assert has_features == [True, False] * 2


def test_scoring_restarts_when_longer_fit_changes_trees(sides, monkeypatch):
    original_estimator = Boosting._estimator
    monkeypatch.setattr(
        Boosting,
        "_estimator",
        lambda *args: original_estimator(*args[:3], seed=args[2]),
    )
    learner = Boosting(4, 0.5, 2, 5, 0.5, 0.5, patience=4, opening_rounds=2)
    restarted_curve = learner.fit(*sides, OUTLIER, 0).curve
    assert (
        restarted_curve
        == replace(learner, opening_rounds=4).fit(*sides, OUTLIER, 0).curve
    )


def test_batched_forest_matches_mean_of_deep_trees(spark, sides, tmp_path, monkeypatch):
    def count_forests_in_memory():
        gc.collect()
        return sum(type(obj) is RandomForestRegressionModel for obj in gc.get_objects())

    original_estimator = DeepForest._estimator
    forest_counts = []

    def spy_estimator(*args):
        forest_counts.append(count_forests_in_memory())
        return original_estimator(*args)

    monkeypatch.setattr(DeepForest, "_estimator", spy_estimator)
    train_df, valid_df = (
        df.withColumn("label", df.label + df.x[2] ** 3 % 1) for df in sides
    )
    fitted = DeepForest(trees=5, batch_nodes=1_200).fit(train_df, valid_df, LOYALTY, 0)
    assert [batch.count for batch in fitted.pipeline.batches] == [2, 2, 1]
    assert forest_counts == [count_forests_in_memory()] * 3

    models = [batch.load() for batch in fitted.pipeline.batches]
    trees = [tree for model in models for tree in model.trees]
    assert min(tree.depth for tree in trees) > 8
    tree_predictions = np.concatenate(
        [mllib_tree_predictions(model, valid_df) for model in models]
    )
    assert len(np.unique(tree_predictions, axis=0)) == 5
    labels = valid_df.toPandas().label
    rmses = [
        brute_force.rmse(labels, tree_predictions[:size].mean(axis=0))
        for size in range(1, 6)
    ]
    assert fitted.size_scores == pytest.approx(rmses)
    mean_importances = np.mean(
        [tree.featureImportances.toArray() for tree in trees], axis=0
    )
    assert fitted.importances == pytest.approx(mean_importances)

    fitted.pipeline.first(3, str(tmp_path)).save(str(tmp_path / "three"))
    truncated_forest = BatchedForest.load(spark, str(tmp_path / "three"))
    predicted = (
        truncated_forest.outputs(valid_df, LOYALTY, "means")
        .orderBy("card_id")
        .collect()
    )
    assert [row.means[0] for row in predicted] == pytest.approx(
        tree_predictions[:3].mean(axis=0)
    )
    assert truncated_forest.leaves() == sum(
        (tree.numNodes + 1) // 2 for tree in trees[:3]
    )


def test_batch_size_shrinks_as_rows_grow_and_oversized_tree_raises():
    forest = DeepForest(trees=3_000)
    assert list(map(forest.batch_trees, [0, 1_000, 100_000, 500_000])) == [64, 64, 5, 1]
    assert replace(forest, leaf_rows=1_000).batch_trees(10**8) == 5
    with pytest.raises(ValueError, match="leaf_rows"):
        forest.batch_trees(10**8)


def test_candidate_filter_preserves_ndcg(spark):
    def compute_ndcg_by_tree(df):
        staged_df = df.selectExpr("*", "posexplode(margins) AS (tree, prediction)")
        return dict(grouped_ndcg(staged_df, ["tree"]).select("tree", "ndcg").collect())

    cards_df = spark.range(6_000, numPartitions=2).selectExpr(
        "string(hash(id)) AS card_id",
        "int(id % 7) AS group_no",
        "double(id % 11 = 0 AND id % 7 > 0) AS label",
        "array(0D, double(-(id % 22)), double(id % 3), sin(id)) AS margins",
    )
    candidates_df = running_scores.filter_ndcg_candidates(cards_df)
    assert candidates_df.count() < 800 and compute_ndcg_by_tree(
        candidates_df
    ) == pytest.approx(compute_ndcg_by_tree(cards_df), abs=1e-12)
