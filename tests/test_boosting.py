"""Boosting on binned features matches MLlib's trees, with no vector assembly and few histograms."""

import tracemalloc

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressor

from cardsignal.models import boosting
from cardsignal.models.saved_trees import SavedTrees


def make_synthetic_cards(spark, num_rows, num_partitions):
    """Generate continuous, sparse, discrete and constant features, with a label based on a subset."""
    continuous_sql = ", ".join(f"randn({seed}00)" for seed in range(1, 7))
    features_sql = f"array({continuous_sql}, IF(rand(7) < 0.8, 0, randn(800)), floor(rand(900) * 5), 0D, 3D) AS x"
    features_df = spark.range(num_rows, numPartitions=num_partitions).selectExpr(
        features_sql, "1 + id % 3 AS pairs"
    )
    labelled_df = features_df.selectExpr(
        "*", "x[0] * x[1] + x[6] + x[7] / 4 + randn(1000) AS label"
    )
    return labelled_df.withColumn("features", array_to_vector("x")).localCheckpoint()


def assert_same_trees(estimator, train_df, model_dir):
    actual = boosting.fit_boosted_trees(estimator, train_df, str(model_dir))
    expected = SavedTrees.of(
        train_df.sparkSession, estimator.fit(train_df), str(model_dir)
    )
    for actual_tree, expected_tree in zip(actual.flat(), expected.flat(), strict=True):
        np.testing.assert_allclose(actual_tree, expected_tree, rtol=1e-9, atol=1e-12)
    importances = (
        model.load().featureImportances.toArray() for model in (actual, expected)
    )
    np.testing.assert_allclose(*importances, atol=1e-12)


@pytest.mark.parametrize(
    ("count", "partitions"), [(1, 1), (900, 1), (12_000, 2), (30_000, 3)]
)
def test_regressor_trees_match_mllib(spark, tmp_path, monkeypatch, count, partitions):
    monkeypatch.setattr(boosting, "TASK_CARDS", 10_000)
    monkeypatch.setattr(boosting, "RECENT_TREES", 2)
    estimator = GBTRegressor(maxIter=4, maxDepth=3, minInstancesPerNode=20, seed=5)
    estimator.setParams(
        subsamplingRate=0.7, featureSubsetStrategy="0.6", weightCol="pairs"
    )
    assert_same_trees(
        estimator, make_synthetic_cards(spark, count, partitions), tmp_path
    )


def test_classifier_trees_match_mllib(spark, tmp_path):
    train_df = make_synthetic_cards(spark, 2_000, 2).selectExpr(
        "features", "double(label > 1) AS label"
    )
    estimator = GBTClassifier(maxIter=3, maxDepth=3, minInstancesPerNode=50, seed=-3)
    assert_same_trees(estimator.setSubsamplingRate(0.88), train_df, tmp_path)


def test_fits_on_same_dataframe_reuse_binned_features(spark, tmp_path, monkeypatch):
    train_df = make_synthetic_cards(spark, 500, 1)
    boosting.fit_boosted_trees(
        GBTRegressor(maxIter=1, maxDepth=2, seed=1), train_df, str(tmp_path)
    )
    monkeypatch.delattr(boosting, "_prepare")
    assert_same_trees(GBTRegressor(maxIter=2, maxDepth=4, seed=1), train_df, tmp_path)


def test_deep_tree_shuffles_histograms_for_few_nodes(spark, tmp_path, monkeypatch):
    original_split = boosting._Splitter._split_spread_nodes
    distributed_nodes = []

    def spy_split(splitter, splits, nodes):
        distributed_nodes.extend(nodes)
        return original_split(splitter, splits, nodes)

    monkeypatch.setattr(boosting._Splitter, "_split_spread_nodes", spy_split)
    monkeypatch.setattr(boosting, "TASK_CARDS", 25_000)
    monkeypatch.setattr(boosting, "BLOCK_CARDS", 10_000)
    monkeypatch.setattr(boosting, "PASS_BINS", 2**20 // 24)
    estimator = GBTRegressor(
        maxIter=2, maxDepth=12, minInstancesPerNode=15, seed=1, maxMemoryInMB=1
    )
    estimator.setParams(subsamplingRate=0.9, featureSubsetStrategy="0.8")
    assert_same_trees(estimator, make_synthetic_cards(spark, 50_000, 2), tmp_path)
    assert 2 <= len(distributed_nodes) < 100


def make_binned_cards(num_rows, weighted=False):
    """Return binned data with features from constant to uniform, and boosting params for 32 bins."""
    rng = np.random.default_rng(0)
    use_random_bin = rng.random((60, num_rows)) < np.linspace(0, 1, 60)[:, None]
    bins = np.where(
        use_random_bin,
        rng.integers(32, size=(60, num_rows)),
        np.arange(60)[:, None] % 32,
    )
    weights = 1.0 + np.arange(num_rows) % (3 if weighted else 1)
    params = boosting.BoostingParams(False, 1, 0.1, 3, 10, 1.0, 60, 0, np.full(60, 32))
    return (bins.astype(np.uint8), 5 + rng.normal(size=num_rows), weights), params


@pytest.mark.parametrize("weighted", [False, True])
def test_quantized_histograms_are_smaller_and_retain_tied_best_features(weighted):
    cards, params = make_binned_cards(6_000, weighted)
    duplicated_features = np.tile(np.arange(60), 2)
    histograms = [
        boosting._build_histogram(
            [values[..., n::6] for values in cards], duplicated_features, params
        )
        for n in range(6)
    ]
    sums, _, (best_feature, _), _ = boosting._find_best_split(
        sum(histograms), None, duplicated_features, params
    )
    quantized = [
        boosting._quantize_histogram(histogram, sums, 6, params)
        for histogram in histograms
    ]
    candidates = set(boosting._select_candidate_features(quantized, sums, 6, params))
    assert {best_feature, best_feature + 60} <= candidates and len(candidates) <= 20

    exact = histograms[0][:, :60]
    sizes = [
        len(boosting._compress(x)[0])
        for x in (exact, boosting._quantize_histogram(exact, sums, 6, params))
    ]
    assert sizes[0] > 3 * sizes[1]


def test_splits_match_mllib_with_feature_screening(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_CARDS", 3_000)
    monkeypatch.setattr(boosting, "SCREENED_NODES", 2)
    estimator = GBTRegressor(maxIter=2, maxDepth=3, minInstancesPerNode=20, seed=2)
    estimator.setParams(subsamplingRate=0.8, featureSubsetStrategy="0.7")
    assert_same_trees(estimator, make_synthetic_cards(spark, 6_000, 2), tmp_path)


@pytest.mark.parametrize("count", [300, 5_000])
@pytest.mark.parametrize("weighted", [False, True])
def test_histogram_accumulates_weights_only_when_non_uniform(
    monkeypatch, count, weighted
):
    original_add_terms = boosting._add_terms
    term_counts = set()

    def spy_add_terms(histogram, indices, terms):
        term_counts.add(len(terms))
        original_add_terms(histogram, indices, terms)

    monkeypatch.setattr(boosting, "_add_terms", spy_add_terms)
    (bins, labels, weights), params = make_binned_cards(count, weighted)
    histogram = boosting._build_histogram(
        (bins, labels, weights), np.arange(59), params, is_part=True
    )
    terms = weights, weights * labels, weights * labels * labels, np.ones(count)
    expected = [
        [np.bincount(feature_bins, term, 32) for feature_bins in bins[:59]]
        for term in terms
    ]
    np.testing.assert_allclose(histogram, expected, atol=1e-8)
    assert term_counts == {1 + weighted}


@pytest.mark.parametrize("weighted", [False, True])
def test_node_histograms_are_exact_without_copying_rows(weighted):
    (bins, labels, weights), params = make_binned_cards(50_000, weighted)
    cards = (np.tile(bins, (5, 1)), labels, weights)
    sample_indices = np.flatnonzero(np.arange(50_000) % 9)
    params = params._replace(sizes=np.full(300, 32), node_features=250)
    nodes = {2: (0, None), 3: (1, None)}
    tracemalloc.start()
    histograms = boosting._compute_task_histograms(
        [(0, *cards, sample_indices)], {1: (59, 1)}, nodes, {}, params
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak_bytes < cards[0].nbytes / 2
    for node_id, (seed, _) in nodes.items():
        node_cards = [
            values[..., sample_indices[(bins[59, sample_indices] > 1) == node_id % 2]]
            for values in cards
        ]
        expected = boosting._build_histogram(
            node_cards, params.slots(seed), params, is_part=True
        )
        np.testing.assert_array_equal(histograms[node_id], expected)
