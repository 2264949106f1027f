"""Properties of the learners and of cross-validation."""

import time
from dataclasses import replace
from itertools import product
from random import Random
from threading import BoundedSemaphore

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, expr, lit

from cardsignal.features.cards import outlier_rate_table
from cardsignal.features.store import FeatureStore
from cardsignal.functions.labels import outlier_label
from cardsignal.models import learners
from cardsignal.models.ensemble import FoldEnsemble
from cardsignal.models.experiment import Experiment, load_training_data
from cardsignal.models.inputs import FeatureLayout, TrainingData
from cardsignal.models.presets import FULL_PRESETS, preset
from cardsignal.models.ranker import PairwiseRanker
from cardsignal.models.tasks import LOYALTY, OUTLIER, OUTLIER_RANK, Task
from cardsignal.operators.folds import with_folds
from cardsignal.operators.small import create_small_df
from cardsignal.session import map_concurrently
from tests import brute_force

QUICK_PRESET = preset("boost_a", "quick", trees=3, leaf_rows=50)
GROUPED_CARD_SCHEMA = "n int, group_no int, label double"


@pytest.fixture(scope="module")
def store(spark, sample_data):
    return FeatureStore(spark, sample_data)


@pytest.fixture(scope="module")
def data(store):
    return load_training_data(store, ranks=True)


def cross_validate_matrix(matrix_df):
    """Cross-validate a matrix with assigned folds, using its own targets for target encoding."""
    rates = outlier_rate_table(
        matrix_df.withColumn("outlier", expr(outlier_label())), range(5)
    )
    data = TrainingData.of(matrix_df, FeatureLayout(rates), 5, matrix_df.count())
    predictions_df = FoldEnsemble.fit(data, QUICK_PRESET, LOYALTY, 0).predict(data.rows)
    return predictions_df.toPandas().set_index("card_id").sort_index()


def test_out_of_fold_predictions_have_no_target_leakage(store):
    matrix_df = with_folds(store.matrix(), store.folds())
    perturbed_target = expr("IF(fold = 0, IF(feature_1 = 2, -35D, 9D), target)")
    before = cross_validate_matrix(matrix_df)
    after = cross_validate_matrix(
        matrix_df.withColumn("target", perturbed_target).repartition(5)
    )
    held_out = before.fold == 0
    assert before.prediction[held_out].equals(after.prediction[held_out])
    assert (before.prediction != after.prediction)[~held_out].all()


def test_predictions_on_test_set_average_fold_models(data):
    ensemble = FoldEnsemble.fit(data, QUICK_PRESET, LOYALTY, 0)
    test_df = data.rows.where("NOT is_train")
    fold_predictions = [
        model.pipeline.transform(
            test_df.withColumn("features", data.layout.vector(fold))
        )
        for fold, model in enumerate(ensemble.models)
    ]
    outputs = [
        df.select("prediction").collect()
        for df in [*fold_predictions, ensemble.predict(test_df)]
    ]
    assert np.array(outputs[-1]) == pytest.approx(np.mean(outputs[:-1], axis=0))


def test_random_labels_give_chance_level_auc(store, data):
    random_label_task = Task(
        "coin", "int(xxhash64(card_id, 'coin') > 0)", "auc", classes=2
    )
    result = Experiment("boost_a", QUICK_PRESET, random_label_task).cross_validate(
        store, data
    )
    assert result.scores.mean == pytest.approx(0.5, abs=0.07)


@pytest.mark.parametrize("task", [LOYALTY, OUTLIER], ids=lambda task: task.name)
def test_early_stopping_adds_rounds_until_patience_is_exhausted(
    data, task, monkeypatch
):
    learner = replace(QUICK_PRESET, trees=40, patience=2, step=0.5, depth=2)
    train_df, valid_df = data.split(0, task)
    monkeypatch.setattr(learners, "OPENING_PATIENCES", 1)
    incremental_curve = learner.fit(train_df, valid_df, task, 0).curve
    monkeypatch.setattr(learners, "OPENING_PATIENCES", 20)
    single_fit_curve = learner.fit(train_df, valid_df, task, 0).curve
    assert incremental_curve.best_round == single_fit_curve.best_round > 2
    assert incremental_curve.valid == pytest.approx(single_fit_curve.valid)


@pytest.mark.parametrize(
    "task", [LOYALTY, OUTLIER, OUTLIER_RANK], ids=lambda task: task.name
)
def test_early_stopped_model_matches_model_trained_to_best_round(data, task):
    learner = replace(QUICK_PRESET, trees=40, patience=2, step=1.6, depth=2)
    train_df, valid_df = data.split(0, task)
    early_stopped = learner.fit(train_df, valid_df, task, 0)
    assert early_stopped.curve.best_round < learner.trees
    best_round_learner = replace(
        learner, trees=early_stopped.curve.best_round, patience=None
    )
    baseline = best_round_learner.fit(train_df, valid_df, task, 0)
    assert early_stopped.importances == pytest.approx(baseline.importances)
    actual, expected = (
        np.array(
            model.pipeline.transform(valid_df).select(task.output_array()).collect()
        )
        for model in (early_stopped, baseline)
    )
    assert actual == pytest.approx(expected)


@pytest.mark.parametrize(
    ("losses", "best"),
    [([3], 1), ([3, 3, 3], 1), ([3, 4, 2, 5], 3), ([3, 4, 4, 2], 1), ([4, 3, 2, 1], 4)],
)
def test_best_round_with_patience_of_two(losses, best):
    assert learners.best_round(losses, 2) == best


@pytest.mark.parametrize("model", ["boost_a", "boost_b", "forest", "reg_forest"])
def test_mllib_accepts_full_presets(data, model):
    fitted = replace(FULL_PRESETS[model], trees=2).fit(
        *data.split(0, OUTLIER), OUTLIER, 0
    )
    assert sum(fitted.importances) == pytest.approx(1)


@pytest.mark.parametrize(
    ("model", "size", "expected"),
    [
        ("boost_a", "full", (0.005, 9, 150, 0.88, "0.88")),
        ("boost_b", "full", (0.01, 7, 50, 0.67, "0.76")),
        ("boost_a", "quick", (0.3, 3, 150, 0.88, "0.88")),
        ("boost_b", "quick", (0.25, 2, 50, 0.67, "0.76")),
    ],
)
def test_fitted_boosters_use_preset_hyperparameters(data, model, size, expected):
    [fitted] = (
        preset(model, size, trees=2)
        .fit(*data.split(0, LOYALTY), LOYALTY, 0)
        .pipeline.stages
    )
    param_names = (
        "maxDepth",
        "minInstancesPerNode",
        "subsamplingRate",
        "featureSubsetStrategy",
    )
    assert (
        2 * fitted.getStepSize(),
        *map(fitted.getOrDefault, param_names),
    ) == expected
    assert preset(model) == FULL_PRESETS[model]


def test_predictions_are_independent_of_core_count(store, monkeypatch):
    experiment = Experiment("boost_a", QUICK_PRESET, task_rows=300)
    results = []
    for cores in (2, 64):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        data = experiment.data(store)
        assert data.rows.rdd.getNumPartitions() == 4
        predictions_df = experiment.cross_validate(store, data).predictions
        results.append(dict(predictions_df.select("card_id", "prediction").collect()))
    assert results[0] == pytest.approx(results[1])
    assert "task_rows=300" in experiment.settings


def test_pilot_fold_reduces_total_rounds_without_changing_curves(data, monkeypatch):
    original_estimator = learners.Boosting._estimator
    round_counts = []
    curves = []
    total_rounds = []

    def spy_estimator(learner, task, rounds, seed):
        round_counts.append(rounds)
        return original_estimator(learner, task, rounds, seed)

    monkeypatch.setattr(learners.Boosting, "_estimator", spy_estimator)
    monkeypatch.setattr(learners, "OPENING_PATIENCES", 1)
    learner = replace(QUICK_PRESET, trees=12, patience=3, step=0.1, depth=1)
    for use_pilot_fold in (True, False):
        monkeypatch.setattr(learners.Boosting, "needs_scout", use_pilot_fold)
        models = FoldEnsemble.fit(data, learner, LOYALTY, 0).models
        curves.append([score for model in models for score in model.curve.valid])
        total_rounds.append(sum(round_counts))
        round_counts.clear()
    assert curves[0] == pytest.approx(curves[1])
    assert total_rounds[0] < total_rounds[1]


def test_nested_runs_share_fit_concurrency_limit(spark, data, monkeypatch):
    active_fits, concurrency_samples = [], []

    def slow_fit(*_):
        active_fits.append(1)
        time.sleep(0.2)
        concurrency_samples.append(len(active_fits))
        active_fits.pop()

    monkeypatch.setattr("cardsignal.models.ensemble.FITS_AT_ONCE", BoundedSemaphore(2))
    monkeypatch.setattr(learners.Boosting, "fit", slow_fit)
    map_concurrently(
        spark,
        lambda seed: FoldEnsemble.fit(data, QUICK_PRESET, LOYALTY, seed),
        range(3),
    )
    assert (len(concurrency_samples), max(concurrency_samples)) == (15, 2)


def test_classifier_uses_auc_for_early_stopping(data):
    train_df, valid_df = data.split(0, OUTLIER)
    early_stopped = replace(QUICK_PRESET, trees=6, patience=2).fit(
        train_df, valid_df, OUTLIER, 0
    )
    scored_df = early_stopped.pipeline.transform(valid_df).select(
        "label", OUTLIER.output_array()[0].alias("p")
    )
    scored_pdf = scored_df.toPandas()
    assert max(early_stopped.curve.valid) == pytest.approx(
        brute_force.auc(scored_pdf.label, scored_pdf.p)
    )


def test_boosted_ranker_weights_cards_by_pair_count(spark):
    rng = Random(0)
    cards = [
        (group, float(rng.random() < 0.2)) for group, _ in product(range(4), range(30))
    ]
    pair_counts = [
        sum(
            group == other_group and label != other_label
            for other_group, other_label in cards
        )
        for group, label in cards
    ]
    cards_df = create_small_df(
        spark, [(n, *card) for n, card in enumerate(cards)], GROUPED_CARD_SCHEMA
    )
    train_df = cards_df.withColumn("features", array_to_vector(array(lit(1.0))))
    assert [
        row.pairs for row in learners.with_pair_weights(train_df).orderBy("n").collect()
    ] == pair_counts

    # Every pair has one card of each class, so a tree that cannot split predicts 0.5.
    stump = replace(QUICK_PRESET, trees=1, row_share=1.0).fit(
        train_df, train_df, OUTLIER_RANK, 0
    )
    assert stump.pipeline.transform(train_df).first().prediction == pytest.approx(0.5)


def test_pair_counts_are_not_recomputed_on_each_pass(spark):
    cards_df = spark.range(12).selectExpr(
        "int(id % 2) AS group_no", "double(id < 4) AS label"
    )
    weighted_df = learners.with_pair_weights(cards_df)
    assert (
        "Aggregate" not in weighted_df._jdf.queryExecution().executedPlan().toString()
    )
    assert {(row.label, row.pairs) for row in weighted_df.collect()} == {(0, 2), (1, 4)}


def test_ranker_matches_least_squares_over_all_pairs(spark):
    rng = np.random.default_rng(0)
    features = rng.normal(size=(50, 3))
    labels = (features[:, 0] + rng.normal(size=50) > 0.8) & (np.arange(50) >= 13)
    groups = np.array_split(np.arange(50), 4)
    rows = [
        (group_no, float(labels[n]), features[n])
        for group_no, group in enumerate(groups)
        for n in group
    ]
    schema = "group_no int, label double, x array<double>"
    train_df = create_small_df(spark, rows, schema).withColumn(
        "features", array_to_vector("x")
    )

    pair_diffs = [
        features[positive] - features[negative]
        for group in groups
        for positive in group[labels[group]]
        for negative in group[~labels[group]]
    ]
    expected = np.linalg.lstsq(np.array(pair_diffs), np.ones(len(pair_diffs)))[0]
    fitted = PairwiseRanker(penalty=0.0).fit(train_df, train_df, OUTLIER_RANK, 0)
    scaler, regression = fitted.pipeline.stages
    assert regression.coefficients.toArray() / scaler.std.toArray() == pytest.approx(
        expected
    )


def test_load_rejects_models_with_mismatched_features(store):
    with store.workspace.entry("old_models").commit(
        features=["age"], extras=[]
    ) as commit:
        pass
    with pytest.raises(ValueError, match="other features"):
        FoldEnsemble.load(commit)
