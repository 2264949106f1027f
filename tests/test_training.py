"""Test that training jobs score every card, beat a constant baseline and save their artifacts."""

import inspect
import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from cardsignal.evaluation import metrics
from cardsignal.features.matrix import FEATURE_NAMES
from cardsignal.models.ensemble import FoldEnsemble
from cardsignal.models.learners import Boosting
from cardsignal.models.presets import preset
from cardsignal.plans import cards, runs, scoring, stacking, training
from cardsignal.sources.predictions import PredictionStore
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import Workspace
from tests import brute_force


@pytest.fixture(scope="module")
def shared(spark, tmp_path_factory):
    """Return a module-scoped workspace so that jobs reuse stored features and folds."""
    return Workspace(spark, str(tmp_path_factory.mktemp("training")))


@pytest.fixture(scope="module")
def run(spark, sample_data, shared):
    def run_job(job, **options):
        size_options = (
            {"size": "quick"} if "size" in inspect.signature(job).parameters else {}
        )
        return job(spark, sample_data, shared.root, **size_options | options).toPandas()

    return run_job


@pytest.fixture(scope="module")
def train_cards(sample_data):
    return pd.read_parquet(f"{sample_data}/train_cards.parquet")


@pytest.fixture(scope="module")
def held_out(sample_data, train_cards, run):
    """Provide a helper that validates card IDs, folds and outputs, then returns the train rows."""
    test_ids = pd.read_parquet(f"{sample_data}/test_cards.parquet").card_id

    def validate_predictions(result, *output_cols, seed=42):
        train = result[result.is_train]
        test = result[~result.is_train]
        folds = run(cards.stratified_folds, seed=seed)
        assert sorted(train.card_id) == sorted(train_cards.card_id)
        assert sorted(test.card_id) == sorted(test_ids)
        assert dict(zip(train.card_id, train.fold)) == dict(
            zip(folds.card_id, folds.fold)
        )
        assert test.fold.isna().all()
        assert np.isfinite(result[list(output_cols)]).all(axis=None)
        return train

    return validate_predictions


def relative_rmse(train):
    return brute_force.rmse(train.target, train.prediction) / train.target.std(ddof=0)


def tags(task="regression", model="boost_a", shift=0, dataset="final"):
    return {"task": task, "model": model, "dataset": dataset, "shift": shift}


def report(workspace, **run_tags):
    return workspace.entry("reports/training", **tags(**run_tags)).latest().notes


def read_exported_csv(entry):
    return pd.concat(map(pd.read_csv, Path(entry.export_path).glob("*.csv")))


def read_stored_run(workspace, **run_tags):
    store = PredictionStore(workspace)
    (matching_run,) = [
        run
        for run in store.latest_runs()
        if run.tags == tuple(tags(**run_tags).values())
    ]
    return store.read([matching_run]).toPandas()


def test_loyalty_model_end_to_end(run, held_out, shared, sample_data):
    result = run(training.train_loyalty_model)
    train = held_out(result, "prediction")
    assert relative_rmse(train) < 0.98

    run_report = report(shared)
    fold_rmses = [
        brute_force.rmse(f.target, f.prediction) for _, f in train.groupby("fold")
    ]
    assert list(run_report["fold_rmse"].values()) == pytest.approx(fold_rmses)
    assert run_report["std_rmse"] == pytest.approx(np.std(fold_rmses))
    pooled_rmse = brute_force.rmse(train.target, train.prediction)
    assert run_report["pooled_rmse"] == pytest.approx(pooled_rmse)
    assert (len(run_report["top_features"]), len(run_report["bottom_features"])) == (
        20,
        10,
    )

    assert sorted(read_stored_run(shared).prediction) == sorted(result.prediction)
    assert len(FoldEnsemble.load(shared.entry("models", **tags()).latest()).models) == 5
    assert len(read_exported_csv(shared.entry("importances", **tags()))) == len(
        FEATURE_NAMES
    )

    submission = (
        read_exported_csv(shared.entry("submissions", **tags()))
        .set_index("card_id")
        .target
    )
    template_ids = pd.read_parquet(f"{sample_data}/submission_template.parquet").card_id
    expected = (
        result[~result.is_train].set_index("card_id").prediction.reindex(template_ids)
    )
    assert submission.to_dict() == pytest.approx(expected.to_dict(), nan_ok=True)


def test_entry_point_accepts_model_task_folds_and_meta_features(run, shared):
    options = {"model": "boost_b", "task": "classification", "dataset": "trial"}
    settings = {"folds": 3, "seed": 7, "rounds": 2, "meta_classes": 2, "save": False}
    result = run(training.train_loyalty_model, **options, **settings)
    assert set(result.fold.dropna()) == {0, 1, 2}
    assert result.prediction.between(0, 1).all()
    importances = report(shared, **options)["importances"]
    assert {row["feature"] for row in importances} == {
        *FEATURE_NAMES,
        "meta_probability",
    }
    assert shared.entry("models", **tags(**options)).latest() is None


@pytest.mark.parametrize(
    "options",
    [
        {"model": "deep"},
        {"task": "guess"},
        {"size": "huge"},
        {"meta_classes": 3},
        {"model": "ranker"},
        {"model": "ranker", "task": "rank", "rounds": 2},
    ],
)
def test_entry_point_rejects_invalid_options(run, options):
    with pytest.raises(ValueError):
        run(training.train_loyalty_model, **options)


def test_shifted_regression(run, held_out, shared):
    result = run(training.shifted_boosted_regression)
    assert relative_rmse(held_out(result, "prediction")) < 1
    assert len(read_stored_run(shared, model="boost_b", shift=-2)) == len(result)


def test_forest_regression(run, held_out):
    result = run(training.forest_regression)
    train = held_out(result, "prediction")
    assert relative_rmse(train) < 0.98
    assert result.prediction.between(train.target.min(), train.target.max()).all()


def test_regularized_forest(run, held_out):
    assert (
        relative_rmse(held_out(run(training.regularized_forest), "prediction")) < 0.98
    )


def test_regularized_forest_returns_probabilities_for_binary_label(
    run, held_out, shared
):
    train = held_out(
        run(training.regularized_forest, label="target < -33"), "prediction"
    )
    assert train.prediction.between(0, 1).all()
    assert brute_force.auc(train.target < -33, train.prediction) > 0.7
    assert report(shared, task="classification", model="reg_forest")["mean_auc"] > 0.7


def test_boosted_classifiers(run, held_out, shared):
    result = run(training.boosted_outlier_classifier)
    assert set(result.preset) == {"boost_a", "boost_b"}
    for model, predictions in result.groupby("preset"):
        train = held_out(predictions, "probability")
        assert (
            predictions.probability.between(0, 1).all()
            and predictions.probability.nunique() > 10
        )
        assert brute_force.auc(train.outlier, train.probability) > 0.7
        fold_aucs = [
            brute_force.auc(f.outlier, f.probability) for _, f in train.groupby("fold")
        ]
        reported_aucs = report(shared, task="classification", model=model)["fold_auc"]
        assert list(reported_aucs.values()) == pytest.approx(fold_aucs)
        assert len(read_stored_run(shared, task="classification", model=model)) == len(
            predictions
        )


def test_forest_classifier(run, held_out):
    train = held_out(run(training.forest_outlier_classifier), "probability")
    assert train.probability.between(0, 1).all()
    assert brute_force.auc(train.outlier, train.probability) > 0.7


@pytest.mark.parametrize(
    ("job", "model"),
    [(training.outlier_ranker, "ranker"), (training.boosted_outlier_ranker, "boost_a")],
)
def test_rankers(run, held_out, shared, job, model):
    train = held_out(run(job), "score")
    assert (
        np.mean([brute_force.auc(f.outlier, f.score) for _, f in train.groupby("fold")])
        > 0.65
    )
    assert len(report(shared, task="rank", model=model)["fold_ndcg"]) == 5


def test_adversarial_validation_detects_drift(run):
    result = run(training.adversarial_validation)
    for _, split in result.groupby("is_train"):
        assert np.ptp(split.fold.value_counts()) <= 1
    for _, fold in result.groupby("fold"):
        auc = brute_force.auc(~fold.is_train, fold.test_probability)
        assert fold.fold_auc.values == pytest.approx(auc)
    assert 0.62 < result.groupby("fold").fold_auc.first().mean() < 0.9


def test_outlier_meta_feature_is_stored_and_joined(run, held_out, shared, monkeypatch):
    result = run(training.outlier_meta_feature)
    train = held_out(result, "meta_probability", seed=1412)
    assert brute_force.auc(train.label, train.meta_probability) > 0.7
    entry = shared.entry(
        "feature_matrix_with_meta", classes=2, size="quick", seed=1412, shift=0
    )
    assert entry.latest().read().where("meta_probability IS NOT NULL").count() == len(
        result
    )

    monkeypatch.delattr(FoldEnsemble, "fit")
    assert len(run(training.outlier_meta_feature)) == len(result)


def test_target_bin_meta_features(run, held_out):
    output_cols = [f"probability_{bin_index}" for bin_index in range(4)]
    result = run(training.target_bin_meta_features)
    train = held_out(result, *output_cols, seed=1412)
    assert train.target_bin.isna().any()
    assert result[output_cols].sum(axis=1).values == pytest.approx(1)
    for bin_index in (0, 1, 3):
        assert (
            brute_force.auc(
                train.target_bin == bin_index, train[output_cols[bin_index]]
            )
            > 0.65
        )


def test_loaded_model_predictions_match_fitted_models(run, train_cards):
    result = run(scoring.saved_model_scoring)
    per_card = result.groupby("card_id")
    assert per_card.fold.apply(sorted).map(tuple).unique().tolist() == [(0, 1, 2, 3, 4)]
    assert (result.fitted_prediction == result.loaded_prediction).all()
    means = per_card.loaded_prediction.transform("mean")
    assert result.mean_prediction.values == pytest.approx(means.values)
    assert (result.groupby("fold").loaded_prediction.nunique() > 1).all()
    assert abs(result.mean_prediction.mean() - train_cards.target.mean()) < 2


def test_workspace_runs_can_be_rescored_and_stacked(run, shared):
    run_results = [
        run(training.train_loyalty_model, model=model, rounds=2, dataset="own")
        for model in ("boost_b", "reg_forest")
    ]
    scored = run(
        scoring.score_with_saved_models, prefix="", model="reg_forest", dataset="own"
    )
    test = run_results[1][~run_results[1].is_train]
    expected = dict(zip(test.card_id, test.prediction))
    assert dict(zip(scored.card_id, scored.prediction)) == pytest.approx(expected)

    stacked = run(
        stacking.stack_stored_runs, dataset="own", runs_in=shared.root
    ).dropna()
    join_keys = ["is_train", "card_id"]
    base_predictions = pd.concat(
        [pdf.set_index(join_keys).prediction for pdf in run_results], axis=1
    )
    targets = run_results[0].query("is_train").set_index("card_id").target
    train, test = (base_predictions.xs(is_train) for is_train in (True, False))
    weights, intercept = brute_force.ridge(train.loc[targets.index], targets, 5000)
    blend = test.loc[stacked.card_id].values @ weights + intercept
    assert stacked.target.values == pytest.approx(blend) and set(stacked.inputs) == {2}
    no_runs_result = run(
        stacking.stack_stored_runs, dataset="unused", runs_in=shared.root
    )
    assert no_runs_result.target.isna().all() and set(no_runs_result.inputs) == {0}


def test_scores_unseen_cards_without_training_data(run, sample_data, monkeypatch):
    result = run(scoring.score_with_saved_models, dataset="earlier").set_index(
        "card_id"
    )
    history = pd.read_parquet(f"{sample_data}/later_historical_transactions.parquet")
    unseen_card_ids = pd.read_parquet(f"{sample_data}/later_test_cards.parquet").card_id
    assert sorted(result.index) == sorted(unseen_card_ids)
    assert result.prediction.values == pytest.approx(
        np.stack(result.fold_predictions).mean(axis=1)
    )
    by_card = history[history.card_id.isin(unseen_card_ids)].groupby("card_id")
    assert result.his_count.dropna().to_dict() == by_card.size().to_dict()
    means = result.prediction.groupby(by_card.month_lag.max() < 0).mean()
    assert means[True] < means[False] - 1

    original_read = Tables.read

    def read_card_subset(tables, name):
        assert tables.prefix == "later_"
        return original_read(tables, name).where("card_id < 'C_4'")

    monkeypatch.setattr(Tables, "read", read_card_subset)
    subset_result = run(scoring.score_with_saved_models, dataset="earlier").set_index(
        "card_id"
    )
    assert 0 < len(subset_result) < len(result)
    pd.testing.assert_frame_equal(
        subset_result, result.loc[subset_result.index], check_dtype=False
    )


def test_deep_forest_classifier(run, held_out):
    train = held_out(
        run(training.forest_outlier_classifier, model="deep_forest"), "probability"
    )
    assert train.probability.between(0, 1).all()
    assert brute_force.auc(train.outlier, train.probability) > 0.7
