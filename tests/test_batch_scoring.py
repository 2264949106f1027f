"""Models trained or scored on batches of cards match their MLlib pipelines."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql.functions import expr

from cardsignal.features.store import FeatureStore
from cardsignal.functions.numbers import fill_non_finite
from cardsignal.models import inputs, saved_trees
from cardsignal.models.batch_columns import to_finite_array
from cardsignal.models.boosting import fit_boosted_trees
from cardsignal.models.ensemble import FoldEnsemble
from cardsignal.models.experiment import load_training_data
from cardsignal.models.inputs import FeatureLayout
from cardsignal.models.learners import Boosting, Forest
from cardsignal.models.ranker import PairwiseRanker
from cardsignal.models.tasks import LOYALTY, OUTLIER, OUTLIER_RANK
from tests.made_up import make_card, make_purchase, write_tables


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    targets = [-35.0 if n % 7 < 2 else n / 9 for n in range(40)]
    cards = [
        make_card(f"C_{n}") | {"feature_1": n % 3, "target": targets[n]}
        for n in range(40)
    ]
    history = [
        make_purchase(f"C_{n}", "2018-01-01", 0, 1.0 + n % 7 + n % 4) for n in range(35)
    ]
    tables = {"train_cards": cards, "historical_transactions": history}
    data_dir = write_tables(tmp_path_factory.mktemp("batches"), **tables)
    return load_training_data(FeatureStore(spark, data_dir), folds=2, ranks=True)


def assert_scores_without_vector(data, learner, task):
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(FeatureLayout, "vector")
        ensemble = FoldEnsemble.fit(data, learner, task, 0)
        actual = dict(
            ensemble.predict(data.rows).select("card_id", "prediction").collect()
        )
    expected = {}
    for fold, model in enumerate(ensemble.models):
        validation_df = model.pipeline.transform(
            data.split(fold, task, learner.log_scale)[1]
        )
        expected |= validation_df.select("card_id", task.output_array()[0]).collect()
    assert actual == pytest.approx(expected) and np.ptp(list(actual.values())) > 0


@pytest.mark.parametrize("task", [LOYALTY, OUTLIER], ids=lambda task: task.name)
def test_boosting_skips_vector_assembly(data, task):
    assert_scores_without_vector(data, Boosting(3, 0.5, 2, 2, 0.9, 0.9), task)


@pytest.mark.parametrize("kind", ["float", "double"])
def test_array_imputation_matches_scalar_imputation(spark, kind):
    values_sql = (
        "array(0.1D, NULL, double('NaN'), double('Infinity'), double('-Infinity'), -2D)"
    )
    elementwise = expr(
        f"transform({values_sql}, value -> {kind}({fill_non_finite('value')}))"
    )
    actual, expected = (
        spark.range(1)
        .select(to_finite_array(expr(values_sql), kind), elementwise)
        .first()
    )
    assert actual == expected


def test_regression_forest_scoring_skips_vector_assembly(data, monkeypatch):
    ensemble = FoldEnsemble.fit(data, Forest(trees=3, depth=2, leaf_rows=2), LOYALTY, 0)
    mllib_ensemble = replace(
        ensemble, models=[replace(model, scorer=None) for model in ensemble.models]
    )
    expected = mllib_ensemble.predict(data.rows).collect()
    monkeypatch.delattr(FeatureLayout, "vector")
    assert ensemble.predict(data.rows).collect() == expected


def test_ranker_skips_vector_assembly(data):
    groups = expr("array_repeat(int(pmod(hash(card_id), 3)), 2)")
    regrouped = replace(data, rows=data.rows.withColumn("groups", groups))
    assert_scores_without_vector(regrouped, PairwiseRanker(), OUTLIER_RANK)


def forbid_wide_batches(module, monkeypatch):
    as_matrix = module.as_matrix

    def as_matrix_with_width_check(lists):
        if (matrix := as_matrix(lists)).shape[1] > 30:
            raise ValueError(f"A task was handed {matrix.shape[1]} features.")
        return matrix

    monkeypatch.setattr(module, "as_matrix", as_matrix_with_width_check)


def test_leaf_value_scoring_prunes_unused_features(data, tmp_path, monkeypatch):
    unassembled_df, assembled_df = (
        data.split(0, LOYALTY, vectors=use_vectors)[0] for use_vectors in (False, True)
    )
    model = fit_boosted_trees(
        GBTRegressor(maxIter=3, maxDepth=3, seed=0), unassembled_df, str(tmp_path)
    )
    expected = model.with_leaf_values(assembled_df, "leaves").select("leaves").collect()
    forbid_wide_batches(saved_trees, monkeypatch)
    assert (
        model.with_leaf_values(unassembled_df, "leaves").select("leaves").collect()
        == expected
    )


def test_prediction_prunes_unused_features(data, monkeypatch):
    forbid_wide_batches(inputs, monkeypatch)
    assert_scores_without_vector(data, Boosting(3, 0.5, 2, 2, 0.9, 0.9), LOYALTY)
