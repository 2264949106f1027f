"""Test that stacking from aggregated moments matches ridge regression fitted on the raw rows."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from cardsignal.plans import stacking
from cardsignal.schemas import RUN_TABLES
from tests import brute_force, made_up
from tests.comparison import collect_by_key


@pytest.fixture(params=["sample_data", "awkward_data"])
def case(request):
    folder = request.getfixturevalue(request.param)
    run_ids = sorted(
        pd.read_parquet(f"{folder}/model_runs.parquet").query("in_stack").run_id
    )

    def read_predictions(name):
        pdf = pd.read_parquet(f"{folder}/{name}.parquet").drop_duplicates()
        return pdf[pdf.run_id.isin(run_ids) & np.isfinite(pdf.prediction)]

    def pivot_by_run(pdf):
        return pdf.pivot(index="card_id", columns="run_id", values="prediction")

    oof_pdf = read_predictions("oof_predictions")
    cards = pd.read_parquet(f"{folder}/train_cards.parquet").set_index("card_id")[
        ["target"]
    ]
    train = cards.join(pivot_by_run(oof_pdf)).join(
        oof_pdf.groupby("card_id").fold.min()
    )
    template_ids = pd.read_parquet(f"{folder}/submission_template.parquet").card_id
    test = pivot_by_run(read_predictions("test_predictions")).reindex(template_ids)
    incomplete_count = sum(split.isna().any(axis=1).sum() for split in (train, test))
    return SimpleNamespace(
        folder=folder,
        runs=run_ids,
        train=train.dropna(),
        test=test,
        incomplete=incomplete_count,
    )


def test_weights_match_reference_ridge(spark, case):
    weights, intercept = brute_force.ridge(
        case.train[case.runs], case.train.target, 5000
    )
    rmse = brute_force.rmse(
        case.train.target, case.train[case.runs] @ weights + intercept
    )
    rows = collect_by_key(stacking.ridge_stack_weights(spark, case.folder), "run_id")
    assert sorted(rows) == case.runs
    for run_id, weight in zip(case.runs, weights, strict=True):
        assert rows[run_id][4:] == pytest.approx(
            (weight, intercept, len(case.train), rmse), 1e-9
        )


def cross_validated_rmse(train, run_ids, alpha):
    fold_rmses = []
    for fold, fold_valid in train.groupby("fold"):
        fold_train = train[train.fold != fold]
        weights, intercept = brute_force.ridge(
            fold_train[run_ids], fold_train.target, alpha
        )
        fold_rmses.append(
            brute_force.rmse(
                fold_valid.target, fold_valid[run_ids] @ weights + intercept
            )
        )
    return np.mean(fold_rmses)


def test_ablation_matches_reference_cross_validation(spark, case):
    full_rmse = cross_validated_rmse(case.train, case.runs, 5000)
    rows = collect_by_key(stacking.stack_ablation(spark, case.folder), "run_id")
    assert sorted(rows) == case.runs
    for run_id, row in rows.items():
        other_run_ids = [other for other in case.runs if other != run_id]
        ablated_rmse = cross_validated_rmse(case.train, other_run_ids, 5000)
        assert row[4:] == pytest.approx(
            (len(case.train), full_rmse, ablated_rmse, ablated_rmse - full_rmse)
        )


def test_candidate_gain_matches_ablation_result(spark, awkward_data, tmp_path):
    tables = made_up.make_edge_case_tables()
    excluded_run = tables["model_runs"][1]
    excluded_run["in_stack"] = False
    folder = made_up.write_tables(tmp_path, **tables)
    candidates = collect_by_key(stacking.stack_candidates(spark, folder), "run_id")
    ablation = collect_by_key(stacking.stack_ablation(spark, awkward_data), "run_id")
    assert tuple(candidates[excluded_run["run_id"]]) == pytest.approx(
        tuple(ablation[excluded_run["run_id"]])
    )
    assert sorted(candidates) == [0, 3, 4, 5]


@pytest.mark.parametrize("missing", ["model_runs", "oof_predictions", "train_cards"])
def test_empty_input_table_yields_null_submission_targets(spark, tmp_path, missing):
    tables = made_up.make_edge_case_tables() | {missing: []}
    folder = made_up.write_tables(tmp_path, **tables)
    assert stacking.ridge_alpha_grid(spark, folder).isEmpty()
    assert stacking.ridge_stack_weights(spark, folder).isEmpty()
    assert stacking.stack_ablation(spark, folder).isEmpty()
    targets = [row.target for row in stacking.stack_submission(spark, folder).collect()]
    assert targets == [None] * len(tables["submission_template"])


@pytest.mark.parametrize("data", ["sample_data", "awkward_data"])
def test_stacks_latest_runs_for_dataset(spark, request, data):
    folder = request.getfixturevalue(data)
    catalog, oof_pdf, test, cards, template = (
        pd.read_parquet(f"{folder}/{name}.parquet").drop_duplicates()
        for name in (*RUN_TABLES[:3], "train_cards", "submission_template")
    )
    runs_with_predictions = catalog[
        catalog.run_id.isin([*oof_pdf.run_id, *test.run_id])
    ]
    dataset_runs = runs_with_predictions.query("dataset == 'final'").sort_values(
        ["saved_at", "run_id"]
    )
    run_ids = dataset_runs.groupby(["task", "model", "shift"]).run_id.last()

    def pivot_by_run(pdf, card_ids):
        finite_pdf = pdf[np.isfinite(pdf.prediction)]
        pivoted_pdf = finite_pdf.pivot(
            index="card_id", columns="run_id", values="prediction"
        )
        return pivoted_pdf.reindex(index=card_ids, columns=run_ids)

    train = pivot_by_run(oof_pdf, cards.card_id).dropna()
    test = pivot_by_run(test, template.card_id)
    targets = cards.set_index("card_id").target[train.index]
    weights, intercept = brute_force.ridge(train, targets, 5000)
    result = stacking.stack_stored_runs(spark, folder).toPandas().set_index("card_id")
    result = result.loc[test.index]
    assert set(result.inputs) == {len(run_ids)}
    assert result.missing_inputs.tolist() == test.isna().sum(axis=1).tolist()
    assert result.target.values == pytest.approx(
        test.values @ weights + intercept, nan_ok=True
    )
