"""Jobs that score test cards with saved fold models."""

from pyspark.sql import DataFrame, SparkSession

from cardsignal.features.domain import Domain
from cardsignal.features.matrix import FEATURES
from cardsignal.features.population import Population, build_inference_matrices
from cardsignal.features.store import FeatureStore
from cardsignal.functions.conditional import only_if
from cardsignal.functions.numbers import double_array
from cardsignal.models.ensemble import FoldEnsemble, mean_output_sql
from cardsignal.models.experiment import DATASET, Experiment
from cardsignal.models.presets import preset
from cardsignal.models.saved_ensemble import SavedEnsemble
from cardsignal.operators.snapshots import MODEL_SHIFTS
from cardsignal.operators.wide import aggregate, project, union_all
from cardsignal.plans.ensemble import shift_ensemble_submission
from cardsignal.plans.training import get_or_train_run
from cardsignal.session import cut_lineage, run_concurrently
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import Workspace

# Features included in the inference output alongside the predictions.
OUTPUT_FEATURES = {
    "activation_days": "activation_days",
    "triple_cards": "triple_cards",
    "favourite_merchant_cards": "favourite_merchant_cards",
    "his_count": f"bigint({FEATURES['his_count']})",
}
PER_SHIFT_OUTPUT_FEATURES = ("his_count", "new_count", "favourite_merchant_cards")


def saved_model_scoring(
    spark: SparkSession, data_dir: str, workspace: str | None = None, size: str = "full"
) -> DataFrame:
    """Save and reload fold models, then score the test cards with the fitted and loaded copies.

    Returns one row per test card and fold model, to verify the save/load round trip.
    """
    store = FeatureStore(spark, data_dir, workspace)
    result = Experiment("boost_a", preset("boost_a", size)).run(store)
    model_entry, _ = run_concurrently(
        spark, result.save_models, result.write_importances
    )

    test_df = store.feature_sets().test
    fitted_scores_df = result.ensemble.score_by_fold(test_df, "fitted")
    loaded_scores_df = FoldEnsemble.load(model_entry.latest()).score_by_fold(
        test_df, "loaded"
    )
    return (
        fitted_scores_df.join(loaded_scores_df, "card_id")
        .selectExpr("*", f"{mean_output_sql('loaded')} AS mean_prediction")
        .selectExpr("*", "posexplode(loaded) AS (fold, output)")
        .selectExpr(
            "card_id",
            "fold",
            "fitted[fold][0] AS fitted_prediction",
            "output[0] AS loaded_prediction",
            "mean_prediction",
        )
    )


def score_with_saved_models(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    prefix: str = "later_",
    size: str = "full",
    model: str = "boost_a",
    task: str = "regression",
    shift: int = 0,
    dataset: str = DATASET,
    domain: str | Domain = "usual",
) -> DataFrame:
    """Score the test cards of an inference dataset with the fold models saved in the workspace.

    Inference table names start with ``prefix``, which may be empty. Features use the reference
    dates, counts and rates saved with the models, so each card is scored independently.
    If no saved models match the tags, they are first trained on the unprefixed tables; ``size``
    and ``domain`` apply only in that case. The predictions are also exported as CSV.
    """
    store = Workspace(spark, workspace)
    tags = {"task": task, "model": model, "dataset": dataset, "shift": shift}
    saved_run = get_or_train_run(store, data_dir, tags, size=size, domain=domain)
    ensemble = FoldEnsemble.load(saved_run)
    if ensemble.layout.extras:
        raise ValueError(
            "These models need meta features, which exist only for their own cards."
        )

    inference_tables = Tables(spark, data_dir, prefix=prefix)
    features_df = build_inference_matrices(
        inference_tables, {shift: Population.load(saved_run)}, ensemble.layout.domain
    )[shift]
    scores_df = cut_lineage(
        ensemble.score_by_fold(features_df, "outputs").selectExpr(
            "card_id",
            "flatten(outputs) AS fold_predictions",
            f"{mean_output_sql('outputs')} AS prediction",
        )
    )
    store.entry("later_predictions", **tags).export(
        scores_df.select("card_id", "prediction")
    )
    return project(features_df, ["card_id"], OUTPUT_FEATURES).join(scores_df, "card_id")


def score_with_saved_ensemble(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    prefix: str = "later_",
    size: str = "full",
    dataset: str = DATASET,
    domain: str | Domain = "usual",
) -> DataFrame:
    """Score an inference dataset's test cards with the 13 saved base runs and their ridge blend.

    Purchases in the tables that start with ``prefix`` are replayed at all five shifts, using the
    population statistics saved for each shift. If the workspace has no complete ensemble, one is
    first trained on the unprefixed tables; ``size`` and ``domain`` apply only in that case.
    Exports ``card_id,target`` as CSV and returns the blend with its inputs, weights and intercept.
    """
    store = Workspace(spark, workspace)
    if not (ensemble := SavedEnsemble.load(store, dataset)):
        options = {"size": size, "dataset": dataset, "domain": domain, "save": True}
        shift_ensemble_submission(spark, data_dir, store.root, **options)
        ensemble = SavedEnsemble.load(store, dataset)

    matrices = ensemble.matrices(Tables(spark, data_dir, prefix=prefix))
    scores_df = cut_lineage(ensemble.score(matrices))
    entry = store.entry("later_predictions", model="ridge_stack", dataset=dataset)
    entry.export(scores_df.selectExpr("card_id", "prediction AS target"))

    blend_exprs = {
        "base_predictions": double_array(ensemble.runs),
        "weights": double_array(f"{weight}D" for weight in ensemble.ridge.weights),
        "intercept": f"{ensemble.ridge.intercept}D",
        "prediction": "prediction",
    }
    return _counts_by_shift(matrices).join(
        project(scores_df, ["card_id"], blend_exprs), "card_id"
    )


def _counts_by_shift(matrices: dict[int, DataFrame]) -> DataFrame:
    """Return each of ``PER_SHIFT_OUTPUT_FEATURES`` as a per-card array in ``MODEL_SHIFTS`` order."""
    feature_exprs = {
        name: f"bigint({FEATURES[name]})" for name in PER_SHIFT_OUTPUT_FEATURES
    }
    shift_dfs = [
        project(matrices[shift], ["card_id", f"{shift} AS shift"], feature_exprs)
        for shift in MODEL_SHIFTS
    ]
    array_exprs = {}
    for name in PER_SHIFT_OUTPUT_FEATURES:
        elements = [
            f"max({only_if(f'shift = {shift}', name)})" for shift in MODEL_SHIFTS
        ]
        array_exprs[name] = f"array({', '.join(elements)})"
    return aggregate(union_all(shift_dfs), ["card_id"], array_exprs)
