"""Jobs that blend the stored base runs marked ``in_stack`` in the run catalog.

Runs are read from the data directory or, if ``runs_in`` is set, from the job outputs in that
workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from cardsignal.functions.numbers import row_sum
from cardsignal.models.experiment import DATASET
from cardsignal.models.ridge import (
    STACK_ALPHA,
    Moments,
    cross_validate_alphas,
    fold_moments,
)
from cardsignal.models.stack import BASE_MODELS, BaseModel, Stack, fit_stack, line_up
from cardsignal.operators.small import collect_distinct_values, create_small_df
from cardsignal.schemas import CARD_KEY
from cardsignal.session import map_concurrently, cut_lineage, run_concurrently
from cardsignal.sources.predictions import (
    Run,
    collect_runs,
    get_latest_runs,
    filter_by_runs,
    write_submission,
)
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import Workspace

STACK_RUN_SCHEMA = "run_id bigint, task string, model string, shift int"
RMSE_GAIN_SCHEMA = f"{STACK_RUN_SCHEMA}, cards bigint, rmse_with double, rmse_without double, rmse_gain double"


def meta_matrix(
    spark: SparkSession, data_dir: str, runs_in: str | None = None
) -> DataFrame:
    """Pivot the 13 base predictions into one row per card, with a count of missing predictions.

    If several selected runs map to the same column, the run with the highest ID is used.
    """
    tables = Tables(spark, data_dir, runs_in)
    runs_by_model = {
        BaseModel(run.task, run.model, run.shift): run
        for run in _resolve_input_runs(tables).values()
    }
    inputs = {
        name: runs_by_model.get(base_model) for name, base_model in BASE_MODELS.items()
    }
    meta_df = tables.cards.join(line_up(tables.predictions, inputs), CARD_KEY, "left")
    missing_count = row_sum(f"int({name} IS NULL)" for name in inputs)
    return meta_df.selectExpr(
        *CARD_KEY, *inputs, f"int({missing_count}) AS missing_inputs"
    )


def ridge_alpha_grid(
    spark: SparkSession, data_dir: str, runs_in: str | None = None
) -> DataFrame:
    """Compute the stack's cross-validated RMSE for eleven ridge alphas and flag the best one."""
    tables = Tables(spark, data_dir, runs_in)
    stack = _fit_stack_on_runs(tables, _resolve_input_runs(tables), alpha=None)
    scores = stack.rmse_by_alpha if stack else {}
    rows = [(alpha, rmse, alpha == stack.alpha) for alpha, rmse in scores.items()]
    return create_small_df(spark, rows, "alpha int, mean_rmse double, is_best boolean")


def ridge_stack_weights(
    spark: SparkSession,
    data_dir: str,
    alpha: float | None = STACK_ALPHA,
    runs_in: str | None = None,
) -> DataFrame:
    """Return the weight of each base run, along with the stack's intercept and training RMSE."""
    tables = Tables(spark, data_dir, runs_in)
    inputs = _resolve_input_runs(tables)
    rows = []
    if stack := _fit_stack_on_runs(tables, inputs, alpha):
        fit_summary = (stack.ridge.intercept, stack.cards, stack.fit_rmse)
        for run, weight in zip(inputs.values(), stack.ridge.weights, strict=True):
            rows.append(
                (run.run_id, run.task, run.model, run.shift, weight, *fit_summary)
            )
    schema = f"{STACK_RUN_SCHEMA}, weight double, intercept double, cards bigint, fit_rmse double"
    return create_small_df(spark, rows, schema)


def stack_ablation(
    spark: SparkSession,
    data_dir: str,
    alpha: int = STACK_ALPHA,
    runs_in: str | None = None,
) -> DataFrame:
    """Compare the stack's cross-validated RMSE with and without each base run.

    Weights do not measure contribution because correlated runs share weight. A run with a
    non-positive ``rmse_gain`` need not be trained. Returns no rows with fewer than two folds.
    """
    tables = Tables(spark, data_dir, runs_in)
    inputs = _resolve_input_runs(tables)
    folds = fold_moments(_build_training_df(tables, inputs), list(inputs))
    rows = [
        _compute_rmse_gain(run, folds, index, alpha)
        for index, run in enumerate(inputs.values())
    ]
    return create_small_df(spark, filter(None, rows), RMSE_GAIN_SCHEMA)


def stack_candidates(
    spark: SparkSession,
    data_dir: str,
    alpha: int = STACK_ALPHA,
    runs_in: str | None = None,
) -> DataFrame:
    """Compute the RMSE gain from adding each run that is not in the stack, such as a ranker.

    Both RMSEs use only the ``cards`` with predictions from all inputs and the candidate, so an
    incomplete run is evaluated on a small sample. Runs covering fewer than two folds are omitted.
    """
    tables = Tables(spark, data_dir, runs_in)
    inputs = _resolve_input_runs(tables)
    candidates = _resolve_input_runs(tables, "NOT in_stack")
    train_df = cut_lineage(_build_training_df(tables, inputs | candidates))

    def evaluate_candidate(name: str) -> tuple | None:
        return _compute_rmse_gain(
            candidates[name], fold_moments(train_df, [name, *inputs]), 0, alpha
        )

    return create_small_df(
        spark,
        filter(None, map_concurrently(spark, evaluate_candidate, candidates)),
        RMSE_GAIN_SCHEMA,
    )


def stack_submission(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    alpha: float | None = STACK_ALPHA,
    runs_in: str | None = None,
) -> DataFrame:
    """Blend the selected runs with ridge regression and write the final submission as CSV.

    Cards with missing inputs are recorded in the workspace: train cards are excluded from the fit
    and template cards get a null target. Reports the weights and the cross-validated RMSE for
    each alpha. If ``alpha`` is ``None``, the alpha with the lowest RMSE is used.
    """
    tables = Tables(spark, data_dir, runs_in)
    return _fit_and_export_stack(
        tables, Workspace(spark, workspace), _resolve_input_runs(tables), alpha
    )[0]


def stack_stored_runs(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    dataset: str = DATASET,
    alpha: float | None = STACK_ALPHA,
    runs_in: str | None = None,
) -> DataFrame:
    """Stack the latest run tagged ``dataset`` for each task, model and shift.

    Skips runs with no predictions and ignores ``in_stack``. Writes the same outputs and report
    as ``stack_submission``, and also returns a ``missing_inputs`` count for each template card.
    """
    tables = Tables(spark, data_dir, runs_in)
    dataset_runs = [
        run for run in collect_runs(tables.read("model_runs")) if run.dataset == dataset
    ]
    scored_run_ids = collect_distinct_values(
        filter_by_runs(tables.predictions, dataset_runs), "run_id"
    )
    runs = get_latest_runs(
        [run for run in dataset_runs if run.run_id in scored_run_ids]
    )
    inputs = {f"run_{run.run_id}": run for run in runs}
    submission_df, incomplete_df = _fit_and_export_stack(
        tables, Workspace(spark, workspace), inputs, alpha, dataset=dataset
    )
    return submission_df.join(
        incomplete_df.filter("NOT is_train"), "card_id", "left"
    ).selectExpr(
        "card_id",
        f"{len(inputs)} AS inputs",
        "coalesce(array_size(missing_runs), 0) AS missing_inputs",
        "target",
    )


def _fit_and_export_stack(
    tables: Tables,
    store: Workspace,
    inputs: dict[str, Run],
    alpha: float | None,
    **tags: str,
) -> tuple[DataFrame, DataFrame]:
    """Fit, report and export a stack. Return the submission and the cards with missing inputs."""
    template_df = tables.read("submission_template")
    cards_df = tables.train.select(*CARD_KEY, "target").unionByName(
        template_df.selectExpr("card_id", "false AS is_train", "double(NULL) AS target")
    )
    meta_df = cut_lineage(
        cards_df.join(line_up(tables.predictions, inputs), CARD_KEY, "left")
    )

    stack, incomplete_df = run_concurrently(
        tables.spark,
        lambda: fit_stack(meta_df.filter("is_train"), list(inputs), alpha),
        lambda: store.entry("incomplete_stack_cards", **tags).replace(
            _find_incomplete_cards(meta_df, inputs)
        ),
    )
    labels = {name: run.label for name, run in inputs.items()}
    summary = {"inputs": labels, "incomplete_cards": incomplete_df.count()}
    store.report("stack", summary | (stack.findings() if stack else {}), **tags)

    prediction_expr = stack.prediction if stack else "double(NULL)"
    predictions_df = meta_df.filter("NOT is_train").selectExpr(
        "card_id", f"{prediction_expr} AS prediction"
    )
    entry = store.entry("submissions", model="ridge_stack", **tags)
    return write_submission(entry, template_df, predictions_df), incomplete_df


def _resolve_input_runs(tables: Tables, condition: str = "in_stack") -> dict[str, Run]:
    """Return the runs matching ``condition``, keyed by column name, in ascending ID order."""
    runs = collect_runs(tables.read("model_runs").filter(condition))
    return {f"run_{run.run_id}": run for run in runs}


def _build_training_df(tables: Tables, inputs: dict[str, Run]) -> DataFrame:
    return tables.train.join(line_up(tables.train_predictions, inputs), CARD_KEY)


def _fit_stack_on_runs(
    tables: Tables, inputs: dict[str, Run], alpha: float | None
) -> Stack | None:
    return fit_stack(_build_training_df(tables, inputs), list(inputs), alpha)


def _compute_rmse_gain(
    run: Run, folds: list[Moments], slot: int, alpha: int
) -> tuple | None:
    """Return an ``RMSE_GAIN_SCHEMA`` row for the run at index ``slot`` of the fold moments."""
    if len(folds) < 2:
        return None
    rmse_with = cross_validate_alphas(folds, [alpha])[alpha]
    rmse_without = cross_validate_alphas(
        [fold.without(slot) for fold in folds], [alpha]
    )[alpha]
    card_count = sum(fold.count for fold in folds)
    return (
        run.run_id,
        run.task,
        run.model,
        run.shift,
        card_count,
        rmse_with,
        rmse_without,
        rmse_without - rmse_with,
    )


def _find_incomplete_cards(meta_df: DataFrame, inputs: dict[str, Run]) -> DataFrame:
    """Return the cards with missing base predictions, along with the IDs of the missing runs."""
    missing_id_exprs = [
        f"IF(`{name}` IS NULL, {run.run_id}L, NULL)" for name, run in inputs.items()
    ]
    missing_runs = (
        f"array_compact(CAST(array({', '.join(missing_id_exprs)}) AS ARRAY<BIGINT>))"
    )
    missing_runs_df = meta_df.selectExpr(*CARD_KEY, f"{missing_runs} AS missing_runs")
    return missing_runs_df.filter("size(missing_runs) > 0")
