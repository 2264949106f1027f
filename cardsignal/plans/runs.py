"""Jobs that store, export and evaluate the outputs of previous training runs.

Each run is evaluated on the train cards with a finite prediction, after deduplicating rows.
Runs are read from the data directory or, if ``runs_in`` is set, from the job outputs in that
workspace.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from cardsignal.evaluation import importances, metrics
from cardsignal.evaluation.curves import EARLY_STOPPING_PATIENCE, find_best_rounds
from cardsignal.evaluation.importances import BOTTOM_FEATURES, TOP_FEATURES
from cardsignal.operators.small import collect_small, collect_distinct_values
from cardsignal.operators.wide import aggregate
from cardsignal.sources.predictions import (
    PredictionStore,
    Run,
    collect_runs,
    filter_by_runs,
)
from cardsignal.sources.tables import Tables
from cardsignal.sources.workspace import Workspace

RUN_FOLD_KEY = ("run_id", "fold")
RUN_WINDOW = "OVER (PARTITION BY run_id)"

IS_REGRESSION_TASK = "task = 'regression'"
IS_OUTLIER_TASK = "task IN ('classification', 'rank')"


def prediction_store_latest(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    runs_in: str | None = None,
) -> DataFrame:
    """Save all runs' predictions to the store and read back the latest run for each set of tags."""
    tables = Tables(spark, data_dir, runs_in)
    store = PredictionStore(Workspace(spark, workspace))
    store.save(collect_runs(tables.read("model_runs")), tables.predictions.distinct())
    tags = ["task", "model", "dataset", "shift", "saved_at"]
    latest_df = store.read(store.latest_runs())
    return latest_df.select(
        "run_id", "is_train", "card_id", *tags, "fold", "prediction"
    )


def base_model_submissions(
    spark: SparkSession,
    data_dir: str,
    workspace: str | None = None,
    runs_in: str | None = None,
) -> DataFrame:
    """Export a CSV submission for each run with test predictions, partitioned by run ID.

    Template cards with no prediction from a run are saved separately and counted in a report.
    """
    tables = Tables(spark, data_dir, runs_in)
    store = Workspace(spark, workspace)
    predictions_df = filter_by_runs(
        tables.test_predictions, collect_runs(tables.read("model_runs"))
    )
    run_ids = lit(collect_distinct_values(predictions_df, "run_id")).cast(
        "array<bigint>"
    )
    template_df = tables.read("submission_template")
    run_cards_df = template_df.select(explode(run_ids).alias("run_id"), "card_id")

    keys = ["run_id", "card_id"]
    joined_df = run_cards_df.join(
        aggregate(predictions_df, keys, {"target": "max(prediction)"}), keys, "left"
    )
    submissions_df = store.entry("base_submissions").export(joined_df, by="run_id")
    missing_df = submissions_df.filter("target IS NULL").select(*keys)
    saved_missing_df = store.entry("unfilled_cards").replace(missing_df)

    missing_counts_df = aggregate(saved_missing_df, ["run_id"], {"cards": "count(*)"})
    store.report(
        "base_submissions",
        {"unfilled_cards": dict(collect_small(missing_counts_df, ["run_id"]))},
    )
    return submissions_df


def regression_cv_summary(
    spark: SparkSession, data_dir: str, runs_in: str | None = None
) -> DataFrame:
    """Compute each regression run's fold RMSEs, their mean and standard deviation, and pooled RMSE."""
    tables = Tables(spark, data_dir, runs_in)
    runs_df = tables.read("model_runs").filter(IS_REGRESSION_TASK)
    fold_rmse_df = metrics.rmse(
        _load_labelled_predictions(tables, collect_runs(runs_df), "target"),
        RUN_FOLD_KEY,
    )
    return fold_rmse_df.join(runs_df, "run_id").selectExpr(
        *RUN_FOLD_KEY,
        "model",
        "shift",
        "cards",
        "rmse",
        f"avg(rmse) {RUN_WINDOW} AS mean_rmse",
        f"stddev_pop(rmse) {RUN_WINDOW} AS std_rmse",
        f"sqrt(sum(rmse * rmse * cards) {RUN_WINDOW} / sum(cards) {RUN_WINDOW}) AS pooled_rmse",
    )


def outlier_auc(
    spark: SparkSession, data_dir: str, runs_in: str | None = None
) -> DataFrame:
    """Compute the exact per-fold AUC and its mean for each outlier classifier and ranker."""
    tables = Tables(spark, data_dir, runs_in)
    runs = collect_runs(tables.read("model_runs").filter(IS_OUTLIER_TASK))
    return metrics.roc_auc(
        _load_labelled_predictions(tables, runs, "outlier"), RUN_FOLD_KEY
    ).selectExpr(
        *RUN_FOLD_KEY,
        "cards",
        "positives AS outliers",
        "auc",
        f"avg(auc) {RUN_WINDOW} AS mean_auc",
    )


def approx_outlier_auc(
    spark: SparkSession, data_dir: str, runs_in: str | None = None
) -> DataFrame:
    """Estimate each run's pooled outlier AUC to within 0.002, treating low loyalty as high risk."""
    tables = Tables(spark, data_dir, runs_in)
    runs = collect_runs(tables.read("model_runs"))
    risk_score = col("prediction") * _direction(runs)
    scored_df = _load_labelled_predictions(tables, runs, "outlier").withColumn(
        "prediction", risk_score
    )
    return metrics.approx_roc_auc(scored_df, ["run_id"]).withColumnRenamed(
        "positives", "outliers"
    )


def outlier_ndcg(
    spark: SparkSession, data_dir: str, runs_in: str | None = None
) -> DataFrame:
    """Compute per-fold NDCG@5 for each outlier classifier and ranker."""
    tables = Tables(spark, data_dir, runs_in)
    runs = collect_runs(tables.read("model_runs").filter(IS_OUTLIER_TASK))
    return metrics.ndcg(
        _load_labelled_predictions(tables, runs, "outlier"), RUN_FOLD_KEY
    )


def best_iteration(
    spark: SparkSession,
    data_dir: str,
    patience: int = EARLY_STOPPING_PATIENCE,
    runs_in: str | None = None,
) -> DataFrame:
    """Find the best round per run and fold by applying early stopping to stored validation curves."""
    tables = Tables(spark, data_dir, runs_in)
    runs = collect_runs(tables.read("model_runs"))
    loss_sign = -_direction(runs)
    curves_df = filter_by_runs(tables.read("validation_curves"), runs).filter(
        "valid_score IS NOT NULL"
    )
    losses_df = curves_df.withColumn("loss", col("valid_score") * loss_sign)
    best_rounds_df = find_best_rounds(losses_df, RUN_FOLD_KEY, patience)
    return best_rounds_df.withColumn(
        "best_score", col("best_loss") * loss_sign
    ).selectExpr(
        *RUN_FOLD_KEY,
        "best_round",
        "best_score",
        "stopped",
        f"int(floor(avg(best_round) {RUN_WINDOW})) AS mean_best_round",
    )


def mean_importance(
    spark: SparkSession, data_dir: str, runs_in: str | None = None
) -> DataFrame:
    """Rank each run's features by mean importance across the folds in which they appear."""
    mean_importances_df = _load_mean_importances(spark, data_dir, runs_in)
    return importances.with_importance_rank(mean_importances_df, ["run_id"])


def importance_extremes(
    spark: SparkSession,
    data_dir: str,
    top: int = TOP_FEATURES,
    bottom: int = BOTTOM_FEATURES,
    runs_in: str | None = None,
) -> DataFrame:
    """Return the most and least important features for each run."""
    mean_importances_df = _load_mean_importances(spark, data_dir, runs_in)
    return importances.top_and_bottom_features(
        mean_importances_df, ["run_id"], top, bottom
    )


def _load_labelled_predictions(
    tables: Tables, runs: Sequence[Run], label: str
) -> DataFrame:
    predictions_df = filter_by_runs(tables.train_predictions, runs).filter(
        "prediction IS NOT NULL"
    )
    labels_df = tables.train.selectExpr("card_id", f"{label} AS label")
    return predictions_df.distinct().join(labels_df, "card_id")


def _direction(runs: Sequence[Run]) -> Column:
    """Return -1 for regression runs (lower means a better score or higher outlier risk), else 1."""
    regression_run_ids = [run.run_id for run in runs if run.task == "regression"]
    return when(col("run_id").isin(regression_run_ids), -1.0).otherwise(1.0)


def _load_mean_importances(
    spark: SparkSession, data_dir: str, runs_in: str | None
) -> DataFrame:
    fold_importances_df = Tables(spark, data_dir, runs_in).read("fold_importances")
    return importances.mean_importances(fold_importances_df, ["run_id"])
