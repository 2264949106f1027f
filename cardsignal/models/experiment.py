"""End-to-end training runs: data loading, cross-validation and artifact storage."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame

from cardsignal.evaluation.importances import BOTTOM_FEATURES, TOP_FEATURES
from cardsignal.features.population import Population
from cardsignal.features.store import FeatureStore
from cardsignal.models.ensemble import FoldEnsemble, FeatureImportance
from cardsignal.models.inputs import ROWS_PER_TASK, FeatureLayout, TrainingData
from cardsignal.models.learners import Learner
from cardsignal.models.tasks import LOYALTY, FoldScores, Task
from cardsignal.operators.folds import (
    FOLD_COUNT,
    FOLD_SEED,
    with_folds,
    with_query_groups,
)
from cardsignal.operators.small import create_small_df
from cardsignal.operators.wide import union_all
from cardsignal.schemas import TABLE_SCHEMAS, to_ddl
from cardsignal.session import map_concurrently, cut_lineage, run_concurrently
from cardsignal.sources.predictions import PredictionStore, Run, write_submission
from cardsignal.sources.workspace import Commit, Entry

DATASET = "final"

IMPORTANCE_SCHEMA = "feature string, per_fold array<double>, mean_importance double, importance_rank int"


def load_training_data(
    store: FeatureStore,
    shift: int = 0,
    folds: int = FOLD_COUNT,
    seed: int = FOLD_SEED,
    matrix: DataFrame | None = None,
    extra_features: Sequence[str] = (),
    ranks: bool = False,
    task_rows: int = ROWS_PER_TASK,
) -> TrainingData:
    """Load a shift's feature matrix with its stored fold assignments and per-fold outlier rates.

    Pass ``matrix`` to use a different feature matrix that also has the ``extra_features`` columns.
    For ranking tasks (``ranks``), card IDs are assigned to query groups once for all folds.
    """
    features_df, rates_df, num_cards = run_concurrently(
        store.spark,
        lambda: store.matrix(shift) if matrix is None else matrix,
        lambda: store.fold_rates(folds, seed),
        lambda: store.encoded_cards().count(),
    )

    def add_folds(assembled_df: DataFrame, num_tasks: int) -> DataFrame:
        fold_assignments = store.folds(folds, seed)
        with_folds_df = with_folds(assembled_df, fold_assignments)
        return (
            with_query_groups(with_folds_df, fold_assignments, folds, num_tasks)
            if ranks
            else with_folds_df
        )

    layout = FeatureLayout(rates_df, tuple(extra_features), domain=store.domain)
    return TrainingData.of(features_df, layout, folds, num_cards, task_rows, add_folds)


def summarize_importances(
    importances: Sequence[FeatureImportance],
) -> dict[str, dict[str, float]]:
    """Return the top and bottom features of a ranked list, formatted for a report."""
    means = [(row.feature, row.mean_importance) for row in importances]
    return {
        "top_features": dict(means[:TOP_FEATURES]),
        "bottom_features": dict(means[-BOTTOM_FEATURES:]),
    }


def export_importances(
    entry: Entry, importances: Sequence[FeatureImportance], folds: int
) -> DataFrame:
    """Write each feature's per-fold and mean importances as CSV, and return them."""
    importances_df = create_small_df(entry.spark, importances, IMPORTANCE_SCHEMA)
    fold_exprs = [f"per_fold[{fold}] AS fold_{fold}" for fold in range(folds)]
    flattened_df = importances_df.selectExpr(
        "importance_rank", "feature", "mean_importance", *fold_exprs
    )
    entry.export(flattened_df.coalesce(1))
    return importances_df


@dataclass(frozen=True)
class Experiment:
    """A training configuration: a learner named ``model``, its task and its input data."""

    model: str
    learner: Learner
    task: Task = LOYALTY
    shift: int = 0
    dataset: str = DATASET
    folds: int = FOLD_COUNT
    seed: int = FOLD_SEED
    task_rows: int = ROWS_PER_TASK

    @property
    def tags(self) -> dict[str, Any]:
        """The tags that identify this experiment's stored results."""
        return {
            "task": self.task.name,
            "model": self.model,
            "dataset": self.dataset,
            "shift": self.shift,
        }

    @property
    def settings(self) -> str:
        """The settings that affect predictions but are not covered by ``tags``."""
        split_settings = (
            f"folds={self.folds} seed={self.seed} task_rows={self.task_rows}"
        )
        return f"{self.learner} label={self.task.label} {split_settings}"

    def data(
        self,
        store: FeatureStore,
        matrix: DataFrame | None = None,
        extra_features: Sequence[str] = (),
    ) -> TrainingData:
        """Load this experiment's data with ``load_training_data``."""
        data_args = self.shift, self.folds, self.seed
        return load_training_data(
            store, *data_args, matrix, extra_features, self.task.ranks, self.task_rows
        )

    def produced(self, run: Run, store: FeatureStore) -> bool:
        """Return whether a stored run matches this experiment and the current feature version."""
        expected = (tuple(self.tags.values()), self.settings, store.feature_version)
        return (run.tags, run.settings, run.data_version) == expected

    def saved_models(self, store: FeatureStore) -> Commit | None:
        """Return the completed model commit for these settings and the current feature version, if any."""
        commit = store.workspace.entry("models", **self.tags).holds(
            store.feature_version
        )
        return commit if commit and commit.notes["settings"] == self.settings else None

    def run(self, store: FeatureStore, data: TrainingData | None = None) -> "Outcome":
        """Cross-validate and report. Experiments on the same shift and folds can share ``data``."""
        outcome = self.cross_validate(store, data or self.data(store))
        outcome.report()
        return outcome

    def cross_validate(self, store: FeatureStore, data: TrainingData) -> "Outcome":
        """Fit the fold models, predict every card and score the held-out ones."""
        return self.assess(
            store, data, FoldEnsemble.fit(data, self.learner, self.task, self.seed)
        )

    def assess(
        self, store: FeatureStore, data: TrainingData, ensemble: FoldEnsemble
    ) -> "Outcome":
        """Predict every card with fitted fold models, and score the held-out ones."""
        predictions_df = cut_lineage(ensemble.predict(data.rows))
        return Outcome(
            self, store, ensemble, predictions_df, self.task.score(predictions_df)
        )


@dataclass(frozen=True)
class Outcome:
    """An experiment's results, with methods to save them to the workspace."""

    experiment: Experiment
    store: FeatureStore
    ensemble: FoldEnsemble
    predictions: DataFrame
    scores: FoldScores

    def report(self) -> None:
        """Report the fold scores, the best rounds if boosting stopped early, and importances."""
        summary = {"settings": self.experiment.settings, **self.scores.findings()}
        if curves := [model.curve for model in self.ensemble.models if model.curve]:
            summary["best_rounds"] = [curve.best_round for curve in curves]
            summary["mean_best_round"] = sum(summary["best_rounds"]) / len(curves)
            summary["mean_best_score"] = sum(
                curve.best_score for curve in curves
            ) / len(curves)
            summary["best_valid_scores"] = [curve.best_score for curve in curves]
            if curves[0].train:
                summary["best_train_scores"] = [
                    c.train[c.best_round - 1] for c in curves
                ]

        importances = self.ensemble.importances()
        summary |= summarize_importances(importances)
        details = {"importances": [row._asdict() for row in importances]}
        self.store.workspace.report(
            "training", summary, details, **self.experiment.tags
        )

    def store_predictions(self) -> Run:
        """Save the predictions, curves and importances to the prediction store as a new run."""
        run = Run.now(
            **self.experiment.tags,
            settings=self.experiment.settings,
            data_version=self.store.feature_version,
        )
        predictions_df = self.predictions.selectExpr(
            f"{run.run_id}L AS run_id", "is_train", "card_id", "fold", "prediction"
        )
        PredictionStore(self.store.workspace).save(
            [run], predictions_df, **self._logs(run.run_id)
        )
        return run

    def save_models(self) -> Entry:
        """Save the fold models with the run's tags and the ``Population`` they were trained on."""
        entry = self._entry("models")
        population = Population.of(self.store, self.experiment.shift)
        metadata = {
            "settings": self.experiment.settings,
            "source": self.store.feature_version,
        }
        with entry.commit(**self.experiment.tags, **metadata) as commit:
            map_concurrently(
                commit.spark,
                lambda artifact: artifact.save(commit),
                [self.ensemble, population],
            )
        return entry

    def write_importances(self) -> DataFrame:
        """Write each feature's per-fold and mean importances as CSV, and return them."""
        entry = self._entry("importances")
        folds = self.experiment.folds
        return export_importances(entry, self.ensemble.importances(), folds)

    def write_submission(self, template_df: DataFrame) -> DataFrame:
        """Write the test predictions as a CSV submission with one row per template card."""
        test_df = self.predictions.filter("NOT is_train")
        return write_submission(self._entry("submissions"), template_df, test_df)

    def _logs(self, run_id: int) -> dict[str, DataFrame]:
        """Build the ``validation_curves`` and ``fold_importances`` tables, omitting empty ones."""
        dfs_by_table = {"validation_curves": [], "fold_importances": []}

        def append_rows(table: str, fold: int, rows: Iterable[Sequence]) -> None:
            if keyed_rows := [(run_id, fold, *row) for row in rows]:
                dfs_by_table[table].append(
                    create_small_df(
                        self.store.spark, keyed_rows, to_ddl(TABLE_SCHEMAS[table])
                    )
                )

        for fold, model in enumerate(self.ensemble.models):
            append_rows(
                "fold_importances",
                fold,
                zip(self.ensemble.layout.names, model.importances),
            )
            if curve := model.curve:
                rounds = range(1, len(curve.valid) + 1)
                append_rows(
                    "validation_curves",
                    fold,
                    zip_longest(rounds, curve.train, curve.valid),
                )
        return {
            table: union_all(dfs).coalesce(1)
            for table, dfs in dfs_by_table.items()
            if dfs
        }

    def _entry(self, name: str) -> Entry:
        return self.store.workspace.entry(name, **self.experiment.tags)
