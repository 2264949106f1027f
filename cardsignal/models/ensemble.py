"""Training, prediction and persistence for an ensemble with one model per fold."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from statistics import fmean
from threading import BoundedSemaphore
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, when

from cardsignal.features.domain import Domain
from cardsignal.models.batched_forest import BatchedForest
from cardsignal.models.inputs import CARD_COLUMNS, FeatureLayout, TrainingData
from cardsignal.models.learners import FoldModel, Learner
from cardsignal.models.saved_trees import SavedTrees
from cardsignal.models.tasks import Task
from cardsignal.operators.wide import project
from cardsignal.schemas import CARD_KEY
from cardsignal.session import map_concurrently
from cardsignal.sources.workspace import Commit

OUTLIER_RATES_NAME = "outlier_rates"

# Each running fit caches its data, so cap concurrent fits across all folds, models and shifts.
FITS_AT_ONCE = BoundedSemaphore(10)


class FeatureImportance(NamedTuple):
    """A feature's per-fold and mean importance, and its 1-based rank."""

    feature: str
    per_fold: list[float]
    mean_importance: float
    importance_rank: int


@dataclass(frozen=True)
class FoldEnsemble:
    """Cross-validation models, where model ``k`` was fitted with fold ``k`` held out."""

    task: Task
    layout: FeatureLayout
    log_scale: bool
    models: Sequence[FoldModel]

    @classmethod
    def fit(
        cls, data: TrainingData, learner: Learner, task: Task, seed: int
    ) -> "FoldEnsemble":
        """Fit the fold models concurrently, each with its own Spark jobs."""
        if task.metric not in learner.metrics:
            raise ValueError(
                f"{type(learner).__name__} cannot learn the task {task.name!r}."
            )

        def fit_fold(fold_learner: Learner, fold: int) -> FoldModel:
            with FITS_AT_ONCE:
                splits = data.split(
                    fold, task, fold_learner.log_scale, fold_learner.needs_vectors
                )
                return fold_learner.fit(*splits, task, seed + fold)

        models = [fit_fold(learner, 0)] if learner.needs_scout else []
        tuned_learner = learner.informed_by(models[0]) if models else learner
        remaining_folds = range(len(models), data.folds)
        models += map_concurrently(
            data.rows.sparkSession,
            lambda fold: fit_fold(tuned_learner, fold),
            remaining_folds,
        )
        return cls(task, data.layout, learner.log_scale, models)

    def with_fold_outputs(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a column with one output array per model to the assembled rows, in a single pass.

        A card assigned to a fold gets null from the models that trained on it.
        """
        if all(scorers := [model.scorer for model in self.models]):
            scored_df = df.withColumn(
                output_col, self.layout.outputs(scorers, self.log_scale)
            )
            mask_sql = "(output, model) -> IF(fold IS NULL OR fold = model, array(output), NULL)"
            return scored_df.withColumn(
                output_col, expr(f"transform({output_col}, {mask_sql})")
            )

        scored_df, fold_cols = df, []
        for fold, model in enumerate(self.models):
            fold_col = f"_output_{fold}"
            vector = self.layout.vector(fold, self.log_scale)
            is_unseen = expr(f"fold IS NULL OR fold = {fold}")
            if isinstance(model.pipeline, BatchedForest):
                unseen_df = df.filter(is_unseen).withColumn("features", vector)
                outputs_df = model.pipeline.outputs(unseen_df, self.task, fold_col)
                scored_df = scored_df.join(outputs_df, CARD_KEY, "left")
            else:
                output = when(is_unseen, self.task.output_array()).alias(fold_col)
                transformed_df = model.pipeline.transform(
                    scored_df.withColumn("features", vector)
                )
                scored_df = transformed_df.select(*df.columns, *fold_cols, output)
            fold_cols.append(fold_col)
        return scored_df.select(*df.columns, array(*fold_cols).alias(output_col))

    def score_by_fold(self, matrix: DataFrame, output_col: str) -> DataFrame:
        """Return ``card_id`` and every model's outputs for the unseen cards in a feature matrix."""
        assembled_df = self.layout.assemble_unseen(matrix)
        return self.with_fold_outputs(assembled_df, output_col).select(
            "card_id", output_col
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Return each card with its ``label`` and the task's outputs.

        Cards assigned to a fold get out-of-fold predictions; the rest get the mean of all models.
        """
        outputs_df = self.with_fold_outputs(df, "outputs").selectExpr(
            *CARD_COLUMNS, "array_compact(outputs) AS outputs"
        )
        mean_exprs = {
            name: mean_output_sql("outputs", index)
            for index, name in enumerate(self.task.outputs)
        }
        return project(
            outputs_df, CARD_COLUMNS, {"label": self.task.label, **mean_exprs}
        )

    def importances(self) -> list[FeatureImportance]:
        """Return all features ranked by normalized gain, or an empty list for non-tree learners."""
        return rank_features(
            self.layout.names, [model.importances for model in self.models]
        )

    def save(self, commit: Commit) -> None:
        """Write everything needed for scoring, including the feature order, to an open commit."""
        commit.notes.update(
            learned=asdict(self.task),
            folds=len(self.models),
            features=self.layout.names,
            extras=self.layout.extras,
            kind=self.layout.kind,
            domain=asdict(self.layout.domain),
            log_scale=self.log_scale,
            batched=isinstance(self.models[0].pipeline, BatchedForest),
        )
        if self.layout.fold_rates is not None:
            commit.write(self.layout.fold_rates, OUTLIER_RATES_NAME)

        def save_fold(fold: int) -> None:
            self.models[fold].pipeline.save(commit.path(f"fold_{fold}"))
            commit.adopt(f"fold_{fold}")

        map_concurrently(commit.spark, save_fold, range(len(self.models)))

    @classmethod
    def load(cls, commit: Commit) -> "FoldEnsemble":
        """Load saved models, raising ``ValueError`` if they were trained on different features."""
        metadata = commit.notes
        rates_df = (
            commit.read(OUTLIER_RATES_NAME)
            if OUTLIER_RATES_NAME in commit.tables
            else None
        )
        domain = Domain.from_notes(metadata.get("domain"))
        layout = FeatureLayout(
            rates_df, metadata["extras"], metadata.get("kind", "float"), domain
        )
        if tuple(metadata["features"]) != layout.names:
            raise ValueError(f"The models in {commit.folder} expect other features.")

        def load_fold(fold: int) -> FoldModel:
            model_path = commit.path(f"fold_{fold}")
            if metadata.get("batched"):
                return FoldModel(BatchedForest.load(commit.spark, model_path))
            pipeline = PipelineModel.load(model_path)
            if len(pipeline.stages) > 1:
                return FoldModel(pipeline)
            return FoldModel(
                pipeline,
                scorer=SavedTrees.in_pipeline(commit.spark, model_path).scorer(),
            )

        models = map_concurrently(commit.spark, load_fold, range(metadata["folds"]))
        return cls(Task(**metadata["learned"]), layout, metadata["log_scale"], models)


def rank_features(
    names: Sequence[str], model_importances: Sequence[Sequence[float]]
) -> list[FeatureImportance]:
    """Rank features by descending mean importance, breaking ties by name."""
    per_feature = dict(zip(names, zip(*model_importances)))
    ranked = sorted(per_feature, key=lambda name: (-fmean(per_feature[name]), name))
    return [
        FeatureImportance(name, list(per_feature[name]), fmean(per_feature[name]), rank)
        for rank, name in enumerate(ranked, start=1)
    ]


def mean_output_sql(outputs_col: str, index: int = 0) -> str:
    """Build SQL that averages the output at ``index`` over an array of per-model outputs."""
    return f"aggregate({outputs_col}, 0D, (total, output) -> total + output[{index}]) / size({outputs_col})"
