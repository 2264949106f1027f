"""Learning task definitions and their evaluation metrics."""

from dataclasses import dataclass, replace
from statistics import fmean, pstdev
from typing import Any

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr

from cardsignal.evaluation import metrics
from cardsignal.functions.labels import outlier_label
from cardsignal.operators.small import collect_small

METRICS = {"rmse": metrics.rmse, "auc": metrics.roc_auc, "ndcg": metrics.ndcg}


@dataclass(frozen=True)
class FoldScores:
    """Metric values per validation fold, omitting folds where the metric is undefined."""

    metric: str
    by_fold: dict[int, float]
    pooled: float | None = None

    @property
    def mean(self) -> float | None:
        """The unweighted mean across folds."""
        return fmean(self.by_fold.values()) if self.by_fold else None

    @property
    def loss(self) -> float:
        """The mean score, negated where needed so that lower is always better."""
        if self.mean is None:
            return float("inf")
        return self.mean if self.metric == "rmse" else -self.mean

    def findings(self) -> dict[str, Any]:
        """Summarize the scores for a report, using the population standard deviation."""
        summary = {
            f"fold_{self.metric}": self.by_fold,
            f"mean_{self.metric}": self.mean,
            f"std_{self.metric}": (
                pstdev(self.by_fold.values()) if self.by_fold else None
            ),
            f"pooled_{self.metric}": self.pooled,
        }
        return {name: value for name, value in summary.items() if value is not None}


@dataclass(frozen=True)
class Task:
    """A learning task: a ``label`` SQL expression over the feature matrix and its metric.

    ``classes`` is 0 for models that output a continuous value. Binary classifiers output the
    probability of class 1, and multiclass classifiers output one probability per class.
    """

    name: str
    label: str
    metric: str
    classes: int = 0

    @property
    def ranks(self) -> bool:
        """Whether this is a ranking task, where only the order within a query group matters."""
        return self.metric == "ndcg"

    @property
    def outputs(self) -> list[str]:
        """The prediction column names."""
        if self.classes > 2:
            return [f"probability_{class_index}" for class_index in range(self.classes)]
        return ["prediction"]

    def label_column(self) -> Column:
        """Build the MLlib label column. Nominal metadata preserves classes missing from a fold."""
        label = expr(f"double({self.label})")
        if not self.classes:
            return label.alias("label")
        nominal_attr = {"type": "nominal", "num_vals": self.classes}
        return label.alias("label", metadata={"ml_attr": nominal_attr})

    def output_array(self) -> Column:
        """Build an array of the ``outputs`` from an MLlib model's output columns."""
        if not self.classes:
            return array("prediction")
        return F.slice(
            vector_to_array("probability"), -len(self.outputs), len(self.outputs)
        )

    def score(self, predictions: DataFrame) -> FoldScores:
        """Evaluate out-of-fold predictions. Multiclass tasks use macro-averaged one-vs-rest AUC."""
        labeled = predictions.filter("fold IS NOT NULL AND label IS NOT NULL")
        group_cols = ["fold"]
        if self.classes > 2:
            explode_expr = (
                f"posexplode(array({', '.join(self.outputs)})) AS (class, prediction)"
            )
            labeled = labeled.selectExpr("fold", "label", explode_expr)
            labeled = labeled.withColumn("label", expr("int(label = class)"))
            group_cols.append("class")

        rows = collect_small(
            METRICS[self.metric](labeled, group_cols).dropna(subset=[self.metric]),
            group_cols,
        )
        by_fold = {
            fold: fmean(row[self.metric] for row in rows if row.fold == fold)
            for fold in sorted({row.fold for row in rows})
        }
        if self.metric != "rmse" or not rows:
            return FoldScores(self.metric, by_fold)
        pooled_rmse = (
            fmean([row.rmse**2 for row in rows], [row.cards for row in rows]) ** 0.5
        )
        return FoldScores(self.metric, by_fold, pooled_rmse)


LOYALTY = Task("regression", "target", "rmse")
OUTLIER = Task("classification", outlier_label(), "auc", classes=2)
OUTLIER_RANK = Task("rank", outlier_label(), "ndcg")
IS_TEST_CARD = Task("origin", "int(NOT is_train)", "auc", classes=2)

TASKS = {task.name: task for task in (LOYALTY, OUTLIER, OUTLIER_RANK)}


def get_task(name: str) -> Task:
    """Look up a task: ``regression`` for loyalty, ``classification`` or ``rank`` for outliers."""
    if name not in TASKS:
        raise ValueError(f"Unknown task {name!r}; choose from {sorted(TASKS)}.")
    return TASKS[name]


def infer_task(train_df: DataFrame, label: str) -> Task:
    """Infer binary classification if the label has exactly two values, otherwise regression.

    For classification, the larger value is the positive class.
    """
    labels = train_df.selectExpr(f"double({label}) AS value")
    low, high = labels.selectExpr("min(value)", "max(value)").first()
    if low != high and labels.filter(f"value > {low}D AND value < {high}D").isEmpty():
        return replace(OUTLIER, label=f"int(double({label}) = {high}D)")
    return replace(LOYALTY, label=label)
