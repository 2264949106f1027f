"""A linear ranker trained on all pairs in each query group without materialising them."""

import logging
import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from cardsignal.models.learners import FoldModel, Learner
from cardsignal.models.tasks import Task
from cardsignal.models.tree_walks import as_matrix, features_as_array
from cardsignal.operators.small import collect_small, create_small_df

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

log = logging.getLogger(__name__)

CLASS_KEYS = ["group_no", "label"]
DIFFERENCE_SCHEMA = "label double, weight double, difference array<double>"


@dataclass(frozen=True)
class PairwiseRanker(Learner):
    """Least-squares ranker with a target margin of 1 between each group's positives and negatives.

    For a group with ``p`` positives and ``n`` negatives, the sum of squared errors over all pairs
    is exactly::

        n * (squared deviations of the positives' scores from their mean)
        + p * (the same for the negatives)
        + p * n * (mean positive score - mean negative score - 1) ** 2

    This is a weighted regression with one row per card and one per group, so cost scales with the
    number of cards rather than pairs. The card rows contribute only through their scatter matrix,
    which Spark computes in one pass. ``penalty`` is the L2 strength on standardised features.
    """

    penalty: float = 1.0

    metrics = ("ndcg",)
    bounds = {"penalty": (0.01, 5.0)}
    log_scale = True
    needs_vectors = False

    def fit(
        self, train: DataFrame, valid: DataFrame, task: Task, seed: int
    ) -> FoldModel:
        spark = train.sparkSession
        counts_by_key = {
            row[:2]: row[2]
            for row in collect_small(train.groupBy(CLASS_KEYS).count(), CLASS_KEYS)
        }
        if not counts_by_key:
            raise ValueError("A ranker needs at least one card to learn from.")
        index_by_key = {key: i for i, key in enumerate(counts_by_key)}
        class_counts = np.array([*counts_by_key.values()], float)
        opposite_counts = np.array(
            [
                counts_by_key.get((group, 1 - label), 0)
                for group, label in counts_by_key
            ],
            float,
        )
        mean, std, centroids, scatter = _compute_moments(
            train, index_by_key, class_counts, opposite_counts
        )

        # Two synthetic rows with the data's mean and std give the same scaler as the full dataset.
        scaler_rows = [(mean + sign * std / math.sqrt(2),) for sign in (-1, 1)]
        scaler = StandardScaler(
            inputCol="features", outputCol="scaled", withMean=True
        ).fit(
            _with_vector_column(
                create_small_df(spark, scaler_rows, "features array<double>"),
                "features",
                "features",
            )
        )
        scale = _safe_reciprocal(scaler.std.toArray())
        rows = []
        for (group, label), index in index_by_key.items():
            if label == 1 and opposite_counts[index]:
                centroid_diff = (
                    centroids[index] - centroids[index_by_key[group, 0]]
                ) * scale
                rows.append(
                    (1.0, class_counts[index] * opposite_counts[index], centroid_diff)
                )
        if rows:
            rows += _build_synthetic_rows(
                scatter * scale * scale[:, None], class_counts @ opposite_counts
            )
        else:
            log.warning(
                "No query group has both classes, so all cards will get the same score."
            )
            rows.append((0.0, 1.0, np.zeros(len(mean))))
        regression = LinearRegression(
            featuresCol="scaled",
            weightCol="weight",
            regParam=self.penalty,
            fitIntercept=False,
            standardization=False,
        )
        differences_df = _with_vector_column(
            create_small_df(spark, rows, DIFFERENCE_SCHEMA), "difference", "scaled"
        )
        model = regression.fit(differences_df)
        scaler_mean = scaler.mean.toArray()
        coefficients = model.coefficients.toArray() * scale

        def score_batch(features: np.ndarray) -> np.ndarray:
            return ((features - scaler_mean) * coefficients).sum(axis=1)

        return FoldModel(PipelineModel([scaler, model]), scorer=score_batch)


def _compute_moments(
    train: DataFrame,
    index_by_key: dict[tuple, int],
    class_counts: np.ndarray,
    weights: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Compute the feature mean and std, class centroids and weighted within-class scatter matrix.

    All are computed in one pass. Values are shifted by a reference row to avoid losing precision on
    large values, and the centroids are returned relative to that row.
    """
    features_df = train.select(*CLASS_KEYS, features_as_array(train).alias("values"))
    reference_row = as_matrix(
        features_df.limit(1).toArrow()["values"].combine_chunks()
    )[0]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(
            (1 + len(index_by_key) + len(reference_row), len(reference_row))
        )
        sum_squares, class_sums, cross_products = np.split(
            totals, [1, 1 + len(index_by_key)]
        )
        for batch in filter(len, batches):
            class_keys = zip(*(batch[name].to_numpy().tolist() for name in CLASS_KEYS))
            class_indices = np.array([index_by_key[key] for key in class_keys])
            offsets = as_matrix(batch["values"]) - reference_row
            sum_squares += np.einsum("ij,ij->j", offsets, offsets)
            class_sums += (
                class_indices == np.arange(len(index_by_key))[:, None]
            ) @ offsets
            offsets *= np.sqrt(weights[class_indices, None])
            cross_products += offsets.T @ offsets
        yield pa.record_batch({"packed": [totals.tobytes()]})

    partial_sums_rdd = features_df.mapInArrow(
        aggregate_partition, "packed binary"
    ).rdd.map(lambda row: np.frombuffer(row.packed))
    totals = partial_sums_rdd.treeReduce(np.add).reshape(-1, len(reference_row))
    (sum_squares,), class_sums, cross_products = np.split(
        totals, [1, 1 + len(index_by_key)]
    )
    mean = class_sums.sum(axis=0) / class_counts.sum()
    centroids = class_sums / class_counts[:, None]
    variance = (sum_squares - class_counts.sum() * mean**2).clip(min=0) / max(
        class_counts.sum() - 1, 1
    )
    return (
        reference_row + mean,
        np.sqrt(variance),
        centroids,
        cross_products - (weights * class_sums.T) @ centroids,
    )


def _build_synthetic_rows(scatter: np.ndarray, total_weight: float) -> list[tuple]:
    """Build symmetric pairs of label-0 rows with the given scatter matrix and total weight."""
    eigenvalues, eigenvectors = np.linalg.eigh(scatter)
    points = (
        eigenvectors
        * np.sqrt(eigenvalues.clip(min=0) * len(eigenvectors) / total_weight)
    ).T * (np.diag(scatter) > 0)
    return [
        (0.0, total_weight / 2 / len(eigenvectors), sign * point)
        for point in points
        for sign in (-1, 1)
    ]


def _safe_reciprocal(values: np.ndarray) -> np.ndarray:
    return np.divide(1, values, out=np.zeros(len(values)), where=values > 0)


def _with_vector_column(df: DataFrame, array_col: str, vector_col: str) -> DataFrame:
    return df.coalesce(1).withColumn(vector_col, array_to_vector(array_col))
