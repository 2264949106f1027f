"""Convert the feature matrix into the input formats used by the learners."""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit

from cardsignal.features.cards import OUTLIER_RATE_COLUMNS, with_rate_arrays
from cardsignal.features.domain import DEFAULT_DOMAIN, Domain
from cardsignal.features.matrix import (
    FEATURE_NAMES,
    NON_FEATURE_COLUMNS,
    features,
    raw_vector_expr,
)
from cardsignal.functions.numbers import double_array, fill_non_finite
from cardsignal.models.batch_columns import to_finite_array
from cardsignal.models.tasks import Task
from cardsignal.models.tree_walks import (
    Scorer,
    matrix_to_list_array,
    as_matrix,
    log_scaled,
    prune_scorer_features,
)
from cardsignal.schemas import ATTRIBUTES
from cardsignal.session import cut_lineage

CARD_COLUMNS = (*NON_FEATURE_COLUMNS, "fold")
FIRST_RATE_INDEX = FEATURE_NAMES.index(next(iter(OUTLIER_RATE_COLUMNS)))

# Training scans the data once per tree level, so partitions should be large enough to limit task
# overhead but still fit in memory.
ROWS_PER_TASK = 50_000


@dataclass(frozen=True)
class FeatureLayout:
    """Defines how a feature matrix row maps to the feature vector of each fold's model.

    The matrix's outlier rates are computed from all labels, so they leak the target. If
    ``fold_rates`` (a table with one rate per fold) is provided, each fold's model uses out-of-fold
    rates for both training and prediction. ``extras`` lists additional feature columns. ``kind`` is
    the element type: float halves storage and masks rounding differences due to summation order.
    """

    fold_rates: DataFrame | None = None
    extras: Sequence[str] = ()
    kind: str = "float"
    domain: Domain = DEFAULT_DOMAIN

    @property
    def names(self) -> tuple[str, ...]:
        """Feature names in vector order."""
        return (*features(self.domain), *self.extras)

    def assemble(
        self, matrix_df: DataFrame, num_partitions: int | None = None
    ) -> DataFrame:
        """Assemble the features into one array column, optionally repartitioning by ``card_id``."""
        df = matrix_df.withColumn(
            "values", to_finite_array(expr(raw_vector_expr(self.extras)), self.kind)
        )
        output_cols = [
            name for name in (*CARD_COLUMNS, "values", "groups") if name in df.columns
        ]
        df = df.select(*output_cols, *ATTRIBUTES)
        if num_partitions:
            df = df.repartition(num_partitions, "card_id")
        if self.fold_rates is None:
            return df.select(*output_cols)
        return with_rate_arrays(df, self.fold_rates).select(
            *output_cols, *OUTLIER_RATE_COLUMNS
        )

    def assemble_unseen(self, matrix_df: DataFrame) -> DataFrame:
        """Assemble features for cards not seen in training, setting ``fold`` to null."""
        return self.assemble(matrix_df.withColumn("fold", lit(None).cast("int")))

    def vector(self, fold: int, log_scale: bool = False) -> Column:
        """Build a fold's feature vector column from assembled rows.

        ``log_scale`` applies a signed log transform to compress heavy tails for linear models.
        """
        values_sql = "values"
        if self.fold_rates is not None:
            suffix_sql = f"slice(values, {FIRST_RATE_INDEX + len(OUTLIER_RATE_COLUMNS) + 1}, {len(self.names)})"
            values_sql = f"concat(slice(values, 1, {FIRST_RATE_INDEX}), {self._rates(fold)}, {suffix_sql})"
        if log_scale:
            values_sql = (
                f"transform({values_sql}, value -> signum(value) * log1p(abs(value)))"
            )
        return array_to_vector(expr(values_sql))

    def parts(self, fold: int, log_scale: bool = False) -> Column:
        """Return the components of ``vector`` as a struct that ``as_matrix`` combines per batch."""
        rates_sql = f"{self._rates(fold)} AS rates, {FIRST_RATE_INDEX} AS slot"
        return expr(f"struct(values, {rates_sql}, {log_scale} AS log_scale)")

    def outputs(self, scorers: Sequence[Scorer], log_scale: bool = False) -> Column:
        """Score assembled rows, returning an array column with one prediction per fold."""
        scale_fn = log_scaled if log_scale else np.asarray
        scorers, feature_indices = prune_scorer_features(
            scorers,
            range(FIRST_RATE_INDEX, FIRST_RATE_INDEX + len(OUTLIER_RATE_COLUMNS)),
        )
        values_sql = (
            f"array({', '.join(f'values[{i}]' for i in feature_indices)})"
            if feature_indices
            else "values"
        )
        rate_offset = (
            feature_indices.index(FIRST_RATE_INDEX)
            if feature_indices
            else FIRST_RATE_INDEX
        )

        @arrow_udf("array<double>")
        def score_batch(*columns: pa.Array) -> pa.Array:
            values, *rates_by_fold = map(as_matrix, columns)
            feature_matrix = scale_fn(values.astype(float))
            predictions = []
            for scorer, rates in zip_longest(scorers, rates_by_fold):
                if rates is not None:
                    feature_matrix[:, rate_offset : rate_offset + rates.shape[1]] = (
                        scale_fn(rates)
                    )
                predictions.append(scorer(feature_matrix))
            return matrix_to_list_array(np.column_stack(predictions))

        folds = range(0 if self.fold_rates is None else len(scorers))
        return score_batch(
            expr(values_sql), *(expr(self._rates(fold)) for fold in folds)
        )

    def _rates(self, fold: int) -> str:
        rate_cols = () if self.fold_rates is None else OUTLIER_RATE_COLUMNS
        return double_array(fill_non_finite(f"{name}[{fold}]") for name in rate_cols)


@dataclass(frozen=True)
class TrainingData:
    """Assembled card features. Rows with a zero-based ``fold`` are trained on; all are scored."""

    rows: DataFrame
    layout: FeatureLayout
    folds: int
    _splits: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @classmethod
    def of(
        cls,
        matrix_df: DataFrame,
        layout: FeatureLayout,
        folds: int,
        cards: int,
        task_rows: int = ROWS_PER_TASK,
        add_folds: Callable[
            [DataFrame, int], DataFrame
        ] = lambda df, num_partitions: df,
    ) -> "TrainingData":
        """Assemble a feature matrix with ``cards`` rows once, for reuse across folds and models.

        Learners sample rows by partition and position, so rows are stored sorted, in partitions of
        about ``task_rows``. The same data, seed and ``task_rows`` then produce the same models on
        any cluster, and a retried Spark task draws the same sample.

        If the matrix has no ``fold`` column, ``add_folds`` joins it on by card. It receives the
        repartitioned rows and the partition count, so only the fold assignments are shuffled.
        """
        num_partitions = max(math.ceil(cards / task_rows), 1)
        df = add_folds(
            layout.assemble(matrix_df, num_partitions), num_partitions
        ).repartition(num_partitions, "card_id")
        return cls(
            cut_lineage(df.sortWithinPartitions("card_id", "is_train")), layout, folds
        )

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Persist the rows that have a fold in Spark's columnar cache while the context is open.

        Each fit scans them several times, and the checkpoint does not support column pruning.
        """
        cached_df = self._folded().persist()
        try:
            cached_df.count()
            yield
        finally:
            cached_df.unpersist()

    def split(
        self, fold: int, task: Task, log_scale: bool = False, vectors: bool = True
    ) -> tuple[DataFrame, DataFrame]:
        """Return a fold's labelled training and validation sets, with ``label`` and ``features``.

        Ranking tasks require a ``groups`` column in the matrix to derive ``group_no``. Identical
        calls return the same DataFrame objects, so learners can share derived results.
        """
        group_cols = [col("groups")[fold].alias("group_no")] if task.ranks else []
        build_features = self.layout.vector if vectors else self.layout.parts
        features_col = build_features(fold, log_scale).alias("features")
        columns = (
            "card_id",
            "is_train",
            "fold",
            task.label_column(),
            features_col,
            *group_cols,
        )
        labelled_df = (
            self._folded().filter(f"({task.label}) IS NOT NULL").select(*columns)
        )
        split_dfs = labelled_df.filter(f"fold != {fold}"), labelled_df.filter(
            f"fold = {fold}"
        )
        return self._splits.setdefault((fold, task, log_scale, vectors), split_dfs)

    def _folded(self) -> DataFrame:
        return self.rows.filter("fold IS NOT NULL")
