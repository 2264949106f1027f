"""Staged evaluation of a tree ensemble, without a refit or a separate pass for each tree."""

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, lit

from cardsignal.evaluation import metrics
from cardsignal.models.tasks import METRICS, Task
from cardsignal.models.tree_walks import as_matrix
from cardsignal.operators.small import collect_small
from cardsignal.session import cut_lineage

# Maximum number of trees scored per pass, which also caps the exploded rows per card.
BLOCK_TREES = 64

# Fallback AUC when only one class is present.
UNDEFINED_AUC = 0.5

RUNNING_SUMS_SQL = """aggregate(leaf_values, slice(margins, -1, 1),
    (sums, value) -> array_append(sums, element_at(sums, -1) + value),
    sums -> slice(sums, 2, size(sums)))"""


class TreeBlock(Protocol):
    """A block of trees that can be scored in one pass."""

    count: int

    def with_leaf_values(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add an array column holding each tree's leaf value for the row's ``features``."""


class RunningScores:
    """Tracks the task's metric on a labelled dataset after each added tree.

    Each row's margin (the cumulative sum of its leaf values) is carried between blocks, so each
    tree is evaluated once per row and only one block is in memory. Set ``averaged`` for forests.
    If ``trees`` (the maximum tree count) is given, the final checkpoint omits the features.
    """

    def __init__(
        self,
        cards: DataFrame,
        task: Task,
        averaged: bool = False,
        trees: int | None = None,
    ):
        self.scores: list[float] = []
        self._cards = cards.withColumn("margins", array(lit(0.0)))
        self._metric = task.metric
        self._averaged = averaged
        self._trees = trees

    @property
    def losses(self) -> list[float]:
        """The scores, negated where needed so that lower is always better."""
        return (
            self.scores if self._metric == "rmse" else [-score for score in self.scores]
        )

    def add(self, block: TreeBlock) -> None:
        """Evaluate the next block and record the metric after each of its trees."""
        leaf_values_df = block.with_leaf_values(self._cards, "leaf_values")
        margins_df = leaf_values_df.withColumn("margins", expr(RUNNING_SUMS_SQL))
        if len(self.scores) + block.count == self._trees:
            margins_df = margins_df.drop("features")
        self._cards = cut_lineage(margins_df.drop("leaf_values"))

        eval_df = (
            filter_ndcg_candidates(self._cards)
            if self._metric == "ndcg"
            else self._cards
        )
        staged_df = eval_df.selectExpr("*", "posexplode(margins) AS (tree, margin)")
        divisor_sql = f"({len(self.scores)} + tree + 1)" if self._averaged else "1"
        metric_fn = (
            metrics.grouped_ndcg if self._metric == "ndcg" else METRICS[self._metric]
        )
        metrics_df = metric_fn(
            staged_df.withColumn("prediction", expr(f"margin / {divisor_sql}")),
            ["tree"],
        )
        for row in collect_small(metrics_df, ["tree"]):
            self.scores.append(
                UNDEFINED_AUC if row[self._metric] is None else row[self._metric]
            )


def filter_ndcg_candidates(
    cards: DataFrame, depth: int = metrics.NDCG_DEPTH
) -> DataFrame:
    """Keep only the rows that can affect NDCG at any of the stages in ``margins``.

    A row with label 0 matters only if it ranks in its group's top ``depth``, so it must also do so
    within its own batch. Dropping the rest avoids sorting the full dataset once per tree.
    """

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sort_keys = [("group_no", "ascending"), ("card_id", "ascending")]
        for batch in filter(len, batches):
            sorted_batch = batch.take(
                pc.sort_indices(batch, sort_keys, null_placement="at_start")
            )
            group_ids = (
                sorted_batch["group_no"].dictionary_encode("encode").indices.to_numpy()
            )
            is_top_k = (
                np.arange(len(group_ids)) - np.searchsorted(group_ids, group_ids)
                < depth
            )
            is_candidate = sorted_batch["label"].to_numpy(zero_copy_only=False) != 0
            for margins in as_matrix(sorted_batch["margins"]).T:
                is_candidate[np.lexsort((-margins, group_ids))[is_top_k]] = True
            yield sorted_batch.filter(is_candidate)

    projected_df = cards.select("card_id", "group_no", "label", "margins")
    return projected_df.mapInArrow(filter_batches, projected_df.schema.simpleString())
