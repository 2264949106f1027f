"""A file-backed random forest that loads one batch of trees at a time."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr

from cardsignal.models.saved_trees import SavedTrees
from cardsignal.models.tasks import Task
from cardsignal.models.tree_arrays import TreeArrays
from cardsignal.operators.small import collect_small
from cardsignal.operators.wide import aggregate, union_all
from cardsignal.schemas import CARD_KEY
from cardsignal.session import map_concurrently, cut_lineage
from cardsignal.sources.files import Files


@dataclass(frozen=True)
class BatchedForest:
    """A forest made up of the trees in ``batches``, in order."""

    spark: SparkSession
    batches: Sequence[SavedTrees]

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "BatchedForest":
        """Open a forest written by ``save``. Trees are loaded lazily."""
        names = Files(spark, folder).names(folder)
        return cls(spark, [SavedTrees(spark, f"{folder}/{name}") for name in names])

    @property
    def count(self) -> int:
        """The number of trees."""
        return sum(batch.count for batch in self.batches)

    def save(self, folder: str) -> None:
        """Copy the batches to a new folder without loading them."""

        def copy_batch(batch_index: int) -> None:
            batch = self.batches[batch_index]
            batch.copy(range(batch.count), f"{folder}/batch_{batch_index:06d}")

        map_concurrently(self.spark, copy_batch, range(len(self.batches)))

    def first(self, num_trees: int, parent_dir: str) -> "BatchedForest":
        """Return a forest of the first ``num_trees`` trees.

        A batch that has to be truncated is copied under ``parent_dir``.
        """
        selected_batches = []
        for batch in self.batches:
            if num_trees > 0:
                selected_batches.append(
                    batch.part(range(min(num_trees, batch.count)), parent_dir)
                )
            num_trees -= batch.count
        return BatchedForest(self.spark, selected_batches)

    def outputs(self, cards_df: DataFrame, task: Task, output_col: str) -> DataFrame:
        """Return each card's key and an array of the task's outputs, averaged over all trees.

        Only the running totals are carried from one batch to the next.
        """
        names, totals = task.outputs, []
        for scored_df, sum_cols in self._sums(cards_df, task):
            combined_df = union_all(
                [
                    scored_df.select(*CARD_KEY, *sum_cols).toDF(*CARD_KEY, *names),
                    *totals,
                ]
            )
            totals_df = aggregate(
                combined_df, CARD_KEY, {name: f"sum({name})" for name in names}
            )
            totals = [cut_lineage(totals_df)]
        means = array(*(col(name) / self.count for name in names))
        return totals[0].select(*CARD_KEY, means.alias(output_col))

    def leaves(self) -> int:
        """Count the leaves across all trees."""

        def count_leaves(batch: SavedTrees) -> int:
            return batch.nodes().filter("slot IS NULL").count()

        return sum(map_concurrently(self.spark, count_leaves, self.batches))

    def importances(self) -> list[float]:
        """Return each feature's normalized gain, averaged over trees with at least one split."""
        shares = sum(map_concurrently(self.spark, _sum_gain_shares, self.batches))
        return (shares / (shares.sum() or 1)).tolist()

    def _sums(
        self, cards_df: DataFrame, task: Task
    ) -> Iterator[tuple[DataFrame, list[Column]]]:
        """For each group of trees, yield the scored cards and each output summed over the group."""
        if task.classes:
            outputs = [task.output_array()[i] for i in range(len(task.outputs))]
            for batch in self.batches:
                yield batch.load().transform(cards_df), [
                    output * batch.count for output in outputs
                ]
        else:
            total = expr("aggregate(leaf_values, 0D, (total, value) -> total + value)")
            for block in TreeArrays.blocks(self.batches):
                yield block.with_leaf_values(cards_df, "leaf_values"), [total]


def _sum_gain_shares(batch: SavedTrees) -> np.ndarray:
    """Normalize feature gains within each tree, then sum them by feature across the batch."""
    splits_df = batch.nodes().filter("slot IS NOT NULL")
    gains_df = aggregate(splits_df, ["tree", "slot"], {"gain": "sum(gain * cards)"})
    share = col("gain") / F.sum("gain").over(Window.partitionBy("tree"))
    shares_df = aggregate(
        gains_df.withColumn("share", share), ["slot"], {"share": "sum(share)"}
    )
    shares = np.zeros(batch.width)
    for slot, total in collect_small(shares_df, ["slot"]):
        shares[slot] = total
    return shares
