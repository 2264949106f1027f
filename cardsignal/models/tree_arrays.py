"""Broadcast saved regression trees as flat arrays to score them without loading an MLlib model."""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cardsignal.models.running_scores import BLOCK_TREES
from cardsignal.models.saved_trees import SavedTrees
from cardsignal.models.tree_walks import (
    matrix_to_list_array,
    as_matrix,
    features_as_array,
    leaf_values,
)

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Batches are added to a block until it reaches this many nodes (16 bytes each).
NODES_PER_BLOCK = 4_000_000


@dataclass(frozen=True)
class TreeArrays:
    """A block of ``count`` trees in ``FlatTree`` format, broadcast once to each executor."""

    count: int
    trees: Broadcast

    @classmethod
    def blocks(cls, batches: Iterable[SavedTrees]) -> Iterator["TreeArrays"]:
        """Yield the trees of all batches, in order, as broadcast blocks.

        Each block's broadcast is destroyed when the next block is requested.
        """
        pending = list(batches)
        while pending:
            sc, trees = pending[0].spark.sparkContext, pending.pop(0).flat()
            while pending and len(trees) + pending[0].count <= BLOCK_TREES:
                if sum(len(slots) for slots, _, _ in trees) >= NODES_PER_BLOCK:
                    break
                trees += pending.pop(0).flat()
            block = cls(len(trees), sc.broadcast(trees))
            try:
                yield block
            finally:
                block.trees.destroy()

    def with_leaf_values(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add an array column with each tree's leaf value for the row's ``features``."""
        broadcast_trees = self.trees

        @arrow_udf("array<double>")
        def predict_leaf_values(features: pa.Array) -> pa.Array:
            return matrix_to_list_array(
                leaf_values(as_matrix(features), broadcast_trees.value)
            )

        return rows.withColumn(output_col, predict_leaf_values(features_as_array(rows)))
