"""The files of a saved MLlib booster or forest, used without loading the model.

MLlib saves the nodes of all trees as one Parquet table, beside a table of the trees' weights. So
Spark can count splits and look up leaves, and can copy some of the trees into a smaller model.
"""

import json
import time
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
)
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, broadcast, col
from pyspark.sql.types import StructType

from cardsignal.functions.conditional import only_if
from cardsignal.models.tree_walks import (
    MAX_PRUNED_SLOTS,
    FlatTree,
    Scorer,
    matrix_to_list_array,
    as_matrix,
    select_feature_slots,
    features_as_array,
    leaf_values,
    mean_of_trees,
    remap_tree_slots,
    split_slots,
    sum_of_trees,
)
from cardsignal.operators.small import create_small_df
from cardsignal.operators.wide import project
from cardsignal.sources.files import Files

BOOSTER_MODEL_TYPES = (GBTRegressionModel, GBTClassificationModel)
FOREST_MODEL_TYPES = (RandomForestRegressionModel, RandomForestClassificationModel)

# Beyond so many trees, the walk outweighs making a vector, and MLlib walks faster.
TRAVERSAL_TREE_THRESHOLD = 64

IS_SPLIT = "nodeData.leftChild >= 0"
NODE_COLUMNS = {
    "node": "nodeData.id",
    "left_child": only_if(IS_SPLIT, "nodeData.leftChild"),
    "right_child": only_if(IS_SPLIT, "nodeData.rightChild"),
    "slot": only_if(IS_SPLIT, "nodeData.split.featureIndex"),
    "threshold": only_if(IS_SPLIT, "get(nodeData.split.leftCategoriesOrThreshold, 0)"),
    "gain": only_if(IS_SPLIT, "nodeData.gain"),
    "cards": "nodeData.rawCount",
    "leaf_value": only_if(f"NOT {IS_SPLIT}", "weight * nodeData.prediction"),
}

# A node of ``deep_trees`` or ``boosting`` as MLlib saves it.
NODE_DATA_SQL = """struct(
    node AS id, mean AS prediction, variance AS impurity,
    array(double(weight), weight * mean, weight * (variance + mean * mean)) AS impurityStats,
    cards AS rawCount, IF(slot IS NULL, -1D, gain) AS gain,
    IF(slot IS NULL, -1, node + 1) AS leftChild, coalesce(right_child, -1) AS rightChild,
    struct(
        coalesce(slot, -1) AS featureIndex,
        IF(slot IS NULL, array(), array(threshold)) AS leftCategoriesOrThreshold,
        -1 AS numCategories
    ) AS split)"""
REGRESSION_PACKAGE = "org.apache.spark.ml.regression"
BOOSTED_MODEL_CLASS_NAMES = {
    "GBTRegressor": f"{REGRESSION_PACKAGE}.GBTRegressionModel",
    "GBTClassifier": "org.apache.spark.ml.classification.GBTClassificationModel",
}


@dataclass(frozen=True)
class SavedTrees:
    """The trees in a ``folder``. If their model is still ``in_memory``, it is not loaded again."""

    spark: SparkSession
    folder: str
    in_memory: Model | None = None

    @classmethod
    def of(cls, spark: SparkSession, model: Model, parent: str) -> "SavedTrees":
        """Save a fitted model into a new folder under ``parent``."""
        saved = cls(spark, f"{parent}/{uuid4().hex}", model)
        model.save(saved.folder)
        return saved

    @classmethod
    def of_nodes(
        cls, nodes: DataFrame, forest: Estimator, width: int, parent: str
    ) -> "SavedTrees":
        """Save the nodes of ``deep_trees`` as MLlib would save a ``forest`` with these settings."""
        kind = f"{REGRESSION_PACKAGE}.RandomForestRegressionModel"
        trees = forest.getNumTrees()
        own = {"numTrees": trees, "featureSubsetStrategy": "all"}
        weighted = nodes.withColumn("weight", col("cards"))
        return cls._write(weighted, forest, kind, own, [1.0] * trees, width, parent)

    @classmethod
    def of_boosted_nodes(
        cls,
        nodes: DataFrame,
        booster: Estimator,
        weights: list[float],
        width: int,
        parent: str,
    ) -> "SavedTrees":
        """Save nodes, and the ``weights`` of their trees, as MLlib would save a ``booster``."""
        own = {
            setting.name: value for setting, value in booster.extractParamMap().items()
        }
        kind = BOOSTED_MODEL_CLASS_NAMES[type(booster).__name__]
        return cls._write(nodes, booster, kind, own, weights, width, parent)

    @classmethod
    def _write(
        cls,
        nodes: DataFrame,
        estimator: Estimator,
        kind: str,
        own_settings: dict,
        weights: list[float],
        width: int,
        parent: str,
    ) -> "SavedTrees":
        spark = nodes.sparkSession
        folder = f"{parent}/{uuid4().hex}"
        names = ("impurity", "maxDepth", "maxBins", "minInstancesPerNode", "seed")
        settings = {name: estimator.getOrDefault(name) for name in names}
        of_tree = {
            "class": f"{REGRESSION_PACKAGE}.DecisionTreeRegressionModel",
            "timestamp": round(time.time() * 1000),
            "sparkVersion": spark.version,
            "uid": estimator.uid,
            "paramMap": settings,
            "defaultParamMap": {},
        }
        of_model = of_tree | {
            "class": kind,
            "paramMap": settings | own_settings,
            "numFeatures": width,
            "numTrees": len(weights),
        }
        data = nodes.selectExpr("tree AS treeID", f"{NODE_DATA_SQL} AS nodeData")
        data.write.parquet(f"{folder}/data")
        rows = [
            (tree, json.dumps(of_tree), weight) for tree, weight in enumerate(weights)
        ]
        trees = create_small_df(
            spark, rows, "treeID int, metadata string, weights double"
        )
        trees.coalesce(1).write.parquet(f"{folder}/treesMetadata")
        Files(spark, folder).write_text(
            f"{folder}/metadata/part-00000", json.dumps(of_model)
        )
        return cls(spark, folder)

    @classmethod
    def in_pipeline(cls, spark: SparkSession, folder: str) -> "SavedTrees":
        """The first stage of a saved pipeline."""
        stages = f"{folder}/stages"
        return cls(spark, f"{stages}/{Files(spark, folder).names(stages)[0]}")

    @property
    def kind(self) -> type[Model] | None:
        """The class of the model, if it is one of the ``BOOSTERS`` or ``FORESTS``."""
        name = self._metadata["class"].rpartition(".")[2]
        return next(
            (
                kind
                for kind in BOOSTER_MODEL_TYPES + FOREST_MODEL_TYPES
                if kind.__name__ == name
            ),
            None,
        )

    @property
    def count(self) -> int:
        """The number of trees."""
        return self._metadata["numTrees"]

    @property
    def width(self) -> int:
        """The number of features."""
        return self._metadata["numFeatures"]

    def load(self) -> Model:
        """The model, with all its trees in this process."""
        return self.in_memory or self.kind.load(self.folder)

    def nodes(self) -> DataFrame:
        """One row per ``tree``, from 0, and ``node``, numbered depth first with the root as 0.

        A split sends the cards whose feature in ``slot`` is at most the ``threshold`` to its left
        child. A ``leaf_value`` includes the weight of its tree.
        """
        weights = (
            self._tables["treesMetadata"]
            .toDF("tree", "settings", "weight")
            .drop("settings")
        )
        nodes = self._tables["data"].toDF("tree", "nodeData")
        # There is one weight per tree.
        return project(nodes.join(broadcast(weights), "tree"), ["tree"], NODE_COLUMNS)

    def flat(self) -> list[FlatTree]:
        """The trees as arrays, for ``tree_walks``."""
        links = ["coalesce(slot, -1)", "coalesce(right_child, 0)"]
        nodes = self.nodes().selectExpr(
            "tree", "node", *links, "coalesce(threshold, leaf_value)"
        )
        tree, node, *arrays = (column.to_numpy() for column in nodes.toArrow().columns)
        order = np.lexsort((node, tree))
        ends = np.cumsum(np.bincount(tree))[:-1]
        return list(
            zip(*(np.split(values[order], ends) for values in arrays), strict=True)
        )

    def scorer(self) -> Scorer | None:
        """What scores batches of cards without MLlib, if that is the faster way for this model."""
        if (
            self.kind not in (*BOOSTER_MODEL_TYPES, RandomForestRegressionModel)
            or self.count > TRAVERSAL_TREE_THRESHOLD
        ):
            return None
        if self.kind in FOREST_MODEL_TYPES:
            return partial(mean_of_trees, trees=self.flat())
        classifies = self.kind is GBTClassificationModel
        return partial(sum_of_trees, trees=self.flat(), classifies=classifies)

    def begins_with(self, other: "SavedTrees") -> bool:
        """Whether the first trees have exactly the splits of the other model's trees."""
        own, others = (
            trees.nodes()
            .filter(f"tree < {other.count}")
            .select("tree", "node", "slot", "threshold")
            for trees in (self, other)
        )
        return others.exceptAll(own).isEmpty()

    def part(self, trees: range, parent: str) -> "SavedTrees":
        """Some consecutive trees as a model, copied under ``parent`` unless they are all."""
        return (
            self
            if len(trees) == self.count
            else self.copy(trees, f"{parent}/{uuid4().hex}")
        )

    def blocks(self, start: int, size: int, parent: str) -> Iterator["SavedTrees"]:
        """The trees from ``start`` on, in parts of at most ``size``, each made when it is due."""
        for first in range(start, self.count, size):
            yield self.part(range(first, min(first + size, self.count)), parent)

    def copy(self, trees: range, folder: str) -> "SavedTrees":
        """Write some consecutive trees into a new folder, as a model that MLlib can load."""
        for name, rows in self._tables.items():
            tree = rows.columns[0]
            chosen = rows.filter(col(tree).between(trees[0], trees[-1]))
            chosen.withColumn(tree, col(tree) - trees[0]).write.parquet(
                f"{folder}/{name}"
            )
        size = {"numTrees": len(trees)}
        settings = self._metadata["paramMap"] | (
            size if self.kind in FOREST_MODEL_TYPES else {}
        )
        metadata = json.dumps(self._metadata | size | {"paramMap": settings})
        Files(self.spark, folder).write_text(f"{folder}/metadata/part-00000", metadata)
        return SavedTrees(self.spark, folder)

    def with_leaf_values(self, rows: DataFrame, column: str) -> DataFrame:
        """Add an array with the value of the leaf that a row's ``features`` reach in each tree."""
        trees, given = self.flat(), features_as_array(rows)
        slots = split_slots(trees)
        if len(slots) <= MAX_PRUNED_SLOTS and isinstance(
            rows.schema["features"].dataType, StructType
        ):
            trees, given = remap_tree_slots(trees, slots), select_feature_slots(slots)

        @arrow_udf("array<double>")
        def reached(features: pa.Array) -> pa.Array:
            return matrix_to_list_array(leaf_values(as_matrix(features), trees))

        return rows.withColumn(column, reached(given))

    @cached_property
    def _metadata(self) -> dict:
        files = Files(self.spark, self.folder)
        folder = f"{self.folder}/metadata"
        name = next(name for name in files.names(folder) if name.startswith("part-"))
        return json.loads(files.read_text(f"{folder}/{name}"))

    @cached_property
    def _tables(self) -> dict[str, DataFrame]:
        """MLlib's two tables. The first column of each is the number of the tree."""
        names = ("data", "treesMetadata")
        return {
            name: self.spark.read.parquet(f"{self.folder}/{name}") for name in names
        }
