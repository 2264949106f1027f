"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

An edge is a row of ``node`` and ``parent``, where the parent is the smaller id. Both steps find a
node's smallest neighbour with an aggregation and propagate it with a skew-aware join that splits
hot keys, so no task ever holds all neighbours of a node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from cardsignal.llm.scratch import Scratch
from cardsignal.llm.skew import join_skewed


def connected_components(pairs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each non-root ``node`` with the smallest id in its component as ``parent``.

    ``pairs`` has two id columns, in either order. Duplicates, self-loops and pairs with a null id
    are ignored.
    """
    src, dst = map(col, pairs.columns)
    edges = scratch.keep(
        pairs.filter(src != dst)
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("parent"))
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Attach each node's larger neighbours to the smallest of itself and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "parent")
    return (
        join_skewed(edges, min_neighbours, "parent", "left")
        .select("node", coalesce("smallest", "parent").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each node and its smaller neighbours to the smallest of them."""
    child = when(col("parent") == col("smallest"), col("node")).otherwise(col("parent"))
    return (
        join_skewed(edges, _min_neighbours(edges), "node")
        .select(child.alias("node"), col("smallest").alias("parent"))
        .distinct()
    )


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a parent appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("has_parent", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        expr("max(has_parent) = 1 AND count(*) > 1 AS is_unsettled")
    )
    return degrees.filter("is_unsettled").count() == 0
