"""Shared vector search helpers: input filtering, matrix conversion, tiling and top-k merging."""

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, PandasCogroupedOps, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, forall, isnotnull, row_number
from pyspark.sql.types import IntegralType

from cardsignal.llm.skew import group_round_robin

# Expected block sizes. A tile pairs one block of queries with one block of vectors.
BLOCK_VECTORS = 8192
BLOCK_QUERIES = 4096

# Queries scored against a block at a time, which bounds the size of the in-memory score matrix.
QUERY_BATCH_SIZE = 256

INT64_INFO = np.iinfo(np.int64)

# Yields the ids and scores of the top matches within a tile for each query, in query order.
TileSearch = Callable[[pa.Table, pa.Table], Iterable[tuple[np.ndarray, np.ndarray]]]


def usable(rows: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``embedding`` from the valid rows, cast to longs or doubles.

    A row is valid if it has an id and a vector whose components are all non-null and finite.
    """
    is_integral = isinstance(
        rows.schema["embedding"].dataType.elementType, IntegralType
    )
    embedding = col("embedding").cast("array<long>" if is_integral else "array<double>")
    is_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < float("inf"))
    return rows.where(isnotnull("vec_id") & is_finite).select(
        col("vec_id").cast("long"), embedding.alias("embedding")
    )


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack the vectors into a matrix, zero-padding or truncating each to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    padded = np.zeros((len(vectors), max(width, lengths.max())), values.dtype)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values
    return padded[:, :width]


def inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Compute each row's inner product with the query. Results do not depend on row position.

    Doubles are summed from left to right. Integer results are exact and saturate on int64 overflow.
    """
    products = vectors * query
    if products.dtype.kind == "f":
        return np.cumsum(products, axis=1)[:, -1]
    if (np.abs(vectors, dtype=float) @ np.abs(query, dtype=float) < 2.0**62).all():
        return products.sum(axis=1)
    return np.clip(
        vectors.astype(object) @ query.astype(object), -INT64_INFO.max, INT64_INFO.max
    ).astype(int)


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and scores of the top ``k`` results, breaking ties by ascending id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def infer_score_type(queries_df: DataFrame, entries_df: DataFrame) -> str:
    """Return ``long`` if both inputs have integer embeddings, otherwise ``double``."""
    embedding_types = {dict(df.dtypes)["embedding"] for df in (queries_df, entries_df)}
    return "long" if embedding_types == {"array<bigint>"} else "double"


def cogroup_tiles(
    queries_df: DataFrame, entries_df: DataFrame, grid_shape: tuple[int, int]
) -> PandasCogroupedOps:
    """Cogroup the queries and entries by tile.

    Both inputs identify their tile by ``query_block`` and ``block``, and ``grid_shape`` gives the
    number of each.
    """

    def group_by_tile(df: DataFrame) -> GroupedData:
        num_query_blocks, num_blocks = grid_shape
        tile_id = col("query_block").cast("long") * num_blocks + col("block")
        # Re-alias the columns to avoid ambiguity, since both sides usually derive from one table.
        return group_round_robin(
            df.toDF(*df.columns), tile_id, num_query_blocks * num_blocks
        )

    return group_by_tile(queries_df).cogroup(group_by_tile(entries_df))


def search_tiles(
    queries_df: DataFrame,
    entries_df: DataFrame,
    grid_shape: tuple[int, int],
    search_fn: TileSearch,
    k: int,
) -> DataFrame:
    """Search every tile and merge the results into ``query_id``, ``rank``, ``vec_id``, ``score``.

    Spark limits each task's output to the top ``k`` rows per query before the shuffle.
    """
    score_type = infer_score_type(queries_df, entries_df)

    def search_tile(tile_queries: pa.Table, tile_entries: pa.Table) -> pa.Table:
        results = (
            list(search_fn(tile_queries, tile_entries))
            if len(tile_queries) and len(tile_entries)
            else []
        )
        empty_result = np.empty(0, np.int64), np.empty(
            0, int if score_type == "long" else float
        )
        ids, scores = map(np.concatenate, zip(empty_result, *results, strict=True))
        counts = np.array([len(result[0]) for result in results], int)
        query_ids = np.repeat(tile_queries["vec_id"].to_numpy()[: len(results)], counts)
        return pa.table({"query_id": query_ids, "vec_id": ids, "score": scores})

    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        cogroup_tiles(queries_df, entries_df, grid_shape)
        .applyInArrow(search_tile, f"query_id long, vec_id long, score {score_type}")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .where(col("rank") <= k)
    )


def deduplicate_queries(queries_df: DataFrame) -> DataFrame:
    """Deduplicate the valid queries by id, keeping the lexicographically smallest embedding."""
    return (
        usable(queries_df).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def count_blocks(rows: int, size: int) -> int:
    """Return the number of blocks of ``size`` needed to hold ``rows`` rows, with a minimum of 1."""
    return max(1, -(-rows // size))
