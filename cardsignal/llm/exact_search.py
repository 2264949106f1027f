"""Exact top-k inner product search using a vector-approximation file (Weber et al., 1998).

Each dimension is split into equal-frequency cells, and each vector is quantized to a one-byte cell
index per dimension. The distance is the negated inner product, so its lower bound corresponds to
the score's upper bound.

1. Scan only the approximations to compute lower and upper bounds on every score. This gives each
   query a *shortlist* of the candidates with the highest bounds, and an upper bound for the rest.
2. Fetch the exact vectors of the shortlisted candidates by id. Score them in descending order of
   upper bound until no remaining candidate can enter the top k.
3. A query is *crowded* if a vector outside its shortlist could still enter the top k, for example
   when there are many duplicates. A second scan finds all vectors that could reach its kth score.
   Each is fetched once per block of crowded queries and scored in the same way, which avoids
   materializing all of their query-vector pairs.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    greatest,
    least,
    lit,
    nth_value,
    percentile_approx,
    posexplode,
    when,
)

from cardsignal.llm import vectors
from cardsignal.llm.batches import pack_rows, unpack_rows
from cardsignal.llm.scratch import Scratch
from cardsignal.llm.skew import hash_salt, explode_salts
from cardsignal.llm.vectors import QUERY_BATCH_SIZE, best, inner_products, matrix
from cardsignal.operators.joins import BROADCAST_ROWS
from cardsignal.operators.ordering import top_n_per_group
from cardsignal.operators.small import collect_small
from cardsignal.operators.wide import aggregate
from cardsignal.session import cut_lineage

# Widen bounds by this fraction of the summed terms, which far exceeds any rounding error.
ROUNDING_TOLERANCE = 1e-11

# Shortlist candidates per requested result. This setting does not affect the results.
PLACES_PER_RESULT = 12

BOUNDS_SCHEMA = "query_id long, vec_id long, least double, most double"


@dataclass
class ApproximationFile:
    """A vector-approximation (VA-file) index.

    ``entries`` stores ``vec_id`` and ``cells``, and ``edges`` has one row of cell boundaries per
    dimension. ``exact`` reads each ``vec_id`` and ``embedding`` directly from the source table.
    """

    entries: DataFrame
    exact: DataFrame
    edges: np.ndarray
    size: int

    @classmethod
    def build(cls, rows: DataFrame, cells: int = 256) -> "ApproximationFile":
        """Quantize each valid ``embedding`` using up to 256 ``cells`` per dimension.

        Rows with a missing id or vector, or with a null or non-finite component, are skipped.
        Shorter vectors are treated as zero-padded. Other columns are ignored.
        """
        if not 2 <= cells <= 256:
            raise ValueError("A dimension has 2 to 256 cells.")
        valid_df = vectors.usable(rows)
        edges = _cell_edges(valid_df, cells)

        def quantize_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                codes = _quantize(edges, matrix(batch["embedding"], len(edges)))
                yield pa.record_batch(
                    {"vec_id": batch["vec_id"], "cells": pack_rows(codes)}
                )

        entries = cut_lineage(
            valid_df.mapInArrow(quantize_batches, "vec_id long, cells binary")
        )
        return cls(entries, valid_df, edges, entries.count())

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k``.

        Queries have the same columns as the input to ``build`` and never match their own id. Ties
        go to the smaller id. Scores are inner products: exact longs for integer vectors, otherwise
        doubles. Queries are deduplicated, but index entries are not. If there are fewer than ``k``
        candidates, all are returned. Empty queries or an empty index return no rows.
        """
        with Scratch(queries.sparkSession) as scratch:
            unique_queries = scratch.keep(vectors.deduplicate_queries(queries))
            shortlisted = self._fetch(scratch.keep(self.shortlists(unique_queries, k)))
            ranked = scratch.keep(
                _rerank_shortlists(unique_queries, shortlisted, len(self.edges), k)
            )
            results = ranked.filter("is_certain").drop("is_certain")

            thresholds = ranked.filter(f"NOT is_certain AND rank = {k}")
            if not thresholds.isEmpty():
                thresholds = thresholds.selectExpr(
                    "query_id AS vec_id", "double(score) AS floor"
                )
                unresolved_queries = scratch.keep(
                    unique_queries.join(thresholds, "vec_id")
                )
                results = results.unionByName(
                    self._search_crowded(unresolved_queries, k, scratch)
                )
            return cut_lineage(results)

    def shortlists(self, asking: DataFrame, k: int) -> DataFrame:
        """Return candidate (``query_id``, ``vec_id``) pairs with their upper score bound ``most``.

        ``asking`` must have one valid query row per id. ``unlisted`` is the upper score bound for
        vectors that did not fit in the query's shortlist, or null if the shortlist is not full.
        """
        limit = PLACES_PER_RESULT * k
        shortlist_fn = partial(_shortlist_tile, self.edges, k, limit)
        bounds = self._scan(*self._dealt(asking), shortlist_fn, BOUNDS_SCHEMA)
        by_lower = Window.partitionBy("query_id").orderBy(desc("least"))
        full_window = by_lower.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        threshold_cols = {
            "assured": nth_value("least", k).over(full_window),
            "unlisted": F.max(when(col("place") == limit, col("most"))).over(
                full_window
            ),
        }
        ranked = top_n_per_group(bounds, ["query_id"], [desc("most"), "vec_id"], limit)
        candidates = ranked.withColumns(threshold_cols).filter(
            "assured IS NULL OR most >= assured"
        )
        return aggregate(
            candidates, ["query_id", "unlisted", "vec_id"], {"most": "max(most)"}
        )

    def _search_crowded(
        self, queries: DataFrame, k: int, scratch: Scratch
    ) -> DataFrame:
        """Return each query's top ``k`` among vectors whose upper bound reaches its ``floor``."""
        tiled, grid = self._dealt(queries)
        schema = "query_block int, block int, vec_id long"
        ids = self._scan(
            tiled, grid, partial(_filter_by_upper_bound, self.edges), schema
        ).distinct()
        exact = self._fetch(scratch.keep(ids))
        return vectors.search_tiles(
            tiled, exact, grid, partial(_search_tile, self.edges, k), k
        )

    def _dealt(self, asking: DataFrame) -> tuple[DataFrame, tuple[int, int]]:
        """Replicate queries across their tiles and return them with the tile grid dimensions."""
        query_blocks = vectors.count_blocks(asking.count(), vectors.BLOCK_QUERIES)
        blocks = vectors.count_blocks(self.size, vectors.BLOCK_VECTORS)
        salts = {
            "query_block": hash_salt(query_blocks, "vec_id"),
            "block": explode_salts(blocks),
        }
        return asking.withColumns(salts), (query_blocks, blocks)

    def _scan(
        self,
        tiled_queries: DataFrame,
        grid: tuple[int, int],
        scan_tile: Callable,
        schema: str,
    ) -> DataFrame:
        """Apply ``scan_tile`` to every pair of query block and index block."""
        query_blocks, blocks = grid
        salts = {
            "query_block": explode_salts(query_blocks),
            "block": hash_salt(blocks, "vec_id"),
        }
        tiles = vectors.cogroup_tiles(
            tiled_queries, self.entries.withColumns(salts), grid
        )
        return tiles.applyInArrow(lambda asking, held: scan_tile(asking, held), schema)

    def _fetch(self, wanted: DataFrame) -> DataFrame:
        """Join each ``vec_id`` to its ``embedding``.

        For small id sets, a broadcast semi join avoids shuffling the other vectors.
        """
        exact = self.exact
        ids = wanted.select("vec_id").distinct()
        if ids.count() <= BROADCAST_ROWS:
            exact = exact.join(broadcast(ids), "vec_id", "left_semi")
        return wanted.join(exact.hint("merge"), "vec_id")


def score_bounds(
    edges: np.ndarray, cells: np.ndarray, queries: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query, yield the lower and upper score bounds of every quantized vector."""
    dimensions = np.arange(len(edges))
    low = edges[dimensions, cells]
    high = edges[dimensions, cells.astype(int) + 1]
    centre = (low + high) / 2
    radius = (high - low) / 2 + ROUNDING_TOLERANCE * (np.abs(low) + np.abs(high))
    for start in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries[start : start + QUERY_BATCH_SIZE].astype(float)
        for estimate, margin in zip(
            batch @ centre.T, np.abs(batch) @ radius.T, strict=True
        ):
            yield estimate - margin, estimate + margin


def _select_candidates(
    edges: np.ndarray, k: int, asking: pa.Table, ids: np.ndarray, cells: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield each query's possible top-``k`` rows and their bounds, by descending upper bound."""
    bounds = score_bounds(edges, cells, matrix(asking["embedding"], len(edges)))
    for query_id, (lower, upper) in zip(
        asking["vec_id"].to_numpy(), bounds, strict=True
    ):
        is_other = ids != query_id
        other_lower = lower[is_other]
        threshold = (
            np.partition(other_lower, -k)[-k] if len(other_lower) >= k else -np.inf
        )
        rows = np.flatnonzero(is_other & (upper >= threshold))
        rows = rows[np.lexsort((ids[rows], -upper[rows]))]
        yield rows, lower[rows], upper[rows]


def _shortlist_tile(
    edges: np.ndarray, k: int, places: int, asking: pa.Table, held: pa.Table
) -> pa.Table:
    ids = held["vec_id"].to_numpy()
    results = [(ids[:0], ids[:0], np.empty(0), np.empty(0))]
    if len(asking) and len(held):
        candidates = _select_candidates(edges, k, asking, ids, _unpack_cells(held))
        for query_id, columns in zip(
            asking["vec_id"].to_numpy(), candidates, strict=True
        ):
            rows, lower, upper = (column[:places].copy() for column in columns)
            results.append((np.full(len(rows), query_id), ids[rows], lower, upper))
    columns = [np.concatenate(parts) for parts in zip(*results, strict=True)]
    return pa.table(columns, ["query_id", "vec_id", "least", "most"])


def _rerank_shortlists(
    asking: DataFrame, listed: DataFrame, dim: int, k: int
) -> DataFrame:
    """Rerank each shortlist by exact score and return its top ``k``.

    ``is_certain`` is true when no vector outside the shortlist could enter the top ``k``.
    """

    def rerank_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = []
            for query, items in zip(
                matrix(batch["embedding"], dim), batch["listed"], strict=True
            ):
                upper, ids, exact = items.values.flatten()
                candidates = ids.to_numpy(), matrix(exact, dim), np.arange(len(ids))
                results.append(_refine_top_k(query, *candidates, upper.to_numpy(), k))
            ids, scores = zip(*results, strict=True)
            query_indices = np.repeat(
                np.arange(len(batch)), [len(top_ids) for top_ids in ids]
            )
            columns = {
                name: batch[name].take(query_indices)
                for name in ("query_id", "unlisted")
            }
            ranks = [np.arange(1, len(top_ids) + 1, dtype=np.int32) for top_ids in ids]
            for name, parts in (("rank", ranks), ("vec_id", ids), ("score", scores)):
                columns[name] = np.concatenate(parts)
            yield pa.record_batch(columns)

    sorted_candidates = (
        "sort_array(collect_list(struct(most, vec_id, embedding)), false)"
    )
    shortlists = aggregate(
        listed, ["query_id", "unlisted"], {"listed": sorted_candidates}
    )
    score_type = vectors.infer_score_type(asking, listed)
    schema = (
        f"query_id long, unlisted double, rank int, vec_id long, score {score_type}"
    )
    is_certain = (
        "unlisted IS NULL OR unlisted < min(score) OVER (PARTITION BY query_id)"
    )
    return (
        shortlists.join(asking.withColumnRenamed("vec_id", "query_id"), "query_id")
        .mapInArrow(rerank_batches, schema)
        .selectExpr(
            "query_id", "rank", "vec_id", "score", f"{is_certain} AS is_certain"
        )
    )


def _filter_by_upper_bound(
    edges: np.ndarray, asking: pa.Table, held: pa.Table
) -> pa.Table:
    """Return the entries whose upper bound reaches the ``floor`` of any query in the tile."""
    is_candidate = np.zeros(len(held), bool)
    if len(asking) and len(held):
        bounds = score_bounds(
            edges, _unpack_cells(held), matrix(asking["embedding"], len(edges))
        )
        for threshold, (_, upper) in zip(
            asking["floor"].to_numpy(), bounds, strict=True
        ):
            is_candidate |= upper >= threshold
    return held.select(["query_block", "block", "vec_id"]).filter(is_candidate)


def _search_tile(
    edges: np.ndarray, k: int, asking: pa.Table, held: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids = held["vec_id"].to_numpy()
    exact = matrix(held["embedding"], len(edges))
    queries = matrix(asking["embedding"], len(edges))
    candidates = _select_candidates(edges, k, asking, ids, _quantize(edges, exact))
    for query, (rows, _, upper) in zip(queries, candidates, strict=True):
        yield _refine_top_k(query, ids, exact, rows, upper, k)


def _refine_top_k(
    query: np.ndarray,
    ids: np.ndarray,
    exact: np.ndarray,
    rows: np.ndarray,
    most: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and exact scores of the top ``k`` among ``rows``.

    Stops early once the next row's upper bound in ``most`` is below the kth score.
    """
    top_ids = ids[:0]
    top_scores = inner_products(exact[:0], query)
    n_scored = 0
    while n_scored < len(rows) and (
        len(top_ids) < k or most[n_scored] >= top_scores[-1]
    ):
        batch_rows = rows[n_scored : 2 * (n_scored + k)]
        scores = np.concatenate([top_scores, inner_products(exact[batch_rows], query)])
        top_ids, top_scores = best(
            np.concatenate([top_ids, ids[batch_rows]]), scores, k
        )
        n_scored += len(batch_rows)
    return top_ids, top_scores


def _quantize(edges: np.ndarray, exact: np.ndarray) -> np.ndarray:
    columns = zip(edges, exact.T, strict=True)
    return np.array(
        [np.searchsorted(bins[1:-1], values) for bins, values in columns], np.uint8
    ).T


def _unpack_cells(held: pa.Table) -> np.ndarray:
    return unpack_rows(held["cells"].combine_chunks(), np.uint8)


def _cell_edges(held: DataFrame, cells: int) -> np.ndarray:
    """Compute quantile cell edges per dimension. The outer edges enclose all values and zero."""
    values = held.select(posexplode(col("embedding").cast("array<double>")))
    quantiles = values.groupBy("pos").agg(
        least(F.min("col"), lit(0.0)),
        percentile_approx(
            "col", [step / cells for step in range(1, cells)], 10 * cells
        ),
        greatest(F.max("col"), lit(0.0)),
    )
    edges = [
        [low, *inner, high] for _, low, inner, high in collect_small(quantiles, ["pos"])
    ]
    return np.array(edges or [[0.0] * (cells + 1)])
