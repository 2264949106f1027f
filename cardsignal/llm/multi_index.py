"""Approximate inner product search using an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of a vector are quantised separately, and the pair of centroids identifies its cell.
A query uses a heap to probe cells in order of summed centroid distance, then reranks their entries
by exact score. The distance to a centroid is the negated inner product.

The number of cells to probe depends on the data: few if it is clustered, most if it is not. It is
therefore calibrated by measuring recall on sample queries against an exact search of all vectors.
"""

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, exists, size, xxhash64

from cardsignal.llm import vectors
from cardsignal.llm.batches import sizes_to_offsets, runs
from cardsignal.llm.exact_search import ROUNDING_TOLERANCE, ApproximationFile
from cardsignal.llm.sampling import collect_sample, downsample
from cardsignal.llm.skew import hash_salt, explode_salts, get_num_tasks
from cardsignal.llm.vectors import QUERY_BATCH_SIZE, best, inner_products, matrix
from cardsignal.session import cut_lineage

# Codebooks target about VECTORS_PER_CELL vectors per cell. MAX_CENTROIDS bounds the cell size table.
VECTORS_PER_CELL = 32
MAX_CENTROIDS = 1024
KMEANS_ITERATIONS = 12

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


@dataclass(frozen=True)
class Codebooks:
    """Centroids for each vector half. Centroid pair ``(i, j)`` maps to cell ``i * len(second) + j``."""

    first: np.ndarray
    second: np.ndarray

    @property
    def width(self) -> int:
        """The number of dimensions."""
        return self.first.shape[1] + self.second.shape[1]

    def cells(self, points: np.ndarray) -> np.ndarray:
        """Return the cell id for each row of ``points``."""
        first_half, second_half = np.hsplit(points, [self.first.shape[1]])
        return _assign_nearest_centroids(first_half, self.first) * len(
            self.second
        ) + _assign_nearest_centroids(second_half, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Lazily yield all cell ids, nearest first. Cost scales with the number of cells consumed."""
        first_half, second_half = np.split(query, [self.first.shape[1]])
        row_dists = -self.first @ first_half
        col_dists = -self.second @ second_half
        row_offsets = (np.argsort(row_dists) * len(col_dists)).tolist()
        col_indices = np.argsort(col_dists).tolist()
        row_dists = np.sort(row_dists).tolist()
        col_dists = np.sort(col_dists).tolist()
        frontier = [(row_dists[0] + col_dists[0], 0, 0)]
        while frontier:
            _, i, j = heapq.heappop(frontier)
            yield row_offsets[i] + col_indices[j]
            if j + 1 < len(col_dists):
                heapq.heappush(frontier, (row_dists[i] + col_dists[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(row_dists):
                heapq.heappush(frontier, (row_dists[i + 1] + col_dists[0], i + 1, 0))


@dataclass
class MultiIndex:
    """An inverted multi-index over embeddings.

    ``entries`` has columns ``vec_id``, ``embedding`` and ``cell``. ``sizes`` is the entry count per cell.
    """

    entries: DataFrame
    codebooks: Codebooks
    sizes: np.ndarray

    @classmethod
    def build(
        cls, df: DataFrame, sample_size: int = 32_768, seed: int = 0
    ) -> "MultiIndex":
        """Index every valid ``embedding``, fitting the codebooks on at most ``sample_size`` vectors.

        Rows with a null id are dropped, as are vectors that are null, all zeros, or contain a null or
        non-finite component. Shorter vectors are treated as zero-padded. Other columns are ignored.
        """
        valid_df = _filter_searchable_vectors(df)
        num_vectors, max_width = valid_df.agg(
            count("*"), F.max(size("embedding"))
        ).first()
        width = max(max_width or 0, 2)
        sample = collect_sample(
            downsample(valid_df, "vec_id", sample_size), sample_size
        )
        num_centroids = min(
            math.isqrt(num_vectors // VECTORS_PER_CELL) + 4, MAX_CENTROIDS
        )
        rng = np.random.default_rng(seed)
        halves = np.hsplit(matrix(sample["embedding"], width), [width // 2])
        codebooks = Codebooks(
            *(_fit_kmeans(half, num_centroids, rng) for half in halves)
        )

        def assign_cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = codebooks.cells(matrix(batch["embedding"], width))
                yield batch.append_column("cell", pa.array(cells, pa.int32()))

        entries = cut_lineage(
            valid_df.mapInArrow(assign_cells, f"{VECTOR_SCHEMA}, cell int")
        )
        cell_counts = entries.groupBy("cell").count().toArrow()
        cell_sizes = np.zeros(len(codebooks.first) * len(codebooks.second), np.int64)
        cell_sizes[cell_counts["cell"].to_numpy()] = cell_counts["count"].to_numpy()
        return cls(entries, codebooks, cell_sizes)

    def cells_for_recall(
        self, k: int, recall: float = 0.97, sample_size: int = 256
    ) -> int:
        """Estimate how many non-empty cells must be probed to reach the target ``recall`` at ``k``.

        Uses up to ``sample_size`` entries as queries, with an exact search of all entries as ground truth.
        """
        sample = collect_sample(
            downsample(self.entries, "vec_id", sample_size), sample_size
        )
        if not len(sample):
            return 1
        queries_df = self.entries.sparkSession.createDataFrame(
            sample.select(["vec_id", "embedding"])
        )
        ground_truth = ApproximationFile.build(self.entries).search(queries_df, k)
        grouped_neighbors = self.entries.join(
            broadcast(ground_truth), "vec_id"
        ).groupBy("query_id", "vec_id")
        neighbor_cells = grouped_neighbors.agg(F.min("cell").alias("cell")).toArrow()
        query_ids = neighbor_cells["query_id"].to_numpy()
        cells = neighbor_cells["cell"].to_numpy()

        probe_counts = [1]
        queries = matrix(sample["embedding"], self.codebooks.width)
        for query_id, query in zip(sample["vec_id"].to_numpy(), queries, strict=True):
            target_cells = cells[query_ids == query_id].tolist()
            nonempty_cells = (
                cell for cell in self.codebooks.traverse(query) if self.sizes[cell]
            )
            num_remaining = len(target_cells)
            for num_probed, cell in enumerate(nonempty_cells, 1):
                probe_counts += [num_probed] * target_cells.count(cell)
                if not (num_remaining := num_remaining - target_cells.count(cell)):
                    break
        return int(np.quantile(probe_counts, recall, method="higher"))

    def search(self, queries: DataFrame, k: int, cells: int | None = None) -> DataFrame:
        """Return the approximate top ``k`` neighbors of each query.

        The result has columns ``query_id``, ``rank``, ``vec_id`` and the exact ``score``.

        Each query probes ``cells`` non-empty cells (default: ``cells_for_recall(k)``), or more if
        they contain too few entries. Queries follow the same schema and filtering as the input to
        ``build``, and never match their own id. Ties are broken by the smaller id. Queries are
        deduplicated, but entries are not. The result is empty if there are no queries or no entries.

        Entries are ordered by cell and partitioned into blocks, so a large cell spans several
        blocks. Each query is routed only to the blocks containing the cells it probes.
        """
        cells = cells or self.cells_for_recall(k)
        unique_queries = vectors.deduplicate_queries(
            _filter_searchable_vectors(queries)
        )
        num_queries = unique_queries.count()
        num_query_blocks = vectors.count_blocks(num_queries, vectors.BLOCK_QUERIES)
        cell_offsets = unique_queries.sparkSession.sparkContext.broadcast(
            sizes_to_offsets(self.sizes)
        )
        codebooks = self.codebooks
        block_size = vectors.BLOCK_VECTORS

        def assign_blocks(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cell_ids = batch["cell"].to_numpy()
                start = cell_offsets.value[cell_ids]
                stop = cell_offsets.value[cell_ids + 1]
                slots = start + batch["lot"].to_numpy() % (stop - start)
                block_ids = pa.array(slots // block_size, pa.int32())
                yield batch.drop_columns("lot").append_column("block", block_ids)

        def route_queries(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            cell_sizes = np.diff(cell_offsets.value).tolist()
            for batch in batches:
                for row_index, query in enumerate(
                    matrix(batch["embedding"], codebooks.width)
                ):
                    probe_cells = _select_probe_cells(
                        codebooks.traverse(query), cell_sizes, cells, k + 1
                    )
                    block_ids, cells_per_block = _group_cells_by_block(
                        probe_cells, cell_offsets.value, block_size
                    )
                    replicated_query = batch.take(np.full(len(block_ids), row_index))
                    yield replicated_query.append_column(
                        "block", block_ids
                    ).append_column("cells", cells_per_block)

        num_tasks = get_num_tasks(
            unique_queries, vectors.count_blocks(num_queries, QUERY_BATCH_SIZE)
        )
        return vectors.search_tiles(
            unique_queries.repartition(num_tasks, "vec_id")
            .mapInArrow(route_queries, f"{VECTOR_SCHEMA}, block int, cells array<int>")
            .withColumn("query_block", hash_salt(num_query_blocks, "vec_id")),
            self.entries.withColumn("lot", xxhash64("vec_id"))
            .mapInArrow(assign_blocks, f"{VECTOR_SCHEMA}, cell int, block int")
            .withColumn("query_block", explode_salts(num_query_blocks)),
            (num_query_blocks, vectors.count_blocks(int(self.sizes.sum()), block_size)),
            partial(_rerank, codebooks.width, k),
            k,
        )


def _filter_searchable_vectors(df: DataFrame) -> DataFrame:
    valid_df = vectors.usable(
        df.withColumn("embedding", col("embedding").cast("array<double>"))
    )
    return valid_df.filter(exists("embedding", lambda x: x != 0))


def _select_probe_cells(
    traversal: Iterator[int], cell_sizes: list[int], cells: int, entries_needed: int
) -> np.ndarray:
    """Select non-empty cells in traversal order and return their ids, sorted.

    Stops once there are at least ``cells`` cells containing at least ``entries_needed`` entries in total.
    """
    probe_cells = []
    for cell in traversal:
        if cell_sizes[cell]:
            probe_cells.append(cell)
            entries_needed -= cell_sizes[cell]
            if entries_needed <= 0 and len(probe_cells) >= cells:
                break
    return np.sort(np.array(probe_cells, np.int32))


def _group_cells_by_block(
    cells: np.ndarray, cell_offsets: np.ndarray, block_size: int
) -> tuple[pa.Array, pa.Array]:
    """Return the ids of the blocks spanned by the sorted ``cells``, and those cells grouped by block."""
    first_block = cell_offsets[cells] // block_size
    last_block = (cell_offsets[cells + 1] - 1) // block_size
    block_counts = last_block - first_block + 1
    block_ids = np.repeat(
        first_block - sizes_to_offsets(block_counts)[:-1], block_counts
    ) + np.arange(block_counts.sum())
    unique_block_ids, cell_counts = np.unique(block_ids, return_counts=True)
    cells_per_block = pa.ListArray.from_arrays(
        sizes_to_offsets(cell_counts).astype(np.int32), np.repeat(cells, block_counts)
    )
    return pa.array(unique_block_ids, pa.int32()), cells_per_block


def _rerank(
    width: int, k: int, asking: pa.Table, held: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each query in ``asking``, score the ``held`` entries in its cells and yield the top ``k``."""
    held = held.sort_by("cell")
    entry_ids = held["vec_id"].to_numpy()
    embeddings = matrix(held["embedding"], width)
    entry_cells = held["cell"].to_numpy()
    max_abs_per_dim = np.abs(embeddings).max(axis=0)
    for batch in asking.combine_chunks().to_batches(QUERY_BATCH_SIZE):
        queries = matrix(batch["embedding"], width)
        cells = batch["cells"].flatten().to_numpy()
        cell_order = np.argsort(cells)
        query_indices = np.repeat(
            np.arange(len(batch)), batch["cells"].value_lengths()
        )[cell_order]
        scores = np.full((len(batch), len(held)), -np.inf)
        for run_start, run_stop in runs(cells := cells[cell_order]):
            start, stop = np.searchsorted(
                entry_cells, [cells[run_start], cells[run_start] + 1]
            )
            query_rows = query_indices[run_start:run_stop]
            scores[query_rows, start:stop] = (
                queries[query_rows] @ embeddings[start:stop].T
            )

        for query_id, query, query_scores in zip(
            batch["vec_id"].to_numpy(), queries, scores, strict=True
        ):
            candidates = np.flatnonzero(
                (query_scores > -np.inf) & (entry_ids != query_id)
            )
            if len(candidates) > k:
                # Rounding error in matrix products varies by position, so rescore all possible ties.
                tolerance = ROUNDING_TOLERANCE * (max_abs_per_dim @ np.abs(query))
                candidates = candidates[
                    query_scores[candidates]
                    >= np.partition(query_scores[candidates], -k)[-k] - tolerance
                ]
            yield best(
                entry_ids[candidates], inner_products(embeddings[candidates], query), k
            )


def _assign_nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    bias = np.square(centroids).sum(axis=1) / 2
    chunks = np.array_split(points, len(points) // 4096 + 1)
    return np.concatenate(
        [np.argmax(chunk @ centroids.T - bias, axis=1) for chunk in chunks]
    )


def _fit_kmeans(
    points: np.ndarray, num_centroids: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit up to ``num_centroids`` centroids, deduplicating points so duplicates cannot bias the fit."""
    points = (
        np.unique(points, axis=0) if len(points) else np.zeros((1, points.shape[1]))
    )
    centroids = rng.permutation(points)[:num_centroids]
    for _ in range(KMEANS_ITERATIONS):
        labels = _assign_nearest_centroids(points, centroids)
        cluster_sizes = np.bincount(labels, minlength=len(centroids))
        cluster_sums = np.array(
            [np.bincount(labels, column, len(centroids)) for column in points.T]
        ).T
        centroids = (
            cluster_sums[cluster_sizes > 0] / cluster_sizes[cluster_sizes > 0, None]
        )
    return centroids
