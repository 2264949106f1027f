"""Regression trees that are grown to full depth, each on a bootstrap sample of the cards.

MLlib shuffles a histogram of all features for every node, and a deep tree has about as many nodes
as rows. Here only the few large nodes at the top of a tree are split using shuffled histograms. The
binned rows are then shuffled once, partitioned by subtree, and a single task grows each subtree.
The tasks also write the nodes.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from cardsignal.models.tree_walks import as_matrix
from cardsignal.operators.small import collect_small
from cardsignal.schemas import CARD_KEY
from cardsignal.session import cut_lineage

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A node with at most this many sampled rows is grown into a subtree by a single task.
SUBTREE_CARDS = 200_000

# As in MLlib, the candidate thresholds are quantiles of a sample of about this size.
THRESHOLD_SAMPLE_SIZE = 10_000

# Poisson(1) CDF: the probability that a row is sampled at most 0, 1, 2... times.
POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(20)])

# A split must reduce the squared error by more than this fraction, to rule out rounding noise.
GAIN_TOLERANCE = 1e-12

# Up to SUBSET_SEARCH_MAX_ROWS rows, a subset bitmask fits in a byte. Chunks keep arrays in CPU cache.
SUBSET_SEARCH_MAX_ROWS = 8
CHUNK_CARDS, CHUNK_NODES = 192, 8

# Paths are heap indices: the root is 1, and the children of p are 2p (left) and 2p + 1 (right).
NODE_DTYPE = np.dtype(
    [(name, "i8") for name in ("path", "cards")]
    + [(name, "f8") for name in ("mean", "variance", "gain")]
    + [(name, "i4") for name in ("slot", "cut", "size")]
)
NODE_SCHEMA = (
    "tree int, node int, right_child int, slot int, threshold double, "
    "cards bigint, mean double, variance double, gain double"
)


class TreeParams(NamedTuple):
    """Feature count, bin count, maximum depth and minimum rows per leaf."""

    width: int
    bins: int
    depth: int
    leaf_rows: int


class TreeTop(NamedTuple):
    """A tree's bootstrap ``seed``, large ``nodes`` by path, and the root paths of its ``subtrees``."""

    seed: int
    nodes: dict[int, np.void]
    subtrees: list[int]


@dataclass(frozen=True)
class BinnedCards:
    """Labelled cards packed into binary ``blocks``, with each feature stored as a bin index."""

    blocks: DataFrame
    thresholds: np.ndarray
    some_keys: np.ndarray
    cards: int
    rules: TreeParams

    @classmethod
    def of(
        cls, train: DataFrame, bins: int, depth: int, leaf_rows: int
    ) -> "BinnedCards":
        """Compute the candidate thresholds and bin the training rows once for all trees."""
        if not (num_cards := train.count()):
            raise ValueError("A forest needs at least one card to learn from.")
        values = vector_to_array("features").alias("values")
        keyed_df = train.select(xxhash64(*CARD_KEY).alias("key"), "label", values)
        (max_key,) = (
            keyed_df.orderBy("key")
            .limit(THRESHOLD_SAMPLE_SIZE)
            .agg(F.max("key"))
            .first()
        )
        sample = keyed_df.filter(col("key") <= max_key).toArrow()
        columns = as_matrix(sample["values"].combine_chunks()).T
        thresholds = np.array([_compute_thresholds(column, bins) for column in columns])
        rules = TreeParams(len(thresholds), bins, depth, leaf_rows)

        def bin_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                block = np.zeros(len(batch), _get_card_dtype(rules))
                block["key"], block["label"] = (
                    batch["key"].to_numpy(),
                    batch["label"].to_numpy(),
                )
                for slot, column in enumerate(as_matrix(batch["values"]).T):
                    block["bins"][:, slot] = np.searchsorted(thresholds[slot], column)
                yield pa.record_batch({"packed": [block.tobytes()]})

        blocks_df = cut_lineage(keyed_df.mapInArrow(bin_and_pack, "packed binary"))
        return cls(blocks_df, thresholds, sample["key"].to_numpy(), num_cards, rules)

    def crowns(self, seeds: Sequence[int]) -> list[TreeTop]:
        """Split the large nodes of one tree per seed, using one pass per level across all trees."""
        valid_seeds = (
            next(
                n
                for n in count(start)
                if _compute_bootstrap_counts(self.some_keys, n).any()
            )
            for start in seeds
        )
        tree_tops = [TreeTop(seed, {}, []) for seed in valid_seeds]
        frontier = [(tree, 1, self.cards) for tree in range(len(tree_tops))]
        while frontier:
            large_paths = [[] for _ in tree_tops]
            for tree, path, num_cards in frontier:
                (
                    large_paths[tree]
                    if num_cards > SUBTREE_CARDS
                    else tree_tops[tree].subtrees
                ).append(path)
            frontier = []
            for tree, path, packed, num_left in (
                self._split(tree_tops, large_paths) if any(large_paths) else []
            ):
                node = tree_tops[tree].nodes[path] = np.frombuffer(packed, NODE_DTYPE)[
                    0
                ]
                if node["slot"] >= 0:
                    frontier += [
                        (tree, 2 * path, num_left),
                        (tree, 2 * path + 1, node["cards"] - num_left),
                    ]
        return tree_tops

    @contextmanager
    def nodes(self, tree_tops: Sequence[TreeTop]) -> Iterator[DataFrame]:
        """Grow the subtrees and yield all nodes as a ``NODE_SCHEMA`` DataFrame, numbered depth first."""
        rules, thresholds = self.rules, self.thresholds
        subtree_keys = [
            (tree, path) for tree, top in enumerate(tree_tops) for path in top.subtrees
        ]
        partition_ids = {key: index for index, key in enumerate(subtree_keys)}

        def route_to_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            subtree_paths = [top.subtrees for top in tree_tops]
            for tree, path, cards in _route_cards(
                batches, tree_tops, subtree_paths, rules
            ):
                yield pa.record_batch(
                    {"part": [partition_ids[tree, path]], "packed": [cards.tobytes()]}
                )

        def fit_subtree(parts: pa.Table) -> pa.Table:
            tree, path = subtree_keys[parts["part"][0].as_py()]
            cards = _unpack_records(parts["packed"], _get_card_dtype(rules))
            subtree = _grow_subtree(
                cards.take(np.argsort(cards["key"])), tree_tops[tree].seed, path, rules
            )
            record = {
                "tree": tree,
                "path": path,
                "size": len(subtree),
                "packed": subtree.tobytes(),
            }
            return pa.Table.from_pylist([record])

        routed_df = self.blocks.mapInArrow(
            route_to_subtrees, "part bigint, packed binary"
        )
        partitioned_df = routed_df.selectExpr("int(part)", "packed").repartitionById(
            len(subtree_keys) or 1, "part"
        )
        schema = "tree bigint, path bigint, size bigint, packed binary"
        subtrees_df = (
            partitioned_df.groupBy("part").applyInArrow(fit_subtree, schema).persist()
        )
        try:
            sizes = collect_small(subtrees_df.drop("packed"), ["tree", "path"])
            numbered_tops = [
                _number_top_nodes(top, tree, sizes)
                for tree, top in enumerate(tree_tops)
            ]

            def unpack_subtrees(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for subtree in (row for batch in batches for row in batch.to_pylist()):
                    nodes, (top_nodes, ids) = (
                        np.frombuffer(subtree["packed"], NODE_DTYPE),
                        numbered_tops[subtree["tree"]],
                    )
                    node_ids = ids[top_nodes["path"] == subtree["path"]] + np.arange(
                        len(nodes)
                    )
                    yield _build_node_batch(
                        subtree["tree"], nodes, node_ids, thresholds
                    )

            top_batches = [
                _build_node_batch(tree, top_nodes, ids, thresholds).filter(
                    top_nodes["cards"] > 0
                )
                for tree, (top_nodes, ids) in enumerate(numbered_tops)
            ]
            top_nodes_df = subtrees_df.sparkSession.createDataFrame(
                pa.table(pa.concat_batches(top_batches))
            )
            yield subtrees_df.mapInArrow(unpack_subtrees, NODE_SCHEMA).union(
                top_nodes_df.coalesce(1)
            )
        finally:
            subtrees_df.unpersist()

    def _split(
        self, tree_tops: Sequence[TreeTop], wanted: Sequence[Sequence[int]]
    ) -> list:
        """Return the packed node and its left child's row count for each tree's ``wanted`` paths."""
        rules = self.rules
        partial_dtype = np.dtype(
            [("cells", complex, (rules.bins, 1, rules.width)), ("node", NODE_DTYPE)]
        )

        def build_partial_histograms(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tree, path, cards in _route_cards(batches, tree_tops, wanted, rules):
                rows = np.arange(len(cards))
                node_idx = np.zeros(len(cards), int)
                weights = _compute_bootstrap_counts(cards["key"], tree_tops[tree].seed)
                node, stats = _describe(
                    np.array([path]), node_idx, cards["label"], weights
                )
                histograms = _build_cumulative_histograms(
                    cards["bins"], rows, node_idx, stats, rules
                )
                packed = np.array([(histograms, node[0])], partial_dtype).tobytes()
                yield pa.record_batch(
                    {"tree": [tree], "path": [path], "packed": [packed]}
                )

        def select_best_split(group: pa.Table) -> pa.Table:
            partials = np.frombuffer(
                b"".join(sorted(group["packed"].to_pylist())), partial_dtype
            )
            node, num_left = _split_distributed_node(
                partials["node"], partials["cells"], rules
            )
            split_columns = {"packed": [node.tobytes()], "left": [num_left]}
            return pa.table(
                {"tree": group["tree"][:1], "path": group["path"][:1], **split_columns}
            )

        schema = "tree bigint, path bigint, packed binary"
        partials_by_node = self.blocks.mapInArrow(
            build_partial_histograms, schema
        ).groupBy("tree", "path")
        splits_df = partials_by_node.applyInArrow(
            select_best_split, f"{schema}, left bigint"
        )
        return collect_small(splits_df, ["tree", "path"])


def _get_card_dtype(rules: TreeParams) -> np.dtype:
    bins_field = ("bins", np.min_scalar_type(rules.bins - 1), (rules.width,))
    return np.dtype([("key", "i8"), ("label", "f8"), bins_field])


def _unpack_records(packed: pa.Array, kind: np.dtype) -> np.ndarray:
    return np.frombuffer(b"".join(packed.to_pylist()), kind)


def _compute_thresholds(sample: np.ndarray, bins: int) -> np.ndarray:
    """Return midpoint thresholds for roughly equal-frequency bins, padded with infinity."""
    values, counts = np.unique(sample, return_counts=True)
    cum_counts = np.cumsum(counts)[:-1]
    cuts = list(range(len(values) - 1))
    if len(values) > bins:
        cuts, start, num_binned = [], 0, 0
        while start < len(cum_counts) and len(cuts) < bins - 1:
            target = num_binned + (len(sample) - num_binned) / (bins - len(cuts))
            cuts.append(start + np.abs(cum_counts[start:] - target).argmin())
            start = cuts[-1] + 1
            num_binned = cum_counts[cuts[-1]]
    midpoints = ((values[:-1] + values[1:]) / 2)[cuts]
    return np.append(midpoints, np.full(bins - len(cuts), np.inf))


def _compute_bootstrap_counts(keys: np.ndarray, seed: int) -> np.ndarray:
    """Return each row's Poisson bootstrap count, from a SplitMix64 hash of its key and the seed."""
    hashes = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        hashes = (hashes ^ (hashes >> np.uint64(shift))) * np.uint64(multiplier)
    return np.searchsorted(POISSON_CDF, hashes / 2.0**64)


def _route_cards(
    batches: Iterator[pa.RecordBatch],
    tree_tops: Sequence[TreeTop],
    wanted: Sequence[Sequence[int]],
    rules: TreeParams,
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield ``(tree, path, cards)`` per batch for the sampled cards reaching each ``wanted`` path."""
    for batch in batches:
        cards = _unpack_records(batch["packed"], _get_card_dtype(rules))
        for tree, top in enumerate(tree_tops):
            stack = [
                (1, np.flatnonzero(_compute_bootstrap_counts(cards["key"], top.seed)))
            ]
            while stack:
                path, rows = stack.pop()
                if path in wanted[tree] and len(rows):
                    yield tree, path, cards.take(rows)
                elif path in top.nodes and (node := top.nodes[path])["slot"] >= 0:
                    is_right = cards["bins"][rows, node["slot"]] > node["cut"]
                    stack += [
                        (2 * path, rows[~is_right]),
                        (2 * path + 1, rows[is_right]),
                    ]


def _describe(
    paths: np.ndarray, node_idx: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return nodes initialized as leaves, and each row's weight and weighted residual.

    Residuals are relative to the node mean. The two values are stored as the real and imaginary
    parts of a complex number, so that one addition sums both.
    """
    nodes = np.zeros(len(paths), NODE_DTYPE)
    nodes["path"], nodes["slot"], nodes["size"] = paths, -1, 1
    nodes["cards"] = counts = np.bincount(node_idx, weights)
    # Offset by each node's first label so that identical labels give a variance of exactly 0.
    offsets = labels[np.flatnonzero(np.diff(node_idx, prepend=-1))]
    nodes["mean"] = (
        offsets + np.bincount(node_idx, weights * (labels - offsets[node_idx])) / counts
    )
    residuals = labels - nodes["mean"][node_idx]
    nodes["variance"] = np.bincount(node_idx, weights * residuals**2) / counts
    return nodes, weights + 1j * weights * residuals


def _build_cumulative_histograms(
    bins: np.ndarray,
    rows: np.ndarray,
    node_idx: np.ndarray,
    stats: np.ndarray,
    rules: TreeParams,
) -> np.ndarray:
    """Return cumulative sums of the row stats over bins, indexed by bin, node and feature."""
    histograms = np.zeros((rules.bins, node_idx[-1] + 1, rules.width), complex)
    for start in range(0, len(rows), CHUNK_CARDS):
        chunk = slice(start, start + CHUNK_CARDS)
        flat_idx = np.multiply(bins[rows[chunk]], histograms[0].size, dtype=np.intp)
        flat_idx += np.arange(rules.width)
        flat_idx += node_idx[chunk, None] * rules.width
        np.add.at(
            histograms.ravel(), flat_idx.ravel(), np.repeat(stats[chunk], rules.width)
        )
    for bin_idx in range(1, rules.bins):
        histograms[bin_idx] += histograms[bin_idx - 1]
    return histograms


def _compute_gains(left: np.ndarray, cards: np.ndarray, leaf_rows: int) -> np.ndarray:
    """Return the variance reduction given the left child's summed stats; 0 if a child is too small."""
    count_product = left.real * (cards - left.real)
    is_valid = count_product >= leaf_rows * np.maximum(cards - leaf_rows, leaf_rows)
    return np.divide(
        np.square(left.imag), count_product, out=np.zeros(left.shape), where=is_valid
    )


def _find_best_histogram_splits(
    cells: np.ndarray, rules: TreeParams
) -> tuple[np.ndarray, ...]:
    """Return each node's best gain, feature slot and last left bin, from cumulative histograms."""
    gains = _compute_gains(cells[:-1], cells[-1, :, :1].real, rules.leaf_rows)
    node_idx = np.arange(gains.shape[1])
    slots = gains.max(axis=0).argmax(axis=1)
    cuts = gains[:, node_idx, slots].argmax(axis=0)
    return gains[cuts, node_idx, slots], slots, cuts


def _find_best_subset_splits(
    bins: np.ndarray, stats: np.ndarray, rules: TreeParams
) -> tuple[np.ndarray, ...]:
    """Find the best splits of small, equally sized nodes by enumerating their row subsets.

    Equivalent to ``_find_best_histogram_splits``, for nodes with fewer subsets than candidate splits.
    """
    bitmasks = np.zeros(bins.shape, np.uint8)
    sums = np.zeros((len(bins), 1), complex)
    for row in range(bins.shape[1]):
        bitmasks += (bins[:, row, None] <= bins).view(np.uint8) * np.uint8(1 << row)
        sums = np.hstack([sums, sums + stats[:, row, None]])
    subset_gains = _compute_gains(sums, sums[:, -1:].real, rules.leaf_rows)
    node_idx = np.arange(len(bins))
    gains = subset_gains.take(bitmasks + node_idx[:, None, None] * sums.shape[1])
    slots = gains.max(axis=1).argmax(axis=1)
    cut_rows = gains[node_idx, :, slots].argmax(axis=1)
    return gains[node_idx, cut_rows, slots], slots, bins[node_idx, cut_rows, slots]


def _record_splits(
    nodes: np.ndarray, node_idx: np.ndarray, best: tuple[np.ndarray, ...]
) -> None:
    has_gain = best[0] > GAIN_TOLERANCE * nodes["variance"][node_idx]
    for name, values in zip(("gain", "slot", "cut"), best, strict=True):
        nodes[name][node_idx[has_gain]] = values[has_gain]


def _split_distributed_node(
    parts: np.ndarray, cells: np.ndarray, rules: TreeParams
) -> tuple[np.ndarray, int]:
    """Merge partial stats and histograms, and return the split node and its left child's row count."""
    node_idx = np.zeros(len(parts), int)
    node, stats = _describe(parts["path"][:1], node_idx, parts["mean"], parts["cards"])
    node["variance"] += np.average(parts["variance"], weights=parts["cards"])
    offsets = stats.imag / stats.real
    merged = sum(
        hist + 1j * hist.real * offset
        for hist, offset in zip(cells, offsets, strict=True)
    )
    if node["path"][0] < 2**rules.depth:
        _record_splits(node, np.arange(1), _find_best_histogram_splits(merged, rules))
    return node, int(merged[node["cut"][0], 0, node["slot"][0]].real)


def _grow_subtree(
    cards: np.ndarray, seed: int, path: int, rules: TreeParams
) -> np.ndarray:
    """Grow the subtree rooted at ``path`` level by level and return its nodes in depth-first order."""
    bins = cards["bins"].copy()
    labels = cards["label"].copy()
    weights = _compute_bootstrap_counts(cards["key"], seed)
    rows, node_idx = np.arange(len(cards)), np.zeros(len(cards), int)
    paths, levels = np.array([path]), []
    while len(paths):
        nodes, stats = _describe(paths, node_idx, labels[rows], weights[rows])
        sizes = np.bincount(node_idx) * (
            (nodes["variance"] > 0) & (paths < 2**rules.depth)
        )
        for size in range(2, SUBSET_SEARCH_MAX_ROWS + 1):
            positions = np.flatnonzero(sizes[node_idx] == size).reshape(-1, size)
            for start in range(0, len(positions), CHUNK_CARDS // size):
                chunk = positions[start : start + CHUNK_CARDS // size]
                best_splits = _find_best_subset_splits(
                    bins[rows[chunk]], stats[chunk], rules
                )
                _record_splits(nodes, node_idx[chunk[:, 0]], best_splits)
        histogram_nodes, positions = (
            np.flatnonzero(counts > SUBSET_SEARCH_MAX_ROWS)
            for counts in (sizes, sizes[node_idx])
        )
        for start in range(0, len(histogram_nodes), CHUNK_NODES):
            chunk_nodes = histogram_nodes[start : start + CHUNK_NODES]
            local_node_idx = np.repeat(np.arange(len(chunk_nodes)), sizes[chunk_nodes])
            chunk = positions[: len(local_node_idx)]
            positions = positions[len(local_node_idx) :]
            histograms = _build_cumulative_histograms(
                bins, rows[chunk], local_node_idx, stats[chunk], rules
            )
            _record_splits(
                nodes, chunk_nodes, _find_best_histogram_splits(histograms, rules)
            )
        levels.append(nodes)

        is_split = nodes["slot"] >= 0
        rows, node_idx = rows[is_split[node_idx]], node_idx[is_split[node_idx]]
        is_right = bins[rows, nodes["slot"][node_idx]] > nodes["cut"][node_idx]
        child_idx = 2 * (np.cumsum(is_split) - 1)[node_idx] + is_right
        order = np.argsort(child_idx, kind="stable")
        rows, node_idx = rows[order], child_idx[order]
        paths = (2 * paths[is_split, None] + [0, 1]).ravel()
    return _sort_depth_first(np.concatenate(levels))


def _sort_depth_first(nodes: np.ndarray) -> np.ndarray:
    """Sort nodes in preorder: by path read as a binary fraction (left to right), then by depth."""
    mantissas, depths = np.frexp(nodes["path"])
    return nodes[np.lexsort((depths, mantissas))]


def _number_top_nodes(
    top: TreeTop, tree: int, sizes: Sequence[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tree's top nodes plus an empty placeholder per subtree, and their depth-first IDs."""
    subtree_sizes = [(path, size) for tree_id, path, size in sizes if tree_id == tree]
    placeholders = np.zeros(len(subtree_sizes), NODE_DTYPE)
    placeholders["path"], placeholders["size"] = np.reshape(subtree_sizes, (-1, 2)).T
    placeholders["slot"] = -1
    top_nodes = _sort_depth_first(
        np.concatenate([np.array(list(top.nodes.values()), NODE_DTYPE), placeholders])
    )
    return top_nodes, np.cumsum(top_nodes["size"]) - top_nodes["size"]


def _build_node_batch(
    tree: int, nodes: np.ndarray, node_ids: np.ndarray, thresholds: np.ndarray
) -> pa.RecordBatch:
    is_leaf = nodes["slot"] < 0
    path_order = np.argsort(nodes["path"])
    right_idx = np.searchsorted(
        nodes["path"][path_order], np.where(is_leaf, 0, 2 * nodes["path"] + 1)
    )
    columns = {
        "tree": np.full(len(nodes), tree, np.int32),
        "node": pa.array(node_ids, pa.int32()),
        "right_child": pa.array(
            node_ids[path_order[right_idx]], pa.int32(), mask=is_leaf
        ),
        "slot": pa.array(nodes["slot"].copy(), mask=is_leaf),
        "threshold": pa.array(thresholds[nodes["slot"], nodes["cut"]], mask=is_leaf),
    }
    stat_columns = {
        name: nodes[name].copy() for name in ("cards", "mean", "variance", "gain")
    }
    return pa.record_batch(columns | stat_columns)
