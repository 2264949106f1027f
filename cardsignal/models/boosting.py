"""Histogram-based gradient boosting with the same parameters and trees as MLlib's GBT estimators.

MLlib converts every row to a vector in each of three passes, caches four bytes per feature, and
shuffles a histogram for every node from every partition. This module bins each row (one card) once,
using one byte per feature. Only large nodes are split using shuffled histograms. The rows of the
many small nodes are shuffled once, to tasks that then split their subtrees locally. Shuffle volume
per tree therefore scales with the row count, regardless of the node count. When there are many
histograms, quantized ones are used to screen features first, and exact histograms are shuffled only
for the remaining candidates.
"""

import math
import pickle
import sys
from bisect import bisect_left
from collections.abc import Callable, Container, Iterable, Iterator
from contextlib import ExitStack
from functools import partial
from itertools import batched, groupby, islice
from operator import itemgetter
from threading import Lock
from typing import NamedTuple
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
    shiftright,
)

from cardsignal.models.draws import (
    generate_child_seeds,
    sample_features,
    sample_threshold_rows,
    draw_uniforms,
)
from cardsignal.models.saved_trees import SavedTrees
from cardsignal.models.tree_walks import (
    iter_matrix_columns,
    as_matrix,
    features_as_array,
)
from cardsignal.operators.small import collect_small, create_small_df
from cardsignal.operators.wide import aggregate
from cardsignal.session import enable_checkpoints

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of binned rows per task, and the approximate maximum per block.
TASK_CARDS = 200_000
BLOCK_CARDS = 50_000

# Approximate size of the sample whose quantiles are the candidate split thresholds.
THRESHOLD_SAMPLE_SIZE = 10_000

# An exact histogram is about as large as HISTOGRAM_MIN_ROWS shuffled rows. Co-locating the rows of
# fewer than MAX_COLLECTED_NODES nodes is not worth a shuffle, and screening features for fewer than
# SCREENED_NODES nodes is not worth an extra pass.
HISTOGRAM_MIN_ROWS = 800
MAX_COLLECTED_NODES = 6
SCREENED_NODES = 12

# Rounding error in a gain is far below this fraction of the mean squared label.
GAIN_TOLERANCE = 1e-9

# Maximum total number of bins across the nodes split in one pass.
PASS_BINS = 256 * 2**20 // 24
HISTOGRAMS_PER_REDUCER = 128

# Maximum number of trees that tasks apply on top of the cached margins.
RECENT_TREES = 16

CHUNK_CELLS = 16_384
EPSILON = sys.float_info.epsilon

# The low bits of ``monotonically_increasing_id`` hold a row's position in its partition.
POSITION_BITS = 33

NODE_SCHEMA = pa.schema(
    [(name, pa.int32()) for name in ("tree", "node", "right_child", "slot")]
    + [
        (name, pa.float64())
        for name in ("threshold", "weight", "mean", "variance", "gain")
    ]
    + [("cards", pa.int64())]
)


class BoostingParams(NamedTuple):
    """Boosting hyperparameters. ``sizes`` holds the number of bins for each feature."""

    classifies: bool
    rounds: int
    step: float
    depth: int
    leaf_rows: int
    row_share: float
    node_features: int
    seed: int
    sizes: np.ndarray

    def weight(self, tree: int) -> float:
        """Return the multiplier for a tree's leaf values."""
        return self.step if tree else 1.0

    def slots(self, seed: int) -> np.ndarray:
        """Sample the candidate feature indices for a node with the given seed."""
        return sample_features(seed, len(self.sizes), self.node_features)


# A block of consecutive rows: (first row id, bins, labels, weights, margins). The bins have shape
# (features, rows).
Block = tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]

# A block prepared for one tree: its targets replace the labels, and the sampled row indices replace
# the margins.
Sample = Block

# Totals over a node's rows: (weight, weighted label, weighted squared label, row count).
NodeStats = tuple[float, float, float, float]


class Node(NamedTuple):
    """A tree node. ``cut`` is (feature index, last bin of the left child), or None for a leaf."""

    mean: float
    sums: NodeStats
    gain: float | None = None
    cut: tuple[int, int] | None = None


# These are keyed by node path: the root is 1, and node p has children 2p (left) and 2p + 1 (right).
# A request holds the node's seed and stats, and a result holds the output of ``_find_best_split``.
Tree = dict[int, Node]
Splits = dict[int, tuple[int, int]]
LeafValues = dict[int, float]
NodeRequests = dict[int, tuple[int, NodeStats | None]]
SplitResult = tuple[int, tuple]


# Fits on the same DataFrame, such as hyperparameter search trials, reuse its binned rows. Spark
# unpersists them once the DataFrame is garbage collected.
_BINNED_CACHE: WeakKeyDictionary[DataFrame, tuple[Lock, dict]] = WeakKeyDictionary()


def fit_boosted_trees(settings: Estimator, train: DataFrame, parent: str) -> SavedTrees:
    """Fit a model matching ``GBTRegressor`` or ``GBTClassifier``, and save it under ``parent``."""
    spark, (lock, cache) = train.sparkSession, _BINNED_CACHE.setdefault(
        train, (Lock(), {})
    )
    weight = settings.getWeightCol() if settings.isSet("weightCol") else "1"
    key = type(settings), settings.getSeed(), settings.getMaxBins(), weight
    with lock:
        if key not in cache:
            cache[key] = _prepare(train, weight, settings)
    blocks, partition_sizes, thresholds = cache[key]
    subset_strategy = settings.getFeatureSubsetStrategy()
    rules = BoostingParams(
        classifies=isinstance(settings, GBTClassifier),
        rounds=settings.getMaxIter(),
        step=settings.getStepSize(),
        depth=settings.getMaxDepth(),
        leaf_rows=settings.getMinInstancesPerNode(),
        row_share=settings.getSubsamplingRate(),
        node_features=math.ceil(
            (1 if subset_strategy == "all" else float(subset_strategy))
            * len(thresholds)
        ),
        seed=settings.getSeed(),
        sizes=np.array([len(bin_edges) + 1 for bin_edges in thresholds]),
    )
    if len(partition_sizes) == 1 and sum(partition_sizes.values()) <= BLOCK_CARDS:
        trees = blocks.flatMap(partial(_boost_single_block, rules=rules)).collect()
    else:
        enable_checkpoints(spark)
        trees = _boost_blocks(blocks, rules)
    node_tables = [
        _build_node_table(i, tree, thresholds) for i, tree in enumerate(trees)
    ]
    nodes_df = spark.createDataFrame(
        pa.concat_tables(node_tables).combine_chunks()
    ).coalesce(1)
    weights = list(map(rules.weight, range(rules.rounds)))
    return SavedTrees.of_boosted_nodes(
        nodes_df, settings, weights, len(thresholds), parent
    )


def _prepare(
    train: DataFrame, weight: str, settings: Estimator
) -> tuple[RDD, dict[int, int], list[np.ndarray]]:
    """Bin the training data and return the cached blocks, source partition sizes and thresholds."""
    rows = train.select(
        monotonically_increasing_id().alias("place"),
        col("label").cast("double"),
        expr(weight).cast("double").alias("weight"),
        features_as_array(train).alias("values"),
    )
    partition_sizes, total_weight = _compute_partition_sizes(
        rows, isinstance(settings, GBTClassifier)
    )
    thresholds = _choose_thresholds(rows, partition_sizes, total_weight, settings)
    blocks = _bin_features(rows, thresholds).coalesce(
        math.ceil(sum(partition_sizes.values()) / TASK_CARDS)
    )
    # With a serialized cache, Spark would decompress every block on every pass.
    return (
        blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER),
        partition_sizes,
        thresholds,
    )


def _compute_partition_sizes(
    rows: DataFrame, classifies: bool
) -> tuple[dict[int, int], float]:
    """Validate the labels and return each non-empty partition's row count and the total weight."""
    is_valid = "label IN (0, 1)" if classifies else "abs(label) < double('Infinity')"
    agg_exprs = {
        "cards": "count(*)",
        "valid": f"count_if({is_valid})",
        "weight": "sum(weight)",
    }
    with_partition_id = rows.withColumn("number", shiftright("place", POSITION_BITS))
    stats = collect_small(
        aggregate(with_partition_id, ["number"], agg_exprs), ["number"]
    )
    if not stats or any(row.valid < row.cards for row in stats):
        raise ValueError(
            f"Boosting needs at least one card, and {is_valid} for all of them."
        )
    return {row.number: row.cards for row in stats}, sum(row.weight for row in stats)


def _choose_thresholds(
    rows: DataFrame, cards: dict[int, int], weight: float, settings: Estimator
) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds from a sample of bounded size."""
    num_bins = min(settings.getMaxBins(), sum(cards.values()))
    fraction = min(max(num_bins**2, THRESHOLD_SAMPLE_SIZE) / sum(cards.values()), 1.0)
    if fraction < 1:
        sampled = sample_threshold_rows(settings.getSeed(), cards, fraction).items()
        row_ids = np.concatenate(
            [
                positions + (partition << POSITION_BITS)
                for partition, positions in sampled
            ]
        )
        row_ids_df = create_small_df(
            rows.sparkSession, zip(row_ids.tolist()), "place bigint"
        )
        rows = rows.join(broadcast(row_ids_df), "place", "left_semi")

    def compute_quantiles(sample: pa.Table) -> pa.Table:
        weights = sample["weight"].to_numpy()
        features = as_matrix(sample["values"].combine_chunks())
        thresholds = [
            _compute_feature_thresholds(column, weights, fraction * weight, num_bins)
            for column in features.T
        ]
        return pa.table(
            {"thresholds": pa.array([thresholds], pa.list_(pa.list_(pa.float64())))}
        )

    [(thresholds,)] = (
        rows.groupBy()
        .applyInArrow(compute_quantiles, "thresholds array<array<double>>")
        .collect()
    )
    return list(map(np.array, thresholds))


def _compute_feature_thresholds(
    column: np.ndarray, weights: np.ndarray, expected: float, bins: int
) -> list[float]:
    """Return midpoints that divide a feature into bins of roughly equal weight.

    Any ``expected`` weight not accounted for by non-zero values is assigned to zero.
    """
    values, inverse = np.unique(column[column != 0], return_inverse=True)
    totals = np.bincount(inverse, weights[column != 0])
    if (zero_weight := expected - totals.sum()) > EPSILON * len(inverse) * 100:
        zero_index = np.searchsorted(values, 0)
        values = np.insert(values, zero_index, 0)
        totals = np.insert(totals, zero_index, zero_weight)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints.tolist()
    cumulative = np.cumsum(totals)
    target = expected / bins
    split_indices = []
    index = 0
    while (index := max(index, bisect_left(cumulative, target) - 1)) < len(midpoints):
        if abs(cumulative[index] - target) < abs(cumulative[index + 1] - target):
            split_indices.append(index)
            target += expected / bins
        index += 1
    return midpoints[split_indices].tolist()


def _bin_features(rows: DataFrame, thresholds: list[np.ndarray]) -> RDD:
    """Bin the features and pack the rows into ``Block``s that never span partitions."""
    dtype = np.min_scalar_type(max(map(len, thresholds)))

    def bin_column(column: np.ndarray, bin_edges: np.ndarray) -> np.ndarray:
        if not np.isfinite(column).all():
            raise ValueError("Boosting needs finite features.")
        return (column > bin_edges[:, None]).view(np.uint8).sum(axis=0, dtype=dtype)

    def bin_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        columns = zip(iter_matrix_columns(batch["values"]), thresholds, strict=True)
        bins = [bin_column(column, bin_edges) for column, bin_edges in columns]
        row_ids, labels, weights = (
            np.array(batch[name]) for name in ("place", "label", "weight")
        )
        return row_ids, np.array(bins), labels, weights

    def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def get_block_key(binned_batch: tuple[np.ndarray, ...]) -> tuple[int, int]:
            partition, position = divmod(binned_batch[0][0], 2**POSITION_BITS)
            return partition, position // BLOCK_CARDS

        for _, binned_batches in groupby(
            map(bin_batch, filter(len, batches)), get_block_key
        ):
            row_ids, *arrays = (
                np.concatenate(chunks, axis=-1) for chunks in zip(*binned_batches)
            )
            block = (int(row_ids[0]), *arrays, np.zeros(len(row_ids)))
            yield pa.record_batch({"packed": [pickle.dumps(block)]})

    return rows.mapInArrow(pack_blocks, "packed binary").rdd.map(
        lambda row: pickle.loads(row.packed)
    )


def _boost_blocks(blocks: RDD, rules: BoostingParams) -> Iterator[Tree]:
    """Grow trees sequentially, checkpointing the updated margins every ``RECENT_TREES`` trees."""
    cached_blocks, recent_trees = blocks, ()
    with ExitStack() as cache_cleanup:
        for tree_index in range(rules.rounds):
            if len(recent_trees) == RECENT_TREES:
                cached_blocks, recent_trees = (
                    cached_blocks.map(partial(_update_margins, trees=recent_trees)),
                    (),
                )
                cached_blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
                cached_blocks.count()
                cache_cleanup.close()
                cache_cleanup.callback(cached_blocks.unpersist)
            samples = cached_blocks.map(
                partial(
                    _build_training_sample,
                    trees=recent_trees,
                    number=tree_index,
                    rules=rules,
                )
            )
            with ExitStack() as cleanup:
                tree = _grow_tree(_Splitter(samples, rules, cleanup), tree_index, rules)
            recent_trees += (_get_splits_and_leaves(tree, rules.weight(tree_index)),)
            yield tree


def _boost_single_block(
    block: Block, rules: BoostingParams
) -> Iterator[dict[int, tuple]]:
    """Train locally on a single block, avoiding histogram merges and a Spark job per level."""
    for tree_index in range(rules.rounds):
        sample = _build_training_sample(block, (), tree_index, rules)
        tree = _grow_tree(
            partial(_split_nodes_locally, sample, rules=rules), tree_index, rules
        )
        yield {path: tuple(node) for path, node in tree.items()}
        block = _update_margins(
            block, [_get_splits_and_leaves(tree, rules.weight(tree_index))]
        )


class _Splitter:
    """Splits the nodes of one tree, running one Spark job per pass."""

    def __init__(self, samples: RDD, rules: BoostingParams, cleanup: ExitStack):
        self._samples = samples
        self._rules = rules
        self._cleanup = cleanup
        self._tasks = samples.getNumPartitions()
        self._gathered: list[RDD] = []
        self._whole: set[int] = set()

    def __call__(self, cuts: Splits, wanted: NodeRequests) -> list[SplitResult]:
        self._whole.update([path for path in wanted if path // 2 in self._whole])
        small_node_sizes = {
            path: sums[-1]
            for path, (_, sums) in wanted.items()
            if sums and path not in self._whole and sums[-1] <= self._worth_moving(path)
        }
        if len(small_node_sizes) >= MAX_COLLECTED_NODES:
            self._gather(dict(cuts), small_node_sizes)
        split_locally = partial(
            _split_nodes_locally, cuts=cuts, wanted=wanted, rules=self._rules
        )
        result_rdds = []
        distributed_nodes = {
            path: node for path, node in wanted.items() if path not in self._whole
        }
        if len(distributed_nodes) < len(wanted):
            result_rdds.append(
                self._samples.context.union(self._gathered).flatMap(split_locally)
            )
        if distributed_nodes:
            result_rdds.append(self._split_spread_nodes(cuts, distributed_nodes))
        return self._samples.context.union(result_rdds).collect()

    def _worth_moving(self, path: int) -> int:
        """Return the maximum row count at which a node's rows are worth shuffling.

        The rows must fit in one task and be no larger than a histogram per task and remaining level.
        """
        remaining_levels = self._rules.depth + 1 - path.bit_length()
        return min(HISTOGRAM_MIN_ROWS * self._tasks * remaining_levels, TASK_CARDS)

    def _gather(self, cuts: Splits, cards: dict[int, float]) -> None:
        """Shuffle the given nodes' rows so that each node is co-located in one partition."""
        block_ids = np.cumsum([0, *cards.values()])[:-1] // BLOCK_CARDS
        partition_by_path = dict(
            zip(
                cards,
                np.unique(block_ids, return_inverse=True)[1].tolist(),
                strict=True,
            )
        )

        def key_by_partition(sample: Sample) -> Iterator[tuple[int, tuple]]:
            first_row_id, *arrays, rows = sample
            routed = sorted(
                _route_rows(arrays[0], rows, cuts, partition_by_path),
                key=lambda kv: partition_by_path[kv[0]],
            )
            for partition, nodes in groupby(
                routed, lambda kv: partition_by_path[kv[0]]
            ):
                indices = np.concatenate([rows for _, rows in nodes])
                yield partition, (
                    first_row_id,
                    _compress([array.take(indices, axis=-1) for array in arrays]),
                )

        def merge_chunks(records: Iterator[tuple[int, tuple]]) -> Iterator[Sample]:
            ordered = [
                _decompress(payload)
                for _, payload in sorted(chunk for _, chunk in records)
            ]
            arrays = [np.concatenate(chunks, axis=-1) for chunks in zip(*ordered)]
            yield 0, *arrays, np.arange(len(arrays[-1]))

        shuffled = self._samples.flatMap(key_by_partition).partitionBy(
            max(partition_by_path.values()) + 1, int
        )
        self._gathered.append(
            shuffled.mapPartitions(merge_chunks).persist(StorageLevel.MEMORY_AND_DISK)
        )
        self._cleanup.callback(self._gathered[-1].unpersist)
        self._whole.update(cards)

    def _split_spread_nodes(self, cuts: Splits, wanted: NodeRequests) -> RDD:
        """Split nodes that span partitions by merging per-task histograms in a shuffle by node."""
        rules = self._rules
        use_screening = len(wanted) >= SCREENED_NODES
        candidate_slots = self._screen(cuts, wanted) if use_screening else {}

        def build_histograms(
            samples: Iterator[Sample],
        ) -> Iterator[tuple[int, np.ndarray]]:
            return iter(
                _compute_task_histograms(
                    samples, cuts, wanted, candidate_slots, rules
                ).items()
            )

        def select_split(path: int, parts: Iterator[np.ndarray]) -> tuple:
            seed, sums = wanted[path]
            slots = candidate_slots[path] if use_screening else rules.slots(seed)
            return _find_best_split(sum(parts), sums, slots, rules)

        return self._by_node(list(wanted), build_histograms, select_split)

    def _screen(self, cuts: Splits, wanted: NodeRequests) -> dict[int, np.ndarray]:
        """Use quantized histograms to find the features that may give each node's best split."""
        rules, num_tasks = self._rules, self._tasks

        def build_quantized_histograms(
            samples: Iterator[Sample],
        ) -> Iterator[tuple[int, tuple]]:
            for path, histogram in _compute_task_histograms(
                samples, cuts, wanted, {}, rules
            ).items():
                yield path, _quantize_histogram(
                    histogram, wanted[path][1], num_tasks, rules
                )

        def select_features(path: int, parts: Iterator[tuple]) -> np.ndarray:
            seed, sums = wanted[path]
            return rules.slots(seed)[
                _select_candidate_features(parts, sums, num_tasks, rules)
            ]

        return dict(
            self._by_node(
                list(wanted), build_quantized_histograms, select_features
            ).collect()
        )

    def _by_node(self, paths: list[int], count: Callable, reduce_fn: Callable) -> RDD:
        """Build per-task histograms with ``count``, then reduce them by node path in task order."""

        def map_partition(
            task_index: int, samples: Iterator[Sample]
        ) -> Iterator[tuple[int, tuple]]:
            return (
                (path, (task_index, _compress(histogram)))
                for path, histogram in count(samples)
            )

        def reduce_partition(
            records: Iterator[tuple[int, tuple]],
        ) -> Iterator[tuple[int, object]]:
            for path, group in groupby(sorted(records), itemgetter(0)):
                yield path, reduce_fn(
                    path, (_decompress(payload) for _, (_, payload) in group)
                )

        histograms = self._samples.mapPartitionsWithIndex(map_partition)
        num_reducers = math.ceil(len(paths) * self._tasks / HISTOGRAMS_PER_REDUCER)
        return histograms.partitionBy(
            min(num_reducers, len(paths)), paths.index
        ).mapPartitions(reduce_partition)


def _compute_task_histograms(
    samples: Iterator[Sample],
    cuts: Splits,
    wanted: NodeRequests,
    candidate_slots: dict,
    rules: BoostingParams,
) -> dict[int, np.ndarray]:
    """Compute one task's histogram for each requested node.

    Use the features in ``candidate_slots``, or all of the node's sampled features if it is empty.
    """
    histograms = {}
    slots = candidate_slots or {
        path: rules.slots(seed) for path, (seed, _) in wanted.items()
    }
    for _, *arrays, sampled_rows in samples:
        for path, rows in _route_rows(arrays[0], sampled_rows, cuts, slots):
            histogram = _build_histogram(
                arrays, slots[path], rules, is_part=True, rows=rows
            )
            histograms[path] = histograms.get(path, 0) + histogram
    return histograms


def _compute_quantization_step(
    sums: NodeStats, num_tasks: int, rules: BoostingParams
) -> float:
    """Return a step that keeps total rounding error small relative to the smallest leaf's sums."""
    return math.sqrt(abs(_variance(sums)) * rules.leaf_rows * sums[0] / sums[3]) / (
        4 * num_tasks
    )


def _quantize_histogram(
    cells: np.ndarray, sums: NodeStats, num_tasks: int, rules: BoostingParams
) -> tuple:
    """Return a histogram's counts, weights and quantized deviations from the node mean.

    The weights are None if they equal the counts. Rounding is applied to the cumulative sums, so
    the error for a split's side is at most half a quantization step.
    """
    deviations = (cells[1] - cells[0] * (sums[1] / sums[0])).cumsum(axis=1)
    steps = np.diff(
        np.rint(deviations / _compute_quantization_step(sums, num_tasks, rules)),
        prepend=0,
    )
    counts = cells[3].astype(np.min_scalar_type(int(cells[3].max())))
    weights = None if np.array_equal(cells[0], counts) else cells[0]
    return (
        counts,
        weights,
        steps.astype(np.min_scalar_type(-int(np.abs(steps).max()) - 1)),
    )


def _select_candidate_features(
    parts: Iterable[tuple], sums: NodeStats, num_tasks: int, rules: BoostingParams
) -> np.ndarray:
    """Select the features whose upper bound on gain reaches the best lower bound.

    ``parts`` holds the per-task outputs of ``_quantize_histogram``. A split's gain is its squared
    left-side deviation divided by the product of the left and right weights.
    """
    histogram = sum(
        np.array([n, n if w is None else w, steps], float) for n, w, steps in parts
    )
    counts, weights, steps = histogram.cumsum(axis=2)
    is_valid = np.minimum(counts, counts[:, -1:] - counts) >= rules.leaf_rows
    if not is_valid.any():
        return np.array([0])
    scale = (
        _compute_quantization_step(sums, num_tasks, rules) ** 2
        / (weights * (sums[0] - weights))[is_valid]
    )
    magnitude = np.abs(steps[is_valid])
    error = (num_tasks + 1) / 2
    lower_bound = (
        (magnitude - error).clip(min=0) ** 2 * scale
    ).max() - GAIN_TOLERANCE * sums[2] / sums[0]
    return np.unique(
        is_valid.nonzero()[0][~((magnitude + error) ** 2 * scale < lower_bound)]
    )


def _grow_tree(
    split_fn: Callable[[Splits, NodeRequests], Iterable[SplitResult]],
    number: int,
    rules: BoostingParams,
) -> Tree:
    """Grow one tree, sampling node features in LIFO order and merging equal sibling leaves."""
    seeds = generate_child_seeds(rules.seed + number)
    tree = {}
    cuts = {}
    stack = [(1, None)]
    while stack:
        requests = {}
        num_bins = 0
        may_exceed_limit = len(stack) * rules.sizes.sum() > PASS_BINS
        for seed in islice(seeds, len(stack)):
            num_bins += rules.sizes[rules.slots(seed)].sum() if may_exceed_limit else 0
            if requests and num_bins > PASS_BINS:
                break
            path, sums = stack.pop()
            requests[path] = seed, sums
        results = dict(split_fn(cuts, requests))
        for path in requests:
            sums, gain, cut, children = results[path]
            tree[path] = Node(sums[0] and sums[1] / sums[0], sums, gain, cut)
            cuts |= {path: cut} if cut else {}
            for child, child_sums in enumerate(children, start=2 * path):
                tree[child] = Node(child_sums[1] / child_sums[0], child_sums)
                if child < 2 ** rules.depth and abs(_variance(child_sums)) >= EPSILON:
                    stack.append((child, child_sums))
    for path in sorted(cuts, reverse=True):
        left, right = tree[2 * path], tree[2 * path + 1]
        if not left.cut and not right.cut and left.mean == right.mean:
            tree[path] = Node(left.mean, tree[path].sums)
            del tree[2 * path], tree[2 * path + 1]
    return tree


def _get_splits_and_leaves(tree: Tree, weight: float) -> tuple[Splits, LeafValues]:
    cuts = {path: node.cut for path, node in tree.items() if node.cut}
    return cuts, {
        path: node.mean * weight for path, node in tree.items() if not node.cut
    }


def _route_rows(
    bins: np.ndarray, rows: np.ndarray, cuts: Splits, wanted: Container[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (path, row indices) for each requested node, skipping empty nodes except the root."""
    stack = [(1, rows)]
    while stack:
        path, rows = stack.pop()
        if path in wanted and (len(rows) or path == 1):
            yield path, rows
        elif path in cuts and len(rows):
            slot, split_bin = cuts[path]
            is_right = bins[slot].take(rows) > split_bin
            stack += enumerate(
                [rows.compress(~is_right), rows.compress(is_right)], 2 * path
            )


def _update_margins(block: Block, trees: Iterable[tuple[Splits, LeafValues]]) -> Block:
    """Return the block with the predictions of ``trees`` added to its margins."""
    first_row_id, bins, labels, weights, margins = block
    return (
        first_row_id,
        bins,
        labels,
        weights,
        sum((_predict_leaf_values(bins, *tree) for tree in trees), margins),
    )


def _predict_leaf_values(
    bins: np.ndarray, cuts: Splits, leaves: LeafValues
) -> np.ndarray:
    """Return the leaf value for each row.

    When paths fit in a byte, testing all rows at every split is faster than routing them.
    """
    if max(leaves) > np.iinfo(np.uint8).max:
        values = np.empty(bins.shape[1])
        for path, rows in _route_rows(bins, np.arange(len(values)), cuts, leaves):
            values[rows] = leaves[path]
        return values
    paths = np.ones(bins.shape[1], np.uint8)
    for path, (slot, split_bin) in sorted(cuts.items()):
        paths += (paths == path).view(np.uint8) * (
            (bins[slot] > split_bin).view(np.uint8) + path
        )
    return np.bincount(list(leaves), list(leaves.values())).take(paths)


def _build_training_sample(
    block: Block,
    trees: Iterable[tuple[Splits, LeafValues]],
    number: int,
    rules: BoostingParams,
) -> Sample:
    """Compute the targets and subsample the rows for tree ``number``.

    The first tree fits the labels, and later trees fit the negative gradient of the loss.
    """
    first_row_id, bins, labels, weights, margins = _update_margins(block, trees)
    labels = 2 * labels - 1 if rules.classifies else labels
    if number and rules.classifies:
        # Use longdouble so that rounding does not depend on the CPU's SIMD instructions.
        labels = (
            4
            * labels
            / (1 + np.exp(2 * labels * margins, dtype=np.longdouble).astype(float))
        )
    elif number:
        labels = 2 * (labels - margins)
    partition, position = divmod(first_row_id, 2**POSITION_BITS)
    uniforms = draw_uniforms(
        rules.seed + number + partition + 1, position + len(labels)
    )[position:]
    return (
        first_row_id,
        bins,
        labels,
        weights,
        np.flatnonzero(uniforms < rules.row_share),
    )


def _split_nodes_locally(
    sample: Sample, cuts: Splits, wanted: NodeRequests, rules: BoostingParams
) -> Iterator[SplitResult]:
    for path, node_data in _group_cards_by_node(sample, cuts, wanted):
        seed, sums = wanted[path]
        slots = rules.slots(seed)
        yield path, _find_best_split(
            _build_histogram(node_data, slots, rules), sums, slots, rules
        )


def _group_cards_by_node(
    sample: Sample, cuts: Splits, wanted: NodeRequests
) -> Iterator[tuple[int, tuple]]:
    """Yield (path, (bins, labels, weights)) for each requested node that the sample reaches."""
    _, *arrays, sampled_rows = sample
    if rows_by_path := dict(_route_rows(arrays[0], sampled_rows, cuts, wanted)):
        rows = np.concatenate([*rows_by_path.values()])
        ends = np.cumsum([*map(len, rows_by_path.values())])
        chunks = (
            np.split(array.take(rows, axis=-1), ends[:-1], axis=-1) for array in arrays
        )
        yield from zip(rows_by_path, zip(*chunks), strict=True)


def _build_histogram(
    cards: tuple,
    slots: np.ndarray,
    rules: BoostingParams,
    is_part: bool = False,
    rows: np.ndarray | None = None,
) -> np.ndarray:
    """Aggregate the four ``NodeStats`` sums by feature and bin, packing two per complex number.

    If all weights are 1, the row count gives two of the sums and one complex addition the rest.

    Floating-point rounding in a merged histogram already depends on how the rows are partitioned,
    so a large partial histogram (``is_part``) can use the fastest summation order.

    If ``rows`` is given, only those rows are included. Their bins are selected a few features at a
    time.
    """
    (bins, *other_arrays), num_bins = cards, int(rules.sizes.max())
    labels, weights = (_take_rows(values, rows) for values in other_arrays)
    terms = np.array(
        [weights * labels + 1j * (weights * labels * labels), weights + 1j]
    )
    sum_bins = (
        _sum_bins_by_feature_pairs
        if is_part and len(labels) > 4 * num_bins**2
        else _sum_bins_sequentially
    )
    is_weighted = (weights != 1).any()
    moments, totals = sum_bins(bins, slots, terms[: 1 + is_weighted], num_bins, rows)
    counts = totals.imag if is_weighted else totals.real
    return np.stack([totals.real, moments.real, moments.imag, counts]).reshape(
        4, len(slots), num_bins
    )


def _take_rows(values: np.ndarray, rows: np.ndarray | None) -> np.ndarray:
    return values if rows is None else values.take(rows, axis=-1)


def _add_terms(cells: np.ndarray, places: np.ndarray, terms: np.ndarray) -> None:
    """Scatter-add the two rows of ``terms`` into ``cells`` at the indices in ``places``.

    If ``terms`` has only one row, the second row of ``cells`` accumulates counts instead.
    """
    np.add.at(cells[0], places, terms[0])
    if len(terms) > 1:
        np.add.at(cells[1], places, terms[1])
    else:
        cells[1].real += np.bincount(places, minlength=cells.shape[1])


def _sum_bins_sequentially(
    bins: np.ndarray,
    slots: np.ndarray,
    terms: np.ndarray,
    size: int,
    rows: np.ndarray | None,
) -> np.ndarray:
    step = min(CHUNK_CELLS // (bins.shape[1] + 1) + 1, len(slots))
    histogram = np.zeros((2, len(slots) * size), complex)
    offsets = np.arange(len(slots)) * size
    terms = np.tile(terms, step)
    for start in range(0, len(slots), step):
        chunk_slots = slots[start : start + step]
        indices = (
            _take_rows(bins[chunk_slots], rows) + offsets[: len(chunk_slots), None]
        ).ravel()
        _add_terms(
            histogram[:, start * size : (start + step) * size],
            indices,
            terms[:, : len(indices)],
        )
    return histogram


def _sum_bins_by_feature_pairs(
    bins: np.ndarray,
    slots: np.ndarray,
    terms: np.ndarray,
    size: int,
    rows: np.ndarray | None,
) -> np.ndarray:
    """Sum over the joint bins of two features at a time, halving the number of additions.

    Terms are rounded to the precision of their total. This makes the sums exact in any order, so
    features that split the rows identically still tie.
    """
    components = terms.view(float).reshape(len(terms), -1, 2)
    resolution = 2 * np.spacing(np.abs(components).sum(axis=1, keepdims=True))
    terms = (np.rint(components / resolution) * resolution).view(complex)[..., 0]
    pairs = list(batched(slots, 2))
    histogram = np.empty((2, len(pairs), 2, size), complex)
    dtype = np.min_scalar_type(size**2).type
    for i, pair in enumerate(pairs):
        indices = _take_rows(bins[pair[0]] * dtype(size) + bins[pair[-1]], rows).astype(
            np.intp
        )
        joint = np.zeros((2, size, size), complex)
        _add_terms(joint.reshape(2, -1), indices, terms)
        histogram[:, i, 0], histogram[:, i, 1] = joint.sum(axis=2), joint.sum(axis=1)
    return histogram.reshape(2, -1, size)[:, : len(slots)]


def _variance(sums: NodeStats | np.ndarray) -> float | np.ndarray:
    return (sums[2] - sums[1] * sums[1] / sums[0]) / sums[0]


def _find_best_split(
    cells: np.ndarray, sums: NodeStats | None, slots: np.ndarray, rules: BoostingParams
) -> tuple:
    """Return (node stats, gain, split, child stats) for the split that reduces variance the most.

    If no valid split reduces the variance, return (node stats, None, None, []).
    """
    cumulative = cells.cumsum(axis=2)
    left, right = cumulative, cumulative[:, :, -1:] - cumulative
    if sums is None:
        first_splittable = (rules.sizes[slots] > 1).argmax()
        sums = tuple(
            (left[:, first_splittable, 0] + right[:, first_splittable, 0]).tolist()
        )
    valid_splits = np.flatnonzero(np.minimum(left[3], right[3]) >= rules.leaf_rows)
    if len(valid_splits) and rules.depth:
        left, right = (
            side.reshape(4, -1).take(valid_splits, axis=1) for side in (left, right)
        )
        total_weight = left[0] + right[0]
        gains = _variance(sums) - left[0] / total_weight * _variance(left)
        gains -= right[0] / total_weight * _variance(right)
        if gains[best := gains.argmax()] > 0:
            slot_index, split_bin = divmod(int(valid_splits[best]), cells.shape[2])
            child_sums = [tuple(side[:, best].tolist()) for side in (left, right)]
            return (
                sums,
                float(gains[best]),
                (int(slots[slot_index]), split_bin),
                child_sums,
            )
    return sums, None, None, []


def _compress(arrays: object) -> tuple[bytes, int]:
    """Pickle and compress ``arrays``, returning the bytes and the uncompressed size.

    Bins have low cardinality, which zstd exploits and the default shuffle codec does not.
    """
    serialized = pickle.dumps(arrays)
    return pa.compress(serialized, "zstd", asbytes=True), len(serialized)


def _decompress(payload: tuple[bytes, int]) -> object:
    return pickle.loads(pa.decompress(*payload, "zstd"))


def _build_node_table(
    number: int, tree: Tree, thresholds: list[np.ndarray]
) -> pa.Table:
    """Convert a tree to an Arrow table with its nodes numbered depth first.

    Sorting the paths as binary strings gives depth-first order.
    """
    node_ids = {path: node_id for node_id, path in enumerate(sorted(tree, key=bin))}
    rows = []
    for path, node_id in node_ids.items():
        mean, sums, gain, cut = tree[path]
        row = {
            "tree": number,
            "node": node_id,
            "mean": mean,
            "gain": gain,
            "cards": int(sums[3]),
        }
        row |= {"weight": sums[0], "variance": sums[0] and _variance(sums)}
        if cut:
            row |= {"right_child": node_ids[2 * path + 1], "slot": cut[0]}
            row["threshold"] = thresholds[cut[0]][cut[1]]
        rows.append(row)
    return pa.Table.from_pylist(rows, NODE_SCHEMA)
