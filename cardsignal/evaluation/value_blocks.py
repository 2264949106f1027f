"""Compute drift for hundreds of features with a single shuffle of packed value blocks."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from cardsignal.operators.ordering import RANGE_ID
from cardsignal.schemas import to_ddl

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Target number of cards per value range, and cards sampled per range to estimate the bounds.
# Sampling only affects load balancing: every card is processed regardless of the bounds.
RANGE_CARDS = 1_000_000
SAMPLES_PER_RANGE = 100

VALUE_COUNTS_DTYPE = np.dtype([("value", "f8"), ("train", "i4"), ("test", "i4")])
KS_PARTIAL_COLUMNS = ("move", "peak", "trough", "train_sum", "test_sum")


def walk_blocks(measured: DataFrame, train_cards: int, test_cards: int) -> DataFrame:
    """Compute partial aggregates like ``walk_rows``, using Arrow. Values must be finite.

    Each batch is pre-aggregated to distinct values and their counts before the shuffle.
    """
    range_bounds = _sample_range_bounds(measured, train_cards + test_cards)

    def count_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_train = batch["is_train"].to_numpy(zero_copy_only=False)
            rows = []
            columns = batch["values"].flatten().to_numpy().reshape(len(batch), -1).T
            for slot, column in enumerate(columns):
                values, inverse, counts = np.unique(
                    column, return_inverse=True, return_counts=True
                )
                train = np.bincount(inverse[is_train], minlength=len(values))
                value_counts = np.rec.fromarrays(
                    [values, train, counts - train], VALUE_COUNTS_DTYPE
                )
                split_indices = np.searchsorted(values, range_bounds.get(slot, []))
                for range_id, block in enumerate(np.split(value_counts, split_indices)):
                    if len(block):
                        rows.append(
                            {
                                "slot": slot,
                                RANGE_ID: range_id,
                                "counted": block.tobytes(),
                            }
                        )
            yield pa.RecordBatch.from_pylist(rows)

    def aggregate_range(blocks: pa.Table) -> pa.Table:
        value_counts = np.frombuffer(
            b"".join(blocks["counted"].to_pylist()), VALUE_COUNTS_DTYPE
        )
        values, inverse = np.unique(value_counts["value"], return_inverse=True)
        train, test = (
            np.bincount(inverse, value_counts[split]) for split in ("train", "test")
        )
        cdf_diff = np.cumsum(train * test_cards - test * train_cards)
        stats = (
            cdf_diff[-1],
            cdf_diff.max(),
            cdf_diff.min(),
            values @ train,
            values @ test,
        )
        columns = {
            name: [stat] for name, stat in zip(KS_PARTIAL_COLUMNS, stats, strict=True)
        }
        return pa.table(
            {"slot": blocks["slot"][:1], RANGE_ID: blocks[RANGE_ID][:1], **columns}
        )

    key_types = {"slot": "bigint", RANGE_ID: "bigint"}
    grouped = measured.mapInArrow(
        count_values, to_ddl(key_types | {"counted": "binary"})
    ).groupBy(*key_types)
    return grouped.applyInArrow(
        aggregate_range, to_ddl(key_types | dict.fromkeys(KS_PARTIAL_COLUMNS, "double"))
    )


def _sample_range_bounds(measured: DataFrame, cards: int) -> dict[int, np.ndarray]:
    if (num_ranges := math.ceil(cards / RANGE_CARDS)) <= 1:
        return {}
    fraction = min(num_ranges * SAMPLES_PER_RANGE / cards, 1.0)
    sample = measured.sample(fraction, seed=0).toArrow()["values"].to_pylist()
    quantiles = np.arange(1, num_ranges) / num_ranges
    return {
        slot: np.quantile(column, quantiles) for slot, column in enumerate(zip(*sample))
    }
