"""Shuffle rows as compressed columnar blocks, each holding many rows of one bucket.

Spark shuffles and sorts eight bytes per field per row. A compressed block is a fraction of that
size, and the receiving task only has to sort blocks rather than rows.
"""

import sys
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of bytes a task buffers before sorting the rows into blocks.
GATHERED_BYTES = 48 * 2**20


def apply_to_buckets(
    rows: DataFrame,
    buckets: int,
    reduce_fn: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``reduce_fn`` to the rows of each bucket, using one task per bucket.

    The ``bucket`` column must be an int less than ``buckets``.
    """
    arrow_schema = to_arrow_schema(rows.schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _gathered(batches):
            bucket_ids = batch["bucket"].to_numpy()
            sorted_batch = batch.cast(arrow_schema).take(
                np.argsort(bucket_ids, kind="stable")
            )
            unique_ids, counts = np.unique(bucket_ids, return_counts=True)
            serialized = [
                part.serialize()
                for part in map(sorted_batch.slice, counts.cumsum() - counts, counts)
            ]
            compressed = [
                pa.compress(block, "zstd", asbytes=True) for block in serialized
            ]
            yield pa.record_batch(
                {
                    "bucket": unique_ids,
                    "size": [*map(len, serialized)],
                    "packed": compressed,
                }
            )

    def unpack_and_reduce(blocks: pa.Table) -> pa.Table:
        serialized = (
            pa.decompress(row["packed"], row["size"], "zstd")
            for row in blocks.to_pylist()
        )
        batches = [
            pa.ipc.read_record_batch(block, arrow_schema) for block in serialized
        ]
        return reduce_fn(pa.Table.from_batches(batches).combine_chunks())

    blocks = rows.mapInArrow(pack, "bucket int, size bigint, packed binary")
    return (
        blocks.repartitionById(buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(unpack_and_reduce, schema)
    )


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= GATHERED_BYTES:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)
