"""Helpers for the Arrow batches that tasks receive and return."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import SparkSession

# Text is processed in chunks of about this size, which bounds the arrays derived from it. Each row
# is charged an extra ROW_OVERHEAD_BYTES for the arrays allocated even for an empty text.
CHUNK_BYTES = 4 << 20
ROW_OVERHEAD_BYTES = 2048

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# An odd 64-bit multiplier with well-distributed bits: 2^64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``CHUNK_BYTES``, unless a limit is already set.

    By default they reach tens of megabytes, which both sides buffer outside the JVM heap.
    """
    if spark.conf.get(MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(MAX_BATCH_BYTES_CONF, CHUNK_BYTES)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with about ``CHUNK_BYTES`` of ``column`` data. Values are never split."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for start, stop in runs(
            sizes_to_offsets(sizes + ROW_OVERHEAD_BYTES)[:-1] // CHUNK_BYTES
        ):
            yield batch.slice(start, stop - start)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Like ``iter_chunks``, but size chunks to ``target_bytes`` and also merge smaller batches."""
    parts, total_bytes = [], 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        offsets = total_bytes + sizes_to_offsets(sizes + ROW_OVERHEAD_BYTES)
        for start, stop in runs(offsets[:-1] // target_bytes):
            parts.append(batch.slice(start, stop - start))
            if offsets[stop] // target_bytes > offsets[start] // target_bytes:
                yield pa.concat_batches(parts)
                parts = []
        total_bytes = offsets[-1]
    if parts:
        yield pa.concat_batches(parts)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of an integer ``key``. The input must be sorted by that key."""
    parts: list[pa.RecordBatch] = []
    current_key = None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, stop in runs(keys):
            if parts and keys[start] != current_key:
                yield pa.concat_batches(parts)
                parts = []
            current_key = keys[start]
            parts.append(batch.slice(start, stop - start))
    if parts:
        yield pa.concat_batches(parts)


def runs(values: np.ndarray) -> list[tuple[int, int]]:
    """Return the start and stop index of each run of consecutive equal values."""
    if not len(values):
        return []
    boundaries = (np.flatnonzero(values[1:] != values[:-1]) + 1).tolist()
    return list(zip([0, *boundaries], [*boundaries, len(values)], strict=True))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive parts to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous bytes and offsets of a string or binary array. Nulls become empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of ``to_byte_buffer``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each row of a matrix to one binary value."""
    row_bytes = matrix.shape[1] * matrix.itemsize
    return from_byte_buffer(
        np.ravel(matrix).view(np.uint8), np.arange(len(matrix) + 1) * row_bytes
    )


def unpack_rows(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialize the output of ``pack_rows`` to a matrix. Requires at least one row."""
    return to_byte_buffer(values)[0].view(dtype).reshape(len(values), -1)


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on ASCII whitespace, returning the flattened words and each text's word count."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(sizes_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()])
    return words.dictionary_encode().filter(is_nonempty), counts


def hash_strings(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string."""
    encoded = values.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(values))


def hash_words(words: pa.DictionaryArray) -> np.ndarray:
    """Return a 64-bit hash of each word, computed once per distinct word."""
    return hash_strings(words.dictionary)[words.indices.to_numpy()]


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return an order-sensitive 64-bit hash of each sliding window of ``ngram_size`` hashes."""
    count = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(count, np.uint64)
    for offset in range(ngram_size):
        combined += hashes[offset : offset + count]
        combined *= HASH_MULTIPLIER
        combined ^= combined >> np.uint64(29)
    return combined
