"""Byte-level BPE encoding and decoding, with long texts encoded in parallel.

A long text is split recursively at its midpoint, ignoring token boundaries, into leaves that are
encoded by separate tasks. The encodings are then merged bottom-up through the same tree. Tokens
near a split may be wrong, so each merge re-encodes a window around the split and doubles it until
its outer tokens match both halves. The result is exact: a sequence is the BPE encoding of its text
if and only if each adjacent token pair encodes to itself, and every pair here comes from a valid
encoding.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    shiftright,
)

from cardsignal.llm.batches import iter_chunks
from cardsignal.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary, broadcast_vocabulary
from cardsignal.session import cut_lineage

LEAF_BYTES = 32_768

# ``place`` is a node's index within its level; ``tree`` uniquely identifies the input row.
NODE_SCHEMA = "doc_id long, tree long, place long"

BatchTransform = Callable[
    [Broadcast, Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]
]


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    leaf_bytes: int = LEAF_BYTES,
    and_decode: bool = False,
) -> DataFrame:
    """Tokenize each row of ``docs`` into ``doc_id`` and ``ids`` (binary, little-endian uint32).

    The ids match the ``tokenizers`` library's output for the full ``text``, regardless of length.
    A null or empty text has no ids. Rows are encoded independently, even with a null or duplicate
    ``doc_id``. Other columns are ignored, and empty input gives empty output.

    ``and_decode`` is like calling ``decode`` on the result, but uses half as many Python workers.
    """
    shared = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def apply_step(
        step: BatchTransform, df: DataFrame, key_schema: str, is_last: bool
    ) -> DataFrame:
        if is_last and and_decode:
            schema = f"{key_schema}, ids binary, text string"
            return df.mapInArrow(
                lambda batches: _decode_ids(shared, step(shared, batches)), schema
            )
        return df.mapInArrow(partial(step, shared), f"{key_schema}, ids binary")

    texts = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    is_long = octet_length("text") > leaf_bytes
    leaves = cut_lineage(
        texts.filter(is_long)
        .withColumn("tree", monotonically_increasing_id())
        .mapInArrow(
            partial(_split_into_leaves, leaf_bytes),
            f"{NODE_SCHEMA}, depth int, text string",
        )
    )
    merged = None
    for depth in range(leaves.agg(F.max("depth")).first()[0] or 0, 0, -1):
        level_leaves = (
            leaves.filter(col("depth") == depth)
            .drop("depth")
            .repartition("tree", "place")
        )
        encoded = apply_step(_encode_texts, level_leaves, NODE_SCHEMA, is_last=False)
        siblings = _colocate_siblings(
            encoded if merged is None else encoded.unionByName(merged)
        )
        merged = apply_step(_merge_siblings, siblings, NODE_SCHEMA, is_last=depth == 1)
    short_docs = apply_step(
        _encode_texts, texts.filter(~is_long), "doc_id long", is_last=True
    )
    return (
        short_docs
        if merged is None
        else short_docs.unionByName(merged.drop("tree", "place"))
    )


def decode(encoded: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens.

    Null ids give an empty text. Out-of-vocabulary ids are skipped, and invalid UTF-8 bytes become
    U+FFFD. Rows are decoded independently, and other columns are ignored.
    """
    shared = broadcast_vocabulary(encoded.sparkSession, tokenizer_path)
    ids_df = encoded.select(col("doc_id").cast("long"), "ids")
    return ids_df.mapInArrow(
        partial(_decode_ids, shared), "doc_id long, ids binary, text string"
    )


def concat_encodings(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the encodings of two texts into the encoding of their concatenation."""
    margin = vocabulary.context_bytes
    left_width = right_width = 2 * margin + 1
    while True:
        start = _find_char_boundary(vocabulary, left, len(left) - left_width, step=-1)
        stop = _find_char_boundary(vocabulary, right, right_width, step=1)
        old = np.concatenate([left[start:], right[:stop]])
        new = vocabulary.encode_text(vocabulary.spell(old)[0].tobytes().decode())
        # The innermost token compared is too far from the split and the window edge to be affected.
        left_matches = start == 0 or np.array_equal(
            new[: margin + 1], old[: margin + 1]
        )
        right_matches = stop == len(right) or np.array_equal(
            new[-margin - 1 :], old[-margin - 1 :]
        )
        if left_matches and right_matches:
            return np.concatenate([left[:start], new, right[stop:]])
        left_width *= 1 if left_matches else 2
        right_width *= 1 if right_matches else 2


def _find_char_boundary(
    vocabulary: Vocabulary, ids: np.ndarray, index: int, step: int
) -> int:
    """Return the nearest index in the ``step`` direction whose token starts a UTF-8 character."""
    index = min(max(index, 0), len(ids))
    while (
        0 < index < len(ids)
        and vocabulary.spell(ids[index : index + 1])[0][0] >> 6 == 0b10
    ):
        index += step
    return index


def _split_into_leaves(
    leaf_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        row_indices = []
        positions = []
        depths = []
        parts = []
        for row_idx, text in enumerate(chunk["text"].to_pylist()):
            depth = ((len(text.encode()) - 1) // leaf_bytes).bit_length()
            for position in range(1 << depth):
                row_indices.append(row_idx)
                positions.append(position)
                depths.append(depth)
                parts.append(
                    text[
                        len(text) * position
                        >> depth : len(text) * (position + 1)
                        >> depth
                    ]
                )
        yield (
            chunk.select(["doc_id", "tree"])
            .take(row_indices)
            .append_column("place", pa.array(positions, pa.int64()))
            .append_column("depth", pa.array(depths, pa.int32()))
            .append_column("text", pa.array(parts, pa.string()))
        )


def _encode_texts(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(shared.value)
    for chunk in iter_chunks(batches):
        yield chunk.drop_columns("text").append_column(
            "ids", vocabulary.encode(chunk["text"])
        )


def _decode_ids(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(shared.value)
    for chunk in iter_chunks(batches, "ids"):
        yield chunk.append_column("text", vocabulary.decode(chunk["ids"]))


def _colocate_siblings(nodes: DataFrame) -> DataFrame:
    """Rekey and repartition nodes by parent, sorting each left node directly before its sibling."""
    return (
        nodes.withColumns(
            {"is_right": col("place") % 2 == 1, "place": shiftright("place", 1)}
        )
        .repartition("tree", "place")
        .sortWithinPartitions("tree", "place", "is_right")
    )


def _merge_siblings(
    shared: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    vocabulary = Vocabulary(shared.value)
    left = None
    for chunk in iter_chunks(batches, "ids"):
        parents = []
        for row in chunk.select(["is_right", "ids"]).to_pylist():
            ids = np.frombuffer(row["ids"], TOKEN_ID_DTYPE)
            if row["is_right"]:
                parents.append(concat_encodings(vocabulary, left, ids).tobytes())
            left = ids
        keys = chunk.select(["doc_id", "tree", "place"]).filter(chunk["is_right"])
        yield keys.append_column("ids", pa.array(parents, pa.binary()))
