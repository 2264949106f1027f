"""Alignment of two tokenizers over a corpus, for distillation or embedding transfer.

A link is a pair of tokens, one from each tokenizer, whose byte ranges overlap. ``link_counts``
counts links per id pair across the corpus, and ``align`` returns each document's tokens, groups
and links (see ``token_groups``). Links are much larger than their text, so they are recomputed in
each pass instead of stored. Tasks pre-aggregate their counts and shuffle each id pair once.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id

from cardsignal.llm.batches import iter_chunks, to_byte_buffer, rebatch
from cardsignal.llm.skew import join_skewed
from cardsignal.llm.token_groups import TokenAligner, TokenizerPair
from cardsignal.llm.vocabulary import TOKEN_ID_DTYPE
from cardsignal.operators.wide import aggregate
from cardsignal.session import cut_lineage

# Maximum number of id pairs (17 bytes each) to broadcast. Larger count tables use a shuffle join.
BROADCAST_PAIRS = 4_000_000

# A task flushes its partial counts once it has buffered this many pairs.
TASK_PAIRS = 1_000_000

# Larger batches have a smaller share of distinct words. Counting needs less memory than aligning.
ALIGN_BATCH_BYTES = 6 << 20
COUNT_BATCH_BYTES = 16 << 20

ALIGNMENT_SCHEMA = "doc_id long, a_ids binary, b_ids binary, n_groups long, groups string, links binary"
SCORE_AGGREGATES = {
    "n_best": "sum(IF(is_best, held, 0))",
    "count_sum": "sum(held * links)",
}
PAIR_KEY_EXPR = "shiftleft(bigint(a_id), 32) | b_id AS pair"


def link_counts(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Count the ``links`` for each ``a_id`` and ``b_id`` pair across ``docs``.

    ``is_best`` marks the pair with the most links for each B id, including ties. Duplicate rows
    are each counted. Texts without tokens, as defined in ``align``, contribute nothing.
    """

    def count_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, buffer = TokenAligner(tokenizers), []
        for chunk in rebatch(batches, COUNT_BATCH_BYTES):
            alignment = aligner.align(chunk["text"])
            pairs = pa.table(
                {
                    "pair": _pack_pair_keys(*alignment.linked_ids),
                    "held": alignment.link_uses(),
                }
            )
            buffer = [_sum_counts(pa.concat_tables([*buffer, pairs]), ["pair"])]
            if len(buffer[0]) >= TASK_PAIRS:
                yield from buffer.pop().to_batches()
        if buffer:
            yield from buffer.pop().to_batches()

    partial_counts = (
        docs.select("text")
        .mapInArrow(count_links, "pair long, held long")
        .where("held > 0")
    )
    totals = aggregate(partial_counts, ["pair"], {"links": "sum(held)"}).selectExpr(
        "int(shiftright(pair, 32)) AS a_id",
        f"int(pair & {(1 << 32) - 1}) AS b_id",
        "links",
    )
    # Window partitions are bounded: a B id has at most one row per id in vocabulary A.
    max_links = F.max("links").over(Window.partitionBy("b_id"))
    return totals.withColumn("is_best", col("links") == max_links)


def align(
    docs: DataFrame, tokenizers: TokenizerPair, counts: DataFrame | None = None
) -> DataFrame:
    """Return the ``a_ids``, ``b_ids``, ``groups`` and ``links`` for each row's ``text``.

    ``groups`` has the format ``a1,a2|b1;a3|b2,b3``, and ``n_groups`` is the group count. Ids and
    links are binary. Links are pairs of positions in ``a_ids`` and ``b_ids``, in text order.
    Given the ``link_counts`` of any corpus, ``count_sum`` sums the counts of a text's links, and
    ``n_best`` counts the links that are the best match for their B id. Missing pairs count as 0.

    A text is treated as having no tokens if it is null or empty, or if either tokenizer's output
    does not decode to a space followed by the text. Such rows get empty values and zeros. Texts are
    never truncated. Each row is aligned independently, regardless of ``doc_id``. Other columns are
    ignored, and empty input gives empty output.
    """
    if counts is None:
        return _align_documents(docs, tokenizers)
    counts = cut_lineage(counts.selectExpr(PAIR_KEY_EXPR, "links", "is_best"))
    if counts.count() > BROADCAST_PAIRS:
        return _score_with_join(_align_documents(docs, tokenizers), counts)
    return _align_documents(
        docs, tokenizers, docs.sparkSession.sparkContext.broadcast(counts.toArrow())
    )


def _align_documents(
    docs: DataFrame, tokenizers: TokenizerPair, counts: Broadcast | None = None
) -> DataFrame:
    def align_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = TokenAligner(tokenizers)
        lookup = counts.value.to_pandas().set_index("pair") if counts else None
        for chunk in rebatch(batches, ALIGN_BATCH_BYTES):
            alignment = aligner.align(chunk["text"])
            columns = {
                "doc_id": chunk["doc_id"],
                "a_ids": alignment.ids(alignment.a),
                "b_ids": alignment.ids(alignment.b),
                "n_groups": alignment.group_counts(),
                "groups": alignment.groups(),
                "links": alignment.links(),
            }
            if counts:
                pairs = pd.Index(_pack_pair_keys(*alignment.linked_ids))
                for score_col, source_col in (
                    ("n_best", "is_best"),
                    ("count_sum", "links"),
                ):
                    link_values = (
                        lookup[source_col].astype(np.int64).reindex(pairs, fill_value=0)
                    )
                    columns[score_col] = alignment.sum_over_links(
                        link_values.to_numpy()
                    )
            yield pa.record_batch(columns)

    scores = "".join(f", {name} long" for name in SCORE_AGGREGATES) if counts else ""
    return docs.select(col("doc_id").cast("long"), "text").mapInArrow(
        align_batches, ALIGNMENT_SCHEMA + scores
    )


def _score_with_join(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the ``SCORE_AGGREGATES`` columns using a skew-aware join on each row's distinct pairs."""

    def count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "links"):
            data, offsets = to_byte_buffer(chunk["links"])
            row_idx = np.repeat(
                np.arange(len(chunk)), np.diff(offsets) // (2 * TOKEN_ID_DTYPE.itemsize)
            )
            linked = []
            for name, positions in zip(
                ("a_ids", "b_ids"), data.view(TOKEN_ID_DTYPE).reshape(-1, 2).T
            ):
                ids, starts = to_byte_buffer(chunk[name])
                linked.append(
                    ids.view(TOKEN_ID_DTYPE)[
                        starts[row_idx] // TOKEN_ID_DTYPE.itemsize + positions
                    ]
                )
            keys = {
                "serial": chunk["serial"].take(row_idx),
                "pair": _pack_pair_keys(*linked),
            }
            pairs = pa.table({**keys, "held": np.ones(len(row_idx), np.int64)})
            yield from _sum_counts(pairs, list(keys)).to_batches()

    rows = cut_lineage(aligned.withColumn("serial", monotonically_increasing_id()))
    row_pairs = rows.drop("groups").mapInArrow(
        count_pairs, "serial long, pair long, held long"
    )
    scores = aggregate(
        join_skewed(row_pairs, counts, "pair"), ["serial"], SCORE_AGGREGATES
    )
    return (
        rows.join(scores, "serial", "left")
        .fillna(0, list(SCORE_AGGREGATES))
        .drop("serial")
    )


def _pack_pair_keys(a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
    return a_ids.astype(np.int64) << 32 | b_ids


def _sum_counts(rows: pa.Table, keys: list[str]) -> pa.Table:
    totals = rows.group_by(keys, use_threads=False).aggregate([("held", "sum")])
    return totals.rename_columns({"held_sum": "held"}).select([*keys, "held"])
