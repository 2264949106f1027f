"""Detect benchmark contamination in documents with a prefix-filtered set similarity join.

Each *window* of a benchmark item is a set of word shingles with their offsets. A document position
matches the window if it contains ``needed`` of those ``size`` shingles. A match must therefore
contain at least one of any ``size - needed + 1`` shingles, so only that many, the rarest in the
corpus, are used as join keys. Length and position filters drop candidates where the window cannot
fit, and the remaining candidates are verified by comparing their words.

The corpus is scanned once. A bounded-size bitmap filter reduces each text to the *passages* that
contain enough benchmark shingles to match a window. The filter has no false negatives, and false
positives only cost time. Passages are deduplicated across documents before the join.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    element_at,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sha2,
    split,
    unhex,
)
from pyspark.sql.types import ArrayType, StringType

from cardsignal.llm.batches import (
    HASH_MULTIPLIER,
    iter_chunks,
    from_byte_buffer,
    hash_ngrams,
    hash_words,
    sizes_to_offsets,
    to_byte_buffer,
    split_words,
)
from cardsignal.llm.scratch import Scratch
from cardsignal.llm.skew import join_skewed
from cardsignal.operators.joins import broadcast_if_small
from cardsignal.operators.ordering import top_n_per_group
from cardsignal.operators.small import collect_small
from cardsignal.operators.wide import aggregate, project
from cardsignal.session import cut_lineage

# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
NORMALIZATION_TABLE = np.array(
    [ord(c.lower() if c.isalnum() else " ") for c in map(chr, range(128))]
    + [*range(128, 256)],
    np.uint8,
)

# Filter bits allocated per window. The total filter size is clamped to between 1 MB and 32 MB.
BITS_PER_WINDOW = 256
FILTER_BITS = (1 << 23, 1 << 28)

SPANS_SCHEMA = "array<struct<start: long, stop: long>>"

# Merges overlapping or adjacent intervals, given independently sorted ``starts`` and ``stops``.
MERGED_SPANS_EXPR = """zip_with(
    filter(starts, (start, at) -> at = 0 OR start > stops[at - 1]),
    filter(stops, (stop, at) -> at = size(stops) - 1 OR starts[at + 1] > stop),
    (start, stop) -> struct(start, stop))"""


@dataclass(frozen=True)
class Matching:
    """Settings for matching documents against benchmark items.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    A document span of the same length matches if at least the fraction ``containment`` of the
    window's shingles occur at the same offsets. A containment of 1 requires an exact match; lower
    values allow some word substitutions.
    """

    window_words: int = 10
    shingle_words: int = 3
    containment: float = 1.0

    def __post_init__(self) -> None:
        if (
            min(self.window_words, self.shingle_words) < 1
            or not 0 < self.containment <= 1
        ):
            raise ValueError(
                f"{self} needs positive lengths and a containment in (0, 1]."
            )

    def width(self, length: int) -> int:
        """Return the number of words per shingle for a window of ``length`` words."""
        return min(self.shingle_words, length)

    def size(self, length: int) -> int:
        """Return the number of shingles in a window of ``length`` words."""
        return length - self.width(length) + 1

    def needed(self, length: int) -> int:
        """Return the number of shingles required to match a window of ``length`` words."""
        return max(math.ceil(round(self.containment * self.size(length), 9)), 1)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Find the spans of each document's ``text`` that match a benchmark window.

    ``benchmark`` has ``item_id`` and ``text`` columns. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lowercased. Returns ``doc_id``, ``n_words``, the matched word
    ``spans`` (sorted, merged, zero-based, stop exclusive), their total length ``n_hit``, and the
    sorted distinct ``item_ids``.

    Null or empty text has no words and never matches, on either side. Long texts are not truncated.
    Each input row produces one output row, even if its id is null or duplicated. Items with a null
    id contribute spans but are omitted from ``item_ids``; items that share a window are all listed.
    Other columns are ignored. Empty ``docs`` returns no rows, and an empty benchmark reports every
    document as clean.
    """
    with Scratch(docs.sparkSession) as scratch:
        item_windows = scratch.keep(_benchmark_windows(benchmark, config))
        windows = item_windows.select("window").distinct()
        by_length = windows.groupBy(
            F.size(split("window", " ")).alias("length")
        ).count()
        length_counts = dict(collect_small(by_length, ["length"]))

        scanned = scratch.keep(
            _candidate_passages(docs, windows, length_counts, config)
        )
        candidates = scanned.selectExpr(
            "serial", "doc_id", "n_words", "inline(passages)"
        )
        candidates = candidates.withColumn("passage_id", unhex(sha2("passage", 256)))
        passages = scratch.keep(
            aggregate(candidates, ["passage_id", "passage"], {"copies": "count(*)"})
        )
        shingles = _passage_shingles(passages, length_counts, config)
        prefixes = scratch.keep(_prefix_shingles(windows, shingles, config))
        hits = _aggregate_matches(
            scratch.keep(_verify_matches(shingles, prefixes)), item_windows
        )

        joined = join_skewed(candidates.drop("passage"), hits, "passage_id", "left")
        doc_spans = (
            "transform(spans, span -> struct(span.start + start, span.stop + start))"
        )
        agg_exprs = {
            "spans": f"CAST(sort_array(flatten(collect_list({doc_spans}))) AS {SPANS_SCHEMA})",
            "item_ids": "sort_array(array_distinct(flatten(collect_set(item_ids))))",
        }
        doc_cols = ["serial", "doc_id", "n_words"]
        empty_arrays = dict.fromkeys(agg_exprs, "array()")
        clean_docs = project(
            scanned.filter("size(passages) = 0"), doc_cols, empty_arrays
        )
        n_hit = "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_hit"
        results = aggregate(joined, doc_cols, agg_exprs).unionByName(clean_docs)
        return cut_lineage(
            results.selectExpr("doc_id", "n_words", "spans", n_hit, "item_ids")
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Drop contaminated documents and all rows that share their id, treating null ids as equal."""
    hit_ids = (
        find_contamination(docs, benchmark, config).filter("n_hit > 0").select("doc_id")
    )
    return docs.join(hit_ids, docs["doc_id"].eqNullSafe(hit_ids["doc_id"]), "left_anti")


def _benchmark_windows(benchmark: DataFrame, config: Matching) -> DataFrame:
    """Return distinct (``item_id``, ``window``) pairs, with windows as space-separated words."""

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, counts = _tokenize(chunk["text"])
            tokens = pa.ListArray.from_arrays(
                sizes_to_offsets(counts), words.dictionary_decode()
            )
            yield pa.record_batch({"item_id": chunk["item_id"], "words": tokens})

    items = benchmark.select("item_id", "text")
    schema = (
        items.select("item_id")
        .schema.toNullable()
        .add("words", ArrayType(StringType()))
    )
    starts = f"sequence(1, greatest(size(words) - {config.window_words} + 1, 1))"
    window = f"array_join(slice(words, start, {config.window_words}), ' ')"
    return (
        items.mapInArrow(tokenize_batches, schema)
        .filter("size(words) > 0")
        .selectExpr(
            "item_id", f"explode(transform({starts}, start -> {window})) AS window"
        )
        .distinct()
    )


def _candidate_passages(
    docs: DataFrame, windows: DataFrame, length_counts: dict[int, int], config: Matching
) -> DataFrame:
    """Return each document's ``n_words`` and the ``passages`` that might match a window.

    ``length_counts`` maps each window length, in words, to the number of windows of that length.
    """
    n_bits = int(np.clip(BITS_PER_WINDOW * sum(length_counts.values()), *FILTER_BITS))
    bitmap = docs.sparkSession.sparkContext.broadcast(
        _build_shingle_filter(windows, config, n_bits)
    )

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, counts = _tokenize(chunk["text"])
            hashes = hash_words(words)
            offsets = sizes_to_offsets(counts)
            coverage_deltas = np.zeros(len(words) + 1, np.int32)
            for length in length_counts:
                starts = _candidate_starts(
                    hashes, offsets, length, bitmap.value, config
                )
                coverage_deltas[starts] += 1
                coverage_deltas[starts + length] -= 1
            passages = _covered_runs(
                words, np.flatnonzero(np.cumsum(coverage_deltas)), offsets
            )
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_words": counts, "passages": passages}
            )

    schema = "doc_id long, n_words long, passages array<struct<start: long, passage: string>>"
    scanned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        scan_batches, schema
    )
    return scanned.withColumn("serial", monotonically_increasing_id())


def _passage_shingles(
    passages: DataFrame, lengths: Iterable[int], config: Matching
) -> DataFrame:
    """Explode passages into shingles of every width used by the given window lengths.

    ``around`` holds the context words that a window could cover, and ``lead`` is the number of
    those words that precede the shingle.
    """
    radius = config.window_words - 1
    widths = lit(sorted(set(map(config.width, lengths)))).cast("array<int>")
    context_exprs = {
        "room": "size(words)",
        "lead": f"least(position, {radius})",
        "around": f"slice(words, greatest(position - {radius}, 0) + 1, {2 * radius + 1})",
    }
    positions = passages.withColumn("words", split("passage", " ")).selectExpr(
        "passage_id",
        "copies",
        "words",
        "explode(sequence(0, size(words) - 1)) AS position",
    )
    return (
        project(positions, ["passage_id", "copies", "position"], context_exprs)
        .withColumn("taken", explode(widths))
        .filter("position + taken <= room")
        .withColumn("shingle", expr("xxhash64(slice(around, lead + 1, taken))"))
    )


def _prefix_shingles(
    windows: DataFrame, shingles: DataFrame, config: Matching
) -> DataFrame:
    """Return each window's prefix: its rarest shingles, one of which any match must contain.

    Prefix shingles that occur in no passage are dropped.
    """
    lengths = range(1, config.window_words + 1)
    config_cols = {
        fn.__name__: element_at(
            lit([fn(length) for length in lengths]), F.col("length")
        )
        for fn in (config.width, config.size, config.needed)
    }
    window_shingles = (
        windows.withColumn("wanted", split("window", " "))
        .withColumn("length", F.size("wanted"))
        .withColumns(config_cols)
        .withColumn("offset", expr("explode(sequence(0, size - 1))"))
        .withColumn("shingle", expr("xxhash64(slice(wanted, offset + 1, width))"))
    )
    frequencies = aggregate(shingles, ["shingle"], {"frequency": "sum(copies)"})
    joined = join_skewed(window_shingles, frequencies.hint("merge"), "shingle", "left")
    max_prefix_len = max(
        config.size(length) - config.needed(length) + 1 for length in lengths
    )
    ranked = top_n_per_group(
        joined, ["window"], ["frequency", "shingle", "offset"], max_prefix_len
    )
    return ranked.filter("place <= size - needed + 1 AND frequency IS NOT NULL")


def _verify_matches(shingles: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the ``start`` and ``stop`` of every verified window match in a passage."""
    is_match = (
        "slice(around, lead - offset + at + 1, width) = slice(wanted, at + 1, width)"
    )
    # Spark estimates the shingles' size from the passages and would broadcast them without a hint.
    return (
        shingles.hint("merge")
        .join(broadcast_if_small(prefixes), "shingle")
        .withColumn("start", expr("position - offset"))
        .withColumn(
            "fits", expr("length <= room AND start >= 0 AND start + length <= room")
        )
        .filter(
            f"IF(fits, size(filter(sequence(0, size - 1), at -> {is_match})), 0) >= needed"
        )
        .selectExpr("passage_id", "window", "start", "start + length AS stop")
    )


def _aggregate_matches(matches: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the merged ``spans`` and benchmark ``item_ids`` for each matched passage."""
    intervals = matches.select("passage_id", "start", "stop").distinct()
    endpoint_exprs = {
        f"{col}s": f"sort_array(collect_list({col}))" for col in ("start", "stop")
    }
    spans = aggregate(intervals, ["passage_id"], endpoint_exprs).selectExpr(
        "passage_id", f"{MERGED_SPANS_EXPR} AS spans"
    )
    joined = (
        matches.select("passage_id", "window").distinct().join(item_windows, "window")
    )
    items = aggregate(
        joined, ["passage_id"], {"item_ids": "sort_array(collect_set(item_id))"}
    )
    return spans.join(items, "passage_id")


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the normalized words of all texts as a flat array, and the word count per text."""
    data, offsets = to_byte_buffer(texts)
    return split_words(
        from_byte_buffer(NORMALIZATION_TABLE[data], offsets).view(pa.string())
    )


def _filter_bit_indices(
    hashes: np.ndarray, length: int, config: Matching, n_bits: int
) -> np.ndarray:
    """Return the filter bit index of the shingle at each word, salted by window length."""
    shingles = (
        hash_ngrams(hashes, config.width(length)) + np.uint64(length)
    ) * HASH_MULTIPLIER
    return ((shingles >> np.uint64(32)) * np.uint64(n_bits) >> np.uint64(32)).view(
        np.int64
    )


def _build_shingle_filter(
    windows: DataFrame, config: Matching, n_bits: int
) -> np.ndarray:
    """Build a bitmap of ``n_bits``, packed into 64-bit cells, with each shingle's bit set."""

    def hash_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "window"):
            words, counts = split_words(chunk["window"])
            hashes = hash_words(words)
            window_starts = sizes_to_offsets(counts)[:-1]
            for length in np.unique(counts).tolist():
                starts = window_starts[counts == length, None] + np.arange(
                    config.size(length)
                )
                slots = _filter_bit_indices(hashes, length, config, n_bits)[starts]
                yield pa.record_batch({"slot": np.unique(slots)})

    slots = windows.select("window").mapInArrow(hash_batches, "slot long")
    aggs = {"mask": "bit_or(shiftleft(1L, int(slot % 64)))"}
    masks = aggregate(
        slots.withColumn("cell", expr("slot div 64")), ["cell"], aggs
    ).toArrow()
    cells = np.zeros(-(-n_bits // 64), np.int64)
    cells[masks["cell"].to_numpy()] = masks["mask"].to_numpy()
    return cells


def _candidate_starts(
    hashes: np.ndarray,
    offsets: np.ndarray,
    length: int,
    cells: np.ndarray,
    config: Matching,
) -> np.ndarray:
    """Return the starts of ``length``-word spans within one text that have enough filter hits."""
    slots = _filter_bit_indices(hashes, length, config, 64 * len(cells))
    cum_hits = sizes_to_offsets(cells[slots >> 6] >> (slots & 63) & 1)
    size = config.size(length)
    starts = np.flatnonzero(cum_hits[size:] - cum_hits[:-size] >= config.needed(length))
    return starts[starts + length <= offsets[np.searchsorted(offsets, starts, "right")]]


def _covered_runs(
    words: pa.DictionaryArray, covered: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Return each text's runs of consecutive ``covered`` words as (start, passage) structs."""
    rows = np.searchsorted(offsets, covered, "right") - 1
    run_idx = np.flatnonzero(
        (np.diff(covered, prepend=-2) > 1) | (np.diff(rows, prepend=-1) > 0)
    )
    runs = pa.ListArray.from_arrays(
        np.append(run_idx, len(covered)), words.take(covered).dictionary_decode()
    )
    starts = covered[run_idx] - offsets[rows[run_idx]]
    passages = pa.StructArray.from_arrays(
        [starts, pc.binary_join(runs, " ")], ["start", "passage"]
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(rows[run_idx], range(len(offsets))), passages
    )
