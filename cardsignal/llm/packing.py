"""Pack documents into fixed-capacity training sequences, splitting only oversized documents.

Pieces are hash-partitioned into shards of bounded size, so every shard has the corpus's length
distribution and packing shards independently costs less than one extra sequence per shard. Each
shard is packed by an island-model genetic algorithm, with islands in separate tasks (see
``bin_evolution``). Between epochs, a shuffle migrates each island's best packing to the next island
in the ring. Only lengths and bin indices reach Python; placements are joined back to the pieces.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    flatten,
    isnotnull,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from cardsignal.llm.batches import (
    iter_chunks,
    from_byte_buffer,
    sizes_to_offsets,
    to_byte_buffer,
)
from cardsignal.llm.bin_evolution import BIN_DTYPE, Island
from cardsignal.llm.skew import hash_salt, explode_salts, group_round_robin
from cardsignal.llm.vocabulary import TOKEN_ID_DTYPE, Vocabulary, broadcast_vocabulary
from cardsignal.session import cut_lineage

DEFAULT_CAPACITY = 2048

# ``histogram`` holds the shard's flattened (length, count) pairs, by descending length.
POPULATION_SCHEMA = (
    "shard int, island int, histogram array<long>, rank int, packing binary"
)
PLACEMENT_SCHEMA = "serial long, sequence_id long, offset long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings for each shard of about ``shard_pieces`` pieces."""

    shard_pieces: int = 16_384
    islands: int = 4
    epochs: int = 3
    generations: int = 12
    population: int = 6
    seed: int = 0


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = DEFAULT_CAPACITY,
    separator_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append the separator, and split it if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and binary ``ids``. Only the
    first piece of a document can be shorter than the capacity. A null or empty text yields one piece
    containing the separator. Rows are split independently, regardless of id. Other columns are
    ignored.
    """
    vocab_broadcast = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary(vocab_broadcast.value)
        for chunk in iter_chunks(batches):
            data, offsets = to_byte_buffer(vocabulary.encode(chunk["text"]))
            token_ids = np.insert(
                data.view(TOKEN_ID_DTYPE),
                offsets[1:] // TOKEN_ID_DTYPE.itemsize,
                separator_id,
            )
            token_counts = np.diff(offsets) // TOKEN_ID_DTYPE.itemsize + 1
            piece_counts = -(-token_counts // capacity)
            doc_index = np.repeat(np.arange(len(chunk)), piece_counts)
            piece_index = (
                np.arange(len(doc_index)) - sizes_to_offsets(piece_counts)[doc_index]
            )
            stop = (
                token_counts[doc_index]
                - (piece_counts[doc_index] - 1 - piece_index) * capacity
            )
            length = np.minimum(stop, capacity)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_index),
                    "piece": piece_index.astype(np.int32),
                    "start": stop - length,
                    "length": length,
                    "ids": from_byte_buffer(
                        token_ids.view(np.uint8),
                        sizes_to_offsets(length) * TOKEN_ID_DTYPE.itemsize,
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_CAPACITY,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, using the fewest sequences found.

    ``length`` must be between 1 and ``capacity``; rows with a null or out-of-range length get nulls.
    All input columns are preserved, except that existing ``sequence_id`` and ``offset`` columns are
    overwritten. Duplicate rows are placed separately. Pieces of equal length are interchangeable
    and are placed in input order. Empty input gives empty output.
    """
    payload = pieces.drop("sequence_id", "offset")
    indexed = cut_lineage(
        payload.select(
            coalesce(col("length").cast("long"), lit(0)).alias("length"),
            monotonically_increasing_id().alias("serial"),
            struct("*").alias("row"),
        )
    )
    lengths = cut_lineage(
        indexed.drop("row").filter(col("length").between(1, capacity))
    )
    shards = max(1, -(-lengths.count() // config.shard_pieces))
    sharded = lengths.withColumn("shard", hash_salt(shards, "serial"))

    best_packings = _evolve_best_packings(sharded, shards, capacity, config)
    placements = (
        group_round_robin(sharded, col("shard"), shards)
        .cogroup(group_round_robin(best_packings, col("shard"), shards))
        .applyInArrow(
            lambda rows, packings: _apply_best_packing(rows, packings, capacity),
            PLACEMENT_SCHEMA,
        )
    )
    joined = indexed.join(placements.hint("shuffle_hash"), "serial", "left")
    return joined.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and each piece's document id and offset."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed.filter(isnotnull("sequence_id"))
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
            token_ids.alias("ids"),
        )
    )


def _evolve_best_packings(
    sharded: DataFrame, shards: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run all epochs and return the best packing from each island."""
    histogram = flatten(sort_array(collect_list(array("length", "count")), asc=False))
    population = (
        sharded.groupBy("shard", "length")
        .count()
        .groupBy("shard")
        .agg(histogram.alias("histogram"))
        .withColumn("island", explode_salts(config.islands))
        .withColumn("packing", lit(None).cast("binary"))
    )
    island_key = col("shard") * config.islands + col("island")
    for epoch in range(config.epochs):
        if epoch:
            next_island = (col("island") + 1) % config.islands
            destinations = when(col("rank") == 0, array("island", next_island))
            population = population.withColumn(
                "island", explode(destinations.otherwise(array("island")))
            )
        islands = group_round_robin(population, island_key, shards * config.islands)
        population = islands.applyInArrow(
            _epoch(epoch, capacity, config), POPULATION_SCHEMA
        )
    return population.filter("rank = 0").select("shard", "packing")


def _epoch(
    epoch: int, capacity: int, config: EvolutionConfig
) -> Callable[[pa.Table], pa.Table]:
    """Return a grouped-map function that evolves one island for one epoch, between migrations."""

    def evolve(population: pa.Table) -> pa.Table:
        shard, island, histogram = (
            population[name][0].as_py() for name in ("shard", "island", "histogram")
        )
        rng = np.random.default_rng([config.seed, shard, island, epoch])
        survivors = Island(
            np.repeat(histogram[::2], histogram[1::2]), capacity, rng
        ).evolve(
            _get_sorted_packings(population), config.population, config.generations
        )
        return pa.table(
            {
                "shard": np.full(len(survivors), shard, np.int32),
                "island": np.full(len(survivors), island, np.int32),
                "histogram": [histogram] * len(survivors),
                "rank": np.arange(len(survivors), dtype=np.int32),
                "packing": [packing.tobytes() for packing in survivors],
            }
        )

    return evolve


def _get_sorted_packings(population: pa.Table) -> list[np.ndarray]:
    """Return the packings sorted by their bytes, so that task retries are deterministic."""
    return [
        np.frombuffer(data, BIN_DTYPE)
        for data in sorted(population["packing"].drop_null().to_pylist())
    ]


def _apply_best_packing(
    rows: pa.Table, best_packings: pa.Table, capacity: int
) -> pa.Table:
    """Apply the best packing across all islands to the rows of a shard."""
    rows = rows.sort_by([("length", "descending"), ("serial", "ascending")])
    lengths = rows["length"].to_numpy()
    evaluator = Island(lengths, capacity, np.random.default_rng(0))
    packing = evaluator.ranked(_get_sorted_packings(best_packings))[0].astype(np.int64)
    bin_order = np.argsort(packing, kind="stable")
    offset = np.empty(len(rows), np.int64)
    offset[bin_order] = sizes_to_offsets(lengths[bin_order])[:-1]
    offset -= sizes_to_offsets(evaluator.loads(packing))[packing]
    sequence_id = rows["shard"][0].as_py() << 32 | packing
    return pa.table(
        {"serial": rows["serial"], "sequence_id": sequence_id, "offset": offset}
    )
