"""Packing places every token exactly once, and the genetic algorithm beats best-fit decreasing."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from cardsignal.llm import jobs, packing
from cardsignal.llm.bin_evolution import Island
from cardsignal.llm.packing import EvolutionConfig
from cardsignal.llm.vocabulary import TOKEN_ID_DTYPE
from tests.llm.test_bpe import reference_token_ids

# Best-fit decreasing pairs the longest items, using 7 bins of size 100 for every 6 in the optimum.
EDGE_CASE_LENGTHS = [40, 30, 30] * 60


def validate_and_count_sequences(packed, capacity):
    """Assert that every sequence is contiguous and within capacity, and return their count."""
    ordered = packed.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - ordered.length == ordered.offset
    ).all() and end_offsets.max() <= capacity
    return packed.sequence_id.nunique()


def test_evolution_beats_best_fit_decreasing():
    island = Island(np.array(EDGE_CASE_LENGTHS), 100, np.random.default_rng(0))
    [baseline] = island.evolve([], size=1, generations=0)
    fittest = island.evolve([], size=6, generations=40)[0]
    assert len(island.loads(baseline)) == 70
    assert len(island.loads(fittest)) <= 61 and island.loads(fittest).max() <= 100


def brute_force_min_bins(lengths, capacity, loads=()):
    """Return the minimum number of bins by trying every item-to-bin assignment."""
    if not lengths:
        return len(loads)
    first, *rest = lengths
    candidates = [
        (*loads[:i], load + first, *loads[i + 1 :])
        for i, load in enumerate((*loads, 0))
    ]
    return min(
        brute_force_min_bins(rest, capacity, candidate)
        for candidate in candidates
        if max(candidate) <= capacity
    )


def test_small_packings_nearly_always_match_brute_force_optimum():
    rng, extra_bins = np.random.default_rng(2), []
    for lengths in rng.integers(20, 55, (40, 9)):
        island = Island(lengths, 100, rng)
        fittest = island.evolve([], size=6, generations=36)[0]
        extra_bins.append(
            len(island.loads(fittest)) - brute_force_min_bins(lengths.tolist(), 100)
        )
    assert set(extra_bins) <= {0, 1} and sum(extra_bins) <= 2


def test_ring_migration_sends_elite_to_next_island(table, monkeypatch):
    def fake_epoch(*_):
        def evolve(population):
            island = population["island"][0].as_py()
            existing = population["packing"].drop_null().to_pylist()
            packings = (
                [b"".join(sorted(existing))]
                if existing
                else [b"E%d" % island, b"x%d" % island]
            )
            rows = population.select(["shard", "island", "histogram"]).take(
                [0] * len(packings)
            )
            ranked = rows.append_column(
                "rank", pa.array(range(len(packings)), pa.int32())
            )
            return ranked.append_column("packing", pa.array(packings))

        return evolve

    monkeypatch.setattr(packing, "_epoch", fake_epoch)
    sharded_df = table([(0, 5)], "shard int, length long")
    elites = packing._evolve_best_packings(
        sharded_df, 1, 10, EvolutionConfig(islands=3, epochs=2)
    ).collect()
    assert sorted(row.packing for row in elites) == [b"E0E1x1", b"E0E2x0", b"E1E2x2"]


def test_long_text_is_chunked_without_losing_tokens(documents):
    packed = jobs.packing_plan(documents([" word" * 1_000_000])).toPandas()
    assert (
        packed.length.sum() == 1_000_001
        and validate_and_count_sequences(packed, 2048) == 489
    )


def test_offspring_are_valid_packings():
    rng = np.random.default_rng(1)
    island = Island(rng.integers(1, 101, 300), 100, rng)
    recipient, donor = (island.best_fit(np.full(300, -1), noise=0.5) for _ in range(2))
    for _ in range(50):
        recipient, donor = island.child(recipient, donor), recipient
        assert (
            0 < island.loads(recipient).min() and island.loads(recipient).max() <= 100
        )


@pytest.mark.parametrize(("shard_pieces", "most"), [(1000, 61), (50, 66)])
def test_packs_duplicate_rows_across_shard_counts(table, shard_pieces, most):
    pieces = table([(length,) for length in EDGE_CASE_LENGTHS], "length int")
    packed = packing.pack_pieces(
        pieces, 100, EvolutionConfig(shard_pieces=shard_pieces)
    ).toPandas()
    assert sorted(packed.length) == sorted(EDGE_CASE_LENGTHS)
    assert validate_and_count_sequences(packed, 100) <= most


def test_invalid_lengths_and_column_name_collisions(table):
    rows = [(length, "a", "b", "c") for length in (None, 0, 5, 11)]
    pieces = table(rows, "length int, offset string, shard string, row string")
    assert list(
        map(tuple, packing.pack_pieces(pieces, 10).orderBy("length").collect())
    ) == [
        (length, "b", "c", *((0, 0) if length == 5 else (None, None)))
        for length, *_ in rows
    ]


def test_documents_round_trip_through_packed_sequences(documents):
    texts = [None, "", " a" * 15, " a" * 16, " b" * 31, "Some longer text. " * 300]
    packed = packing.pack_pieces(
        packing.tokenize_and_chunk(documents(texts), capacity=16), 16
    ).cache()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_ID_DTYPE)
        for row in packing.assemble_sequences(packed).collect()
    }
    for doc_id, pieces in packed.toPandas().sort_values("piece").groupby("doc_id"):
        chunks = [
            sequences[p.sequence_id][p.offset :][: p.length]
            for p in pieces.itertuples()
        ]
        assert np.concatenate(chunks).tolist() == [
            *reference_token_ids(texts[doc_id]),
            0,
        ]
        assert (pieces.length[1:] == 16).all()
    packed.unpersist()


def test_empty_input_returns_no_rows(documents):
    assert jobs.packing_plan(documents([])).count() == 0


def test_sample_documents_pack_into_minimum_number_of_sequences(
    spark, sample_data, sample_texts
):
    packed = jobs.packed_sequences(spark, sample_data).toPandas()
    assert validate_and_count_sequences(packed, 2048) == -(-packed.length.sum() // 2048)
    assert set(packed.doc_id) == set(sample_texts)
    for doc_id, pieces in packed.groupby("doc_id"):
        ids = np.append(reference_token_ids(sample_texts[doc_id]), 0).astype(
            TOKEN_ID_DTYPE
        )
        assert pieces.length.sum() == len(ids)
        for piece in pieces.itertuples():
            assert piece.ids_crc32 == zlib.crc32(
                ids[piece.start :][: piece.length].tobytes()
            )
