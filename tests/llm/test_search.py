"""Exact search matches brute force, and the multi-index achieves at least 90% recall."""

import numpy as np
import pytest

from cardsignal.llm import exact_search, jobs, vectors
from cardsignal.llm.exact_search import ApproximationFile, score_bounds
from cardsignal.llm.multi_index import Codebooks, MultiIndex

VECTOR_SCHEMA = "vec_id long, embedding array<double>"
INVALID_VECTORS = [
    (-1, None),
    (-2, [1.0, None]),
    (-3, [np.nan, 1.0]),
    (-4, [np.inf, 1.0]),
    (None, [1.0]),
]


def brute_force_top_k(rows, queries, k):
    expected = []
    for query_id, query in queries:
        scores = [
            (
                -np.cumsum([0, *(a * b for a, b in zip(query, vector, strict=False))])[
                    -1
                ],
                vec_id,
            )
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        top_k = enumerate(sorted(scores)[:k], start=1)
        expected += [
            (query_id, rank, vec_id, -score) for rank, (score, vec_id) in top_k
        ]
    return sorted(expected)


def listed(df):
    return sorted(map(tuple, df.collect()))


def make_vectors_with_duplicates(count):
    points = (
        np.random.default_rng(0).normal(size=(count, 9))
        * np.geomspace(1, 5, count)[:, None]
    )
    points[::3] = points[0]
    return list(enumerate(points.tolist()))


def recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in expected}
    return sum(scores.get((q, v)) == score for q, _, v, score in actual) / len(expected)


@pytest.fixture
def small_tiles(monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", 70)
    monkeypatch.setattr(vectors, "BLOCK_QUERIES", 25)


def test_exact_search_over_many_tiles_with_ties(table, small_tiles):
    rows = make_vectors_with_duplicates(600)
    vectors_df = table(rows, VECTOR_SCHEMA)
    result = ApproximationFile.build(vectors_df, cells=8).search(
        vectors_df.filter("vec_id % 10 = 0"), 7
    )
    assert listed(result) == brute_force_top_k(rows, rows[::10], 7)


def test_bounds_contain_exact_scores_and_prune_most_candidates(table):
    points = np.random.default_rng(1).normal(size=(1000, 16))
    index = ApproximationFile.build(table(enumerate(points.tolist()), VECTOR_SCHEMA))
    cells = np.array(
        [list(row.cells) for row in index.entries.orderBy("vec_id").collect()]
    )
    [(lower, upper)] = score_bounds(index.edges, cells, points[:1])
    assert (lower <= points @ points[0]).all() and (points @ points[0] <= upper).all()
    assert np.count_nonzero(upper >= np.sort(lower)[-5]) < 100


def test_exact_search_fetches_few_vectors_without_full_scan(
    table, small_tiles, monkeypatch
):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(1000, 16)).tolist()))
    vectors_df = table(rows, VECTOR_SCHEMA)
    index = ApproximationFile.build(vectors_df)
    queries = vectors_df.filter("vec_id % 100 = 0")
    assert index.entries.columns == ["vec_id", "cells"]
    assert index.shortlists(queries, 5).count() < 3 * 5 * 10
    monkeypatch.delattr(ApproximationFile, "_search_crowded")
    assert listed(index.search(queries, 5)) == brute_force_top_k(rows, rows[::100], 5)


@pytest.mark.parametrize("places", [1, 3])
def test_finds_near_duplicates_when_shortlist_overflows(
    table, small_tiles, monkeypatch, places
):
    monkeypatch.setattr(exact_search, "PLACES_PER_RESULT", places)
    points = np.random.default_rng(4).normal(size=(450, 6))
    # A third of the vectors quantize to the same cells, and the last of them score highest.
    points[::3] = 3 + np.linspace(0, 1e-6, 150)[:, None]
    rows = list(enumerate(points.tolist()))
    vectors_df = table(rows, VECTOR_SCHEMA)
    index = ApproximationFile.build(vectors_df, cells=2)
    queries = vectors_df.filter("vec_id % 10 = 0")
    assert index.shortlists(queries, 4).count() <= 45 * 4 * places
    assert listed(index.search(queries, 4)) == brute_force_top_k(rows, rows[::10], 4)


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    table,
):
    rows = [(0, [2**30, 1]), (1, [2**30, 1]), (2, [2**30, 2]), (3, [2**62, 0])]
    vectors_df = table(rows, "vec_id long, embedding array<long>")
    result = ApproximationFile.build(vectors_df).search(
        vectors_df.filter("vec_id = 0"), 5
    )
    assert listed(result) == [
        (0, 1, 3, 2**63 - 1),
        (0, 2, 2, 2**60 + 2),
        (0, 3, 1, 2**60 + 1),
    ]


def test_multi_index_over_many_tiles_with_skewed_cell(table, small_tiles):
    rows = make_vectors_with_duplicates(900)
    vectors_df = table(rows, VECTOR_SCHEMA)
    index = MultiIndex.build(vectors_df)
    queries = vectors_df.filter("vec_id % 10 = 0")
    expected = brute_force_top_k(rows, rows[::10], 10)
    num_probes = index.cells_for_recall(10)
    assert num_probes < np.count_nonzero(index.sizes)
    assert recall(listed(index.search(queries, 10, num_probes)), expected) >= 0.9
    assert listed(index.search(queries, 10, len(index.sizes))) == expected
    assert index.search(queries, 10, cells=1).count() == len(expected)


def test_traversal_orders_cells_by_descending_inner_product():
    rng = np.random.default_rng(2)
    codebooks = Codebooks(rng.normal(size=(5, 2)), rng.normal(size=(7, 3)))
    query = rng.random(5)
    inner_products = np.add.outer(
        codebooks.first @ query[:2], codebooks.second @ query[2:]
    )
    assert (
        list(codebooks.traverse(query))
        == np.argsort(-inner_products, axis=None).tolist()
    )


@pytest.mark.parametrize("index", [ApproximationFile, MultiIndex])
def test_edge_case_vectors_and_column_name_collisions(table, index):
    rows = [(1, [1.0, 2.0]), (2, [3.0]), (3, [-1.0, 0.5]), (3, [-1.0, 0.5])]
    zeros = [(4, [0.0, 0.0]), (5, [])]
    vectors_df = table([*rows, *zeros, *INVALID_VECTORS], VECTOR_SCHEMA).selectExpr(
        "*", "1 AS cell", "2 AS block"
    )
    indexed_rows = rows + zeros * (index is ApproximationFile)
    expected = brute_force_top_k(indexed_rows, dict(indexed_rows).items(), 9)
    assert listed(index.build(vectors_df).search(vectors_df, 9)) == expected


@pytest.mark.parametrize("index", [ApproximationFile, MultiIndex])
@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["none", "one"])
def test_search_without_candidates_returns_no_rows(table, index, rows):
    assert (
        index.build(table(rows, VECTOR_SCHEMA))
        .search(table([(0, [1.0])], VECTOR_SCHEMA), 3)
        .count()
        == 0
    )


def test_sample_embeddings(spark, sample_data):
    rows = [
        row[:2] for row in jobs.read_table(spark, sample_data, "embeddings").collect()
    ]
    quantized = [
        (vec_id, np.floor(256 * np.array(vector)).astype(int))
        for vec_id, vector in rows
    ]
    expected_top_k = brute_force_top_k(
        quantized, [row for row in quantized if row[0] % 50 == 0], 5
    )
    assert listed(jobs.exact_top_k(spark, sample_data)) == expected_top_k
    ground_truth = brute_force_top_k(
        rows, [row for row in rows if row[0] % 20 == 0], 20
    )
    assert (
        recall(listed(jobs.approximate_neighbours(spark, sample_data)), ground_truth)
        >= 0.9
    )
