"""Near-duplicate groups match a brute-force pairwise comparison. The edited texts are synthetic."""

import re
from itertools import combinations
from random import Random

import pytest

from cardsignal.llm import jobs, near_duplicates
from cardsignal.llm.components import connected_components
from cardsignal.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from cardsignal.llm.scratch import Scratch


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def connected_component_labels(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def brute_force_near_duplicates(texts):
    shingle_sets = {doc_id: shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap >= 75 * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = connected_component_labels(shingle_sets, edges)
    return sorted(
        (key, len(shingle_sets[key]), labels[key], key == labels[key])
        for key in shingle_sets
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.random()}"
    return words


def test_groups_variants_chains_and_exact_duplicates_in_small_blocks(
    strained_spark, documents, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 8)
    rng = Random(0)
    base, chain = ([f"{letter}{n}" for n in range(120)] for letter in "bc")
    texts = [
        " ".join(apply_random_edits(rng, base, rng.randint(1, 4))) for _ in range(90)
    ]
    for _ in range(25):
        texts.append(" ".join(chain := apply_random_edits(rng, chain, 2)))
    texts += ["One common text"] * 60
    rng.shuffle(texts)
    actual = sorted(map(tuple, find_near_duplicate_groups(documents(texts)).collect()))
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)))


def test_edge_case_texts_and_jaccard_threshold_boundary(documents):
    long_text = " ".join(map(str, range(150_000)))
    texts = [
        None,
        None,
        "",
        " \t\n",
        "a",
        "A ",
        "a b",
        "b a",
        "É",
        "é",
        "a\xa0b",
        "a\x0bb\x0c",
    ]
    texts += ["1 2 3 4 5 6 7", "1 2 3 4 5 6 7 8", "a b c d e f", "a b c d e f g"]
    texts += [long_text, f"{long_text} end"]
    docs = documents(texts).selectExpr(
        "*", "1 AS component", "2 AS kept", "3 AS bucket"
    )
    actual = sorted(map(tuple, find_near_duplicate_groups(docs).collect()))
    assert actual == brute_force_near_duplicates(dict(enumerate(texts)))
    assert [row[2] for row in actual[12:]] == [12, 12, 14, 15, 16, 16]


def test_rows_with_null_or_duplicate_ids(table):
    rows = [(None, "same", "a"), (1, "same", "b"), (1, "same", "b"), (2, "same", "c")]
    deduplicated_df = drop_near_duplicates(
        table(rows, "doc_id long, text string, kept string")
    )
    assert sorted(row.kept for row in deduplicated_df.collect()) == ["a", "b", "b"]


def test_empty_input_returns_no_rows(documents):
    assert find_near_duplicate_groups(documents([])).count() == 0


@pytest.mark.parametrize("shape", ["path", "sparse"])
def test_connected_components_match_reference(spark, table, shape):
    rng = Random(1)
    nodes = rng.sample(range(-100, 100), 60)
    path = list(zip(nodes, nodes[1:], strict=False))
    edges = path if shape == "path" else [rng.choices(nodes, k=2) for _ in range(45)]
    edges_df = table([*edges, (None, 1)], "a long, b long")
    with Scratch(spark) as scratch:
        actual = sorted(map(tuple, connected_components(edges_df, scratch).collect()))
    expected = connected_component_labels(nodes, edges)
    assert actual == sorted(pair for pair in expected.items() if pair[0] != pair[1])


def test_sample_documents_match_brute_force(spark, sample_data, sample_texts):
    actual = jobs.near_duplicates(spark, sample_data).collect()
    assert sorted(map(tuple, actual)) == brute_force_near_duplicates(sample_texts)
