"""Test benchmark contamination detection against a brute-force sliding-window comparison."""

import re
from fractions import Fraction
from random import Random

import pytest

from cardsignal.llm import decontamination, jobs
from cardsignal.llm.decontamination import (
    Matching,
    drop_contaminated,
    find_contamination,
)
from cardsignal.llm.jobs_sql import BENCHMARK_OVERLAP_SQL
from tests.comparison import assert_matches_sql

DOCS_SCHEMA = "doc_id long, text string"
ITEMS_SCHEMA = "item_id long, text string"

# A synthetic benchmark question.
QUESTION = "Which of the seven bridges of the old town was built last, and by whom?"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_matches(text, items, config):
    words = split_words(text)
    covered = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        window_size = min(len(item_words), config.window_words)
        shingle_size = min(window_size, config.shingle_words)
        for item_start in range(len(item_words) - window_size + 1 if item_words else 0):
            for start in range(len(words) - window_size + 1):
                matches = [
                    words[start + i :][:shingle_size]
                    == item_words[item_start + i :][:shingle_size]
                    for i in range(window_size - shingle_size + 1)
                ]
                if Fraction(sum(matches), len(matches)) >= Fraction(
                    str(config.containment)
                ):
                    covered.update(range(start, start + window_size))
                    matched_ids.add(item_id)
    starts, stops = (
        sorted(i for i in covered if i + step not in covered) for step in (-1, 1)
    )
    spans = [(start, stop + 1) for start, stop in zip(starts, stops)]
    return len(words), spans, len(covered), sorted(matched_ids - {None})


def collect_matches(df):
    return [(*row[:2], list(map(tuple, row.spans)), *row[3:]) for row in df.collect()]


@pytest.mark.parametrize(
    ("matching", "filter_bits"),
    [(Matching(), None), (Matching(), (64, 64)), (Matching(8, 2, 0.7), None)],
    ids=["literal", "saturated filter", "exchanged words"],
)
def test_random_texts_match_brute_force(
    strained_spark, table, monkeypatch, matching, filter_bits
):
    if filter_bits:
        monkeypatch.setattr(decontamination, "FILTER_BITS", filter_bits)
    rng = Random(0)

    def make_text(num_words):
        words = rng.choices(
            ["a", "A", "b", "c7", "É", "é", "中", "x y", "K"], k=num_words
        )
        return "".join(
            word + rng.choice([" ", " ", "_", ", ", "\x00", "\n"]) for word in words
        )

    items = [
        (i, make_text(length)) for i, length in enumerate([2, 3, 4, 9, 10, 11, 25, 40])
    ]
    items += [
        (20, items[6][1]),
        (7, make_text(12)),
        (None, make_text(12)),
        (21, None),
        (22, "?!"),
    ]
    items += [(23, "lonely"), (24, "a " * 15), items[0]]
    texts = [None, "", "...", "Lonely", "a " * 9, "a", "a " * 40]
    for _ in range(60):
        source = rng.choice(items)[1] or ""
        excerpt = rng.choice(
            [source, source[len(source) // 3 :], source.replace("b", "z", 1)]
        )
        texts.append(
            make_text(rng.randrange(12)) + excerpt * rng.randint(1, 2) + make_text(3)
        )

    result = find_contamination(
        table(enumerate(texts), DOCS_SCHEMA), table(items, ITEMS_SCHEMA), matching
    )
    expected = [
        (doc_id, *brute_force_matches(text, items, matching))
        for doc_id, text in enumerate(texts)
    ]
    assert sorted(collect_matches(result)) == expected


def test_job_matches_reference_sql(spark, sample_data):
    overlap = jobs.benchmark_overlap(spark, sample_data)
    assert overlap.filter("contaminated").count() > 0
    assert_matches_sql(overlap, BENCHMARK_OVERLAP_SQL, sample_data)


def test_handles_long_texts_duplicates_null_ids_and_column_name_collisions(table):
    rows = [
        (1, "filler " * 400_000 + QUESTION.upper()),
        (2, "clean"),
        *[(None, QUESTION)] * 3,
    ]
    docs = table(rows, DOCS_SCHEMA).selectExpr(
        "*", "1 AS serial", "2 AS spans", "3 AS item_id"
    )
    items = table([(5, QUESTION)], ITEMS_SCHEMA).selectExpr(
        "*", "1 AS window", "2 AS doc_id"
    )
    assert sorted(collect_matches(find_contamination(docs, items)), key=str) == [
        (1, 400_015, [(400_000, 400_015)], 15, [5]),
        (2, 1, [], 0, []),
        *[(None, 15, [(0, 15)], 15, [5])] * 3,
    ]
    assert drop_contaminated(docs, items).collect() == [(2, "clean", 1, 2, 3)]


def test_handles_empty_tables(table):
    assert (
        find_contamination(
            table([], DOCS_SCHEMA), table([(1, QUESTION)], ITEMS_SCHEMA)
        ).count()
        == 0
    )
    result = find_contamination(
        table([(1, QUESTION)], DOCS_SCHEMA), table([], ITEMS_SCHEMA)
    )
    assert collect_matches(result) == [(1, 15, [], 0, [])]


def test_rejects_zero_containment_threshold():
    with pytest.raises(ValueError):
        Matching(containment=0)
