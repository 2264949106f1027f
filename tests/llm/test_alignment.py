"""Test token alignment against a byte-by-byte comparison of whole-text encodings."""

import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate
from random import Random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from cardsignal.llm import alignment, jobs
from cardsignal.llm.alignment import align, link_counts
from cardsignal.llm.token_groups import TokenizerPair

DOCS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "   ",
    "\n",
    "a▁b",
    "ok then ▁",
    "tail ",
    " lead",
    "it's",
]


class ReferenceEncoder:
    """Encodes whole texts with the tokenizers' own libraries."""

    def __init__(self):
        tokenizer_dir = os.environ["TOKENIZER_DIR"]
        self.a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(
            model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
        )

    def piece(self, number):
        token = self.b.id_to_piece(number)
        if self.b.is_byte(number):
            return bytes([int(token[1:-1], 16)])
        return token.replace("▁", " ").encode()

    def align(self, text):
        """Return both token ID lists, the serialized groups and the alignment links for a text."""
        b_ids = self.b.encode(text or "")
        if not text or b"".join(map(self.piece, b_ids)) != f" {text}".encode():
            return [], [], "", []
        a = self.a.encode(f" {text}", add_special_tokens=False)
        a_ids = a.ids
        sizes = [list(map(len, a.tokens)), [len(self.piece(n)) for n in b_ids]]
        byte_to_token = [
            [i for i, size in enumerate(side) for _ in range(size)] for side in sizes
        ]
        boundaries = np.intersect1d(*(list(accumulate(side)) for side in sizes))
        groups = [([], []) for _ in boundaries]
        for side, ids in enumerate((a_ids, b_ids)):
            for token_id, group in zip(
                ids, np.searchsorted(boundaries, np.cumsum(sizes[side]))
            ):
                groups[group][side].append(str(token_id))
        serialized_groups = ";".join("|".join(map(",".join, group)) for group in groups)
        return a_ids, b_ids, serialized_groups, sorted(set(zip(*byte_to_token)))

    def scored(self, texts):
        """Return each text's alignment, number of best links and sum of link counts."""
        aligned = [self.align(text) for text in texts]
        pairs_by_doc = [[(a[i], b[j]) for i, j in links] for a, b, _, links in aligned]
        counts = Counter(pair for pairs in pairs_by_doc for pair in pairs)
        max_counts = Counter()
        for (_, b_id), count in counts.items():
            max_counts[b_id] = max(max_counts[b_id], count)
        return [
            (
                *row,
                sum(counts[p] == max_counts[p[1]] for p in pairs),
                sum(map(counts.get, pairs)),
            )
            for row, pairs in zip(aligned, pairs_by_doc)
        ]


@pytest.fixture(scope="module")
def brute_force():
    return ReferenceEncoder()


@pytest.fixture(scope="module")
def tokenizers(spark):
    return TokenizerPair.share(spark)


def unpacked(row):
    a_ids, b_ids, links = (
        np.frombuffer(row[name], "<u4") for name in ("a_ids", "b_ids", "links")
    )
    assert row.n_groups == row.groups.count("|")
    return (
        a_ids.tolist(),
        b_ids.tolist(),
        row.groups,
        list(zip(links[::2], links[1::2])),
    )


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 0])
def test_edge_case_texts_match_brute_force(
    documents, tokenizers, brute_force, monkeypatch, broadcast_pairs
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast_pairs)
    monkeypatch.setattr(alignment, "TASK_PAIRS", broadcast_pairs)
    rng = Random(0)
    parts = [*"   \n\t\r\x00 　é中😀ｆ�'.7", "the", "'ll", "unbelievable", "2024"]
    parts += [
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<unk>",
        "<0x41>",
        "Привет",
        " " * 20,
        "é",
    ]
    parts += [".\n", "a,", "?!", "s:", "\n\n"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(400)]
    texts += EDGE_CASE_TEXTS + texts[:5]

    docs = documents(texts).repartition(2)
    rows = align(docs, tokenizers, link_counts(docs, tokenizers)).collect()
    actual = [(*unpacked(row), row.n_best, row.count_sum) for row in sorted(rows)]
    assert actual == brute_force.scored(texts)


def test_job_matches_brute_force_on_sample_data(
    spark, sample_data, sample_texts, brute_force
):
    expected = {}
    for doc_id, row in zip(sample_texts, brute_force.scored(sample_texts.values())):
        a_ids, b_ids, groups, links, *scores = row
        digest = sha256(groups.encode()).hexdigest() if groups else ""
        expected[doc_id] = (
            len(a_ids),
            len(b_ids),
            groups.count("|"),
            len(links),
            *scores,
            digest,
        )
    rows = jobs.token_alignment(spark, sample_data).collect()
    assert {row[0]: row[1:] for row in rows} == expected


def test_tied_pairs_are_all_marked_best(documents, tokenizers, brute_force):
    a_ids, b_ids, _, _ = brute_force.align("что")
    assert len(set(a_ids)) == len(a_ids) > len(b_ids) == 1
    counts = link_counts(documents(["что"]), tokenizers).collect()
    assert sorted(counts) == sorted((a_id, b_ids[0], 1, True) for a_id in a_ids)


def test_handles_long_texts_null_ids_and_column_name_collisions(
    table, tokenizers, brute_force
):
    texts = ["ab" * 60_000, " ".join(map(str, range(30_000))), "twice", "twice"]
    docs = table([(None, text) for text in texts], DOCS_SCHEMA).selectExpr(
        "*", "1 links", "2 serial"
    )
    rows = align(docs.coalesce(1), tokenizers).collect()
    assert list(map(unpacked, rows)) == list(map(brute_force.align, texts))


def test_handles_empty_input_and_documents_without_tokens(documents, tokenizers):
    empty_counts = link_counts(documents([None, "", "▁"]).repartition(3), tokenizers)
    assert empty_counts.count() == 0
    assert (
        align(documents([]), tokenizers, link_counts(documents([]), tokenizers)).count()
        == 0
    )
    (row,) = align(documents(["unseen"]), tokenizers, empty_counts).collect()
    assert (row.n_best, row.count_sum) == (0, 0) and row.n_groups > 0
