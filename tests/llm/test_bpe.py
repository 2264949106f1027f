"""Test that BPE encoding matches the tokenizers library at any split point and round-trips."""

import hashlib
import os
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cardsignal.llm import bpe, jobs
from cardsignal.llm.vocabulary import DEFAULT_TOKENIZER_FILE, TOKEN_ID_DTYPE, Vocabulary

TOKENIZER_FOLDER = Path(os.environ["TOKENIZER_DIR"])
REFERENCE_TOKENIZER = Tokenizer.from_file(
    str(TOKENIZER_FOLDER / DEFAULT_TOKENIZER_FILE)
)
VOCABULARY = Vocabulary((TOKENIZER_FOLDER / DEFAULT_TOKENIZER_FILE).read_text("utf-8"))

# Fragments whose tokenization depends on the surrounding text.
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x1c",
    "\0",
    "'",
    "'s",
    "'re",
    "ll",
    "a",
    "the",
]
TEXT_FRAGMENTS += [
    "è",
    "ß",
    "日本",
    "😀",
    "1",
    "00",
    "!",
    "...",
    "<|endoftext|>",
    "<|",
    "a" * 90,
    " " * 70,
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3), max_size=150
).map("".join)


def reference_token_ids(text):
    return np.array(
        REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids,
        TOKEN_ID_DTYPE,
    )


@settings(deadline=None)
@given(st.lists(TEXT_STRATEGY | st.none(), max_size=5))
def test_per_word_encoding_matches_reference_tokenizer(texts):
    ids = VOCABULARY.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [reference_token_ids(text).tobytes() for text in texts]
    assert VOCABULARY.decode(ids).to_pylist() == [text or "" for text in texts]


@pytest.mark.parametrize(
    "pieces", [TEXT_FRAGMENTS, ["a"], ["ab", "a"], ["日", "本"], ["\n"], ["'", "s"]]
)
def test_concat_encodings_matches_reference_at_any_split_point(pieces):
    rng = Random(0)
    for _ in range(40):
        text = "".join(rng.choices(pieces, k=900))
        split = rng.randrange(len(text) + 1)
        merged = bpe.concat_encodings(
            VOCABULARY,
            reference_token_ids(text[:split]),
            reference_token_ids(text[split:]),
        )
        assert np.array_equal(merged, reference_token_ids(text))


@pytest.mark.parametrize("at_once", [False, True])
def test_round_trip_handles_any_tree_depth_and_edge_case_rows(table, at_once):
    rng = Random(1)
    texts = [
        None,
        "",
        "x" * 5001,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=n)) for n in (5, 90, 700)),
    ]
    rows = [(doc_id, text, "other") for doc_id, text in enumerate(texts)]
    rows += [rows[-1], (None, texts[-2], None)]
    docs = table(rows, "doc_id long, text string, ids string")
    encoded = bpe.encode(docs, leaf_bytes=400, and_decode=at_once)
    result = (encoded if at_once else bpe.decode(encoded)).collect()
    assert sorted(((r.doc_id or 0, r.text, bytes(r.ids)) for r in result)) == sorted(
        (doc_id or 0, text or "", reference_token_ids(text).tobytes())
        for doc_id, text, _ in rows
    )


def test_decoding_arbitrary_ids_matches_reference_tokenizer(table):
    rng = Random(2)
    sequences = [
        [rng.randrange(400) for _ in range(30)] + [50256, 99_999] for _ in range(20)
    ]
    rows = [
        (n, np.array(ids, TOKEN_ID_DTYPE).tobytes()) for n, ids in enumerate(sequences)
    ] + [(20, None)]
    decoded = (
        bpe.decode(table(rows, "doc_id long, ids binary")).orderBy("doc_id").collect()
    )
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in sequences
    ]
    assert [row.text for row in decoded] == [*expected, ""]


def test_empty_input_returns_no_rows(documents):
    assert bpe.decode(bpe.encode(documents([]))).count() == 0


def test_rejects_lossy_tokenizer(documents):
    with pytest.raises(ValueError, match="lossless"):
        bpe.encode(documents(["text"]), str(TOKENIZER_FOLDER / "word_bpe_49k.json"))


def test_job_matches_reference_on_sample_data(spark, sample_data):
    actual = {
        row.doc_id: row[1:] for row in jobs.bpe_round_trip(spark, sample_data).collect()
    }
    for row in jobs.read_table(spark, sample_data, "documents").collect():
        ids = reference_token_ids(row.text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (ids.tobytes(), row.text.encode())
        )
        assert actual[row.doc_id] == (len(ids), *digests)
