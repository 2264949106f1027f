"""Vectorized byte-level BPE encoding and decoding for Arrow arrays.

Token ids are stored as binary values of little-endian unsigned 32-bit integers. This matches the
training shard format, and Spark can slice, join and hash the values without unpacking them.
"""

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cardsignal.llm.batches import from_byte_buffer, to_byte_buffer

TOKEN_ID_DTYPE = np.dtype("<u4")
DEFAULT_TOKENIZER_FILE = "byte_bpe_50k.json"

# The standard pre-tokenization regex for byte-level BPE.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Limits for "plain" words, which can use the tiktoken fast path: the maximum length in bytes, and
# an exclusive upper bound on byte values (the UTF-8 lead byte of the blocks after Cyrillic).
MAX_PLAIN_WORD_BYTES = 100
FIRST_UNUSUAL_BYTE = 0xD4

# Lookup table of the bytes that end the UTF-8 encoding of any whitespace character.
IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [
        chr(code_point).encode()[-1]
        for code_point in range(0x3001)
        if chr(code_point).isspace()
    ],
)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a ``tokenizers`` file, defaulting to ``DEFAULT_TOKENIZER_FILE`` in TOKENIZER_DIR.

    The tokenizer must be a lossless byte-level BPE with the standard split pattern and ids in merge
    order. Chunking texts and repairing the chunk boundaries rely on these properties.
    """
    tokenizer_json = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER_FILE)
    ).read_text("utf-8")
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    if (
        config["model"]["type"] != "BPE"
        or config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            " " in token["content"] or token["lstrip"] or token["rstrip"]
            for token in config["added_tokens"]
        )
        or not _ids_match_merge_order(config["model"])
    ):
        raise ValueError(f"{path} is not a lossless byte-level BPE tokenizer.")
    return spark.sparkContext.broadcast(tokenizer_json)


def split_words(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts before spaces that follow a non-whitespace character.

    Return the dictionary-encoded words and each text's offset into them.
    """
    is_boundary = np.zeros(len(data) + 1, bool)
    spaces = np.flatnonzero(data == ord(" "))
    is_boundary[spaces[~IS_WHITESPACE_LAST_BYTE[data[spaces - 1]]]] = True
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffer(data, boundaries).dictionary_encode(), np.searchsorted(
        boundaries, offsets
    )


def _ids_match_merge_order(model: dict) -> bool:
    ids = [model["vocab"]["".join(merge).replace(" ", "")] for merge in model["merges"]]
    return ids == sorted(set(ids))


class Vocabulary:
    """Encodes and decodes exactly as the ``tokenizers`` library does, adding no special tokens."""

    def __init__(self, definition: str):
        self._definition = definition

    def encode_text(self, text: str) -> np.ndarray:
        """Encode a single text as token ids."""
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_ID_DTYPE
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids. Nulls produce empty sequences.

        A space after a non-whitespace character is always a token boundary, so texts are split
        there, each distinct word is encoded once, and the results are reassembled in order.
        """
        words, text_offsets = split_words(*to_byte_buffer(texts))
        id_bytes, word_offsets = to_byte_buffer(
            self._encode_words(words.dictionary).take(words.indices)
        )
        return from_byte_buffer(id_bytes, word_offsets[text_offsets])

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each id sequence, skipping unknown ids and replacing invalid UTF-8 with U+FFFD."""
        data, offsets = to_byte_buffer(ids)
        token_bytes, token_offsets = self.spell(data.view(TOKEN_ID_DTYPE))
        texts = from_byte_buffer(
            token_bytes, token_offsets[offsets // TOKEN_ID_DTYPE.itemsize]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def spell(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated bytes of the given tokens and each token's byte offset."""
        return to_byte_buffer(
            self._spellings.take(np.minimum(ids, len(self._spellings) - 1))
        )

    @cached_property
    def context_bytes(self) -> int:
        """Maximum distance in bytes over which a chunk boundary can affect pre-tokenization.

        Covers the longest special token plus 4 characters.
        """
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        return (
            max((len(token.content.encode()) for token in added_tokens), default=0) + 16
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode non-empty words as token ids.

        Plain words that start and end on a word boundary are concatenated and encoded with
        ``tiktoken``, which applies the same merges several times faster. It can differ only on
        special tokens and recently added Unicode characters, and it is slow on very long words, so
        those cases fall back to ``tokenizers``.
        """
        data, offsets = to_byte_buffer(words)
        is_plain = (
            (np.diff(offsets) <= MAX_PLAIN_WORD_BYTES)
            & (data[offsets[:-1]] == ord(" "))
            & ~IS_WHITESPACE_LAST_BYTE[data[offsets[1:] - 1]]
            & ~np.logical_or.reduceat(self._is_unusual[data], offsets[:-1])
        )
        plain_bytes, word_starts = to_byte_buffer(words.filter(is_plain))
        ids = self._fast_encoder.encode_to_numpy(plain_bytes.tobytes().decode()).astype(
            TOKEN_ID_DTYPE
        )
        boundaries = np.searchsorted(self.spell(ids)[1], word_starts)
        plain_ids = from_byte_buffer(
            ids.view(np.uint8), boundaries * TOKEN_ID_DTYPE.itemsize
        )

        fallback_words = words.filter(~is_plain).to_pylist()
        fallback_ids = pa.array(
            [self.encode_text(word.decode()).tobytes() for word in fallback_words],
            pa.binary(),
        )
        indices = (
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_ids) + np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays([plain_ids, fallback_ids]).take(indices)

    @cached_property
    def _is_unusual(self) -> np.ndarray:
        """Lookup table of the bytes that exclude a word from the fast path."""
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        first_bytes = [token.content.encode()[0] for token in added_tokens]
        return (np.arange(256) >= FIRST_UNUSUAL_BYTE) | np.isin(
            np.arange(256), first_bytes
        )

    @cached_property
    def _fast_encoder(self) -> tiktoken.Encoding:
        ranks = {
            token: token_id
            for token_id, token in enumerate(self._spellings.to_pylist())
            if token
        }
        return tiktoken.Encoding(
            "plain", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _spellings(self) -> pa.Array:
        """Token bytes indexed by id, with a trailing empty entry for out-of-vocabulary ids."""
        # Byte-level BPE maps visible Latin-1 bytes to themselves and all others to U+0100 onwards.
        visible_bytes = [
            byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
        ]
        remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
        to_latin1 = {256 + i: byte for i, byte in enumerate(remapped_bytes)}
        config = json.loads(self._definition)
        bytes_by_id = {
            token_id: token.translate(to_latin1).encode("latin-1", "ignore")
            for token, token_id in config["model"]["vocab"].items()
        } | {token["id"]: token["content"].encode() for token in config["added_tokens"]}
        token_ids = range(max(bytes_by_id) + 2)
        return pa.array(
            [bytes_by_id.get(token_id, b"") for token_id in token_ids],
            pa.large_binary(),
        )
