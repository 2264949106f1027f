"""Token alignment between a byte-level BPE tokenizer (A) and a SentencePiece model (B).

Both encode the text with a leading space. Their shared token boundaries split the two id sequences
into *groups*, and a *link* pairs two tokens whose byte spans overlap. Neither tokenizer merges
across a space that follows a visible character, so every such space starts a group. A batch of
texts is therefore split into words, each distinct word is aligned once, and the results are
gathered per text. Where safe, punctuation and newlines are also split off to reduce the number of
distinct words.
"""

import json
import os
import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, count, pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from sentencepiece import SentencePieceProcessor

from cardsignal.llm.batches import from_byte_buffer, sizes_to_offsets, to_byte_buffer
from cardsignal.llm.vocabulary import (
    TOKEN_ID_DTYPE,
    Vocabulary,
    split_words,
    broadcast_vocabulary,
)

DEFAULT_PIECE_FILE = "piece_bpe_32k.model"

# SentencePiece represents a space with this character.
PIECE_SPACE = "▁"

# Words processed at a time. Keeps Python lists and dicts small enough to stay in the CPU cache
# and to be freed before the garbage collector rescans them.
WORDS_PER_BLOCK = 1024

# The byte-level pre-tokenizer always splits between a letter and punctuation, and after a newline
# between punctuation and a word. SentencePiece does too, unless a piece spans the boundary.
PUNCTUATION = b".,;:!?"
IS_PUNCTUATION = np.isin(np.arange(256), list(PUNCTUATION))
IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
# C3 to DF are lead bytes of two-byte UTF-8 characters, none of which is whitespace.
IS_WORD_START = IS_LETTER | np.isin(np.arange(256), range(0xC3, 0xE0))
CROSS_BOUNDARY_PATTERN = re.compile(rb"[A-Za-z][%s]|.\n|\n." % PUNCTUATION, re.DOTALL)

# Decodes token ids to their concatenated bytes and each token's byte offset.
DecodeFn = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


class TokenizedWords(NamedTuple):
    """Flattened tokens of a word list: ids, end byte offsets, and each word's offset in the ids."""

    ids: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray


@dataclass(frozen=True)
class TokenizerPair:
    """The model files of both tokenizers, broadcast to the executors once."""

    byte_bpe: Broadcast
    pieces: Broadcast

    @classmethod
    def share(
        cls,
        spark: SparkSession,
        byte_bpe_path: str | None = None,
        piece_path: str | None = None,
    ) -> "TokenizerPair":
        """Load and broadcast the tokenizer files, by default from ``TOKENIZER_DIR``."""
        path = Path(piece_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_FILE))
        model = path.read_bytes()
        piece_bytes = _get_piece_bytes(SentencePieceProcessor(model_proto=model))
        if any(b" " in piece.lstrip(b" ") for piece in piece_bytes):
            raise ValueError(
                f"{path} has pieces that reach from one word into the next."
            )
        return cls(
            broadcast_vocabulary(spark, byte_bpe_path),
            spark.sparkContext.broadcast(model),
        )


class TokenAligner:
    """Runs and aligns both tokenizers within a task. Special tokens are treated as plain text."""

    def __init__(self, pair: TokenizerPair):
        bpe_config = json.loads(pair.byte_bpe.value) | {"added_tokens": []}
        self._byte_bpe = Vocabulary(json.dumps(bpe_config))
        self._pieces = SentencePieceProcessor(model_proto=pair.pieces.value)
        piece_bytes = _get_piece_bytes(self._pieces)
        self._spellings = pa.array(piece_bytes, pa.large_binary())
        self._cuts_at_stops = not any(map(CROSS_BOUNDARY_PATTERN.search, piece_bytes))

    def align(self, texts: pa.Array) -> "Alignment":
        """Align a batch. Texts that are empty or fail a tokenizer round trip get no tokens."""
        data, offsets = to_byte_buffer(texts)
        is_nonempty = np.diff(offsets) > 0
        prefixed_data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        words, text_offsets = self._cut(
            prefixed_data, offsets + sizes_to_offsets(is_nonempty)
        )
        a_ids = self._byte_bpe.encode(words.dictionary)
        b_ids = self._encode_pieces(words.dictionary)

        sides = [(a_ids, self._byte_bpe.spell), (b_ids, self._spell_pieces)]
        is_valid_word = np.logical_and(
            *(_check_round_trip(words.dictionary, *side) for side in sides)
        )
        word_indices = words.indices.to_numpy()
        is_valid_text = (
            np.diff(sizes_to_offsets(~is_valid_word[word_indices])[text_offsets]) == 0
        )
        valid_indices = sizes_to_offsets(is_valid_word)[
            word_indices[np.repeat(is_valid_text, np.diff(text_offsets))]
        ]
        a, b = (
            _build_tokenized_words(ids.filter(is_valid_word), decode)
            for ids, decode in sides
        )
        return Alignment(
            a, b, valid_indices, sizes_to_offsets(np.diff(text_offsets) * is_valid_text)
        )

    def _cut(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split the texts into words, returning the words and each text's offset into them."""
        punctuation_positions = np.flatnonzero(
            IS_PUNCTUATION[data[:-2]] & self._cuts_at_stops
        )
        ends_line = (data[punctuation_positions + 1] == ord("\n")) & IS_WORD_START[
            data[punctuation_positions + 2]
        ]
        extra_splits = [
            punctuation_positions[IS_LETTER[data[punctuation_positions - 1]]],
            punctuation_positions[ends_line] + 2,
        ]
        boundaries = np.sort(np.concatenate([offsets, *extra_splits]))
        words, segment_offsets = split_words(data, boundaries)
        return words, segment_offsets[np.searchsorted(boundaries, offsets)]

    def _encode_pieces(self, words: pa.Array) -> pa.Array:
        """Encode words with SentencePiece, allowing for the space it prepends to non-empty input.

        A word's leading space is stripped, since the model restores it. Other words are prefixed
        with a newline, and the prefix tokens are dropped afterwards.
        """
        space_ids = [self._pieces.piece_to_id(PIECE_SPACE)]
        list_type = pa.list_(pa.uint32())
        blocks = [pa.array([], list_type)]
        prefix_length = len(self._pieces.encode("\n"))
        for block in batched(words.to_numpy(zero_copy_only=False), WORDS_PER_BLOCK):
            texts = [word[1:] if word[:1] == b" " else b"\n" + word for word in block]
            encoded = zip(block, self._pieces.encode(texts, num_threads=1), strict=True)
            block_ids = [
                (ids or space_ids) if word[:1] == b" " else ids[prefix_length:]
                for word, ids in encoded
            ]
            blocks.append(pa.array(block_ids, list_type))
        id_lists = pa.concat_arrays(blocks)
        ids = id_lists.flatten().to_numpy().view(np.uint8)
        return from_byte_buffer(
            ids, id_lists.offsets.to_numpy() * TOKEN_ID_DTYPE.itemsize
        )

    def _spell_pieces(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return to_byte_buffer(self._spellings.take(ids))


class Alignment:
    """The groups and links of a batch's distinct words, plus each text's word indices."""

    def __init__(
        self,
        a: TokenizedWords,
        b: TokenizedWords,
        word_indices: np.ndarray,
        text_offsets: np.ndarray,
    ):
        self.a, self.b = a, b
        self._uses = word_indices
        self._text_firsts = text_offsets
        self._a_cuts, self._b_cuts = find_common_boundaries(a, b)
        self._group_firsts = np.searchsorted(self._a_cuts, a.firsts)
        self._link_firsts = a.firsts + b.firsts - self._group_firsts

    @cached_property
    def linked_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """The A and B token ids of each link in the distinct words."""
        return self.a.ids[self._links[0]], self.b.ids[self._links[1]]

    def link_uses(self) -> np.ndarray:
        """Count how often each link in the distinct words occurs across the texts."""
        word_counts = np.bincount(self._uses, minlength=len(self._link_firsts) - 1)
        return np.repeat(word_counts, np.diff(self._link_firsts))

    def sum_over_links(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` per text, given one value for each link in the distinct words."""
        return np.diff(
            self._offsets_in_texts(sizes_to_offsets(values)[self._link_firsts])
        )

    def group_counts(self) -> np.ndarray:
        """Return the number of groups in each text."""
        return np.diff(self._offsets_in_texts(self._group_firsts))

    def ids(self, tokens: TokenizedWords) -> pa.Array:
        """Return each text's token ids for one tokenizer, ``a`` or ``b``."""
        return from_byte_buffer(*self._gather(tokens.ids, tokens.firsts))

    def groups(self) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3`` with decimal ids."""
        a_sizes = np.diff(self._a_cuts)
        b_sizes = np.diff(self._b_cuts)
        a_positions = np.arange(len(self.a.ids)) + np.repeat(self._b_cuts[:-1], a_sizes)
        b_positions = np.arange(len(self.b.ids)) + np.repeat(self._a_cuts[1:], b_sizes)
        interleaved_ids = np.empty(len(a_positions) + len(b_positions), TOKEN_ID_DTYPE)
        interleaved_ids[a_positions], interleaved_ids[b_positions] = (
            self.a.ids,
            self.b.ids,
        )

        id_strings = pc.binary_join_element_wise(
            pa.array(interleaved_ids).cast(pa.string()), "", ","
        )
        data, starts = to_byte_buffer(id_strings)
        data = data.copy()
        data[starts[self._a_cuts[1:] + self._b_cuts[:-1]] - 1] = ord("|")
        data[starts[self._a_cuts[1:] + self._b_cuts[1:]] - 1] = ord(";")
        serialized = from_byte_buffer(
            *self._gather(data, starts[self.a.firsts + self.b.firsts])
        )
        return pc.ascii_rtrim(serialized.view(pa.string()), ";")

    def links(self) -> pa.Array:
        """Return each text's links as pairs of positions in its A and B token sequences."""
        deltas = np.diff(np.stack(self._links, axis=1), axis=0, prepend=-1).astype(
            np.uint8
        )
        text_deltas, offsets = self._gather(deltas.ravel(), 2 * self._link_firsts)
        positions = text_deltas.astype(TOKEN_ID_DTYPE)
        for start, stop in pairwise(offsets.tolist()):
            pairs = positions[start:stop].reshape(-1, 2)
            pairs[:1] = 0
            np.cumsum(pairs, axis=0, out=pairs)
        return from_byte_buffer(
            positions.view(np.uint8), offsets * TOKEN_ID_DTYPE.itemsize
        )

    @cached_property
    def _links(self) -> tuple[np.ndarray, np.ndarray]:
        """The A and B token indices of every link, expanded group by group.

        Token boundaries never coincide inside a group, so it has one link for its first token pair
        and one more per inner boundary, where the side whose token ends advances to the next one.
        """
        link_counts = np.diff(self._a_cuts) + np.diff(self._b_cuts) - 1
        a_inner_ends = np.delete(self.a.ends, self._a_cuts[1:] - 1)
        b_inner_ends = np.delete(self.b.ends, self._b_cuts[1:] - 1)
        is_a_boundary = np.argsort(
            np.concatenate([a_inner_ends, b_inner_ends]), kind="stable"
        ) < len(a_inner_ends)
        advances = np.ones((2, link_counts.sum()), bool)
        inner_links = np.delete(
            np.arange(link_counts.sum()), sizes_to_offsets(link_counts)[:-1]
        )
        advances[0, inner_links], advances[1, inner_links] = (
            is_a_boundary,
            ~is_a_boundary,
        )
        return np.cumsum(advances[0]) - 1, np.cumsum(advances[1]) - 1

    def _offsets_in_texts(self, word_offsets: np.ndarray) -> np.ndarray:
        return sizes_to_offsets(np.diff(word_offsets)[self._uses])[self._text_firsts]

    def _gather(
        self, values: np.ndarray, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Gather per-word values in text order, returning their bytes and each text's offset."""
        per_word = from_byte_buffer(
            values.view(np.uint8), word_offsets * values.itemsize
        )
        data, starts = to_byte_buffer(per_word.take(self._uses))
        return data, starts[self._text_firsts]


def find_common_boundaries(
    a: TokenizedWords, b: TokenizedWords
) -> tuple[np.ndarray, np.ndarray]:
    """Return the token boundaries shared by both sides, as group offsets into each side's ids."""
    a_boundaries, b_boundaries = [0], [0]
    num_words = len(a.firsts) - 1
    for start in range(0, num_words, WORDS_PER_BLOCK):
        block_bounds = [start, min(start + WORDS_PER_BLOCK, num_words)]
        a_index, b_index = (
            _index_by_end_offset(side.ends, *side.firsts[block_bounds])
            for side in (a, b)
        )
        common_ends = sorted(a_index.keys() & b_index.keys())
        a_boundaries += map(a_index.get, common_ends)
        b_boundaries += map(b_index.get, common_ends)
    return np.array(a_boundaries), np.array(b_boundaries)


def _index_by_end_offset(ends: np.ndarray, start: int, stop: int) -> dict[int, int]:
    return dict(zip(ends[start:stop].tolist(), count(int(start) + 1)))


def _build_tokenized_words(encoded_words: pa.Array, decode: DecodeFn) -> TokenizedWords:
    data, offsets = to_byte_buffer(encoded_words)
    return TokenizedWords(
        data.view(TOKEN_ID_DTYPE),
        decode(data.view(TOKEN_ID_DTYPE))[1][1:],
        offsets // TOKEN_ID_DTYPE.itemsize,
    )


def _check_round_trip(
    words: pa.Array, encoded_words: pa.Array, decode: DecodeFn
) -> np.ndarray:
    """Return a mask of the words whose tokens decode back to the original bytes."""
    data, offsets = to_byte_buffer(encoded_words)
    decoded, starts = decode(data.view(TOKEN_ID_DTYPE))
    matches = pc.equal(
        from_byte_buffer(decoded, starts[offsets // TOKEN_ID_DTYPE.itemsize]), words
    )
    return matches.to_numpy(zero_copy_only=False)


def _get_piece_bytes(model: SentencePieceProcessor) -> list[bytes]:
    """Return the bytes for each token id. Byte-fallback pieces have the form ``<0xHH>``."""
    ids = list(range(model.get_piece_size()))
    return [
        (
            bytes.fromhex(piece[3:5])
            if is_byte
            else piece.replace(PIECE_SPACE, " ").encode()
        )
        for piece, is_byte in zip(
            model.id_to_piece(ids), model.is_byte(ids), strict=True
        )
    ]
