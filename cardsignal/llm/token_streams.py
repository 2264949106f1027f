"""A concatenated token stream and suffix array for the pages in one shard of a host."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from cardsignal.llm.batches import (
    hash_ngrams,
    hash_words,
    sizes_to_offsets,
    to_byte_buffer,
    split_words,
)
from cardsignal.llm.html_blocks import FURNITURE

# Tokens per passage; must be a power of 2. Longer repeats are matched as chains of passages.
PASSAGE_LENGTH = 8

# Sentinel inserted three times before and after each block, so a two-word block fills a passage.
# The page parser treats it as whitespace, so it cannot collide with a word.
BLOCK_BOUNDARY = "\x1f"
BOUNDARY_TOKENS = 3


def pack_page(
    blocks: list[tuple[int, str]], compressor: zstandard.ZstdCompressor
) -> dict[str, bytes]:
    """Serialize and compress a page for shuffling. The trailing boundary counts as a block."""
    separator = f" {BLOCK_BOUNDARY}" * BOUNDARY_TOKENS + " "
    stream = separator.join(["", *(text for _, text in blocks), ""])
    zones = bytes([*(zone for zone, _ in blocks), FURNITURE])
    return {"stream": compressor.compress(stream.encode()), "zones": zones}


def build_suffix_array(tokens: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Build a suffix array sorted on the first ``depth`` tokens, using prefix doubling.

    Also returns a rank for each suffix in that order. Equal ranks mark the intervals of the array
    whose common prefix has at least ``depth`` tokens.
    """
    ranks, span = tokens.astype(np.int64) + 1, 1
    while True:
        keys = ranks << 32
        keys[:-span] |= ranks[span:]
        suffixes = np.argsort(keys)
        sorted_ranks = np.cumsum(np.diff(keys[suffixes], prepend=0) != 0)
        if (span := 2 * span) >= depth:
            return suffixes, sorted_ranks
        ranks[suffixes] = sorted_ranks


@dataclass
class TokenStream:
    """The concatenated tokens of a set of packed pages."""

    tokens: pa.DictionaryArray
    counts: np.ndarray
    zones: np.ndarray
    page_numbers: np.ndarray

    @classmethod
    def of(cls, pages: pa.Table) -> "TokenStream":
        """Unpack rows of ``page_id``, ``stream`` and ``zones``. Rows sharing an id are one page."""
        decompress = zstandard.ZstdDecompressor().decompress
        streams = pa.array(
            map(decompress, pages["stream"].to_pylist()), pa.large_string()
        )
        page_ids = (
            pages["page_id"].combine_chunks().dictionary_encode(null_encoding="encode")
        )
        zones = to_byte_buffer(pages["zones"].combine_chunks())[0]
        return cls(*split_words(streams), zones, page_ids.indices.to_numpy())

    @cached_property
    def row(self) -> np.ndarray:
        """The source row index of each token."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def is_word(self) -> np.ndarray:
        """A mask of the tokens that are words rather than block boundaries."""
        return (
            self.tokens.indices.to_numpy()
            != self.tokens.dictionary.index(BLOCK_BOUNDARY).as_py()
        )

    @cached_property
    def block(self) -> np.ndarray:
        """The block index of each token, which indexes into ``zones``."""
        return (np.cumsum(~self.is_word) - 1) // BOUNDARY_TOKENS

    @cached_property
    def passages(self) -> np.ndarray:
        """The hash of the passage starting at each token, or 0 if it crosses a page boundary."""
        hashes = hash_ngrams(hash_words(self.tokens), PASSAGE_LENGTH).view(np.int64)
        return np.where(
            self.row[: len(hashes)] == self.row[PASSAGE_LENGTH - 1 :], hashes, 0
        )

    def repeated_passages(self, min_pages: float) -> np.ndarray:
        """Return the hashes of passages that occur in at least ``min_pages`` distinct pages."""
        suffixes, ranks = build_suffix_array(
            self.tokens.indices.to_numpy(), PASSAGE_LENGTH
        )
        is_candidate = (np.bincount(ranks)[ranks] >= min_pages) & (
            suffixes < len(self.passages)
        )
        suffixes = suffixes[is_candidate]
        ranks = ranks[is_candidate]
        hashes = self.passages[
            suffixes[self._count_pages(ranks, suffixes)[ranks] >= min_pages]
        ]
        return np.unique(hashes[hashes != 0])

    def pages_with(self, passages: np.ndarray) -> np.ndarray:
        """Count the distinct pages containing each passage. ``passages`` must be unique."""
        starts, passage_indices = self._find(passages)
        return self._count_pages(passage_indices, starts, len(passages))

    def covered_by(self, passages: np.ndarray) -> np.ndarray:
        """Return a mask of the word tokens covered by any of the passages."""
        starts, _ = self._find(passages)
        coverage_deltas = np.zeros(len(self.row) + 1, np.int32)
        coverage_deltas[starts] += 1
        coverage_deltas[starts + PASSAGE_LENGTH] -= 1
        return (np.cumsum(coverage_deltas[:-1]) > 0) & self.is_word

    def per_row(self, mask: np.ndarray) -> np.ndarray:
        """Count the tokens selected by ``mask`` in each row."""
        return np.add.reduceat(mask, sizes_to_offsets(self.counts)[:-1], dtype=np.int64)

    def texts(self, mask: np.ndarray) -> pa.Array:
        """Return each row's tokens selected by ``mask``, joined with spaces."""
        words = self.tokens.filter(mask).dictionary_decode().cast(pa.string())
        offsets = sizes_to_offsets(self.per_row(mask)).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(offsets, words), " ")

    def _find(self, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        passage_indices = (
            pc.index_in(self.passages, pa.array(passages)).fill_null(-1).to_numpy()
        )
        starts = np.flatnonzero(passage_indices >= 0)
        return starts, passage_indices[starts]

    def _count_pages(
        self, group_ids: np.ndarray, starts: np.ndarray, num_groups: int = 0
    ) -> np.ndarray:
        pairs = np.unique(
            group_ids.astype(np.int64) << 32 | self.page_numbers[self.row[starts]]
        )
        return np.bincount(pairs >> 32, minlength=num_groups)
