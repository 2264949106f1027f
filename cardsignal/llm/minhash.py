"""Compute word shingles and MinHash signatures for batches of texts."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import col, substring, xxhash64

from cardsignal.llm.batches import (
    hash_ngrams,
    hash_words,
    sizes_to_offsets,
    runs,
    split_words,
)

# Number of shingles to run through all hash functions at a time, sized to fit in the CPU cache.
SHINGLE_CACHE_SIZE = 32_768

# MinHash values are only compared for equality, so 16 bits are enough.
MINHASH_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH banding parameters for near-duplicate detection.

    Two documents are near duplicates if the Jaccard similarity of their shingle sets is at least
    ``percent / 100``. With the defaults, the probability that a pair shares no band is 1 in 750,000
    at the threshold and 1 in 400 million at 80% similarity.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 50
    band_rows: int = 5
    seed: int = 0

    @property
    def hashes(self) -> int:
        """The number of hash values in a signature."""
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> int:
        """The minimum number of matching MinHash values for a pair to be verified exactly.

        This is five standard deviations below the expected count at the similarity threshold.
        """
        threshold = self.percent / 100
        return math.floor(
            self.hashes * threshold
            - 5 * math.sqrt(self.hashes * threshold * (1 - threshold))
        )

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than ``shingle_words`` produces one shingle, or none if it has no words.
        """
        words, word_counts = split_words(pc.ascii_lower(texts))
        # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
        padding = self.shingle_words - 1
        starts = sizes_to_offsets(word_counts + padding)
        padded_hashes = np.zeros(starts[-1], np.uint64)
        shifts = np.repeat(np.arange(len(word_counts)) * padding, word_counts)
        padded_hashes[np.arange(len(words)) + shifts] = hash_words(words)
        shingles = hash_ngrams(padded_hashes, self.shingle_words)
        stops = starts[:-1] + np.maximum(word_counts - padding, word_counts > 0)
        return [
            _sorted_unique(shingles[start:stop])
            for start, stop in zip(starts, stops, strict=False)
        ]

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Compute the MinHash signature of each non-empty set using universal multiply-shift hashing."""
        multipliers = np.random.default_rng(self.seed).integers(
            1 << 64, size=self.hashes, dtype=np.uint64
        ) | np.uint64(1)
        offsets = sizes_to_offsets(list(map(len, shingle_sets)))
        minhashes = np.empty((self.hashes, len(shingle_sets)), np.uint64)
        for start, stop in runs(offsets[:-1] // SHINGLE_CACHE_SIZE):
            shingles = np.concatenate(shingle_sets[start:stop])
            local_offsets = offsets[start:stop] - offsets[start]
            products = np.empty_like(shingles)
            for multiplier, row in zip(
                multipliers, minhashes[:, start:stop], strict=True
            ):
                np.minimum.reduceat(
                    np.multiply(shingles, multiplier, products), local_offsets, out=row
                )
        return (np.ascontiguousarray(minhashes.T) >> np.uint64(24)).astype(
            MINHASH_DTYPE
        )

    def band_key(self, signature_col: str, band_col: str) -> Column:
        """Compute a 64-bit LSH band key from a packed signature column and a band index column."""
        band_bytes = self.band_rows * MINHASH_DTYPE.itemsize
        return xxhash64(
            band_col,
            substring(signature_col, col(band_col) * band_bytes + 1, band_bytes),
        )

    def look_close(
        self, signature: np.ndarray, other_signatures: np.ndarray, start_band: int
    ) -> np.ndarray:
        """Flag signatures that meet ``least_agreement`` and share no band before ``start_band``."""
        matches = other_signatures == signature
        is_candidate = matches.sum(axis=1, dtype=np.uint16) >= self.least_agreement
        if start_band and is_candidate.any():
            earlier_matches = matches[is_candidate, : start_band * self.band_rows]
            is_candidate[is_candidate] = (
                ~earlier_matches.reshape(len(earlier_matches), start_band, -1)
                .all(axis=2)
                .any(axis=1)
            )
        return is_candidate

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether two non-empty shingle sets meet the Jaccard similarity threshold."""
        union_size = len(_sorted_unique(np.concatenate([left, right])))
        return 100 * (len(left) + len(right) - union_size) >= self.percent * union_size


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_first[1:])
    return sorted_values[is_first]
