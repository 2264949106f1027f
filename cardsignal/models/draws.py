"""Seeded row and feature sampling.

The samples match those of MLlib's tree learners, so a seed gives the same model in MLlib and in
``boosting``.
"""

import math
import struct
import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

UINT64_MASK = 2**64 - 1

# Long sequences are generated in vectorized lanes of this many values each.
LANE_LENGTH = 64

# Sampling fractions up to this value use gap sampling, which draws the gaps between sampled rows.
GAP_SAMPLING_MAX_FRACTION = 0.4
MIN_UNIFORM = 5e-11


def draw_uniforms(seed: int, count: int) -> np.ndarray:
    """Return the first ``count`` uniform random values in [0, 1) for a seed."""
    states = _generate_states(seed, 2 * count)
    return ((states[::2] & (2**26 - 1)) << 27 | states[1::2] & (2**27 - 1)) / 2.0**53


def generate_child_seeds(seed: int) -> Iterator[int]:
    """Yield an infinite sequence of derived seeds, one per node or partition."""
    state = seed ^ 0x5DEECE66D
    while True:
        words = []
        for _ in range(2):
            state = (state * 0x5DEECE66D + 11) % 2**48
            words.append(_to_int32(state >> 16))
        yield (words[0] << 32) + words[1]


def sample_features(seed: int, num_features: int, sample_size: int) -> np.ndarray:
    """Return a reservoir sample of feature slots. The sample order breaks ties between splits."""
    reservoir = list(range(sample_size))
    for slot, uniform in enumerate(
        draw_uniforms(seed, num_features - sample_size).tolist(), start=sample_size
    ):
        if (index := int(uniform * (slot + 1))) < sample_size:
            reservoir[index] = slot
    return np.array(reservoir)


def sample_threshold_rows(
    seed: int, partition_sizes: dict[int, int], fraction: float
) -> dict[int, np.ndarray]:
    """Return, per partition, the positions of the rows sampled to compute split thresholds."""
    seeds = list(
        islice(
            generate_child_seeds(_to_int32(int(_generate_states(seed, 1)[0]))),
            max(partition_sizes) + 1,
        )
    )
    return {
        partition: _sample_positions(seeds[partition], size, fraction)
        for partition, size in partition_sizes.items()
    }


def _sample_positions(seed: int, num_rows: int, fraction: float) -> np.ndarray:
    if fraction > GAP_SAMPLING_MAX_FRACTION:
        return np.flatnonzero(draw_uniforms(seed, num_rows) <= fraction)
    positions = np.zeros(math.ceil(num_rows * fraction), np.int64)
    while positions[-1] < num_rows:
        uniforms = draw_uniforms(seed, 2 * len(positions)).clip(min=MIN_UNIFORM)
        positions = (
            np.cumsum((np.log(uniforms) / math.log1p(-fraction)).astype(np.int64) + 1)
            - 1
        )
    return positions[positions < num_rows]


def _to_int32(number: int) -> int:
    return (number + 2**31) % 2**32 - 2**31


def _rotate_left(number: int, shift: int) -> int:
    return sum(divmod(number % 2**32 << shift, 2**32))


def _murmur_hash(data: bytes, digest: int) -> int:
    for (word,) in struct.iter_unpack("<I", data):
        digest ^= _rotate_left(word * 0xCC9E2D51, 15) * 0x1B873593
        digest = (_rotate_left(digest, 13) * 5 + 0xE6546B64) % 2**32
    digest ^= len(data)
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        digest = (digest ^ (digest >> shift)) * multiplier % 2**32
    return digest


def _run_xorshift(state: int | np.ndarray, steps: int) -> np.ndarray:
    states = []
    for _ in range(steps):
        state = state ^ ((state << 21) & UINT64_MASK)
        state ^= state >> 35
        state ^= (state << 4) & UINT64_MASK
        states.append(state)
    return np.array(states, np.uint64)


# Xorshift is linear, so advancing each single-bit state by one lane gives a jump matrix for any state.
BIT_MASKS = np.uint64(1) << np.arange(64, dtype=np.uint64)
LANE_JUMP_MATRIX = _run_xorshift(BIT_MASKS, LANE_LENGTH)[-1]


def _jump_ahead(states: np.ndarray, jump_matrix: np.ndarray) -> np.ndarray:
    return np.bitwise_xor.reduce(
        np.where(states[:, None] & BIT_MASKS, jump_matrix, np.uint64(0)), axis=1
    )


def _generate_states(seed: int, count: int) -> np.ndarray:
    seed_bytes = (seed & UINT64_MASK).to_bytes(8)
    low_bits = _murmur_hash(seed_bytes, 0x3C074A61)
    initial_state = _murmur_hash(seed_bytes, low_bits) << 32 | low_bits
    if count <= 32 * LANE_LENGTH:
        return _run_xorshift(initial_state, count)
    lane_states = np.array([initial_state], np.uint64)
    jump_matrix = LANE_JUMP_MATRIX
    num_lanes = math.ceil(count / LANE_LENGTH)
    while len(lane_states) < num_lanes:
        lane_states = np.append(
            lane_states,
            _jump_ahead(lane_states[: num_lanes - len(lane_states)], jump_matrix),
        )
        jump_matrix = _jump_ahead(jump_matrix, jump_matrix)
    return _run_xorshift(lane_states, LANE_LENGTH).T.ravel()[:count]
