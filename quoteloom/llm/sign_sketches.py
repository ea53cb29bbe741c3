"""Sign sketches (Charikar 2002): 32-byte signatures that estimate cosine similarity for vectors of any dimension.

Each bit records which side of a random hyperplane a vector lies on. Two vectors at angle `a` differ in each bit
with probability `a / pi`, so the Hamming distance between their sketches follows a known binomial distribution.
"""

from __future__ import annotations

import math

import numpy as np

SKETCH_BYTES = 32
MISS_RATE = 1e-6

_BITS = 8 * SKETCH_BYTES


def compute_sign_sketches(unit_vectors: np.ndarray, seed: int) -> np.ndarray:
    """Return one sketch of `SKETCH_BYTES` bytes per vector."""
    planes = np.random.default_rng(
        [seed, unit_vectors.shape[1], _BITS]
    ).standard_normal((unit_vectors.shape[1], _BITS))
    return np.packbits(unit_vectors @ planes > 0, axis=1)


def max_hamming_distance(min_cosine: float) -> int:
    """Return the Hamming distance that a pair at `min_cosine` exceeds with probability below `MISS_RATE`."""
    p_flip = math.acos(min_cosine) / math.pi
    pmf = [
        math.comb(_BITS, bits) * p_flip**bits * (1 - p_flip) ** (_BITS - bits)
        for bits in range(_BITS + 1)
    ]
    return int(np.searchsorted(np.cumsum(pmf), 1 - MISS_RATE))


def has_close_match(
    sketches: np.ndarray, sides: np.ndarray, offsets: np.ndarray, max_bits: int
) -> np.ndarray:
    """Return whether each sketch is within `max_bits` of one in the same group with a different `sides` value.

    Groups are delimited by `offsets`. Each sketch scans its group cyclically and stops at the first match, so a
    large cluster of near-duplicates needs few iterations.
    """
    words = sketches.reshape(-1, SKETCH_BYTES).view(np.uint64)
    sizes = np.diff(offsets)
    group_start = np.repeat(offsets[:-1], sizes)
    group_size = np.repeat(sizes, sizes)
    matched = np.zeros(len(words), bool)
    pending = np.arange(len(words))
    step = 1
    while len(pending := pending[~matched[pending] & (group_size[pending] > step)]):
        candidates = (
            group_start[pending]
            + (pending - group_start[pending] + step) % group_size[pending]
        )
        is_close = (
            np.bitwise_count(words[pending] ^ words[candidates]).sum(axis=1) <= max_bits
        )
        matched[pending] = is_close & (sides[pending] != sides[candidates])
        step += 1
    return matched
