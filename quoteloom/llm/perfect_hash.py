"""Minimal perfect hashing of a vocabulary using hash and displace (Belazzougui, Botelho and Dietzfelbinger 2009)."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
import xxhash

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_UINT64_MASK = (1 << 64) - 1


def find_displacements(keys: Sequence[bytes]) -> np.ndarray:
    """Build the displacement table that `lookup_slots` uses to map `n` distinct keys to unique slots 0 to `n - 1`.

    Keys are hashed into buckets, which are processed largest first. Each bucket tries displacements until all its
    keys map to free slots. A single-key bucket stores a free slot directly, encoded as a negative number.
    """
    size = len(keys)
    hashes = _hash_keys(keys).tolist()
    if not size or len(set(hashes)) < size:
        raise ValueError("a perfect hash needs at least one key, and no key twice")
    buckets: dict[int, list[int]] = {}
    for key_hash in hashes:
        buckets.setdefault(key_hash % size, []).append(key_hash)
    displacements = np.zeros(size, np.int32)
    free_slots = set(range(size))
    for bucket, bucket_hashes in sorted(
        buckets.items(), key=lambda item: -len(item[1])
    ):
        if len(bucket_hashes) == 1:
            displacements[bucket] = ~free_slots.pop()
            continue
        for displacement in count():
            slots = {
                _compute_slot(key_hash, displacement, size)
                for key_hash in bucket_hashes
            }
            if len(slots) == len(bucket_hashes) and slots <= free_slots:
                displacements[bucket] = displacement
                free_slots -= slots
                break
    return displacements


def lookup_slots(keys: Sequence[bytes], displacements: np.ndarray) -> np.ndarray:
    """Return the slot of each key. Out-of-vocabulary keys also map to a slot, so callers must verify the match."""
    size = len(displacements)
    hashes = _hash_keys(keys)
    entries = displacements[hashes % size]
    return np.where(
        entries < 0,
        ~entries,
        _compute_slot(hashes, entries.astype(np.uint64), size).astype(np.int32),
    )


def _hash_keys(keys: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64, len(keys))


def _compute_slot(key_hash, displacement, size: int):
    """Map a hash and displacement to a slot, with identical results for Python ints and uint64 arrays."""
    return (
        (((key_hash ^ displacement) * _HASH_MULTIPLIER) & _UINT64_MASK) >> 32
    ) % size
