"""Locality-sensitive hashing with p-stable projections (Datar et al. 2004) and multi-probe search (Lv et al. 2007)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from quoteloom.llm.tasks import concat_ranges

_PROBE_OFFSETS = np.array([0, -1, 1])
_QUERIES_PER_BATCH = 256
_WIDTH_TRIALS = 10


@dataclass(frozen=True)
class PStableLsh:
    """Multi-probe LSH in which each of the `tables` quantizes Gaussian random projections into slots of `width`.

    A bucket combines one slot from each projection of a table. A query probes `probes` buckets per table.
    """

    width: float = 1.0
    tables: int = 16
    projections: int = 12
    probes: int = 32
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table, with shape (vector, table)."""
        slots, _, multipliers = self._slots(vectors)
        return (slots * multipliers).sum(axis=2) + np.arange(self.tables)

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the bucket ids to probe, lowest cost first, with shape (query, table, probe).

        A probe may shift any projection by one slot in either direction. Its cost is the sum of squared distances
        to the slot boundaries crossed, and a higher cost means a lower chance of finding a neighbour. Because the
        cost is additive, pruning to the best `probes` after each projection still gives the exact result.
        """
        slots, fractions, multipliers = self._slots(queries)
        buckets = ((slots * multipliers).sum(axis=2) + np.arange(self.tables))[
            ..., None
        ]
        costs = np.zeros(buckets.shape)
        for i in range(self.projections):
            lower_distance = fractions[..., i, None]
            costs = np.concatenate(
                [costs, costs + lower_distance**2, costs + (1 - lower_distance) ** 2],
                axis=2,
            )
            buckets = np.concatenate(
                [
                    buckets + offset * multipliers[:, i, None]
                    for offset in _PROBE_OFFSETS
                ],
                axis=2,
            )
            best = np.argsort(costs, axis=2, kind="stable")[..., : self.probes]
            costs, buckets = np.take_along_axis(costs, best, 2), np.take_along_axis(
                buckets, best, 2
            )
        return buckets

    def candidates(
        self, queries: np.ndarray, vectors: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Index `vectors` and yield, per query, the sorted unique indices of the vectors in its probed buckets."""
        buckets = self.buckets(vectors).ravel()
        order = np.argsort(buckets)
        buckets, vector_indices = buckets[order], order // self.tables
        for batch_start in range(0, len(queries), _QUERIES_PER_BATCH):
            for probed in self.probe_sequences(
                queries[batch_start : batch_start + _QUERIES_PER_BATCH]
            ):
                starts, stops = (
                    np.searchsorted(buckets, probed.ravel(), side)
                    for side in ("left", "right")
                )
                is_candidate = np.zeros(len(vectors), bool)
                is_candidate[vector_indices[concat_ranges(starts, stops - starts)]] = (
                    True
                )
                yield np.flatnonzero(is_candidate)

    def fitted(
        self, queries: np.ndarray, neighbours: np.ndarray, target_recall: float
    ) -> PStableLsh:
        """Return a copy with the smallest `width` at which `queries` reach `target_recall` on their `neighbours`.

        `neighbours` has shape (query, neighbour, dimension).
        """
        max_distance = (
            np.linalg.norm(neighbours - queries[:, None], axis=2).max(initial=0)
            or self.width
        )
        low, high = max_distance / 64, max_distance * 16
        for _ in range(_WIDTH_TRIALS):
            trial = replace(self, width=float(np.sqrt(low) * np.sqrt(high)))
            targets = trial.buckets(neighbours.reshape(-1, queries.shape[1])).reshape(
                len(queries), -1, self.tables, 1
            )
            recall = (
                (targets == trial.probe_sequences(queries)[:, None])
                .any(axis=(2, 3))
                .mean()
            )
            low, high = (
                (low, trial.width) if recall >= target_recall else (trial.width, high)
            )
        return replace(self, width=float(high))

    def _slots(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the slot and fractional position per (vector, table, projection), and the bucket id multipliers."""
        rng = np.random.default_rng(self.seed)
        shape = (self.tables, self.projections)
        multipliers = rng.integers(1 << 62, size=shape)
        shifts = rng.random(shape)
        projection_matrix = rng.standard_normal(
            (vectors.shape[1], self.tables * self.projections)
        )
        positions = (vectors @ projection_matrix).reshape(
            -1, *shape
        ) / self.width + shifts
        slots = np.floor(positions)
        return (
            slots.clip(-(2.0**62), 2.0**62).astype(np.int64),
            positions - slots,
            multipliers,
        )
