"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven 2016).

After a random rotation, the coordinates are split into blocks, each with its own random unit codewords. A filter's
direction concatenates one codeword from every block, and a vector passes the filter if its cosine similarity to that
direction exceeds a threshold. The similarity is a sum over the blocks, so a vector's filters can be enumerated
without scanning the millions of others.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quoteloom.llm.tasks import concat_ranges

_CALIBRATION_VECTORS = 512
_VECTORS_PER_BATCH = 128


@dataclass(frozen=True)
class CapFilters:
    """A family of `words ** blocks` filters, of which a vector passes `filters_per_vector` on average.

    More filters reduce random collisions, and more filters per vector improve recall. In 64 dimensions, the defaults
    match 99% of pairs with a cosine similarity of 0.93 and under 0.1% of unrelated pairs.
    """

    blocks: int = 2
    words: int = 4096
    filters_per_vector: int = 128
    seed: int = 0


class ProductCode:
    """A filter family instantiated for vectors of dimension `length`."""

    def __init__(self, family: CapFilters, length: int):
        rng = np.random.default_rng([family.seed, length])
        # Embed low-dimensional vectors in a larger space so each block can hold many distinct codewords.
        self._width = max(-(-length // family.blocks), 16)
        self.rotation = np.linalg.qr(
            rng.standard_normal((self._width * family.blocks, length))
        )[0].T
        codewords = rng.standard_normal((family.blocks, self._width, family.words))
        self.words = (
            codewords
            / np.linalg.norm(codewords, axis=1, keepdims=True)
            / np.sqrt(family.blocks)
        )
        samples = rng.standard_normal((_CALIBRATION_VECTORS, length))
        self.threshold = self._calibrate(
            samples / np.linalg.norm(samples, axis=1, keepdims=True), family
        )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of matching filter ids, sorted within each vector, and the count per vector."""
        filters, counts = [], []
        for start in range(0, len(unit_vectors), _VECTORS_PER_BATCH):
            batch = unit_vectors[start : start + _VECTORS_PER_BATCH]
            vector_indices, filter_ids, _ = _list_decode(
                self._block_scores(batch), self.threshold
            )
            filters.append(filter_ids[np.lexsort((filter_ids, vector_indices))])
            counts.append(np.bincount(vector_indices, minlength=len(batch)))
        return np.concatenate(filters), np.concatenate(counts)

    def _block_scores(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each codeword's contribution to the cosine similarity, with shape (block, vector, codeword)."""
        return (unit_vectors @ self.rotation).reshape(
            len(unit_vectors), -1, self._width
        ).transpose(1, 0, 2) @ self.words

    def _calibrate(self, unit_vectors: np.ndarray, family: CapFilters) -> float:
        """Find the threshold at which random vectors pass `family.filters_per_vector` filters on average."""
        scores = self._block_scores(unit_vectors)
        target_count = len(unit_vectors) * min(
            family.filters_per_vector, family.words**family.blocks
        )
        threshold = scores.max(axis=2).sum(axis=0).mean()
        while len(cosines := _list_decode(scores, threshold)[2]) < target_count:
            threshold -= scores.std() / 4
        return float(np.partition(cosines, -target_count)[-target_count])


def _list_decode(
    scores: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the vector index, filter id and cosine similarity of each codeword combination that reaches `threshold`.

    Combinations are extended block by block, pruning any that cannot reach the threshold even with the best remaining
    codewords. Every surviving prefix yields a result, so the work scales with the output size.
    """
    _, num_vectors, num_codewords = scores.shape
    max_scores = scores.max(axis=2)
    slack = max_scores.sum(axis=0) - threshold
    vector_indices = np.flatnonzero(slack >= 0)
    filter_ids = np.zeros(len(vector_indices), np.int64)
    remaining_slack = slack[vector_indices]
    for block_scores, block_max in zip(scores, max_scores):
        candidate_vectors, candidate_codewords = np.nonzero(
            block_scores >= (block_max - slack)[:, None]
        )
        score_gaps = (
            block_max[candidate_vectors]
            - block_scores[candidate_vectors, candidate_codewords]
        )
        # Complex numbers sort by real part first, so they act as a composite (vector, gap) key for one binary search.
        order = np.argsort(keys := candidate_vectors + 1j * score_gaps)
        starts = np.searchsorted(candidate_vectors, vector_indices)
        counts = (
            np.searchsorted(
                keys[order], vector_indices + 1j * remaining_slack, side="right"
            )
            - starts
        )
        selected = order[concat_ranges(starts, counts)]
        vector_indices = np.repeat(vector_indices, counts)
        remaining_slack = np.repeat(remaining_slack, counts) - score_gaps[selected]
        filter_ids = (
            np.repeat(filter_ids, counts) * num_codewords
            + candidate_codewords[selected]
        )
    return vector_indices, filter_ids, threshold + remaining_slack
