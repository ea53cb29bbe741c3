"""A size-bounded cache of token ids per pre-token, since most words in a corpus are repeats."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pyarrow as pa
import pyarrow.compute as pc

ID_LIST_TYPE = pa.list_(pa.int32())


class PreTokenCache:
    """Cache that calls `encode` only on misses and evicts the newest half of its entries when it exceeds `max_bytes`.

    Frequent pre-tokens appear early, so evicted entries are mostly rare. Eviction affects speed but not the ids.
    """

    def __init__(
        self,
        encode: Callable[[list[bytes]], Iterable[list[int]]],
        max_bytes: int = 64 << 20,
    ):
        self._encode, self._max_bytes = encode, max_bytes
        self._pieces = pa.array([], pa.large_binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def ids_of(self, pre_tokens: pa.Array) -> pa.Array:
        """Return the token ids for each of `pre_tokens`, which must be distinct `large_binary` values."""
        if not len(pre_tokens):
            return self._ids[:0]
        input_indices = pc.index_in(self._pieces, pre_tokens)
        cache_indices = pc.inverse_permutation(
            input_indices, max_index=len(pre_tokens) - 1
        )
        misses = pre_tokens.filter(cache_indices.is_null())
        new_indices = pa.arange(
            len(self._pieces), len(self._pieces) + len(misses)
        ).cast(cache_indices.type)
        self._ids = pa.concat_arrays(
            [self._ids, pa.array(self._encode(misses.to_pylist()), ID_LIST_TYPE)]
        )
        self._pieces = pa.concat_arrays([self._pieces, misses])
        token_ids = self._ids.take(
            pc.replace_with_mask(cache_indices, cache_indices.is_null(), new_indices)
        )
        while (
            len(self._pieces)
            and self._pieces.nbytes + self._ids.nbytes > self._max_bytes
        ):
            half = len(self._pieces) // 2
            self._pieces, self._ids = self._pieces[:half], self._ids[:half]
        return token_ids
