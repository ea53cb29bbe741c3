"""Byte-level BPE (Sennrich et al. 2016; Radford et al. 2019) as column functions.

Text is split into pre-tokens by a regex. Those already in the vocabulary are looked up with a minimal perfect hash.
The rest are encoded by merging their bytes, using a linked list and a min-heap of candidate merges.
No shuffle is needed, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession

from quoteloom.llm.frames import text_bytes
from quoteloom.llm.perfect_hash import find_displacements, lookup_slots
from quoteloom.llm.piece_memo import PreTokenCache
from quoteloom.llm.pre_tokens import SPLIT_PATTERN, make_splitter
from quoteloom.llm.tasks import (
    lengths_to_offsets,
    unflatten_binary,
    flatten_binary,
    get_list_offsets,
    cache_per_worker,
    make_text_udf,
)
from quoteloom.sources import files


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = (
        line.split()
        for line in files.read_text(spark, path).splitlines()
        if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class ByteBpe:
    """Byte-level BPE tokenizer. `ranks` must contain all 256 single bytes, and a token's rank is also its ID.

    There are no special tokens. Null text is treated as empty and produces no IDs, and text is never truncated.
    Ties between equally ranked merges are broken leftmost first. Rows are processed independently, so
    duplicate rows, extra columns and empty tables need no special handling.
    """

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for every single byte"
            )
        # Validate the pattern on the driver so that it fails fast instead of in every task.
        make_splitter(pattern)
        self._codec = cache_per_worker(
            spark, Codec, dict(ranks), find_displacements(list(ranks)), pattern
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token IDs."""
        return self._apply(Codec.encode, "array<int>", text_bytes(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token IDs to bytes. Returns null if the array is null or contains a null or unknown ID."""
        return self._apply(Codec.decode, "binary", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python UDF call, returning a struct of `ids` and `decoded` bytes."""
        return self._apply(
            Codec.round_trip, "ids array<int>, decoded binary", text_bytes(text)
        )

    def _apply(
        self,
        method: Callable[[Codec, pa.Array], pa.Array],
        result_type: str,
        input_col: Column | str,
    ) -> Column:
        get_codec = self._codec

        def process_batch(batch: pa.Array) -> pa.Array:
            return method(get_codec(), batch)

        return make_text_udf(process_batch, result_type)(input_col)


class Codec:
    """Worker-side encoder and decoder for Arrow batches. Each distinct pre-token is encoded once per batch."""

    def __init__(
        self, ranks: dict[bytes, int], displacements: np.ndarray, pattern: str
    ):
        self._split = make_splitter(pattern)
        self._displacements = displacements
        tokens = pa.array(list(ranks), pa.large_binary())
        ids = pa.array(ranks.values(), pa.int32())
        slot_order = np.argsort(lookup_slots(list(ranks), displacements))
        self._slot_tokens = tokens.take(slot_order)
        self._slot_ids = pa.ListArray.from_arrays(
            np.arange(len(ranks) + 1), ids.take(slot_order)
        )
        self._id_tokens = tokens.take(
            pc.inverse_permutation(ids, max_index=max(ranks.values()))
        )
        self._merged = PreTokenCache(
            lambda pre_tokens: (
                merge_bytes(pre_token, ranks) for pre_token in pre_tokens
            )
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each UTF-8 text as a list of token IDs."""
        pre_tokens, text_offsets = self._split(texts)
        pre_tokens = pre_tokens.dictionary_encode()
        ids = self._resolve(pre_tokens.dictionary).take(pre_tokens.indices)
        return pa.ListArray.from_arrays(
            get_list_offsets(ids)[text_offsets], ids.flatten()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to bytes, or to null if the list is null or contains an invalid ID."""
        ids = id_lists.flatten()
        list_offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._id_tokens)))
        tokens = self._id_tokens.take(pc.if_else(in_range, ids, None))
        unknown_counts = np.diff(
            np.searchsorted(
                pc.indices_nonzero(tokens.is_null()).to_numpy(), list_offsets
            )
        )
        data, token_offsets = flatten_binary(tokens)
        is_decodable = pc.and_(id_lists.is_valid(), pa.array(unknown_counts == 0))
        return pc.if_else(
            is_decodable, unflatten_binary(data, token_offsets[list_offsets]), None
        ).cast(pa.binary())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return a struct of each text's token `ids` and the bytes `decoded` from them."""
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])

    def _resolve(self, pre_tokens: pa.Array) -> pa.Array:
        """Encode distinct pre-tokens by perfect hash lookup, falling back to BPE merging."""
        slots = lookup_slots(
            pre_tokens.to_numpy(zero_copy_only=False), self._displacements
        )
        in_vocab = pc.equal(self._slot_tokens.take(slots), pre_tokens).to_numpy(
            zero_copy_only=False
        )
        combined_ids = pa.concat_arrays(
            [
                self._slot_ids.take(slots[in_vocab]),
                self._merged.ids_of(pre_tokens.filter(~in_vocab)),
            ]
        )
        return combined_ids.take(
            np.where(
                in_vocab, np.cumsum(in_vocab), in_vocab.sum() + np.cumsum(~in_vocab)
            )
            - 1
        )


def merge_bytes(pre_token: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair until no merges remain, and return the resulting token IDs.

    Each segment is identified by its start offset. Heap entries are (rank, start, middle, end), and are skipped
    as stale once either segment has changed. Runs in O(n log n) steps even for a very long pre-token.
    """
    size, get_rank = len(pre_token), ranks.get
    next_offset = list(range(1, size + 1))
    prev_offset = list(range(-1, size))
    heap = [
        (rank, i, i + 1, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(pre_token[i : i + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, middle, end = heappop(heap)
        if next_offset[start] != middle or next_offset[middle] != end:
            continue
        next_offset[start], next_offset[middle], prev_offset[end] = end, -1, start
        if (
            start
            and (rank := get_rank(pre_token[prev_offset[start] : end])) is not None
        ):
            heappush(heap, (rank, prev_offset[start], start, end))
        if (
            end < size
            and (rank := get_rank(pre_token[start : next_offset[end]])) is not None
        ):
            heappush(heap, (rank, start, end, next_offset[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pre_token[start : next_offset[start]]])
        start = next_offset[start]
    return ids
