"""Near-duplicate text detection with SimHash (Charikar 2002) and pigeonhole blocking (Manku et al. 2007)."""

from __future__ import annotations

from functools import partial
from itertools import combinations, islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    lower,
    lpad,
    struct,
    xxhash64,
)

from quoteloom.llm.components import (
    EDGES_PER_TASK,
    assign_component_ids,
    build_spanning_forest,
)
from quoteloom.llm.frames import pack_rows, text_bytes, unpack_rows
from quoteloom.llm.tasks import (
    get_list_offsets,
    map_batches,
    prepare_tasks,
    make_text_udf,
)
from quoteloom.llm.tiles import replicate_to_tiles, group_by_tile
from quoteloom.sources.scratch import prepare_lookup_table, materialize

HASH_SEED = 42
_SHINGLES_PER_BATCH = 65_535


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash fingerprint of the full text, as a long.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of `shingle_words` words
    is hashed with XXH64, and a bit is set if it is set in more than half of the hashes, counting repeats. A
    shorter text is treated as a single shingle. A text that is null or has no words yields 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return make_text_udf(fingerprint_batch, "long")(text_bytes(text))


def find_simhash_groups(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    key_blocks: int = 3,
) -> DataFrame:
    """Return the id, `fingerprint` (16 hex digits) and `component_id` of each row in `docs`.

    Fingerprints are linked if their Hamming distance is at most `max_distance`, and `component_id` is the smallest
    id in the connected component. Texts without words have fingerprint 0 and are linked as usual. Duplicate rows
    are preserved. Rows with a null id are linked too, but a component with only null ids has a null
    `component_id`. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    hex_digits = lower(lpad(F.hex("node"), 16, "0"))
    grouped = fingerprints.join(
        _group_fingerprints(fingerprints, max_distance, key_blocks), "node"
    )
    return grouped.select(
        col("key.id").alias(id_column), hex_digits.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
    key_blocks: int = 3,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `find_simhash_groups` group: the one with the smallest id.

    Null ids sort last. Ties on id are broken by a hash of the text.
    """
    fingerprints = _compute_fingerprints(docs, id_column, text_column, shingle_words)
    members = fingerprints.join(
        _group_fingerprints(fingerprints, max_distance, key_blocks), "node"
    )
    key_counts = members.groupBy("root", "key").agg(F.count("*").alias("repeats"))
    min_key = F.min(struct(col("key.id").isNull(), "key", "repeats"))
    canonical = prepare_lookup_table(
        key_counts.groupBy("root").agg(min_key.alias("leader")).select("root", "leader")
    )
    # Join only the affected keys back to the texts: rows to drop, and canonical rows that occur more than once.
    is_canonical = col("key") == col("leader.key")
    duplicates = members.join(canonical, "root").where(
        ~is_canonical | (col("leader.repeats") > 1)
    )
    duplicates = prepare_lookup_table(
        duplicates.select("key", is_canonical.alias("leads")).distinct()
    )

    keyed = pack_rows(docs, key=_row_key(id_column, text_column))
    deduplicated = keyed.join(
        duplicates.where("leads"), "key", "left_semi"
    ).dropDuplicates(["key"])
    unique_rows = keyed.join(duplicates, "key", "left_anti")
    return unpack_rows(
        unique_rows
        if duplicates.where("leads").isEmpty()
        else unique_rows.unionByName(deduplicated)
    )


def link_similar_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = 3,
    key_blocks: int = 3,
    slice_rows: int = 512,
) -> DataFrame:
    """Return enough edges (`node`, `other`) between distinct fingerprints (`node`) to connect all similar pairs.

    The bits are split into `max_distance + key_blocks` blocks, so a similar pair matches on at least `key_blocks`
    of them, and each such combination of blocks is a join key. The defaults give 20 keys of about 32 bits, which
    keeps random collisions rare up to a few billion texts. Increasing `key_blocks` produces more and longer keys.
    Neither `key_blocks` nor `slice_rows` affects the connected components.
    """
    join_keys = [
        xxhash64(lit(mask_index), col("node").bitwiseAND(lit(mask)))
        for mask_index, mask in enumerate(_build_key_masks(max_distance, key_blocks))
    ]
    members = fingerprints.select("node", explode(array(*join_keys)).alias("bucket"))
    tiles = group_by_tile(replicate_to_tiles(members, slice_rows), "node").select(
        col("members.node").alias("nodes")
    )
    return map_batches(
        tiles,
        partial(_verify_tiles, max_distance=max_distance),
        "node long, other long",
    )


def _compute_fingerprints(
    docs: DataFrame, id_column: str, text_column: str, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    prepare_tasks(docs.sparkSession)
    node = fingerprint(text_column, shingle_words).alias("node")
    return materialize(docs.select(_row_key(id_column, text_column).alias("key"), node))


def _row_key(id_column: str, text_column: str) -> Column:
    """Build a composite key of id and text hash, to distinguish rows with null or duplicate ids."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("digest"))


def _group_fingerprints(
    fingerprints: DataFrame, max_distance: int, key_blocks: int
) -> DataFrame:
    """Assign a `component_id` to each distinct fingerprint. Deduplicate first so exact copies add no comparisons."""
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("key.id").alias("first_id"))
    )
    edges = link_similar_fingerprints(nodes, max_distance, key_blocks)
    return prepare_lookup_table(
        assign_component_ids(nodes, edges).select("node", "root", "component_id")
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _build_key_masks(max_distance: int, key_blocks: int) -> list[int]:
    """Return a bitmask for each combination of `key_blocks` blocks, as signed longs."""
    count = max_distance + key_blocks
    if max_distance < 0 or key_blocks < 1 or count > 64:
        raise ValueError(
            "max_distance must be 0 or more, key_blocks 1 or more, and their sum at most 64"
        )
    blocks = [
        (1 << end) - (1 << start)
        for start, end in pairwise(64 * i // count for i in range(count + 1))
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _verify_tiles(tiles: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Compare all pairs within each tile, vectorized across tiles, and return a spanning forest of the matches."""
    fingerprints = tiles["nodes"].flatten().to_numpy()
    offsets = get_list_offsets(tiles["nodes"])
    tile_end = np.repeat(offsets[1:], np.diff(offsets))
    src = dst = fingerprints[:0]
    indices = np.arange(len(fingerprints))
    for step in range(1, np.diff(offsets).max()):
        indices = indices[indices + step < tile_end[indices]]
        left = fingerprints[indices]
        right = fingerprints[indices + step]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        src = np.concatenate([src, left[is_close]])
        dst = np.concatenate([dst, right[is_close]])
        if len(src) > len(fingerprints) + EDGES_PER_TASK:
            src, dst = build_spanning_forest(src, dst)
    src, dst = build_spanning_forest(src, dst)
    return pa.record_batch({"node": src, "other": dst})
