"""Embedding deduplication: generate candidate pairs with spherical cap filters and verify them by cosine similarity."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import astuple
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    when,
    xxhash64,
)

from quoteloom.functions.arrow import arrow_function
from quoteloom.llm.components import assign_component_ids, build_spanning_forest
from quoteloom.llm.product_code import CapFilters, ProductCode
from quoteloom.llm.sign_sketches import (
    SKETCH_BYTES,
    has_close_match,
    compute_sign_sketches,
    max_hamming_distance,
)
from quoteloom.llm.tasks import (
    lengths_to_offsets,
    unflatten_binary,
    flatten_binary,
    get_list_offsets,
    map_batches,
    cache_per_worker,
)
from quoteloom.llm.tiles import replicate_to_tiles, group_by_tile
from quoteloom.llm.vectors import is_valid_vector, stack_by_dimension, normalize_rows
from quoteloom.session import get_parallelism
from quoteloom.sources.scratch import prepare_lookup_table, materialize

_FILTER_BATCH_SIZE = 4096
_CANDIDATE_SCHEMA = "bucket long, low int, high int, node long, pos int, upper boolean"


def find_embedding_groups(
    vectors: DataFrame,
    min_cosine: float,
    within: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    filters: CapFilters = CapFilters(),
    slice_rows: int = 1024,
) -> DataFrame:
    """Group near-duplicate embeddings, returning the id, `n_links`, `component_id` and `kept` for each input row.

    Two vectors match if they share one of the `filters` and their double-precision cosine similarity is at least
    `min_cosine`. If `within` is set, they must also have the same non-null value in that column. `n_links` counts
    the other rows matched directly, `component_id` is the smallest id in the connected component, and `kept` is true
    for the row with that id. Exact duplicates always match and are deduplicated before the search. Candidate pairs
    are prefiltered by sign sketch, with a false negative rate below one in a million. `slice_rows` only limits
    memory use.

    Null, empty and zero vectors never match, nor do vectors with null or non-finite elements or of different
    dimensions. A repeated row counts as an exact duplicate. A row with a null id can match, but never supplies the
    `component_id` and is never kept. Other columns are ignored, and empty input gives empty output.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    spark = vectors.sparkSession
    scope = col(within) if within else lit(0)
    df = vectors.select(
        col(id_column).alias("id"),
        scope.alias("scope"),
        col(vector_column).alias("vector"),
    )
    digest = concat_ws(
        "/", *(F.hex(xxhash64(lit(salt), "scope", "vector")) for salt in (0, 1))
    )
    df = df.withColumn(
        "digest", when(col("scope").isNotNull() & is_valid_vector("vector"), digest)
    )

    deduped = df.where(col("digest").isNotNull()).groupBy("digest", "scope", "vector")
    deduped = deduped.agg(
        count("*").alias("copies"), F.min("id").alias("first_id")
    ).repartition(get_parallelism(spark))
    signatures = {
        "filters": _get_matching_filters(spark, filters),
        "sketch": _sketch(filters.seed),
    }
    nodes = materialize(
        deduped.withColumns({"node": monotonically_increasing_id(), **signatures})
    )
    edges = materialize(_find_similar_pairs(nodes, min_cosine, slice_rows))

    degrees = prepare_lookup_table(
        edges.groupBy("node").agg(F.sum("linked").alias("linked"))
    )
    groups = assign_component_ids(
        nodes.select("node", "first_id", "digest", "copies"), edges
    ).join(degrees, "node", "left")
    n_links = (coalesce("linked", lit(0)) + col("copies") - 1).alias("n_links")
    groups = prepare_lookup_table(
        groups.select("digest", n_links, "component_id").where(col("n_links") > 0)
    )
    component_id = coalesce("component_id", "id")
    return df.join(groups, "digest", "left").select(
        col("id").alias(id_column),
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("id") == component_id, lit(False)).alias("kept"),
    )


def _get_matching_filters(spark: SparkSession, family: CapFilters) -> Column:
    """Return the ids of the filters that `vector` passes, in ascending order."""
    get_code_cache = cache_per_worker(spark, _make_product_code_cache, *astuple(family))

    def decode_batch(vectors: pa.Array) -> pa.Array:
        row_indices, filter_lists = [], []
        for indices, matrix in stack_by_dimension(vectors):
            filters, counts = get_code_cache()(matrix.shape[1]).decode(
                normalize_rows(matrix)
            )
            row_indices.append(indices)
            filter_lists.append(
                pa.ListArray.from_arrays(lengths_to_offsets(counts), filters)
            )
        return pa.concat_arrays(filter_lists).take(
            np.argsort(np.concatenate(row_indices))
        )

    return arrow_function(decode_batch, "array<long>")("vector")


def _make_product_code_cache(*family: int) -> Callable[[int], ProductCode]:
    return lru_cache(maxsize=4)(partial(ProductCode, CapFilters(*family)))


def _sketch(seed: int) -> Column:
    """Compute the sign sketch of the `vector` column."""

    def sketch_batch(vectors: pa.Array) -> pa.Array:
        sketches = np.empty((len(vectors), SKETCH_BYTES), np.uint8)
        for indices, matrix in stack_by_dimension(vectors):
            sketches[indices] = compute_sign_sketches(normalize_rows(matrix), seed)
        return unflatten_binary(
            sketches.ravel(), np.arange(len(vectors) + 1) * SKETCH_BYTES
        ).cast(pa.binary())

    return arrow_function(sketch_batch, "binary")("vector")


def _find_similar_pairs(
    nodes: DataFrame, min_cosine: float, slice_rows: int
) -> DataFrame:
    """Return edges from `node` to an `other` node in its component, with a partial count of matching rows in `linked`.

    The join on filters carries only numeric keys. Sketches are joined only to buckets with multiple members, and
    vectors only where their sketch has a close match, so chance collisions rarely cause a vector to be shuffled.
    """
    exploded = nodes.select(
        "node", "scope", size("vector").alias("length"), posexplode("filters")
    )
    members = exploded.select(
        "node", "pos", xxhash64("scope", "length", "col").alias("bucket")
    )
    with_sketches = replicate_to_tiles(members, slice_rows).join(
        prepare_lookup_table(nodes.select("node", "sketch")), "node"
    )
    screen = partial(_screen_tiles, max_bits=max_hamming_distance(min_cosine))
    candidates = map_batches(
        group_by_tile(with_sketches, "node", "pos", "upper", "sketch"),
        screen,
        _CANDIDATE_SCHEMA,
    )
    with_vectors = (
        prepare_lookup_table(candidates)
        .join(nodes, "node")
        .withColumn("earlier", F.slice("filters", 1, col("pos")))
    )
    tiles = group_by_tile(
        with_vectors, "node", "upper", "copies", "vector", "earlier", apart=["scope"]
    )
    verify = partial(_verify_tiles, min_cosine=min_cosine)
    tiles = tiles.select((col("low") == col("high")).alias("is_diagonal"), "members")
    return map_batches(tiles, verify, "node long, other long, linked long")


def _screen_tiles(tiles: pa.RecordBatch, max_bits: int) -> pa.RecordBatch:
    """Return one row per tile member whose sketch is close to that of a member it is paired with in that tile."""
    members = tiles["members"].flatten()
    offsets = get_list_offsets(tiles["members"])
    columns = {
        name: np.repeat(tiles[name].to_numpy(), np.diff(offsets))
        for name in ("bucket", "low", "high")
    }
    columns |= {
        name: members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "pos", "upper")
    }
    sides = np.where(
        columns["low"] == columns["high"], np.arange(len(members)), columns["upper"]
    )
    sketches, _ = flatten_binary(members.field("sketch"))
    return pa.record_batch(columns).filter(
        has_close_match(sketches, sides, offsets, max_bits)
    )


def _verify_tiles(tiles: pa.RecordBatch, min_cosine: float) -> pa.RecordBatch:
    members = tiles["members"].flatten()
    is_diagonal = tiles["is_diagonal"].to_pylist()
    tile_ids = np.repeat(
        np.arange(tiles.num_rows), np.diff(get_list_offsets(tiles["members"]))
    )
    node, copies, upper = (
        members.field(name).to_numpy(zero_copy_only=False)
        for name in ("node", "copies", "upper")
    )
    other = node.copy()
    degrees = np.zeros(len(node), np.int64)
    for indices, matrix in stack_by_dimension(members.field("vector")):
        boundaries = np.flatnonzero(np.diff(tile_ids[indices])) + 1
        for tile, unit_vectors in zip(
            np.split(indices, boundaries), np.split(normalize_rows(matrix), boundaries)
        ):
            is_match = unit_vectors @ unit_vectors.T >= min_cosine
            np.fill_diagonal(is_match, False)
            if not is_diagonal[tile_ids[tile[0]]]:
                is_match &= upper[tile, None] != upper[tile]
            if is_match.any():
                # A pair appears in every filter it shares, so count it only in the first one.
                is_match &= ~_compute_pairwise_overlap(
                    members.field("earlier").take(tile)
                )
            if is_match.any():
                degrees[tile] = is_match @ copies[tile]
                children, roots = build_spanning_forest(*np.nonzero(np.triu(is_match)))
                other[tile[children]] = node[tile[roots]]
    return pa.record_batch({"node": node, "other": other, "linked": degrees}).filter(
        degrees > 0
    )


def _compute_pairwise_overlap(lists: pa.Array) -> np.ndarray:
    """Return a boolean matrix whose off-diagonal entries indicate whether two lists share a value."""
    row_indices = np.repeat(np.arange(len(lists)), np.diff(get_list_offsets(lists)))
    _, inverse, counts = np.unique(
        lists.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    col_indices = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[inverse]
    overlaps = np.zeros((len(lists), len(lists)), bool)
    n_cols = col_indices.max(initial=-1) + 1
    for start in range(0, n_cols, _FILTER_BATCH_SIZE):
        incidence = np.zeros(
            (len(lists), min(_FILTER_BATCH_SIZE, n_cols - start)), np.float32
        )
        in_batch = (col_indices >= start) & (col_indices < start + _FILTER_BATCH_SIZE)
        incidence[row_indices[in_batch], col_indices[in_batch] - start] = 1
        overlaps |= incidence @ incidence.T > 0
    return overlaps
