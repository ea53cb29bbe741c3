"""Approximate nearest neighbour search by Euclidean distance.

Vectors are hash-partitioned by id into shards of bounded size, and each shard builds its own LSH tables. Query
blocks are replicated to every shard. Each task merges a query's candidates from all tables, computes exact distances
and emits only the top k. This avoids shuffling candidates and spreads skewed buckets across all shards.
"""

from __future__ import annotations

import math
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from quoteloom.llm.stable_hashing import PStableLsh
from quoteloom.llm.tasks import prepare_tasks
from quoteloom.llm.vectors import is_valid_vector, stack_by_dimension
from quoteloom.session import get_parallelism
from quoteloom.sources.scratch import prepare_lookup_table, materialize

_MAX_TUNING_QUERIES = 256
# Do not split shards below this row count just to increase parallelism.
_MIN_SHARD_SIZE = 1024


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    hashes: PStableLsh = PStableLsh(),
    recall: float = 0.98,
    sample_rows: int = 4096,
    values_per_shard: int = 2_000_000,
) -> DataFrame:
    """Return the `k` nearest `vectors` found per query: `query_id`, 1-based `rank`, the id and the distance `score`.

    Both inputs need an integer id and a vector. Rows with the query's own id are excluded from its candidates.
    Distances are exact, in double precision, and ties are broken by the smaller id. A query whose probes find fewer
    than `k` rows falls back to brute-force search, so it only returns fewer if no more eligible rows exist.

    Every row is indexed. Only the bucket width of `hashes` is tuned to reach `recall`, using at most `sample_rows`
    rows sampled by id hash. `values_per_shard` bounds the memory per task and does not affect the result.

    Rows are skipped if their id is null, or their vector is null, empty, all zeros or contains a null or non-finite
    value. Duplicate ids are resolved by keeping the vector that sorts first. Vectors of different dimensions are
    never compared. Other columns are ignored. The result is empty if either input is empty.
    """
    if k < 1 or not 0 < recall <= 1:
        raise ValueError("k must be at least 1, and recall above 0 and at most 1")
    prepare_tasks(vectors.sparkSession)
    query_df, index_df = (
        _select_valid_vectors(df, id_column, vector_column) for df in (queries, vectors)
    )
    hashes = _fit_hashes(hashes, index_df, k, recall, sample_rows)
    neighbours_df = materialize(
        _search_shards(query_df, index_df, k, hashes, values_per_shard)
    )

    complete_ids_df = prepare_lookup_table(
        neighbours_df.where(col("rank") == k).select("query_id")
    )
    fallback_df = materialize(
        query_df.join(complete_ids_df.toDF("id"), "id", "left_anti")
    )
    if not fallback_df.isEmpty():
        neighbours_df = neighbours_df.join(
            complete_ids_df, "query_id", "left_semi"
        ).union(_search_shards(fallback_df, index_df, k, None, values_per_shard))
    return neighbours_df.withColumnRenamed("id", id_column)


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = df.select(
        col(id_column).cast("long").alias("id"), col(vector_column).alias("vector")
    )
    valid_df = vectors_df.where(col("id").isNotNull() & is_valid_vector("vector"))
    return materialize(valid_df.groupBy("id").agg(F.min("vector").alias("vector")))


def _fit_hashes(
    hashes: PStableLsh, index_df: DataFrame, k: int, recall: float, sample_rows: int
) -> PStableLsh:
    """Tune `hashes` on neighbours within a sample, scaling `k` down so distances approximate those in the full data."""
    total_rows = index_df.count()
    # Filter before the limit; otherwise every task would return a full sample of its own.
    sample_key = pmod(xxhash64("id"), lit(max(total_rows, 1)))
    sample_df = (
        index_df.where(sample_key < 2 * sample_rows)
        .orderBy(sample_key, "id")
        .limit(sample_rows)
    )
    sample = sample_df.toArrow()["vector"].combine_chunks()
    matrix = max((rows for _, rows in stack_by_dimension(sample)), key=len, default=())
    if len(matrix) < 2:
        return hashes
    sample_k = min(math.ceil(k * len(sample) / total_rows), len(matrix) - 1)
    tuning_queries = matrix[:_MAX_TUNING_QUERIES]
    distance_scores = (
        np.einsum("ij,ij->i", matrix, matrix) - 2 * tuning_queries @ matrix.T
    )
    np.fill_diagonal(distance_scores, np.inf)
    return hashes.fitted(
        tuning_queries,
        matrix[np.argpartition(distance_scores, sample_k - 1, axis=1)[:, :sample_k]],
        recall,
    )


def _search_shards(
    query_df: DataFrame,
    index_df: DataFrame,
    k: int,
    hashes: PStableLsh | None,
    max_values: int,
) -> DataFrame:
    """Search every shard with every query block. Uses brute-force search if `hashes` is None."""
    num_tasks = get_parallelism(index_df.sparkSession)
    num_blocks = _parts(query_df, max_values)
    num_shards = max(
        _parts(index_df, max_values),
        min(num_tasks // num_blocks, index_df.count() // _MIN_SHARD_SIZE),
    )

    def partition_and_replicate(
        df: DataFrame,
        partition_column: str,
        num_partitions: int,
        replica_column: str,
        num_replicas: int,
    ) -> DataFrame:
        partitioned_df = df.withColumns(
            {
                partition_column: pmod(xxhash64("id"), lit(num_partitions)),
                "is_query": lit(partition_column == "block"),
            }
        )
        return partitioned_df.withColumn(
            replica_column, explode(sequence(lit(0), lit(num_replicas - 1)))
        )

    def search_tile(tile: pa.Table) -> pa.Table:
        return _find_nearest_in_shard(
            tile.filter(pc.field("is_query")),
            tile.filter(~pc.field("is_query")),
            k,
            hashes,
        )

    query_blocks_df = partition_and_replicate(
        query_df, "block", num_blocks, "shard", num_shards
    )
    combined_df = query_blocks_df.unionByName(
        partition_and_replicate(index_df, "shard", num_shards, "block", num_blocks)
    )
    combined_df = combined_df.select(
        "id",
        "vector",
        "is_query",
        (col("block") * num_shards + col("shard")).cast("int").alias("tile"),
    )
    tiles = combined_df.repartitionById(num_tasks, "tile").groupBy("tile")
    neighbours_df = tiles.applyInArrow(
        search_tile, "query_id long, id long, score double"
    )
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy("score", "id"))
        .alias("rank")
    )
    return neighbours_df.select("query_id", rank, "id", "score").where(col("rank") <= k)


def _parts(df: DataFrame, max_values: int) -> int:
    return (df.agg(F.sum(size("vector"))).first()[0] or 0) // max_values + 1


def _find_nearest_in_shard(
    query_block: pa.Table, shard: pa.Table, k: int, hashes: PStableLsh | None
) -> pa.Table:
    shard = shard.sort_by("id")
    by_dimension = {
        rows.shape[1]: (indices, rows)
        for indices, rows in stack_by_dimension(shard["vector"].combine_chunks())
    }
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_indices, queries in stack_by_dimension(
        query_block["vector"].combine_chunks()
    ):
        if queries.shape[1] not in by_dimension:
            continue
        indices, vectors = by_dimension[queries.shape[1]]
        ids = shard["id"].to_numpy()[indices]
        candidates = (
            hashes.candidates(queries, vectors)
            if hashes
            else repeat(np.arange(len(ids)))
        )
        for query_id, query, candidate_indices in zip(
            query_block["id"].to_numpy()[query_indices], queries, candidates
        ):
            candidate_indices = candidate_indices[ids[candidate_indices] != query_id]
            diffs = vectors[candidate_indices]
            diffs -= query
            distances = np.sqrt(np.einsum("ij,ij->i", diffs, diffs))
            top_k = np.argsort(distances, kind="stable")[:k]
            results.append(
                (
                    np.full(len(top_k), query_id),
                    ids[candidate_indices[top_k]],
                    distances[top_k],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "id", "score"],
    )
