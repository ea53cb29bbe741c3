"""Tests for the primitives shared by several operators: connected components, prefix sums and tiling."""

from collections import Counter
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quoteloom.llm.components import assign_component_ids, build_spanning_forest
from quoteloom.llm.prefix_sums import with_prefix_sum
from quoteloom.llm.tiles import replicate_to_tiles, group_by_tile
from tests.builders import collect_rows, session_settings, collect_column
from tests.faults import simulate_executor_loss
from tests.llm.helpers import MULTI_PARTITION_CONF, make_df, find_connected_components


def make_adjacency_matrix(num_nodes, edges):
    adjacency = np.zeros((num_nodes, num_nodes), bool)
    for src, dst in edges:
        adjacency[src, dst] = adjacency[dst, src] = True
    return adjacency


@settings(deadline=None)
@given(st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19))))
def test_spanning_forest_root_is_smallest_node_in_component(edges):
    nodes, roots = build_spanning_forest(*np.array(edges, int).reshape(-1, 2).T)
    expected = find_connected_components(make_adjacency_matrix(20, edges))
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in enumerate(expected) if root != node
    }


def test_connected_components_merge_across_tasks(spark):
    chain = np.random.default_rng(0).permutation(24).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *((59, leaf) for leaf in range(30, 59)),
        (26, 27),
        (27, 26),
        (28, 28),
    ]
    nodes_df = spark.range(60).select(
        col("id").alias("node"), (col("id") + 100).alias("first_id")
    )
    result_df = assign_component_ids(
        nodes_df,
        make_df(spark, edges, node=pa.int64(), other=pa.int64()),
        links_per_task=25,
    )
    assert (
        collect_column(result_df, "component_id", "node")
        == (find_connected_components(make_adjacency_matrix(60, edges)) + 100).tolist()
    )


def test_prefix_sums_are_correct_across_partitions_after_executor_loss(spark):
    with session_settings(
        spark,
        {**MULTI_PARTITION_CONF, "spark.sql.execution.arrow.maxRecordsPerBatch": "16"},
    ):
        input_df = spark.range(300, numPartitions=3).withColumn(
            "amount", col("id") % 7 - 2
        )
        result_df = with_prefix_sum(input_df, ["id"], "amount", "before")
        simulate_executor_loss(spark)
        assert collect_column(result_df, "before", "id") == list(
            accumulate((n % 7 - 2 for n in range(299)), initial=0)
        )


def test_skewed_bucket_splits_into_small_tiles_covering_each_pair_once(spark):
    members_df = spark.range(101).select(
        col("id").alias("node"), (col("id") / 100).cast("long").alias("bucket")
    )
    tiles = collect_rows(
        group_by_tile(replicate_to_tiles(members_df, slice_rows=10), "node", "upper")
    )
    pair_counts = Counter(
        tuple(sorted((left["node"], right["node"])))
        for tile in tiles
        for left, right in combinations(tile["members"], 2)
        if tile["low"] == tile["high"] or left["upper"] != right["upper"]
    )
    assert pair_counts == Counter(combinations(range(100), 2))
    assert max(len(tile["members"]) for tile in tiles) < 40
