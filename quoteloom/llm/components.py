"""Connected components of a graph of near duplicates."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from quoteloom.llm.tasks import prepare_tasks
from quoteloom.sources.scratch import prepare_lookup_table, materialize

# Number of edges that one task processes in memory. Larger graphs take more iterations but give the same components.
EDGES_PER_TASK = 1_000_000


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a graph to one edge from each non-root node to its root, the smallest node in its component."""
    nodes, indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    left, right = indices.reshape(2, -1)
    parent = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[left] != parent[right]
        left = parent[left[unmerged]]
        right = parent[right[unmerged]]
    is_child = parent != np.arange(len(nodes))
    return nodes[is_child], nodes[parent[is_child]]


def assign_component_ids(
    nodes: DataFrame, edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Add `component_id`, the smallest `first_id` in each connected component, to `nodes`.

    `nodes` has a unique long `node` and a `first_id`. `edges` has long columns `node` and `other`; edges are
    undirected and may be duplicated. Also adds `root`, the smallest node in the component, which distinguishes
    components even if their ids are null or duplicated.
    """
    roots = _find_roots(edges, links_per_task).withColumnRenamed("other", "root")
    with_roots = materialize(
        nodes.join(roots, "node", "left").withColumn("root", coalesce("root", "node"))
    )
    components = with_roots.groupBy("root").agg(
        F.min("first_id").alias("component_id"), count("*").alias("members")
    )
    id_lookup = prepare_lookup_table(
        components.where(col("members") > 1).drop("members")
    )
    return with_roots.join(id_lookup, "root", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def _find_roots(edges: DataFrame, links_per_task: int) -> DataFrame:
    """Map each non-root `node` to the smallest node in its component, returned as `other`.

    Each iteration reduces every partition's edges to a spanning forest, connects all of a node's parents to the
    smallest one, and applies one step of pointer jumping. The edge count never grows, and high-degree nodes are
    only aggregated or joined, so no task has to hold all of a node's neighbours in memory.
    """
    prepare_tasks(edges.sparkSession)
    edges = materialize(edges.select("node", "other"))
    while True:
        partitioned = edges.repartition(edges.count() // links_per_task + 1)
        forest = materialize(
            partitioned.mapInArrow(_build_partition_forest, "node long, other long")
        )
        min_parents = prepare_lookup_table(
            forest.groupBy("node").agg(F.min("other").alias("lowest"))
        )
        with_ancestors = forest.join(min_parents, "node").join(
            min_parents.toDF("lowest", "beyond"), "lowest", "left"
        )
        is_extra_parent = col("other") != col("lowest")
        edges = materialize(
            with_ancestors.select(
                when(is_extra_parent, col("other"))
                .otherwise(col("node"))
                .alias("node"),
                coalesce("beyond", "lowest").alias("other"),
                (is_extra_parent | col("beyond").isNotNull()).alias("moved"),
            )
        )
        if edges.where("moved").isEmpty():
            return forest


def _build_partition_forest(batches):
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        nodes, roots = build_spanning_forest(
            edges["node"].to_numpy(), edges["other"].to_numpy()
        )
        yield pa.record_batch({"node": nodes, "other": roots})
