"""Distributed prefix sums for tables too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, spark_partition_id

from quoteloom.functions.arrow import arrow_function
from quoteloom.llm.tasks import lengths_to_offsets
from quoteloom.operators.numbering import sort_keys
from quoteloom.sources.scratch import materialize


def with_prefix_sum(
    df: DataFrame,
    order_by: Sequence[Column | str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add `output_column`, the exclusive prefix sum of the non-null integer `value_column`, ordered by `order_by`.

    Rows are range-partitioned so that a hot key can span partitions, and each partition is summed by its own task.
    One total per partition is collected. Materializing keeps those totals valid even if an executor is lost.
    """
    keys = [*sort_keys(order_by), col("_origin")]
    sorted_df = (
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
    )
    local_sum = arrow_function(_exclusive_prefix_sums, "long").asNondeterministic()(
        col(value_column).cast("long")
    )
    local_sums_df = materialize(
        sorted_df.drop("_origin").withColumns(
            {output_column: local_sum, "_range": spark_partition_id()}
        )
    )
    totals = dict(local_sums_df.groupBy("_range").sum(value_column).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=0,
    )
    partition_offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        col("_range")
    ]
    return local_sums_df.withColumn(
        output_column, partition_offset + col(output_column)
    ).drop("_range")


def _exclusive_prefix_sums(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    running_total = 0
    for batch in batches:
        sums = running_total + lengths_to_offsets(batch.to_numpy())
        running_total = sums[-1]
        yield pa.array(sums[:-1])
