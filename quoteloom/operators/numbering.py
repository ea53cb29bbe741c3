"""Consecutive row numbering for tables too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from quoteloom.sources.scratch import materialize

# `monotonically_increasing_id` stores a row's index within its partition in the lower 33 bits.
_INDEX_MASK = (1 << 33) - 1


def sort_keys(order: Sequence[Column | str]) -> list[Column]:
    """Convert `order` to sort expressions. Column names sort ascending with nulls last."""
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in order]


class NumberedRows(NamedTuple):
    """Numbered rows, plus the `first` row number and the row `count` per group and slice."""

    rows: DataFrame
    extents: pa.Table


def number_rows(
    df: DataFrame, order: Sequence[Column | str], name: str, start: int = 0
) -> DataFrame:
    """Add a global row number column `name`, ordered by `order` and beginning at `start`."""
    return number_groups(df, [], order, name).rows.withColumn(name, col(name) + start)


def number_groups(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str,
    ranges: int | None = None,
    drop: Sequence[str] = (),
) -> NumberedRows:
    """Add a 0-based global row number column `name`, ordered by group and then `order`, and remove the `drop` columns.

    Rows are range-partitioned and sorted, and each partition is offset by the sizes of the preceding ones.
    Ties are broken by source partition ID, so heavily duplicated rows stay as distributed as in the input.
    The index within the source partition would spread them further, but can change when a task is retried.
    If `ranges` is not set, adaptive query execution sizes the partitions.
    """
    keys = [*sort_keys([*by, *order]), col("_origin")]
    with_origin = df.withColumn("_origin", spark_partition_id())
    partitioned = (
        with_origin.repartitionByRange(ranges, *keys)
        if ranges
        else with_origin.repartitionByRange(*keys)
    )
    sorted_df = partitioned.sortWithinPartitions(*keys).drop("_origin", *drop)
    index = monotonically_increasing_id().bitwiseAND(_INDEX_MASK)
    return number_slices(sorted_df, by, spark_partition_id(), index, name)


def number_slices(
    df: DataFrame, by: Sequence[str], slice_no: Column, index: Column, name: str
) -> NumberedRows:
    """Add the column `name`: a row's `index` in its slice plus the sizes of all lower-numbered slices.

    The sizes are collected to the driver, so there must be far fewer slices and groups than rows.
    Materializing keeps the sizes consistent with the rows being numbered, even if an executor is lost
    between counting and numbering.
    """
    sliced = materialize(df.withColumns({"_slice": slice_no, name: index}))
    group_stats = (
        sliced.groupBy("_slice", *by)
        .agg(count("*").alias("count"), F.min(name).alias("_index"))
        .toArrow()
    )
    totals = group_stats.group_by("_slice").aggregate([("count", "sum")])
    sizes = dict(zip(totals["_slice"].to_pylist(), totals["count_sum"].to_pylist()))
    offsets = list(
        accumulate((sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0)
    )
    offset = expr(f"array({', '.join(f'{value}L' for value in offsets)})")[
        col("_slice")
    ]
    extents = group_stats.append_column(
        "first",
        pc.add(pa.array(offsets).take(group_stats["_slice"]), group_stats["_index"]),
    )
    return NumberedRows(
        sliced.withColumn(name, offset + col(name)).drop("_slice"), extents
    )
