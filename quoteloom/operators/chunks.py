"""Helpers to pack series into bounded array chunks for NumPy and distribute them across partitions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
)

from quoteloom.functions.numbers import integer_divide
from quoteloom.session import get_parallelism


def pack_chunks(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    columns: Sequence[Column | str],
    *,
    size: int,
    overlap: int,
) -> DataFrame:
    """Split numbered series into overlapping chunks, with one row of `keys`, `chunk_no` and `items` per chunk.

    Chunk k holds the `size + overlap` positions starting at `k * size`, as a sorted array of structs of
    `position_col` and `columns`. A row and its `overlap` preceding rows thus appear together in exactly one chunk.
    """
    if overlap >= size:
        raise ValueError("chunks must be longer than their overlap")
    chunk_ids = [
        integer_divide(greatest(col(position_col) - offset, lit(0)), size)
        for offset in (0, overlap)
    ]
    exploded = df.withColumn("chunk_no", explode(array_distinct(array(*chunk_ids))))
    items = sort_array(collect_list(struct(position_col, *columns)))
    return exploded.groupBy(*keys, "chunk_no").agg(items.alias("items"))


def repartition_round_robin(
    chunks: DataFrame, index_col: str, keys: Sequence[str]
) -> DataFrame:
    """Assign consecutively numbered chunks to partitions round-robin, offset by the hash of `keys`.

    Chunks are small but expensive to process, so Spark's size-based coalescing would leave too few partitions.
    """
    num_partitions = get_parallelism(chunks.sparkSession)
    shifted_index = col(index_col).cast("long") + F.hash(*keys)
    return chunks.repartitionById(
        num_partitions, pmod(shifted_index, lit(num_partitions)).cast("int")
    )
