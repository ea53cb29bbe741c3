"""Helpers for running NumPy and Arrow code in Spark tasks with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession

import quoteloom
from quoteloom.functions.arrow import arrow_function
from quoteloom.session import configure_session

T = TypeVar("T")


def prepare_tasks(spark: SparkSession) -> SparkSession:
    """Pickle this package by value so it ships with tasks, and use small batches unless the user set a batch size."""
    cloudpickle.register_pickle_by_value(quoteloom)
    return configure_session(spark)


def make_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap a text function as an Arrow UDF that frees memory after each batch, as it can use many times its size."""

    def process_batch(values: pa.Array) -> pa.Array:
        result = func(values)
        release_memory()
        return result

    return arrow_function(process_batch, return_type)


def release_memory() -> None:
    """Release unused Arrow memory to the OS. Otherwise a worker retains its peak allocation even while idle."""
    pa.default_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `func` to each non-empty Arrow batch of `df`. Its output must match `schema` but may have any row count."""
    prepare_tasks(df.sparkSession)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (func(batch) for batch in batches if batch.num_rows)

    return df.mapInArrow(process_partition, schema)


def cache_per_worker(
    spark: SparkSession, factory: Callable[..., T], *args: Any
) -> Callable[[], T]:
    """Return a getter for use in tasks that calls `factory(*args)` once per Python worker and caches the result.

    The arguments are broadcast, so they must be plain data whose size does not depend on the input.
    """
    broadcast = prepare_tasks(spark).sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of binary `values` and their start offsets, plus the final end offset."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per pair of consecutive `offsets`. Inverse of `flatten_binary`."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def get_list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the start offset of each list in `lists.flatten()`, plus the final end offset."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
