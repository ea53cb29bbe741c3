"""Fault injection helpers that simulate crashes, corrupt files and executor loss."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest.mock import patch

from pyspark.sql import SparkSession

from quoteloom.sources import files


class SimulatedCrash(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_commit(number: int) -> Iterator[None]:
    """Crash after the block's `number`th table update is written but before it is committed."""
    with _crash_at_commit(number, publish=False):
        yield


@contextmanager
def stop_after_commit(number: int) -> Iterator[None]:
    """Crash immediately after the block's `number`th table update is committed."""
    with _crash_at_commit(number, publish=True):
        yield


@contextmanager
def unreadable(folder: str, pattern: str) -> Iterator[None]:
    """Temporarily overwrite matching files with null bytes, so that the block fails if it reads any of them."""
    original_contents = {
        path: path.read_bytes() for path in Path(folder).rglob(pattern)
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle outputs and cached blocks, as Spark does when the executor holding them is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


def _crash_at_commit(number: int, publish: bool):
    commit_counter = count(1)
    original_publish = files.publish

    def publish_with_fault(*args) -> None:
        should_crash = next(commit_counter) == number
        if publish or not should_crash:
            original_publish(*args)
        if should_crash:
            raise SimulatedCrash

    return patch.object(files, "publish", publish_with_fault)
