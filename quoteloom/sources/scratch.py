"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are written there as Parquet so that they survive executor loss. Each result gets a
randomly named directory, and only those directories are ever cleaned up.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quoteloom.session import is_local_mode
from quoteloom.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("releases", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the checkpoint directory (`spark.checkpoint.dir`). It may be left unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quoteloom-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty directory, deleted when the enclosing `scope` exits or, without one, on application exit."""
    scratch_dir = f"{get_scratch_root(spark)}/quoteloom-{label}-{uuid4().hex}"
    fs, hadoop_path = files.resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    exit_stack = _cleanup_stack.get()
    if exit_stack is None:
        fs.deleteOnExit(hadoop_path)
    else:
        exit_stack.callback(fs.delete, hadoop_path, True)
    return scratch_dir


@contextmanager
def scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit, so that long-running applications do not leak them.

    Can also decorate a job, provided that the job returns only data written outside those directories.
    """
    with ExitStack() as exit_stack:
        token = _cleanup_stack.set(exit_stack)
        try:
            yield
        finally:
            _cleanup_stack.reset(token)


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write `rows` to shared storage and read them back, truncating lineage and avoiding recomputation.

    Setting `partition_by` enables partition pruning for filters on that column.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def prepare_lookup_table(agg_df: DataFrame) -> DataFrame:
    """Materialize an aggregate before joining it back to its source rows.

    In a direct join, Spark cannot determine the aggregate's size early enough, so it shuffles the large
    side. It also reuses the aggregate's partitioning, which prevents adaptive query execution from splitting
    skewed partitions. Once materialized, the aggregate is broadcast if its measured size allows, and is
    otherwise shuffled separately, so skewed partitions can be split.
    """
    return materialize(agg_df)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block. An already cached DataFrame stays cached afterwards."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
