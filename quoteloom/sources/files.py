"""File utilities for any file system supported by the cluster's Hadoop configuration."""

from __future__ import annotations

import posixpath
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quoteloom.session import configure_session


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of non-hidden entries in `folder`, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith((".", "_")))


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the file name of the lexicographically last glob match, or None if nothing matches.

    Hadoop sorts the matches, so only the last one is transferred from the JVM.
    """
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    matches = fs.globStatus(hadoop_path)
    return matches[-1].getPath().getName() if matches else None


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file atomically. Raises `FileExistsError` if `path` already exists."""
    staging_path = f"{posixpath.dirname(path)}/.draft-{uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, staging_path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
    publish(spark, staging_path, path)


def publish(spark: SparkSession, draft: str, path: str) -> None:
    """Move a staged file or directory to its final path. Raises `FileExistsError` if `path` already exists."""
    move(spark, draft, path)


def move(spark: SparkSession, old_path: str, new_path: str) -> None:
    """Rename a file or directory without overwriting an existing target."""
    fs, source = resolve_hadoop_path(spark, old_path)
    _, target = resolve_hadoop_path(spark, new_path)
    if fs.exists(target):
        raise FileExistsError(new_path)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not rename {old_path} to {new_path}")


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a Parquet file or directory as a stream. Without `files_per_batch`, a backlog is one micro-batch."""
    reader = configure_session(spark).readStream.schema(schema).options(**options)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if fs.isFile(hadoop_path):
        # The streaming file source requires a directory or glob, so match a single file with a glob.
        parent_dir, separator, file_name = path.rpartition("/")
        return reader.parquet(f"{parent_dir}{separator}{{{file_name}}}")
    return reader.parquet(path)
