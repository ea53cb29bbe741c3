"""Readers for the JSON Lines archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, struct

from quoteloom import schemas
from quoteloom.operators.numbering import number_rows
from quoteloom.session import configure_session
from quoteloom.sources.tables import read_path


def read_lines(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read every committed line of a text file or directory into a `line_text` column."""
    return configure_session(spark).read.schema("line_text string").text(archive_path)


def read_numbered_lines(spark: SparkSession, archive_path: str) -> DataFrame:
    """Read the archive from text files or a `.parquet` table, with the schema `schemas.ARCHIVE_LINES`.

    Text lines are numbered from 1, oldest file first.
    """
    if archive_path.rstrip("/").endswith(".parquet"):
        return read_path(spark, archive_path, schemas.ARCHIVE_LINES)
    sort_key = struct(
        "_metadata.file_modification_time",
        "_metadata.file_path",
        "_metadata.file_block_start",
        monotonically_increasing_id().alias("index"),
    )
    lines = read_lines(spark, archive_path).select("line_text", sort_key.alias("place"))
    return number_rows(lines, ["place"], "line_id", start=1).select(
        "line_id", "line_text"
    )
