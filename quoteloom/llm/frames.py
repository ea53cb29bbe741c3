"""Helpers that pass input columns through an operator without name collisions with its intermediate columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, struct

from quoteloom.functions.columns import as_column


def pack_rows(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Pack all columns of `df` into a `row` struct and add the given intermediate `columns` alongside it."""
    return df.select(
        struct("*").alias("row"),
        *(as_column(value).alias(name) for name, value in columns.items()),
    )


def unpack_rows(df: DataFrame, /, **results: Column | str) -> DataFrame:
    """Expand the `row` struct and append `results`. A result replaces any column of the same name in place."""
    new_cols = {
        name.lower(): as_column(value).alias(name) for name, value in results.items()
    }
    row_cols = [
        new_cols.pop(name.lower(), col("row")[name].alias(name))
        for name in df.schema["row"].dataType.names
    ]
    return df.select(*row_cols, *new_cols.values())


def text_bytes(text: Column | str) -> Column:
    """Encode text as UTF-8 bytes, treating null as empty and replacing invalid sequences with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(text), lit(""))).cast("binary")
