"""Helpers for columns of any type."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import array, col, explode, isnotnull, least


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*column_names: str) -> Column:
    """Check that all the given columns are non-null."""
    return least(*map(isnotnull, column_names))


def with_pushdown_barrier(expression: Column) -> Column:
    """Wrap an expensive expression in a one-row generator. Use the result directly in `select` or `withColumn`.

    Predicate pushdown inlines a projection's expressions into the filter, so they are re-evaluated for every
    reference. Spark cannot do that with a generator.
    """
    return explode(array(expression))


def null_safe_isin(column_name: str, values: Collection) -> Column:
    """Check whether the column is in `values`, which may include null. Never returns null, so it is safe to negate."""
    is_in_values = col(column_name).isin(
        [value for value in values if value is not None]
    )
    return (
        is_in_values | col(column_name).isNull()
        if None in values
        else is_in_values & col(column_name).isNotNull()
    )
