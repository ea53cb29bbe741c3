"""Numeric expressions that safely handle invalid prices."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, try_divide, when

from quoteloom.functions.columns import as_column


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite. False for NaN, which Spark orders above infinity; null for null input."""
    return F.abs(value) < math.inf


def is_valid_price(value: Column | str) -> Column:
    """Check whether the value is finite and positive."""
    return (as_column(value) > 0) & (as_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(value), as_column(value))


def relative_change(new: Column | str, old: Column | str) -> Column:
    """Return `new / old - 1`, or null if `old` is zero."""
    return try_divide(new, old) - 1


def integer_divide(dividend: Column | str, divisor: Column | int) -> Column:
    """Perform exact integer division, truncating towards zero."""
    return call_function("div", as_column(dividend), lit(divisor))
