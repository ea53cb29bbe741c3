"""Min-max scaling. A scaler is a pair of arrays, `data_min` and `data_max`, in the order of `FEATURES`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, col, when

from quoteloom.functions.columns import as_column
from quoteloom.schemas import FEATURES

# A range narrower than this is floating-point noise, so the feature is treated as constant.
MIN_SPAN = 1e-9


def span(minimum: Column, maximum: Column) -> Column:
    """Return the width of a range, or 1 for a constant feature so that it scales to 0."""
    width = maximum - minimum
    return when(width < MIN_SPAN, 1.0).otherwise(width)


def feature_range(feature: str) -> tuple[Column, Column]:
    """Return a feature's minimum and maximum from the row's scaler."""
    index = FEATURES.index(feature)
    return col("data_min")[index], col("data_max")[index]


def scaled(feature: str, value: Column | str | None = None) -> Column:
    """Scale a feature, or another `value` in the same units, mapping the scaler's range to [0, 1]."""
    minimum, maximum = feature_range(feature)
    return (as_column(feature if value is None else value) - minimum) / span(
        minimum, maximum
    )


def scaled_vector() -> Column:
    """Return all of the row's scaled features as one array."""
    return array(*map(scaled, FEATURES))


def unscale_close(scaled_close: Column | str) -> Column:
    """Convert a scaled close back to a price using the row's scaler, without clipping."""
    minimum, maximum = feature_range("close")
    return as_column(scaled_close) * span(minimum, maximum) + minimum
