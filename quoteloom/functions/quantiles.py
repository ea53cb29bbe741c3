"""Approximate percentiles from mergeable sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import percentile_approx

# The relative rank error is at most 1 / _ACCURACY.
_ACCURACY = 2000


def approx_percentiles(value: Column | str, percentiles: Sequence[int]) -> list[Column]:
    """Return approximate percentile aggregates named `p05`, `p50`, etc., which share one sketch per group."""
    estimates = percentile_approx(
        value, [percentile / 100 for percentile in percentiles], _ACCURACY
    )
    return [
        estimates[index].alias(f"p{percentile:02d}")
        for index, percentile in enumerate(percentiles)
    ]
