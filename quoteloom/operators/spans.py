"""Time ranges covered by an incoming batch, which jobs use to avoid scanning the full history."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from quoteloom.functions.times import (
    SECOND,
    to_partition_date,
    to_micros,
    period_start,
    utc_date,
)

# Maximum number of dates turned into time range predicates for file skipping. More would bloat the filter.
_MAX_RANGES = 64


@dataclass(frozen=True)
class DailySpans:
    """A time range for each ISO partition date, as (start, end) in epoch microseconds.

    Using one range per date instead of one overall prevents an outlier from 1970 from forcing a full scan.
    """

    bounds: Mapping[str, tuple[int, int]]

    @classmethod
    def of(cls, quotes: DataFrame, grain: timedelta = SECOND) -> DailySpans:
        """Build spans from each date's earliest to latest event time, widened to whole periods of `grain`."""
        period = unix_micros(period_start("event_time", grain))
        daily_bounds = quotes.groupBy(quote_partition_date().alias("date")).agg(
            F.min(period), F.max(period)
        )
        rows = daily_bounds.withColumn("date", col("date").cast("string")).collect()
        return cls(
            {date: (first, last + to_micros(grain)) for date, first, last in rows}
        )

    @property
    def dates(self) -> set[str]:
        """The partition dates that have a span."""
        return set(self.bounds)

    def narrow(self, quotes: DataFrame) -> DataFrame:
        """Filter quotes to the spans. The predicate is kept simple, so some quotes outside them may remain."""
        post_epoch_bounds = [
            (start, end) for start, end in self.bounds.values() if start >= 0
        ]
        if len(post_epoch_bounds) > _MAX_RANGES:
            return quotes.where(
                quote_partition_date().cast("string").isin(*self.bounds)
            )
        predicates = [
            ~_is_before(start) & _is_before(end) for start, end in post_epoch_bounds
        ]
        if len(post_epoch_bounds) < len(self.bounds):
            # Use one range for all pre-1970 times: Parquet filters mishandle the days skipped by the 1582 Gregorian cutover.
            predicates.append(_is_before(0))
        return quotes.where(reduce(operator.or_, predicates, lit(False)))


def quote_partition_date() -> Column:
    """Return the partition date of a quote's `event_time` in UTC. There are fewer than 50,000 possible values."""
    return to_partition_date(utc_date("event_time"))


def _is_before(epoch_micros: int) -> Column:
    return col("event_time") < timestamp_micros(lit(epoch_micros))
