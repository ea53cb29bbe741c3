"""Helpers for timestamps, periods and market time. All results are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    from_utc_timestamp,
    hour,
    lit,
    lpad,
    minute,
    pmod,
    substring,
    timestamp_add,
    timestamp_micros,
    timestamp_millis,
    try_make_timestamp,
    unix_micros,
    when,
)

from quoteloom.functions.columns import as_column
from quoteloom.functions.numbers import integer_divide

MARKET_ZONE = "America/New_York"

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# The first millisecond of the year 1 and the last of the year 9999.
MIN_EPOCH_MILLIS = -62_135_596_800_000
MAX_EPOCH_MILLIS = 253_402_300_799_999

# The yyyy-MM-dd HH:mm:ss pattern, and the (start, length) of each of its six fields.
_WALL_CLOCK_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d\z"
_WALL_CLOCK_PARTS = ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))

# The first and last date partitions, which also hold all earlier and later dates.
OUT_OF_RANGE_PARTITION_DATES = (date(1969, 12, 31), date(2100, 1, 1))

# Matches a time of day followed by a time zone or UTC offset.
_ZONE_SUFFIX_PATTERN = r"\d:\d\d(\.\d*)? ?[A-Za-z+-]"


@dataclass(frozen=True)
class DateRange:
    """An inclusive range of UTC dates from `first` to `last`. Either end may be unbounded."""

    first: date | None = None
    last: date | None = None

    def __post_init__(self) -> None:
        if not all(
            OUT_OF_RANGE_PARTITION_DATES[0] < bound < OUT_OF_RANGE_PARTITION_DATES[1]
            for bound in (self.first, self.last)
            if bound
        ):
            raise ValueError(
                f"dates must lie between {OUT_OF_RANGE_PARTITION_DATES[0]} and {OUT_OF_RANGE_PARTITION_DATES[1]}"
            )

    def __contains__(self, iso_date: str) -> bool:
        return (
            (self.first or date.min)
            <= date.fromisoformat(iso_date)
            <= (self.last or date.max)
        )

    def holds_date(self, day: Column | str) -> Column:
        """Check whether the date is in the range. A null date matches only a fully unbounded range."""
        return self._between(as_column(day), lit)

    def holds_time(self, timestamp: Column | str) -> Column:
        """Apply the `holds_date` check to a timestamp, in a form that supports predicate pushdown."""
        return self._between(
            as_column(timestamp), lambda day: lit(f"{day}T00:00:00Z").cast("timestamp")
        )

    def _between(self, value: Column, start_of_day: Callable[[date], Column]) -> Column:
        meets_lower_bound = (
            value.isNotNull() & (value >= start_of_day(self.first))
            if self.first
            else lit(True)
        )
        return (
            meets_lower_bound
            & value.isNotNull()
            & (value < start_of_day(self.last + DAY))
            if self.last
            else meets_lower_bound
        )


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside the years 1 to 9999."""
    return when(
        as_column(millis).between(MIN_EPOCH_MILLIS, MAX_EPOCH_MILLIS),
        timestamp_millis(millis),
    )


def from_wall_clock(text: Column, zone: str) -> Column:
    """Parse `yyyy-MM-dd HH:mm:ss` as a timestamp in `zone`. Returns null for other formats or invalid dates.

    Ambiguous times in a DST overlap resolve to the earlier instant, and times in a DST gap shift forward.
    """
    parts = [
        substring(text, start, length).try_cast("int")
        for start, length in _WALL_CLOCK_PARTS
    ]
    return when(text.rlike(_WALL_CLOCK_PATTERN), try_make_timestamp(*parts, lit(zone)))


def from_utc_text(text: Column) -> Column:
    """Parse an ISO date or timestamp, assuming UTC unless it specifies a zone. Returns null for other text."""
    utc_text = concat(text.try_cast("timestamp_ntz").cast("string"), lit("Z"))
    return (
        when(text.rlike(_ZONE_SUFFIX_PATTERN), text)
        .otherwise(utc_text)
        .try_cast("timestamp")
    )


def period_start(timestamp: Column | str, duration: timedelta) -> Column:
    """Floor the timestamp to the start of its epoch-aligned period of length `duration`."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(to_micros(duration))))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add `duration` to the timestamp as elapsed time."""
    return timestamp_micros(unix_micros(timestamp) + to_micros(duration))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / to_micros(SECOND)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(
        integer_divide(unix_micros(period_start(timestamp, DAY)), to_micros(DAY)).cast(
            "int"
        )
    )


def to_partition_date(day: Column | str) -> Column:
    """Clamp a date to the partition range. Bad timestamps could otherwise create millions of partitions."""
    day, (min_date, max_date) = as_column(day), OUT_OF_RANGE_PARTITION_DATES
    return when(day < min_date, min_date).when(day > max_date, max_date).otherwise(day)


def local_date(timestamp: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Return the timestamp's date in `zone`."""
    return utc_date(from_utc_timestamp(timestamp, zone))


def local_time(timestamp: Column | str, zone: str = MARKET_ZONE) -> Column:
    """Convert the timestamp to local time in `zone`, as a `timestamp_ntz`."""
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add(
        "MICROSECOND", unix_micros(from_utc_timestamp(timestamp, zone)), epoch
    )


def format_clock_time(local_timestamp: Column | str) -> Column:
    """Format a `timestamp_ntz` as 24-hour `HH:mm`."""
    parts = (hour(local_timestamp), minute(local_timestamp))
    return concat_ws(":", *(lpad(part.cast("string"), 2, "0") for part in parts))
