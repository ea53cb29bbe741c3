"""Batch and streaming averages of the close price per symbol and event-time window."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    timestamp_millis,
    when,
)

from quoteloom.functions.times import (
    MINUTE,
    format_interval,
    period_start,
    add_duration,
)
from quoteloom.operators.quotes import filter_finite_quotes

WINDOW_DURATION = 5 * MINUTE
WATERMARK_DELAY = MINUTE


def compute_window_averages(
    quotes: DataFrame, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute the quote count and unweighted mean close per epoch-aligned tumbling window and symbol.

    Quotes with a null event time are dropped, null symbols form their own group, and duplicates are counted.
    """
    timestamped = quotes.where(col("event_time").isNotNull())
    return _aggregate_windows(
        timestamped.groupBy(
            period_start("event_time", duration).alias("window_start"), "symbol"
        ),
        duration,
    )


def compute_streaming_window_averages(
    quotes: DataFrame,
    duration: timedelta = WINDOW_DURATION,
    slide: timedelta | None = None,
    lateness: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Compute the streaming equivalent of `compute_window_averages`. Set `slide` to use sliding windows.

    A window closes once the maximum event time across all symbols is `lateness` past its end, and quotes that
    arrive for it afterwards are dropped. Partial aggregation before the shuffle avoids skew from hot symbols.
    """
    watermarked = quotes.where(col("event_time").isNotNull()).withWatermark(
        "event_time", format_interval(lateness)
    )
    window = F.window(
        "event_time", format_interval(duration), format_interval(slide or duration)
    )
    # The initial watermark is the Unix epoch, so pre-1970 windows would be dropped even in the first batch.
    # To avoid that, apply the watermark to a copy of the window end, clamped to at least 1 ms after the epoch.
    clamped_end = greatest("window.end", timestamp_millis(lit(1)))
    windowed = watermarked.select(window, "symbol", "close").select(
        clamped_end.alias(
            "closes_at", metadata=watermarked.schema["event_time"].metadata
        ),
        col("window.start").alias("window_start"),
        "symbol",
        "close",
    )
    return _aggregate_windows(
        windowed.groupBy("closes_at", "window_start", "symbol"), duration
    )


def classify_window_averages(quotes: DataFrame) -> DataFrame:
    """Compute window averages of finite quotes, with an upsert `outcome` derived from their `is_new` flags.

    The outcome is 'kept' if none of a window's quotes are new, 'inserted' if all are, and 'updated' otherwise.
    """
    outcome = (
        when(~bool_or("is_new"), "kept")
        .when(bool_and("is_new"), "inserted")
        .otherwise("updated")
    )
    return (
        filter_finite_quotes(quotes)
        .groupBy(
            period_start("event_time", WINDOW_DURATION).alias("window_start"), "symbol"
        )
        .agg(
            count("*").alias("quote_count"),
            avg("close").alias("moving_avg"),
            outcome.alias("outcome"),
        )
    )


def compute_average_coverage(
    stored_quotes: DataFrame, averages: DataFrame
) -> DataFrame:
    """Reconcile stored quote counts with the counts in the streaming averages, per window and symbol.

    The difference is the number of quotes dropped as late. Quotes with a null event time fall under a null window.
    """
    stored_rows = stored_quotes.select(
        period_start("event_time", WINDOW_DURATION).alias("window_start"), "symbol"
    )
    average_rows = averages.select(
        "window_start", "symbol", "quote_count", "moving_avg"
    )
    return (
        stored_rows.unionByName(average_rows, allowMissingColumns=True)
        .groupBy("window_start", "symbol")
        .agg(
            count_if(col("quote_count").isNull()).alias("stored_count"),
            coalesce(F.max("quote_count"), lit(0)).alias("averaged_count"),
            F.max("moving_avg").alias("moving_avg"),
        )
    )


def _aggregate_windows(grouped: GroupedData, duration: timedelta) -> DataFrame:
    averages = grouped.agg(
        count("*").alias("quote_count"), avg("close").alias("moving_avg")
    )
    window_end = add_duration("window_start", duration).alias("window_end")
    return averages.select(
        "window_start", window_end, "symbol", "quote_count", "moving_avg"
    )
