"""Message delivery lag and the effect of late data on the streaming averages.

The streaming job is assumed to run one micro-batch per clock minute. A message's lateness is therefore measured
against the high-water mark (`mark`), the maximum event time across all earlier minutes.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
    unix_micros,
    when,
)

from quoteloom.functions.quantiles import approx_percentiles
from quoteloom.functions.times import (
    HOUR,
    MINUTE,
    to_micros,
    period_start,
    seconds_between,
    add_duration,
)
from quoteloom.operators.averages import WATERMARK_DELAY, WINDOW_DURATION
from quoteloom.operators.messages import decode_closes
from quoteloom.sources.scratch import prepare_lookup_table, materialize


def compute_delivery_lag(messages: DataFrame) -> DataFrame:
    """Compute approximate percentiles and the maximum of poll-to-broker lag, in seconds, per UTC arrival hour."""
    hour = period_start("broker_time", HOUR).alias("hour_start")
    lags = _decode_timed_messages(messages).select(
        hour, seconds_between("event_time", "broker_time").alias("lag")
    )
    return lags.groupBy("hour_start").agg(
        count("*").alias("message_count"),
        *approx_percentiles("lag", (50, 95, 99)),
        F.max("lag").alias("max_lag"),
    )


def count_late_messages(
    messages: DataFrame, delay_minutes: Sequence[int] = (0, 1, 5, 15, 60)
) -> DataFrame:
    """For each watermark delay, count the messages the streaming job would drop and the averages affected."""

    def count_dropped(delay: int) -> Column:
        return F.sum(when(_is_late(delay * MINUTE), col("messages"))).alias(
            f"lost_{delay}"
        )

    def sum_or_zero(name: str) -> Column:
        return coalesce(F.sum(name), lit(0))

    def build_summary(delay: int) -> Column:
        return struct(
            lit(delay).alias("allowance_minutes"),
            sum_or_zero("messages").alias("message_count"),
            sum_or_zero(f"lost_{delay}").alias("late_count"),
            count(f"lost_{delay}").alias("affected_windows"),
        )

    window_counts = (
        _aggregate_by_batch(messages)
        .groupBy("window_end", "symbol")
        .agg(F.sum("messages").alias("messages"), *map(count_dropped, delay_minutes))
    )
    return window_counts.agg(
        array(*map(build_summary, delay_minutes)).alias("outcomes")
    ).select(inline("outcomes"))


def replayed_updates(
    messages: DataFrame, lateness: timedelta = WATERMARK_DELAY
) -> DataFrame:
    """Replay stored messages to reconstruct every intermediate average the streaming job would have emitted.

    `update_no` starts at 1 per window and symbol, and `shown_at` is the end of the micro-batch's minute. Spark
    drops late rows using the previous batch's watermark, so the high-water mark lags by an extra minute here.
    """
    running_window = Window.partitionBy("window_end", "symbol").orderBy("minute")
    on_time = _aggregate_by_batch(messages, lag=2 * MINUTE).where(~_is_late(lateness))
    return on_time.select(
        add_duration("window_end", -WINDOW_DURATION).alias("window_start"),
        "window_end",
        "symbol",
        row_number().over(running_window).alias("update_no"),
        add_duration("minute", MINUTE).alias("shown_at"),
        F.sum("messages").over(running_window).alias("quote_count"),
        try_divide(
            F.sum("close_sum").over(running_window),
            F.sum("close_count").over(running_window),
        ).alias("moving_avg"),
    )


def _aggregate_by_batch(messages: DataFrame, lag: timedelta = MINUTE) -> DataFrame:
    """Aggregate timestamped messages by arrival `minute`, window and symbol, with the `mark` as of `lag` earlier."""
    minute = period_start("broker_time", MINUTE).alias("minute")
    window_end = add_duration(
        period_start("event_time", WINDOW_DURATION), WINDOW_DURATION
    ).alias("window_end")
    batch_stats = materialize(
        _decode_timed_messages(messages)
        .groupBy(minute, window_end, "symbol")
        .agg(
            count("*").alias("messages"),
            count("close").alias("close_count"),
            F.sum("close").alias("close_sum"),
            F.max("event_time").alias("newest"),
        )
    )
    # An unpartitioned window is safe here because its input has only one row per clock minute.
    preceding_window = Window.orderBy(unix_micros("minute")).rangeBetween(
        Window.unboundedPreceding, -to_micros(lag)
    )
    max_event_times = batch_stats.groupBy("minute").agg(F.max("newest").alias("newest"))
    high_water_marks = max_event_times.select(
        "minute", F.max("newest").over(preceding_window).alias("mark")
    )
    return batch_stats.join(prepare_lookup_table(high_water_marks), "minute")


def _is_late(watermark_delay: timedelta) -> Column:
    return col("mark").isNotNull() & (
        add_duration("window_end", watermark_delay) <= col("mark")
    )


def _decode_timed_messages(messages: DataFrame) -> DataFrame:
    return decode_closes(messages, keep=["broker_time"]).where(
        col("event_time").isNotNull()
    )
