"""Sessionization of each symbol's quotes into periods of continuous polling.

Spark's session windows emit a session only after it closes, and drop late quotes. Here partial sessions are
stored in a table instead, split at UTC midnight so that a batch rewrites only the affected date partitions. Open
sessions are therefore visible, and a late quote can merge two sessions however late it arrives.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.times import MINUTE, period_start, add_duration, utc_date
from quoteloom.operators.messages import decode_closes
from quoteloom.operators.quotes import timed_quotes
from quoteloom.streaming.batches import Batch
from quoteloom.streaming.runner import StreamRunner

MAX_PAUSE = 5 * MINUTE


def start_polling_spells(
    messages: DataFrame,
    spells: str,
    runner: StreamRunner,
    max_pause: timedelta = MAX_PAUSE,
) -> StreamingQuery:
    """Maintain per-day polling sessions in the `spells` table. A gap longer than `max_pause` ends a session."""

    def merge_daily_sessions(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return _merge_sessions(
            existing.unionByName(updates), ["symbol", "utc_date"], max_pause
        )

    def merge_batch(batch: Batch) -> None:
        batch.table(spells, "utc_date").merge(
            _build_partial_sessions(batch.rows, max_pause), merge_daily_sessions
        )

    return runner.start_batches(timed_quotes(decode_closes(messages)), merge_batch)


def build_polling_sessions(
    spells: DataFrame, max_pause: timedelta = MAX_PAUSE
) -> DataFrame:
    """Merge the per-day sessions in `spells` across midnight and compute each session's mean close."""
    mean_close = try_divide("close_sum", "close_count").alias("mean_close")
    sessions = _merge_sessions(spells, ["symbol"], max_pause)
    return sessions.select(
        "symbol", "first_time", "last_time", "quote_count", mean_close
    )


def _build_partial_sessions(quotes: DataFrame, max_pause: timedelta) -> DataFrame:
    """Pre-aggregate quotes into one partial session per symbol, UTC date and time bucket.

    Buckets are too short to contain a session gap. This reduces a hot symbol to a few rows.
    """
    time_bucket = period_start("event_time", max_pause).alias("period")
    partial_sessions = quotes.groupBy(
        "symbol", utc_date("event_time").alias("utc_date"), time_bucket
    ).agg(
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        count("*").alias("quote_count"),
        count("close").alias("close_count"),
        F.sum("close").alias("close_sum"),
    )
    return partial_sessions.drop("period")


def _merge_sessions(
    spells: DataFrame, group_keys: Sequence[str], max_pause: timedelta
) -> DataFrame:
    """Merge the sessions in each group that overlap or are at most `max_pause` apart."""
    window = Window.partitionBy(*group_keys).orderBy("first_time")
    max_previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spells.withColumn(
        "follows_pause", col("first_time") > add_duration(max_previous_end, max_pause)
    )
    numbered = flagged.withColumn("spell_no", count_if("follows_pause").over(window))
    merged = numbered.groupBy(*group_keys, "spell_no").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        *(
            F.sum(name).alias(name)
            for name in ("quote_count", "close_count", "close_sum")
        ),
    )
    return merged.drop("spell_no")
