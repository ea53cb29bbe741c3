"""Streaming window averages. Open windows are kept in Spark's state store, so they survive a restart."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, max_by, row_number
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.times import MINUTE
from quoteloom.operators.averages import (
    WATERMARK_DELAY,
    WINDOW_DURATION,
    compute_streaming_window_averages,
)
from quoteloom.operators.messages import decode_closes
from quoteloom.operators.quotes import filter_finite_quotes
from quoteloom.streaming.batches import Batch
from quoteloom.streaming.runner import StreamRunner


def start_live_average(
    messages: DataFrame,
    feed: str | None,
    runner: StreamRunner,
    size: timedelta = WINDOW_DURATION,
    lateness: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each batch's updated averages to the `feed` directory, or print them if `feed` is None."""
    return _start_feed(
        compute_streaming_window_averages(
            decode_closes(messages), size, lateness=lateness
        ),
        feed,
        runner,
    )


def start_sliding_average(
    messages: DataFrame,
    feed: str | None,
    runner: StreamRunner,
    size: timedelta = WINDOW_DURATION,
    slide: timedelta = MINUTE,
    lateness: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Like `start_live_average`, but average only finite closes, over sliding windows that start every `slide`."""
    quotes = filter_finite_quotes(decode_closes(messages))
    return _start_feed(
        compute_streaming_window_averages(quotes, size, slide, lateness), feed, runner
    )


def start_closed_windows(
    messages: DataFrame,
    table: str,
    runner: StreamRunner,
    size: timedelta = WINDOW_DURATION,
    lateness: timedelta = WATERMARK_DELAY,
) -> StreamingQuery:
    """Append each window's final average to a Parquet directory once, after the watermark closes the window."""
    averages = compute_streaming_window_averages(
        decode_closes(messages), size, lateness=lateness
    )
    return runner.start(
        averages.writeStream.outputMode("append")
        .format("parquet")
        .option("path", table)
    )


def get_latest_averages(feed: DataFrame) -> DataFrame:
    """Return the latest update in the feed for each window and symbol."""
    return feed.groupBy("window_start", "window_end", "symbol").agg(
        *(
            max_by(name, "batch_no").alias(name)
            for name in ("quote_count", "moving_avg")
        )
    )


def number_updates(feed: DataFrame) -> DataFrame:
    """Add `update_no`, a 1-based sequence number per window and symbol, and an `is_latest` flag."""
    update_window = Window.partitionBy("window_start", "symbol").orderBy("batch_no")
    return feed.withColumns(
        {
            "update_no": row_number().over(update_window),
            "is_latest": lead("batch_no").over(update_window).isNull(),
        }
    )


def _start_feed(
    averages: DataFrame, feed: str | None, runner: StreamRunner
) -> StreamingQuery:
    if feed is None:
        return runner.start_batches(averages, _print_batch, mode="update")
    return runner.start_batches(
        averages, lambda batch: batch.append(batch.rows, feed), mode="update"
    )


def _print_batch(batch: Batch) -> None:
    """Print every row, fetching one partition at a time. Spark's console sink would collect all rows and show 20."""
    print(f"Batch {batch.number}", "\t".join(batch.rows.columns), sep="\n")
    for row in batch.rows.select(
        *(col(name).cast("string") for name in batch.rows.columns)
    ).toLocalIterator():
        print(*("null" if value is None else value for value in row), sep="\t")
