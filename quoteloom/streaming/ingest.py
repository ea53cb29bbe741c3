"""Consumers that persist topic messages: the archive, the quote store, and its validated and deduplicated variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from quoteloom.operators.archive import to_archive_lines
from quoteloom.operators.messages import decode_quotes, classify_messages
from quoteloom.operators.quotes import timed_quotes
from quoteloom.operators.spans import DailySpans, quote_partition_date
from quoteloom.schemas import QUOTE_COLUMNS, QUOTES
from quoteloom.sources import files
from quoteloom.sources.scratch import cached
from quoteloom.streaming.batches import Batch
from quoteloom.streaming.runner import StreamRunner


def start_archive(
    messages: DataFrame, archive: str, runner: StreamRunner
) -> StreamingQuery:
    """Append each valid message to `archive` as one line of text. Skipped ones are counted in the query progress."""
    is_skipped = col("line_text").isNull()
    lines = to_archive_lines(messages).observe(
        "archive",
        count("line_text").alias("archived"),
        count_if(is_skipped).alias("skipped"),
    )
    return runner.start(
        lines.where(~is_skipped).writeStream.format("text").option("path", archive)
    )


def start_store(
    messages: DataFrame,
    store: str,
    runner: StreamRunner,
    legacy_zone: str | None = None,
    by_date: bool = False,
) -> StreamingQuery:
    """Append one decoded row per message to a Parquet directory. Spark readers see only committed files.

    `by_date` partitions the output by UTC date, so that jobs reading specific dates can prune the other partitions.
    """
    quotes = decode_quotes(messages, legacy_zone=legacy_zone)
    writer = quotes.writeStream
    if by_date:
        writer = quotes.withColumn(
            "utc_date", quote_partition_date()
        ).writeStream.partitionBy("utc_date")
    return runner.start(writer.format("parquet").option("path", store))


def start_validation(
    messages: DataFrame, accepted: str, quarantine: str, runner: StreamRunner
) -> StreamingQuery:
    """Append valid messages to a typed table, and quarantine invalid ones with their raw payload and `verdict`."""

    def route_batch(batch: Batch) -> None:
        is_valid = col("verdict") == "ok"
        with cached(
            batch.rows.withColumn("value", when(~is_valid, col("value")))
        ) as classified:
            batch.append(
                classified.where(is_valid).select("message_id", *QUOTE_COLUMNS),
                accepted,
            )
            batch.append(
                classified.where(~is_valid).select(*messages.columns, "verdict"),
                quarantine,
            )

    return runner.start_batches(classify_messages(messages), route_batch)


def start_distinct_store(
    messages: DataFrame, store: str, runner: StreamRunner
) -> StreamingQuery:
    """Deduplicate timestamped quotes and append them to a Parquet directory partitioned by UTC date.

    The output itself serves as the deduplication state: each batch is compared with the stored quotes in its time
    range. Duplicates are therefore detected however late they arrive, and a replayed batch adds only missing rows.
    Watermark-based deduplication would instead drop quotes that are late but not duplicates.
    """

    def write_quotes(quotes: DataFrame) -> None:
        quotes.withColumn("utc_date", quote_partition_date()).write.parquet(
            store, "append", partitionBy="utc_date"
        )

    def append_new_quotes(batch: Batch) -> None:
        partitions_by_date = {
            name.partition("=")[2]: name
            for name in files.list_names(batch.spark, store)
        }
        if not partitions_by_date:
            write_quotes(batch.rows.distinct())
            return
        with cached(batch.rows.distinct()) as quotes:
            spans = DailySpans.of(quotes)
            partition_paths = [
                f"{store}/{partitions_by_date[date]}"
                for date in spans.dates
                if date in partitions_by_date
            ]
            write_quotes(
                quotes.subtract(
                    spans.narrow(
                        batch.spark.read.schema(QUOTES).parquet(*partition_paths)
                    )
                )
            )

    return runner.start_batches(
        timed_quotes(decode_quotes(messages)), append_new_quotes
    )
