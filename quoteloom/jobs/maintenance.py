"""Quote store maintenance: archive migration, string timestamp conversion, backfill and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, unix_micros, when

from quoteloom.functions.times import MARKET_ZONE, DateRange, utc_date
from quoteloom.operators.archive import (
    deduplicate_archived_quotes,
    parse_lines,
    filter_rejected_lines,
    filter_valid_quotes,
)
from quoteloom.operators.quotes import timed_quotes, exclude_existing_quotes
from quoteloom.operators.spans import DailySpans, quote_partition_date
from quoteloom.schemas import QUOTE_COLUMNS
from quoteloom.sources.scratch import cached, scope, materialize
from quoteloom.sources.tables import with_typed_times
from quoteloom.sources.versioned import VersionedTable, save


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten table does not account for every source row."""


def migrate_archive(
    lines: DataFrame, table: str, quarantine: str, legacy_zone: str = MARKET_ZONE
) -> DataFrame:
    """Write valid quotes in either archive format to `table`, and all other lines to `quarantine`."""
    rejected_line_text = when(col("reason").isNotNull(), col("line_text"))
    with cached(
        parse_lines(lines, legacy_zone).withColumn("line_text", rejected_line_text)
    ) as parsed_lines:
        save(filter_rejected_lines(parsed_lines), quarantine)
        return save(filter_valid_quotes(parsed_lines), table)


def coerce_store(stored: DataFrame, output_path: str) -> DataFrame:
    """Convert `event_time` to a timestamp if needed, write the store to `output_path`, and return it.

    No rows are dropped. `time_text` preserves the original string so that parse failures can be investigated.
    """
    is_string = dict(stored.dtypes)["event_time"] == "string"
    with_raw_time = stored.withColumn(
        "time_text", col("event_time") if is_string else lit(None).cast("string")
    )
    return save(
        with_typed_times(with_raw_time).select(*QUOTE_COLUMNS, "time_text"), output_path
    )


@scope()
def backfill_store(
    lines: DataFrame, stored: DataFrame, merged: str, legacy_zone: str = MARKET_ZONE
) -> DataFrame:
    """Append archived quotes missing from the store to the table `merged`, and return them as written.

    `merged` is partitioned by date. Each run first copies new rows from `stored`, then compares the archive
    against `merged` itself, so reruns are idempotent and complete any interrupted run.
    """
    table = VersionedTable(stored.sparkSession, merged, "utc_date", plain=True)
    _copy_new_rows(_with_utc_date(stored), table)
    candidates = materialize(
        deduplicate_archived_quotes(
            filter_valid_quotes(parse_lines(lines, legacy_zone))
        )
    )
    spans = DailySpans.of(candidates)
    missing_quotes = exclude_existing_quotes(
        candidates, spans.narrow(table.read(spans.dates))
    )
    return table.append(_with_utc_date(missing_quotes)).drop("utc_date")


def compact_store(
    stored: DataFrame, output_path: str, quarantine: str, dates: DateRange = DateRange()
) -> DataFrame:
    """Rewrite the store partitioned by UTC date and sorted by symbol and time, collapsing duplicates into a `copies` count.

    Quotes with a null symbol or time go to `quarantine`. Partitions are replaced only if the compacted and quarantined
    rows account for every stored row. `dates` limits which dates are read and replaced. Returns the whole table.
    """
    spark = stored.sparkSession
    in_date_range = dates.holds_time("event_time")
    quotes_in_range = stored.where(in_date_range)
    quarantine_table = VersionedTable(spark, quarantine, plain=True)
    invalid_quotes = quotes_in_range.where(
        col("symbol").isNull() | col("event_time").isNull()
    )
    quarantine_table.merge(
        invalid_quotes,
        lambda existing, new: existing.where(~in_date_range).unionByName(new),
    )
    expected_count = (
        quotes_in_range.count() - quarantine_table.read().where(in_date_range).count()
    )

    def validate_row_count(written_df: DataFrame) -> None:
        actual_count = written_df.agg(F.sum("copies")).first()[0] or 0
        if actual_count != expected_count:
            raise RowCountMismatchError(
                f"the compacted table holds {actual_count} quotes instead of {expected_count}"
            )

    distinct_quotes = (
        timed_quotes(quotes_in_range)
        .groupBy(*QUOTE_COLUMNS)
        .agg(count("*").alias("copies"))
    )
    quotes_with_date = distinct_quotes.select(
        utc_date("event_time").alias("utc_date"), "*"
    )
    table = VersionedTable(
        spark, output_path, "utc_date", plain=True, sort_by=("symbol", "event_time")
    )
    # Range partitioning splits a skewed day or symbol across files, and AQE coalesces small partitions.
    table.replace(
        quotes_with_date.repartitionByRange("utc_date", *table.sort_by),
        validate_row_count,
        dates,
    )
    return table.read()


def _copy_new_rows(stored: DataFrame, table: VersionedTable) -> None:
    """Append stored rows missing from `table`, comparing only dates whose count or time span changed since the last run."""
    checkpoint_table = VersionedTable(table.spark, f"{table.path}/_copied")
    event_micros = unix_micros("event_time")
    daily_stats = stored.groupBy(quote_partition_date().cast("string").alias("day"))
    daily_stats = materialize(
        daily_stats.agg(
            count("*").alias("rows"),
            F.min(event_micros).alias("start"),
            (F.max(event_micros) + 1).alias("end"),
        )
    )
    if not table.exists():
        table.replace(stored)
    elif changed_days := (
        daily_stats.subtract(checkpoint_table.read())
        if checkpoint_table.exists()
        else daily_stats
    ).collect():
        dates = {row.day for row in changed_days}
        candidates = DailySpans(
            {row.day: (row.start, row.end) for row in changed_days if row.day}
        ).narrow(stored)
        if None in dates:
            candidates = candidates.union(stored.where(col("event_time").isNull()))
        table.append(candidates.exceptAll(table.read(dates)))
    checkpoint_table.replace(daily_stats)


def _with_utc_date(quotes: DataFrame) -> DataFrame:
    return quotes.select(*QUOTE_COLUMNS, utc_date("event_time").alias("utc_date"))
