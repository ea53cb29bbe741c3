"""Queries that maintain and audit the quote store and the archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.jobs import maintenance
from quoteloom.operators import archive, audits
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import read_table


def migrate_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate archived quotes in the legacy and current formats to one typed table, and return it.

    Legacy lines use New York local time strings instead of epoch milliseconds. Lines matching neither format
    are quarantined with a reason.
    """
    scratch_dir = create_scratch_folder(spark, "migrate")
    lines = read_table(spark, data_dir, "archive_lines")
    return maintenance.migrate_archive(
        lines, f"{scratch_dir}/quotes", f"{scratch_dir}/quarantine"
    )


def archive_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the frequency and line range of each field and JSON type pair in the archive.

    The first and last line of each pair show when a format was in use. Only top-level keys of JSON objects are
    counted.
    """
    return archive.detect_schema_drift(read_table(spark, data_dir, "archive_lines"))


def backfill_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the store with missing quotes from the archive, and return the inserted rows.

    A quote is missing if no stored row has its symbol and event time. The backfill is insert-only and
    idempotent.
    """
    lines = read_table(spark, data_dir, "archive_lines")
    stored_quotes = read_table(spark, data_dir, "stored_quotes")
    return maintenance.backfill_store(
        lines, stored_quotes, create_scratch_folder(spark, "backfill")
    )


def reconcile_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, conflicting, archive-only and store-only event times per symbol and day.

    The archive and store consume the same topic, so any mismatch means a consumer lost or corrupted a message.
    """
    archived_quotes = archive.filter_valid_quotes(
        archive.parse_lines(read_table(spark, data_dir, "archive_lines"))
    )
    return archive.reconcile(
        archived_quotes, read_table(spark, data_dir, "stored_quotes")
    )


def compact_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the store into sorted, deduplicated daily partitions, and return the new table.

    Streaming writes many small files in arrival order; compaction writes fewer files that allow data skipping
    by symbol and event time. Quotes missing either value are quarantined.
    """
    scratch_dir = create_scratch_folder(spark, "compact")
    stored_quotes = read_table(spark, data_dir, "stored_quotes")
    return maintenance.compact_store(
        stored_quotes, f"{scratch_dir}/store", f"{scratch_dir}/quarantine"
    )


def quote_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, conflicts, missing values and invalid prices per symbol.

    Ingestion applies no filters, so data quality issues surface here. A row can be counted in several columns.
    """
    return audits.compute_quote_quality(read_table(spark, data_dir, "stored_quotes"))


def watchlist_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify watchlist symbols as active, silent or never quoted, and other quoted symbols as unlisted.

    The watchlist is maintained manually and drifts from the polled symbols. A symbol is silent if its last
    quote is more than a day older than the latest quote overall.
    """
    stored_quotes = read_table(spark, data_dir, "stored_quotes")
    watchlist = read_table(spark, data_dir, "watchlist")
    return audits.compute_watchlist_coverage(stored_quotes, watchlist)


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than five minutes between quotes, per symbol and trading day.

    Indicators use row-based windows, so they silently span these gaps. Trading days use New York time.
    """
    return audits.find_polling_gaps(read_table(spark, data_dir, "stored_quotes"))


def stale_price_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive quotes in which the vendor returned the same price.

    A run needs at least five distinct quotes spanning at least five minutes. Stale quotes understate volatility
    and inflate forecast accuracy.
    """
    return audits.find_stale_price_runs(read_table(spark, data_dir, "stored_quotes"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find closes that deviate by more than 10% from the centered rolling median.

    A single bad tick distorts its window's average and widens its symbol's scaler range. Sustained level shifts
    are not flagged.
    """
    return audits.find_price_spikes(read_table(spark, data_dir, "stored_quotes"))


def approx_active_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols quoted per hour, per day and overall.

    A sudden drop means that a poller is down. Quote counts are exact, and estimates are typically within 1%.
    """
    return audits.estimate_active_symbols(read_table(spark, data_dir, "stored_quotes"))
