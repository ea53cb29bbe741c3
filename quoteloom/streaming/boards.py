"""Small tables updated incrementally from the stream: latest quotes, price alerts and the most frequent symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit, min_by, struct, when
from pyspark.sql.streaming import StreamingQuery

from quoteloom.functions.numbers import relative_change
from quoteloom.operators.market import (
    move_direction,
    get_latest_quotes,
    compute_price_moves,
)
from quoteloom.operators.messages import decode_quotes
from quoteloom.sources.scratch import cached
from quoteloom.sources.versioned import VersionedTable
from quoteloom.streaming.batches import Batch
from quoteloom.streaming.runner import StreamRunner

# Maximum number of symbols tracked in the frequent-symbols summary.
MAX_COUNTERS = 2000

_ALERT_KEYS = ("symbol", "trade_date", "direction")
_CLOSE_COLUMNS = ("close", "previous_close")


def upsert_latest_quotes(board: VersionedTable, quotes: DataFrame) -> None:
    """Upsert quotes into the latest-quotes table. An older quote never replaces a newer one."""
    board.merge(
        get_latest_quotes(quotes),
        lambda existing, updates: get_latest_quotes(existing.unionByName(updates)),
    )


def start_board(
    messages: DataFrame,
    board: str,
    runner: StreamRunner,
    stored: DataFrame | None = None,
) -> StreamingQuery:
    """Maintain each symbol's latest priced quote in the `board` table. A new table is seeded from `stored`."""
    table = VersionedTable(messages.sparkSession, board)
    if stored is not None and not table.exists():
        upsert_latest_quotes(table, stored)
    quotes = decode_quotes(messages, numbers=_CLOSE_COLUMNS)
    return runner.start_batches(
        quotes, lambda batch: upsert_latest_quotes(batch.table(board), batch.rows)
    )


def with_change_pct(board: DataFrame) -> DataFrame:
    """Add `change_pct`, the percentage change from the previous close; null unless the previous close is positive."""
    change_pct = when(
        col("previous_close") > 0, 100 * relative_change("close", "previous_close")
    )
    return board.withColumn("change_pct", change_pct)


def start_move_alerts(
    messages: DataFrame, alerts: str, runner: StreamRunner, threshold: float = 0.02
) -> StreamingQuery:
    """Maintain one alert per symbol, New York trade date and direction for price moves that exceed `threshold`.

    Each alert records the earliest breach. If an earlier breach arrives late, it updates the existing alert
    instead of creating another.
    """

    def keep_earliest_breach(existing: DataFrame, updates: DataFrame) -> DataFrame:
        breach = struct("message_id", "event_time", "close", "price_move")
        first_breach = min_by(breach, struct("event_time", "message_id")).alias("first")
        return (
            existing.unionByName(updates)
            .groupBy(*_ALERT_KEYS)
            .agg(first_breach)
            .select(*_ALERT_KEYS, "first.*")
        )

    moves = compute_price_moves(
        decode_quotes(messages, ["message_id"], _CLOSE_COLUMNS)
    ).where(F.abs("price_move") > threshold)
    breaches = moves.select(
        "symbol",
        "trade_date",
        move_direction(),
        "message_id",
        "event_time",
        "close",
        "price_move",
    )
    return runner.start_batches(
        breaches,
        lambda batch: batch.table(alerts, "trade_date").merge(
            batch.rows, keep_earliest_breach
        ),
    )


def start_symbol_counters(
    messages: DataFrame,
    summary: str,
    runner: StreamRunner,
    counters: int = MAX_COUNTERS,
) -> StreamingQuery:
    """Estimate message counts per symbol in a table of at most `counters` rows, regardless of symbol cardinality.

    Uses the mergeable form of the Misra-Gries summary (Agarwal et al. 2012). `count_estimate` never
    overestimates, and underestimates by at most `total_count / counters`.
    """

    def update_counters(batch: Batch) -> None:
        table = batch.table(summary)
        with cached(
            batch.rows.groupBy("symbol").agg(count("*").alias("count_estimate"))
        ) as batch_counts:
            counts, total_count = (
                batch_counts,
                batch_counts.agg(F.sum("count_estimate")).first()[0] or 0,
            )
            if table.exists():
                existing_counts = table.read()
                counts = counts.unionByName(existing_counts.drop("total_count"))
                total_count += existing_counts.agg(F.max("total_count")).first()[0] or 0
            table.replace(
                _merge_and_prune_counters(counts, counters).withColumn(
                    "total_count", lit(total_count).cast("long")
                )
            )

    symbols = (
        decode_quotes(messages, numbers=())
        .select("symbol")
        .where(col("symbol").isNotNull())
    )
    return runner.start_batches(symbols, update_counters)


def get_frequent_symbols(
    summary: DataFrame, share: float = 0.005, counters: int = MAX_COUNTERS
) -> DataFrame:
    """Return every symbol with at least `share` of the messages, and none with less than `share - 1 / counters`."""
    return summary.where(
        col("count_estimate") >= (share - 1 / counters) * col("total_count")
    )


def _merge_and_prune_counters(counts: DataFrame, counters: int) -> DataFrame:
    """Sum counts per symbol and keep the top `counters`. If the summary is full, subtract its minimum from each."""
    merged_counts = counts.groupBy("symbol").agg(
        F.sum("count_estimate").alias("count_estimate")
    )
    top_counts = merged_counts.orderBy(desc("count_estimate"), "symbol").limit(counters)
    decrement = top_counts.agg(
        when(count("*") == counters, F.min("count_estimate")).otherwise(0)
    ).scalar()
    return top_counts.withColumn("count_estimate", col("count_estimate") - decrement)
