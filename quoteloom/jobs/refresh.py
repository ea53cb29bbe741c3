"""Derived tables that are bootstrapped from the quote store and updated incrementally with each delivery.

Both are partitioned by UTC date, and a delivery overwrites only the affected partitions. A delivered quote is
dropped as a duplicate if the store has its symbol and timestamp, or its `message_id` was already delivered.
Updates are therefore idempotent and independent of how messages are batched into deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from quoteloom.functions.times import period_start, utc_date
from quoteloom.operators import indicators
from quoteloom.operators.averages import WINDOW_DURATION, classify_window_averages
from quoteloom.operators.quotes import (
    filter_finite_quotes,
    filter_by_symbols,
    timed_quotes,
    exclude_existing_quotes,
)
from quoteloom.operators.series import get_last_rows
from quoteloom.operators.spans import DailySpans, quote_partition_date
from quoteloom.schemas import FEATURES
from quoteloom.sources.scratch import prepare_lookup_table, scope, materialize
from quoteloom.sources.versioned import VersionedTable

_WINDOW_KEYS = ["window_start", "symbol"]
_TAIL_COLUMNS = ["symbol", "seq", "event_time", "close", "message_id"]


@scope()
def refresh_indicators(stored: DataFrame, delivery: DataFrame, path: str) -> DataFrame:
    """Merge the quotes in `delivery` into the indicator table at `path` and return the table.

    If the table does not exist, it is bootstrapped from `stored`. A late-arriving quote causes its symbol's rows
    to be renumbered and recomputed from that point on. Earlier partitions are read only for late quotes.
    """
    table = VersionedTable(stored.sparkSession, path, "utc_date")
    if not table.exists():
        history = indicators.compute_quote_indicators(stored).withColumn(
            "message_id", lit(None).cast("long")
        )
        table.replace(table.into_files(_with_utc_date(history, "event_time")))
    tail_rows = _tails(table, table.read())
    is_new = col("message_id").isNotNull()

    high_watermarks = prepare_lookup_table(
        tail_rows.groupBy("symbol").agg(F.max("event_time").alias("newest"))
    )
    incoming = materialize(
        indicators.prepare_indicator_inputs(delivery, keep=["message_id"]).join(
            high_watermarks, "symbol", "left"
        )
    )
    is_late = col("event_time") <= col("newest")
    late_spans = DailySpans.of(incoming.where(is_late))
    existing = late_spans.narrow(table.read(late_spans.dates))
    new_quotes = materialize(
        _drop_replayed_messages(
            exclude_existing_quotes(incoming, existing.where(~is_new)), existing
        )
    )

    lookback_rows = _get_lookback_rows(table, tail_rows, new_quotes.where(is_late))
    recompute_starts = indicators.find_recompute_starts(lookback_rows, new_quotes)
    inputs = materialize(
        indicators.select_recompute_inputs(lookback_rows, new_quotes, recompute_starts)
    )

    def filter_unchanged_rows(df: DataFrame) -> DataFrame:
        return (
            df.join(recompute_starts, "symbol", "left")
            .where(indicators.is_before_recompute_start())
            .select(*df.columns)
        )

    affected_dates = DailySpans.of(
        inputs.where(~indicators.is_before_recompute_start())
    ).dates
    recomputed = _with_utc_date(indicators.recompute_indicators(inputs), "event_time")
    table.replace_dates(
        affected_dates,
        filter_unchanged_rows(table.read(affected_dates)).unionByName(recomputed),
    )
    unchanged_tail_rows = filter_unchanged_rows(tail_rows).where(
        ~quote_partition_date().cast("string").isin(*affected_dates)
    )
    _tails(
        table,
        unchanged_tail_rows.union(table.read(affected_dates).select(*_TAIL_COLUMNS)),
    )
    return table.read().select(
        "symbol", "seq", "event_time", is_new.alias("is_new"), *FEATURES
    )


@scope()
def refresh_averages(stored: DataFrame, delivery: DataFrame, path: str) -> DataFrame:
    """Upsert the windows affected by `delivery` into the averages table at `path` and return the table.

    If the table does not exist, it is bootstrapped from `stored`. Delivered quotes are appended to a sidecar log.
    To avoid double counting, affected windows are recomputed from the store and the log rather than incremented.
    """
    stored = _with_window_start(timed_quotes(stored)).withColumn("is_new", lit(False))
    table = VersionedTable(stored.sparkSession, path, "utc_date")
    if not table.exists():
        table.replace(
            table.into_files(
                _with_utc_date(classify_window_averages(stored), "window_start")
            )
        )

    incoming = materialize(
        filter_finite_quotes(delivery).select(
            "message_id", "symbol", "event_time", "close"
        )
    )
    spans = DailySpans.of(incoming, WINDOW_DURATION)
    logged_quotes = _append_to_message_log(incoming, spans, f"{path}/_deliveries")

    affected_windows = prepare_lookup_table(
        _with_window_start(incoming).select(*_WINDOW_KEYS).distinct()
    )
    existing_quotes = spans.narrow(stored).join(
        affected_windows, _WINDOW_KEYS, "left_semi"
    )
    delivered_quotes = _with_window_start(logged_quotes).join(
        affected_windows, _WINDOW_KEYS, "left_semi"
    )
    new_quotes = exclude_existing_quotes(delivered_quotes, existing_quotes).withColumn(
        "is_new", lit(True)
    )
    recomputed = _with_utc_date(
        classify_window_averages(existing_quotes.unionByName(new_quotes)),
        "window_start",
    )
    unchanged = table.read(spans.dates).join(
        affected_windows, _WINDOW_KEYS, "left_anti"
    )
    table.replace_dates(spans.dates, recomputed.unionByName(unchanged))
    return table.read().drop("utc_date")


def _tails(table: VersionedTable, df: DataFrame) -> DataFrame:
    """Return the last few rows per symbol from a small sidecar table of `table`.

    The sidecar is tagged with the table version it reflects, and is rebuilt from `df` if that version is stale.
    """
    tail_table = VersionedTable(
        table.spark, f"{table.path}/_tails", tag=str(table.version())
    )
    tail_table.replace(_get_warm_up_rows(df))
    return tail_table.read()


def _get_lookback_rows(
    table: VersionedTable, tail_rows: DataFrame, late_quotes: DataFrame
) -> DataFrame:
    """Return each symbol's `tail_rows` or, if it has late quotes, all rows since the earliest one's warm-up began."""
    first_late_times = prepare_lookup_table(
        late_quotes.groupBy("symbol").agg(F.min("event_time").alias("event_time"))
    )
    (min_date,) = first_late_times.agg(
        F.min(quote_partition_date()).cast("string")
    ).first()
    if min_date is None:
        return tail_rows
    older_dates = {date for date in table.dates() if date < min_date}
    recent_rows = filter_by_symbols(
        table.read(table.dates() - older_dates), first_late_times
    )
    recent_rows = recent_rows.join(
        first_late_times.withColumnRenamed("event_time", "start"), "symbol"
    )
    warm_up_rows = materialize(
        _get_warm_up_rows(recent_rows.where("event_time < start"))
    )
    warm_up_status = warm_up_rows.groupBy("symbol").agg(
        ((count("*") == indicators.WARM_UP_ROWS) | (F.min("seq") == 1)).alias("is_warm")
    )
    older_rows = filter_by_symbols(
        table.read(older_dates),
        first_late_times.join(warm_up_status.where("is_warm"), "symbol", "left_anti"),
    )
    affected_rows = recent_rows.where("event_time >= start").select(*_TAIL_COLUMNS)
    return materialize(
        tail_rows.join(first_late_times, "symbol", "left_anti")
        .union(_get_warm_up_rows(older_rows))
        .union(warm_up_rows)
        .union(affected_rows)
    )


def _get_warm_up_rows(df: DataFrame) -> DataFrame:
    return get_last_rows(
        df.select(*_TAIL_COLUMNS), "symbol", ["seq"], indicators.WARM_UP_ROWS
    )


def _drop_replayed_messages(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    return incoming.join(
        existing.where(col("message_id").isNotNull()), "message_id", "left_anti"
    )


def _append_to_message_log(
    incoming: DataFrame, spans: DailySpans, path: str
) -> DataFrame:
    """Append messages that are not already in the log and return the logged quotes within `spans`."""
    message_log = VersionedTable(incoming.sparkSession, path, "utc_date")
    if message_log.exists():
        incoming = _drop_replayed_messages(
            incoming, spans.narrow(message_log.read(spans.dates))
        )
    message_log.append(_with_utc_date(incoming, "event_time"))
    return spans.narrow(message_log.read(spans.dates))


def _with_utc_date(df: DataFrame, timestamp_col: str) -> DataFrame:
    return df.withColumn("utc_date", utc_date(timestamp_col))


def _with_window_start(quotes: DataFrame) -> DataFrame:
    return quotes.select(
        "symbol",
        "event_time",
        "close",
        period_start("event_time", WINDOW_DURATION).alias("window_start"),
    )
