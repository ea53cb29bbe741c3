"""Quote filters and orderings shared by the other operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from quoteloom.functions.numbers import is_finite, is_valid_price
from quoteloom.operators.numbering import number_rows
from quoteloom.operators.series import Series
from quoteloom.sources.scratch import prepare_lookup_table

# Sort by time and break ties on all other columns, so results never depend on storage order.
CLOSE_ORDER = ("event_time", "close")
TIE_BREAKERS = ("open", "high", "low", "volume", "previous_close", "timestamp")
QUOTE_ORDER = (*CLOSE_ORDER, *TIE_BREAKERS)

# Symbol lists up to this size are pushed down as a filter; longer ones use a semi join.
_MAX_PUSHDOWN_SYMBOLS = 500


def timed_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a non-null symbol and event time, as required to build a series."""
    return quotes.where(col("symbol").isNotNull() & col("event_time").isNotNull())


def filter_finite_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a symbol, an event time and a finite close, which may be zero or negative."""
    return timed_quotes(quotes).where(is_finite("close"))


def filter_priced_quotes(quotes: DataFrame) -> DataFrame:
    """Return quotes with a symbol, an event time and a finite, positive close."""
    return timed_quotes(quotes).where(is_valid_price("close"))


def build_close_series(quotes: DataFrame, distinct: bool = False) -> Series:
    """Build a series of closes per symbol, ordered by event time and then by ascending close."""
    return Series.of(
        quotes.select("symbol", *CLOSE_ORDER), "symbol", CLOSE_ORDER, distinct=distinct
    )


def get_distinct_symbols(df: DataFrame) -> DataFrame:
    """Return the distinct non-null symbols. Case, whitespace and Unicode form are always significant."""
    return df.select("symbol").where(col("symbol").isNotNull()).distinct()


def get_retrain_symbols(watchlist: DataFrame) -> DataFrame:
    """Return the symbols flagged for retraining by at least one watchlist row."""
    return get_distinct_symbols(watchlist.where("retrain"))


def filter_by_symbols(df: DataFrame, symbols: DataFrame) -> DataFrame:
    """Return the rows whose symbol appears in `symbols`."""
    collected_symbols = [
        symbol for (symbol,) in symbols.select("symbol").take(_MAX_PUSHDOWN_SYMBOLS + 1)
    ]
    if len(collected_symbols) <= _MAX_PUSHDOWN_SYMBOLS:
        return df.where(col("symbol").isin(collected_symbols))
    return df.join(
        prepare_lookup_table(get_distinct_symbols(symbols)), "symbol", "left_semi"
    )


def exclude_existing_quotes(quotes: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the quotes whose (`symbol`, `event_time`) key is not in `existing`, regardless of prices."""
    join_keys = ["symbol", "event_time"]
    return quotes.join(
        prepare_lookup_table(existing.select(*join_keys).distinct()),
        join_keys,
        "left_anti",
    )


def sort_and_number_quotes(
    quotes: DataFrame, symbols: DataFrame | None = None
) -> DataFrame:
    """Return the quotes for `symbols` with a 1-based `seq` column, ordered by symbol and time.

    All quotes are included if `symbols` is None or empty.
    """
    if symbols is not None and not symbols.isEmpty():
        quotes = filter_by_symbols(quotes, symbols)
    return number_rows(quotes, ["symbol", *QUOTE_ORDER], "seq", start=1).select(
        "seq", *quotes.columns
    )


def preview(numbered_quotes: DataFrame, count: int = 5) -> DataFrame:
    """Return the first `count` rows of a `sort_and_number_quotes` result."""
    return numbered_quotes.orderBy("seq").limit(count)
