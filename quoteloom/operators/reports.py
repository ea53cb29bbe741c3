"""Symbol rankings and price chart data for the most-quoted symbols."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count,
    count_if,
    desc,
    isnan,
    lit,
    max_by,
    try_divide,
)

from quoteloom.functions.numbers import integer_divide
from quoteloom.functions.times import MARKET_ZONE, format_clock_time, local_time
from quoteloom.operators.numbering import number_rows
from quoteloom.operators.series import Series

TOP_SYMBOLS = 5

_CHART_ORDER = ("event_time", "close", "high", "low")


def is_clean() -> Column:
    """Check that a quote can be plotted: symbol, time, close, high and low are all non-null and not NaN."""
    condition = col("symbol").isNotNull() & col("event_time").isNotNull()
    for price_col in ("close", "high", "low"):
        condition &= col(price_col).isNotNull() & ~isnan(price_col)
    return condition


def get_top_symbols(quotes: DataFrame, top_n: int = TOP_SYMBOLS) -> DataFrame:
    """Return the `top_n` symbols by descending quote count, breaking ties by ascending symbol."""
    counts = quotes.groupBy("symbol").agg(count("*").alias("quote_count"))
    return counts.orderBy(desc("quote_count"), "symbol").limit(top_n)


def compute_symbol_ranking(quotes: DataFrame) -> DataFrame:
    """Rank all symbols by clean quote count, starting at 1, and add their share of all clean quotes."""
    counts = (
        quotes.where(col("symbol").isNotNull())
        .groupBy("symbol")
        .agg(count("*").alias("quote_count"), count_if(is_clean()).alias("clean_count"))
    )
    ranked = number_rows(
        counts, [desc("clean_count"), "symbol"], "symbol_rank", start=1
    )
    return ranked.withColumn(
        "clean_share",
        try_divide("clean_count", ranked.agg(F.sum("clean_count")).scalar()),
    )


def build_price_series(
    quotes: DataFrame, top_n: int = TOP_SYMBOLS, time_zone: str = MARKET_ZONE
) -> DataFrame:
    """Return the clean quotes of the most-quoted symbols, with local time labels.

    `seq` is ordered by event time rather than by label, since local time repeats an hour when DST ends.
    """
    top_symbols, series = _build_top_symbol_series(quotes, top_n)
    rank = array_position(lit(top_symbols).cast("array<string>"), col("symbol"))
    numbered = series.with_position("seq", start=1).rows.withColumn(
        "local_time", local_time("event_time", time_zone)
    )
    return numbered.select(
        "symbol",
        rank.cast("int").alias("symbol_rank"),
        "seq",
        "event_time",
        "local_time",
        format_clock_time("local_time").alias("time_label"),
        "close",
        "high",
        "low",
    )


def downsample_price_series(
    quotes: DataFrame, top_n: int = TOP_SYMBOLS, max_points: int = 500
) -> DataFrame:
    """Downsample each top symbol's series to at most `max_points` evenly sized buckets, preserving minima and maxima."""
    _, series = _build_top_symbol_series(quotes, top_n)
    numbered = series.with_position("place").with_count("length").rows
    point_no = integer_divide(col("place") * max_points, col("length")).cast("int")
    return numbered.groupBy("symbol", point_no.alias("point_no")).agg(
        count("*").alias("quote_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        max_by("close", "place").alias("last_close"),
        F.min("close").alias("min_close"),
        F.max("close").alias("max_close"),
        F.max("high").alias("max_high"),
        F.min("low").alias("min_low"),
    )


def _build_top_symbol_series(quotes: DataFrame, top_n: int) -> tuple[list[str], Series]:
    """Return the `top_n` symbols and a series of their clean quotes, selected with a pushed-down filter."""
    clean_quotes = quotes.where(is_clean()).select("symbol", *_CHART_ORDER)
    sizes = dict(get_top_symbols(clean_quotes, top_n).collect())
    top_symbols = list(sizes)
    return top_symbols, Series.of(
        clean_quotes.where(col("symbol").isin(top_symbols)),
        "symbol",
        _CHART_ORDER,
        sizes=sizes,
    )
