"""OHLC bars, daily statistics and return correlations, derived from polled close prices.

Only `close` is used, because a quote's open, high and low describe its whole trading day.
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
    concat_ws,
    count,
    covar_pop,
    explode,
    inline,
    lag,
    lead,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    row_number,
    sequence,
    sqrt,
    stddev_pop,
    struct,
    timestamp_micros,
    try_divide,
    unix_date,
    unix_micros,
    var_pop,
    when,
)

from quoteloom.functions.numbers import finite_or_null, is_valid_price, relative_change
from quoteloom.functions.quantiles import approx_percentiles
from quoteloom.functions.times import (
    MINUTE,
    local_date,
    to_micros,
    period_start,
    add_duration,
)
from quoteloom.operators.averages import WINDOW_DURATION
from quoteloom.operators.quotes import (
    CLOSE_ORDER,
    build_close_series,
    filter_priced_quotes,
)
from quoteloom.operators.reports import TOP_SYMBOLS, get_top_symbols
from quoteloom.operators.series import Series
from quoteloom.sources.scratch import prepare_lookup_table


def with_returns(series: Series) -> Series:
    """Add `returns`, the relative change in `close` from the previous row."""
    return series.with_neighbours(
        lambda window: {"returns": relative_change("close", lag("close").over(window))},
        before=1,
    )


def build_price_bars(
    quotes: DataFrame, bar_minutes: Sequence[int] = (5, 60)
) -> DataFrame:
    """Build OHLC bars with a time-weighted average close for each interval in `bar_minutes`."""

    def assign_bar(minutes: int) -> Column:
        start = period_start("event_time", minutes * MINUTE)
        valid_until = least("next_time", add_duration(start, minutes * MINUTE))
        weight = unix_micros(valid_until) - unix_micros("event_time")
        return struct(
            lit(minutes).alias("bar_minutes"),
            start.alias("bar_start"),
            weight.alias("weight"),
        )

    series = _with_next_time(
        build_close_series(filter_priced_quotes(quotes)).with_position("place")
    )
    bar_quotes = series.rows.select(
        "symbol", "place", "close", inline(array(*map(assign_bar, bar_minutes)))
    )
    return bar_quotes.groupBy("symbol", "bar_minutes", "bar_start").agg(
        min_by("close", "place").alias("bar_open"),
        F.max("close").alias("bar_high"),
        F.min("close").alias("bar_low"),
        max_by("close", "place").alias("bar_close"),
        (F.sum(col("close") * col("weight")) / F.sum("weight")).alias("weighted_close"),
        count("*").alias("quote_count"),
    )


def resample_to_minutes(
    quotes: DataFrame, max_age: timedelta = 5 * MINUTE
) -> DataFrame:
    """Resample each symbol's close to a one-minute grid, forward-filling while the quote's age is under `max_age`."""
    step_micros = to_micros(MINUTE)
    closes = _with_next_time(build_close_series(filter_priced_quotes(quotes))).rows
    quoted_at = unix_micros("event_time")
    first_minute = quoted_at + pmod(-quoted_at, lit(step_micros))
    expires_at = least(unix_micros("next_time"), quoted_at + to_micros(max_age))
    minutes = explode(sequence(first_minute, expires_at - 1, lit(step_micros)))
    return (
        closes.where(first_minute < expires_at)
        .withColumn("minute", minutes)
        .select(
            "symbol",
            timestamp_micros("minute").alias("grid_time"),
            "close",
            col("event_time").alias("quote_time"),
            (col("minute") - quoted_at >= step_micros).alias("is_carried"),
        )
    )


def compute_daily_summary(quotes: DataFrame) -> DataFrame:
    """Compute the last close, daily return, realized volatility and maximum drawdown per symbol and New York date."""
    dated = filter_priced_quotes(quotes).select(
        "symbol", local_date("event_time").alias("trade_date"), "event_time", "close"
    )
    keyed = dated.withColumn(
        "symbol_day", concat_ws("/", "symbol", unix_date("trade_date"))
    )
    series = Series.of(keyed, "symbol_day", CLOSE_ORDER).with_position("place")
    intraday_returns = with_returns(series.with_running_max("peak", col("close"))).rows
    daily_stats = intraday_returns.groupBy("symbol", "trade_date").agg(
        count("*").alias("quote_count"),
        max_by("close", "place").alias("last_close"),
        sqrt(F.sum(coalesce(col("returns") * col("returns"), lit(0.0)))).alias(
            "realized_volatility"
        ),
        F.max(1 - col("close") / col("peak")).alias("max_drawdown"),
    )
    # Only one row per symbol and day remains, so a plain window is safe even for hot symbols.
    previous_day_close = lag("last_close").over(
        Window.partitionBy("symbol").orderBy("trade_date")
    )
    day_return = relative_change("last_close", previous_day_close).alias("day_return")
    return daily_stats.select(
        "symbol",
        "trade_date",
        "quote_count",
        "last_close",
        day_return,
        "realized_volatility",
        "max_drawdown",
    )


def get_latest_quotes(quotes: DataFrame, by: Sequence[str] = ("symbol",)) -> DataFrame:
    """Return the latest quote with a valid price per group, breaking ties by highest close, then previous close.

    Can be applied incrementally: running it on a prior result plus new quotes matches a full recompute.
    """
    quote = struct(
        "event_time", "close", finite_or_null("previous_close").alias("previous_close")
    )
    return (
        filter_priced_quotes(quotes)
        .groupBy(*by)
        .agg(F.max(quote).alias("latest"))
        .select(*by, "latest.*")
    )


def compute_price_moves(quotes: DataFrame) -> DataFrame:
    """Keep quotes with a valid close and previous close, adding `trade_date` and the relative `price_move`."""
    valid_quotes = filter_priced_quotes(quotes).where(is_valid_price("previous_close"))
    return valid_quotes.withColumns(
        {
            "trade_date": local_date("event_time"),
            "price_move": relative_change("close", "previous_close"),
        }
    )


def move_direction() -> Column:
    """Label a non-zero `price_move` as 'up' or 'down'."""
    return when(col("price_move") > 0, "up").otherwise("down").alias("direction")


def get_top_movers(quotes: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each day's top gainers and losers, based on each symbol's last quote of the day."""
    end_of_day_moves = compute_price_moves(
        get_latest_quotes(compute_price_moves(quotes), by=["symbol", "trade_date"])
    )
    movers = end_of_day_moves.where(col("price_move") != 0).select(
        "*", move_direction()
    )
    # Spark applies the rank limit before the shuffle, so no single task receives all of a day's symbols.
    rank_window = Window.partitionBy("trade_date", "direction").orderBy(
        F.abs("price_move").desc(), "symbol"
    )
    ranked = movers.withColumn("mover_rank", row_number().over(rank_window)).where(
        col("mover_rank") <= top_n
    )
    return ranked.select(
        "trade_date", "direction", "mover_rank", "symbol", "close", "price_move"
    )


def estimate_return_quantiles(quotes: DataFrame) -> DataFrame:
    """Compute the exact min and max and the approximate p1, p50 and p99 of each symbol's quote-to-quote returns."""
    returns = with_returns(build_close_series(filter_priced_quotes(quotes))).rows.where(
        col("returns").isNotNull()
    )
    return returns.groupBy("symbol").agg(
        count("*").alias("return_count"),
        F.min("returns").alias("min_return"),
        *approx_percentiles("returns", (1, 50, 99)),
        F.max("returns").alias("max_return"),
    )


def compute_window_returns(
    quotes: DataFrame, duration: timedelta = WINDOW_DURATION
) -> DataFrame:
    """Compute each symbol's returns between the last closes of adjacent time windows."""
    closes = (
        filter_priced_quotes(quotes)
        .groupBy("symbol", period_start("event_time", duration).alias("window_start"))
        .agg(F.max(struct("event_time", "close"))["close"].alias("close"))
    )
    # One row per symbol and window remains, so partition size is bounded by the time range, not polling frequency.
    symbol_window = Window.partitionBy("symbol").orderBy("window_start")
    is_adjacent = add_duration(
        lag("window_start").over(symbol_window), duration
    ) == col("window_start")
    returns = when(
        is_adjacent, relative_change("close", lag("close").over(symbol_window))
    )
    return closes.select("symbol", "window_start", returns.alias("returns")).where(
        col("returns").isNotNull()
    )


def compute_return_correlations(
    quotes: DataFrame, benchmark_count: int = TOP_SYMBOLS, min_windows: int = 10
) -> DataFrame:
    """Compute the correlation and beta of each symbol's window returns, using the most-quoted symbols as benchmarks.

    Each return joins to at most `benchmark_count` others, so the cost scales linearly with the input.
    """
    benchmarks = [
        row.symbol
        for row in get_top_symbols(
            filter_priced_quotes(quotes), benchmark_count
        ).collect()
    ]
    benchmark_returns = compute_window_returns(
        quotes.where(col("symbol").isin(benchmarks))
    )
    benchmark_returns = prepare_lookup_table(
        benchmark_returns.withColumnsRenamed(
            {"symbol": "leader", "returns": "leader_returns"}
        )
    )
    pairs = (
        compute_window_returns(quotes)
        .join(benchmark_returns, "window_start")
        .where(col("symbol") != col("leader"))
    )

    def has_variance(name: str) -> Column:
        return F.min(name) != F.max(name)

    covariance = covar_pop("returns", "leader_returns")
    correlation = try_divide(
        covariance, stddev_pop("returns") * stddev_pop("leader_returns")
    )
    beta = when(
        has_variance("returns"), try_divide(covariance, var_pop("leader_returns"))
    ).otherwise(0.0)
    pair_stats = pairs.groupBy("symbol", "leader").agg(
        count("*").alias("window_count"),
        when(
            has_variance("returns") & has_variance("leader_returns"), correlation
        ).alias("correlation"),
        when(has_variance("leader_returns"), beta).alias("beta"),
    )
    return pair_stats.where(col("window_count") >= min_windows)


def _with_next_time(series: Series) -> Series:
    return series.with_neighbours(
        lambda window: {"next_time": lead("event_time").over(window)}, after=1
    )
