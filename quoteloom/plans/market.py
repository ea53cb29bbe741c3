"""Market analytics queries: averages, chart data, price bars, daily summaries and correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.jobs.refresh import refresh_averages
from quoteloom.jobs.reporting import write_price_report
from quoteloom.operators import averages, market, reports, smoothing
from quoteloom.operators.messages import decode_closes
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import read_table


def window_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average close per symbol and five-minute window over all stored quotes.

    Unlike the live average, this includes late quotes. Duplicates are counted, and quotes with a null symbol
    form their own group.
    """
    return averages.compute_window_averages(
        read_table(spark, data_dir, "stored_quotes")
    )


def refresh_window_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write averages for the stored quotes, upsert new quotes from the topic, and return the table.

    Only affected windows are recomputed, and stored quotes are never double-counted. `outcome` indicates whether
    a window was kept, updated or inserted.
    """
    incoming_df = decode_closes(
        read_table(spark, data_dir, "quote_messages"), keep=["message_id"]
    )
    return refresh_averages(
        read_table(spark, data_dir, "stored_quotes"),
        incoming_df,
        create_scratch_folder(spark, "averages"),
    )


def top_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five symbols with the most clean quotes.

    These are the symbols shown in the price chart. Ties are broken by symbol in ascending order.
    """
    return reports.get_top_symbols(
        read_table(spark, data_dir, "stored_quotes").where(reports.is_clean())
    )


def symbol_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by their number of clean quotes.

    A quote is clean if it has an event time, close, high and low. Trading volume does not affect the ranking.
    """
    return reports.compute_symbol_ranking(read_table(spark, data_dir, "stored_quotes"))


def price_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the close, high and low series of the five most-quoted symbols in New York time.

    This table backs the price chart. Order by `seq`, because local time repeats an hour when DST ends.
    """
    return write_price_report(
        read_table(spark, data_dir, "stored_quotes"),
        create_scratch_folder(spark, "report"),
    )


def chart_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the five most-quoted symbols' price series to at most 500 points each, preserving extremes.

    A chart cannot render millions of quotes, and naive sampling would lose the extremes. Every clean quote is
    aggregated into exactly one point.
    """
    return reports.downsample_price_series(read_table(spark, data_dir, "stored_quotes"))


def price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build five-minute and hourly price bars for each symbol.

    Only positive closes are used. `weighted_close` is a time-weighted average, so bursts of polling do not
    dominate it.
    """
    return market.build_price_bars(read_table(spark, data_dir, "stored_quotes"))


def minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each symbol's closes to a common one-minute grid.

    This makes irregularly polled symbols comparable. Closes are forward-filled for less than five minutes and
    never interpolated.
    """
    return market.resample_to_minutes(read_table(spark, data_dir, "stored_quotes"))


def daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the last price, return, realized volatility and maximum drawdown per symbol and New York date.

    The return is relative to the symbol's previous day with quotes; volatility and drawdown are intraday.
    """
    return market.compute_daily_summary(read_table(spark, data_dir, "stored_quotes"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and losers for each day.

    A move compares the symbol's last close of the day (New York time) with the vendor's previous close.
    """
    return market.get_top_movers(read_table(spark, data_dir, "stored_quotes"))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's return correlation and beta against each of the five most-quoted symbols.

    Both statistics use five-minute returns from the intervals that the two symbols share, and require at least
    ten paired observations.
    """
    return market.compute_return_correlations(
        read_table(spark, data_dir, "stored_quotes")
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of each symbol's quote-to-quote returns.

    The quantiles help identify unusual moves for a symbol. The count, minimum and maximum are exact.
    """
    return market.estimate_return_quantiles(
        read_table(spark, data_dir, "stored_quotes")
    )


def smoothed_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponential moving averages (EMAs) and MACD for each quote with a valid price.

    `macd` is the 12-row EMA minus the 26-row EMA, and `macd_signal` is the 9-row EMA of `macd`. Time gaps do not
    reset the averages.
    """
    return smoothing.compute_smoothed_indicators(
        read_table(spark, data_dir, "stored_quotes")
    )
