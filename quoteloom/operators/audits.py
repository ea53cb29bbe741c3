"""Data quality checks for the quote store: invalid rows, polling gaps, stale prices, spikes and watchlist coverage."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    least,
    lit,
    sort_array,
    when,
    xxhash64,
)

from quoteloom.functions.columns import all_not_null, with_pushdown_barrier
from quoteloom.functions.numbers import finite_or_null, relative_change
from quoteloom.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    local_date,
    period_start,
    seconds_between,
    add_duration,
)
from quoteloom.operators.quotes import (
    build_close_series,
    get_distinct_symbols,
    filter_finite_quotes,
    timed_quotes,
)
from quoteloom.schemas import NUMBER_FIELDS

# Log2 of the number of HyperLogLog registers. 14 gives a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14


def compute_quote_quality(quotes: DataFrame) -> DataFrame:
    """Count duplicates, event times with conflicting closes, missing values and invalid prices per symbol.

    Non-finite numbers count as missing. Each grouping level is partially aggregated before its shuffle, so
    neither hot symbols nor heavily duplicated rows cause skew.
    """
    close = col("close")
    high = col("high")
    low = col("low")
    violations = {
        "no_time_count": col("event_time").isNull(),
        "incomplete_count": ~all_not_null(*NUMBER_FIELDS),
        "nonpositive_count": close <= 0,
        "inverted_count": high < low,
        "outside_count": (close > high) | (close < low),
    }
    numeric_cols = [finite_or_null(name).alias(name) for name in NUMBER_FIELDS]
    distinct_quotes = quotes.groupBy(
        "symbol", "event_time", "timestamp", *numeric_cols
    ).agg(count("*").alias("copies"))
    counts_by_time = distinct_quotes.groupBy("symbol", "event_time").agg(
        F.sum("copies").alias("quote_count"),
        F.sum(col("copies") - 1).alias("repeat_count"),
        (F.min(close) != F.max(close)).alias("closes_differ"),
        *(
            F.sum(when(condition, col("copies")).otherwise(0)).alias(name)
            for name, condition in violations.items()
        ),
    )
    return counts_by_time.groupBy("symbol").agg(
        F.sum("quote_count").alias("quote_count"),
        F.sum("repeat_count").alias("repeat_count"),
        count_if(col("closes_differ") & col("event_time").isNotNull()).alias(
            "conflict_count"
        ),
        *(F.sum(name).alias(name) for name in violations),
    )


def find_polling_gaps(
    quotes: DataFrame, threshold: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find gaps longer than `threshold` between a symbol's consecutive quotes on the same New York date."""
    # A qualifying gap cannot fit inside a time bucket of length `threshold`, so only each bucket's first and
    # last quote matter. This limits the window to a few hundred rows per day regardless of polling frequency.
    buckets = (
        timed_quotes(quotes)
        .groupBy(
            "symbol",
            local_date("event_time").alias("trade_date"),
            period_start("event_time", threshold),
        )
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("gap_start"),
        )
    )
    day_window = Window.partitionBy("symbol", "trade_date").orderBy("first_time")
    gaps = buckets.withColumn("gap_end", lead("first_time").over(day_window))
    gap_seconds = seconds_between("gap_start", "gap_end")
    return gaps.where(col("gap_end") > add_duration("gap_start", threshold)).select(
        "symbol",
        "gap_start",
        "gap_end",
        "trade_date",
        gap_seconds.alias("gap_seconds"),
        (floor(gap_seconds / MINUTE.total_seconds()) - 1).alias("missed_polls"),
    )


def find_stale_price_runs(
    quotes: DataFrame, min_quotes: int = 5, min_duration: timedelta = 5 * MINUTE
) -> DataFrame:
    """Find runs of consecutive deduplicated quotes in which a symbol's close does not change."""

    def flag_run_boundaries(window: WindowSpec) -> dict[str, Column]:
        return {
            "opens_run": ~lag("close").over(window).eqNullSafe(col("close")),
            "ends_run": ~lead("close").over(window).eqNullSafe(col("close")),
        }

    def compute_run_stats(window: WindowSpec) -> dict[str, Column]:
        return {
            "run_start": lag("event_time").over(window),
            "quote_count": col("place") - lag("place").over(window) + 1,
        }

    series = build_close_series(
        filter_finite_quotes(quotes), distinct=True
    ).with_position("place")
    # Dropping interior quotes and single-quote runs leaves each run's first and last rows adjacent.
    boundaries = series.with_neighbours(flag_run_boundaries, before=1, after=1).where(
        col("opens_run") != col("ends_run")
    )
    runs = boundaries.with_neighbours(compute_run_stats, before=1).rows.where(
        "ends_run"
    )
    is_stale = (col("quote_count") >= min_quotes) & (
        col("event_time") >= add_duration("run_start", min_duration)
    )
    run_end = col("event_time").alias("run_end")
    return runs.where(is_stale).select(
        "symbol", "run_start", run_end, "close", "quote_count"
    )


def find_price_spikes(
    quotes: DataFrame, radius: int = 4, tolerance: float = 0.1
) -> DataFrame:
    """Find deduplicated quotes whose close deviates from the centred rolling median by more than `tolerance`.

    The median spans `radius` quotes on each side. It tracks level shifts immediately, so only brief spikes are flagged.
    """
    offsets = {
        f"close_{index}": offset
        for index, offset in enumerate(range(-radius, radius + 1))
    }

    def build_shifted_closes(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead("close", offset).over(window) for name, offset in offsets.items()
        }

    series = build_close_series(
        filter_finite_quotes(quotes), distinct=True
    ).with_neighbours(build_shifted_closes, radius, radius)
    # Skip the median when all closes in the window are within tolerance, which holds for nearly all rows.
    is_within_tolerance = (least(*offsets) > 0) & (
        relative_change(greatest(*offsets), least(*offsets)) < tolerance
    )
    candidates = series.rows.where(all_not_null(*offsets) & ~is_within_tolerance)
    median = with_pushdown_barrier(sort_array(array(*offsets))[radius]).alias(
        "local_median"
    )
    with_median = candidates.select("symbol", "event_time", "close", median)
    deviations = with_median.withColumn(
        "deviation", relative_change("close", "local_median")
    )
    return deviations.where(
        (F.abs("deviation") > tolerance) & (col("local_median") > 0)
    )


def compute_watchlist_coverage(
    quotes: DataFrame, watchlist: DataFrame, max_inactivity: timedelta = DAY
) -> DataFrame:
    """Label each symbol in the quotes or watchlist as 'unlisted', 'never_quoted', 'silent' or 'active'.

    Inactivity is measured against the latest event time across all symbols, not wall-clock time.
    """
    timestamped = timed_quotes(quotes)
    symbol_stats = timestamped.groupBy("symbol").agg(
        count("*").alias("quote_count"),
        count_distinct(local_date("event_time")).alias("day_count"),
        F.max("event_time").alias("last_seen"),
    )
    watchlist_symbols = get_distinct_symbols(watchlist).withColumn(
        "is_listed", lit(True)
    )
    coverage = (
        when(col("is_listed").isNull(), "unlisted")
        .when(col("last_seen").isNull(), "never_quoted")
        .when(
            add_duration("last_seen", max_inactivity)
            < timestamped.agg(F.max("event_time")).scalar(),
            "silent",
        )
        .otherwise("active")
    )
    symbols = symbol_stats.join(watchlist_symbols, "symbol", "full").fillna(
        {"quote_count": 0, "day_count": 0}
    )
    return symbols.select(
        "symbol", "quote_count", "day_count", "last_seen", coverage.alias("coverage")
    )


def estimate_active_symbols(quotes: DataFrame) -> DataFrame:
    """Count quotes and estimate distinct symbols per UTC hour, per UTC day and overall.

    The quotes are scanned once, and the hourly HyperLogLog sketches are rolled up to the coarser grains.
    """
    # Symbols are hashed first because the sketch would ignore an empty string.
    hourly_sketches = (
        timed_quotes(quotes)
        .groupBy(period_start("event_time", HOUR).alias("hour"))
        .agg(
            count("*").alias("quote_count"),
            hll_sketch_agg(xxhash64("symbol"), _HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    rollups = (
        hourly_sketches.withColumn("day", period_start("hour", DAY))
        .rollup("day", "hour")
        .agg(
            F.sum("quote_count").alias("quote_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("symbol_estimate"),
        )
    )
    grain = (
        when(col("hour").isNotNull(), "hour")
        .when(col("day").isNotNull(), "day")
        .otherwise("all")
    )
    start = coalesce("hour", "day")
    return rollups.select(
        grain.alias("grain"),
        start.alias("period_start"),
        "quote_count",
        "symbol_estimate",
    )
