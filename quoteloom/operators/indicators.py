"""The five technical indicators used by the forecasting models.

Lookback windows are row-based and ignore time gaps. An indicator is null if any of its inputs is missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, lit

from quoteloom.functions.columns import with_pushdown_barrier
from quoteloom.functions.numbers import finite_or_null, relative_change
from quoteloom.operators.quotes import CLOSE_ORDER, build_close_series, timed_quotes
from quoteloom.operators.series import Series
from quoteloom.schemas import FEATURES, INDICATORS
from quoteloom.sources.scratch import prepare_lookup_table

# Window sizes: number of returns for volatility, number of closes for the two moving averages.
VOLATILITY_WINDOW = 5
SHORT_MA_WINDOW = 5
LONG_MA_WINDOW = 10

# Number of preceding closes needed to compute a row's indicators.
WARM_UP_ROWS = max(VOLATILITY_WINDOW, LONG_MA_WINDOW - 1)


def with_indicators(series: Series) -> Series:
    """Add `returns`, `volatility`, `moving_avg_5`, `moving_avg_10` and `price_diff`, computed from `close`."""
    close_cols = ["close", *(f"_close_{lag}" for lag in range(1, WARM_UP_ROWS + 1))]

    def build_lagged_closes(window: WindowSpec) -> dict[str, Column]:
        return {
            close_cols[lag]: F.lag("close", lag).over(window)
            for lag in range(1, len(close_cols))
        }

    # Arithmetic on lagged closes needs only one window pass and propagates nulls from missing inputs.
    returns = {
        f"_return_{lag}": relative_change(close_cols[lag], close_cols[lag + 1])
        for lag in range(VOLATILITY_WINDOW)
    }
    squared_deviations = " + ".join(
        f"({name} - _mean_return) * ({name} - _mean_return)" for name in returns
    )
    indicators = expr(f"""struct(
            _return_0 AS returns,
            sqrt(({squared_deviations}) / {len(returns) - 1}) AS volatility,
            {_mean_sql(close_cols[:SHORT_MA_WINDOW])} AS moving_avg_5,
            {_mean_sql(close_cols[:LONG_MA_WINDOW])} AS moving_avg_10,
            close - _close_1 AS price_diff
        )""")
    return (
        series.with_neighbours(build_lagged_closes, before=WARM_UP_ROWS)
        .with_columns(returns)
        .with_columns({"_mean_return": expr(_mean_sql(list(returns)))})
        .with_columns({"_indicators": with_pushdown_barrier(indicators)})
        .with_columns({name: col("_indicators")[name] for name in INDICATORS})
        .drop(*close_cols[1:], *returns, "_mean_return", "_indicators")
    )


def prepare_indicator_inputs(quotes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the `keep` columns, symbol, event time and close of timestamped quotes. Non-finite closes become null."""
    return timed_quotes(quotes).select(
        *keep, "symbol", "event_time", finite_or_null("close").alias("close")
    )


def compute_quote_indicators(quotes: DataFrame) -> DataFrame:
    """Compute indicators for every timestamped quote, with a one-based `seq` per symbol."""
    series = build_close_series(prepare_indicator_inputs(quotes)).with_position(
        "seq", start=1
    )
    return with_indicators(series).rows.select("symbol", "seq", "event_time", *FEATURES)


def find_recompute_starts(indicators: DataFrame, new_inputs: DataFrame) -> DataFrame:
    """Find each symbol's earliest event time in `new_inputs` and the number of indicator rows before it."""
    starts = prepare_lookup_table(
        new_inputs.groupBy("symbol").agg(F.min("event_time").alias("first_unseen"))
    )
    unaffected = (
        indicators.join(starts, "symbol")
        .where(is_before_recompute_start())
        .select(*starts.columns, "seq")
    )
    grouped = unaffected.union(starts.withColumn("seq", lit(0))).groupBy(
        *starts.columns
    )
    return prepare_lookup_table(grouped.agg(F.max("seq").alias("settled_count")))


def is_before_recompute_start() -> Column:
    """Check whether a row joined with the output of `find_recompute_starts` precedes all its symbol's new inputs."""
    return col("first_unseen").isNull() | (col("event_time") < col("first_unseen"))


def select_recompute_inputs(
    indicators: DataFrame, new_inputs: DataFrame, starts: DataFrame
) -> DataFrame:
    """Select each symbol's closes from its earliest new input onwards, plus the preceding warm-up rows."""
    columns = [*starts.columns, "event_time", "close", "message_id"]
    existing = indicators.join(starts, "symbol").where(col("seq") > _skipped_count())
    return existing.select(*columns).union(
        new_inputs.join(starts, "symbol").select(*columns)
    )


def recompute_indicators(inputs: DataFrame) -> DataFrame:
    """Recompute indicators for the output of `select_recompute_inputs`, continuing `seq` from the unaffected rows."""
    series = Series.of(inputs, "symbol", CLOSE_ORDER).with_position("place", start=1)
    recomputed = with_indicators(series).rows.where(~is_before_recompute_start())
    seq = (_skipped_count() + col("place")).alias("seq")
    return recomputed.select("symbol", seq, "event_time", *FEATURES, "message_id")


def _skipped_count() -> Column:
    return greatest(col("settled_count") - WARM_UP_ROWS, lit(0))


def _mean_sql(columns: Sequence[str]) -> str:
    """Build SQL for the mean of `columns`, which are listed newest first and summed in chronological order."""
    return f"({' + '.join(reversed(columns))}) / {len(columns)}"
