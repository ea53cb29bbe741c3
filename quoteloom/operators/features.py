"""Feature engineering and per-symbol min-max scaling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, least, lit, struct

from quoteloom.functions.columns import all_not_null
from quoteloom.functions.numbers import finite_or_null, is_finite
from quoteloom.functions.scaling import feature_range, scaled_vector, span
from quoteloom.operators.indicators import with_indicators
from quoteloom.operators.quotes import CLOSE_ORDER, TIE_BREAKERS, timed_quotes
from quoteloom.operators.series import Series
from quoteloom.schemas import FEATURES, INDICATORS, NUMBER_FIELDS

FEATURE_COLUMNS = ("symbol", "feature_no", "event_time", *FEATURES)


def prepare_feature_inputs(quotes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return timestamped quotes with non-finite numbers set to null. `is_filled` flags rows with no missing values."""
    numeric_cols = [finite_or_null(name).alias(name) for name in NUMBER_FIELDS]
    cleaned = timed_quotes(quotes).select(
        *keep, "symbol", "timestamp", *numeric_cols, "event_time"
    )
    return cleaned.withColumn("is_filled", all_not_null("timestamp", *NUMBER_FIELDS))


def is_complete() -> Column:
    """Check that a row has finite indicators and no missing values, even in fields that no model uses."""
    return (
        col("is_filled")
        & all_not_null(*INDICATORS)
        & least(*map(is_finite, INDICATORS))
    )


def build_complete_rows(quotes: DataFrame) -> Series:
    """Build a per-symbol series of the quotes that have all indicators and no missing values.

    Incomplete rows are dropped only after the indicators are computed, so their closes still contribute.
    """
    series = Series.of(
        prepare_feature_inputs(quotes), "symbol", CLOSE_ORDER, tie_breakers=TIE_BREAKERS
    )
    return with_indicators(series).where(is_complete()).drop("is_filled")


def build_feature_series(quotes: DataFrame) -> Series:
    """Return the complete rows with a zero-based `feature_no` per symbol."""
    return build_complete_rows(quotes).with_position("feature_no")


def build_feature_table(quotes: DataFrame) -> DataFrame:
    """Return the feature rows of all symbols as a DataFrame."""
    return build_feature_series(quotes).rows.select(*FEATURE_COLUMNS)


def with_scaler(features: Series) -> Series:
    """Add each symbol's `feature_count` and the min-max scaler parameters fitted on all of its rows."""
    min_exprs = {f"_min_{name}": F.min(name) for name in FEATURES}
    max_exprs = {f"_max_{name}": F.max(name) for name in FEATURES}
    with_stats = features.with_totals({**min_exprs, **max_exprs}).with_count(
        "feature_count"
    )
    scaler_cols = {"data_min": array(*min_exprs), "data_max": array(*max_exprs)}
    return with_stats.with_columns(scaler_cols).drop(*min_exprs, *max_exprs)


def fit_scalers(
    features: DataFrame, feature_names: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit min-max scalers, returning one row per symbol with its `feature_count` and scaler parameters.

    For a model that uses only the leading features, pass those as `feature_names` to get shorter arrays.
    """
    return features.groupBy("symbol").agg(
        count("*").alias("feature_count"),
        array(*map(F.min, feature_names)).alias("data_min"),
        array(*map(F.max, feature_names)).alias("data_max"),
    )


def explode_scalers(scalers: DataFrame) -> DataFrame:
    """Explode scalers into one row per symbol and feature, with the `scale` that maps the range to [0, 1]."""

    def build_scaler_struct(feature: str) -> Column:
        minimum, maximum = feature_range(feature)
        return struct(
            lit(feature).alias("feature"),
            col("feature_count").alias("row_count"),
            minimum.alias("data_min"),
            maximum.alias("data_max"),
            (1 / span(minimum, maximum)).alias("scale"),
        )

    return scalers.select("symbol", inline(array(*map(build_scaler_struct, FEATURES))))


def apply_scalers(features: Series) -> DataFrame:
    """Min-max scale each feature row into a `features` vector with values in [0, 1]."""
    return with_scaler(features).rows.select(
        "symbol", "feature_no", "event_time", scaled_vector().alias("features")
    )
