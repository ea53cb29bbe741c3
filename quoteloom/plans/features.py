"""Feature engineering queries that transform stored quotes into training samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.jobs import preparation, refresh
from quoteloom.operators import features, indicators, quotes, samples
from quoteloom.operators.messages import decode_closes
from quoteloom.operators.series import Series
from quoteloom.sources.scratch import create_scratch_folder
from quoteloom.sources.tables import read_table


def load_training_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load quotes for the symbols flagged for retraining, number them by symbol and time, and print a preview.

    This is the raw, uncleaned input to a training run. If no symbols are flagged, all quotes are loaded.
    """
    retrain_symbols = quotes.get_retrain_symbols(
        read_table(spark, data_dir, "watchlist")
    )
    training_quotes_df = quotes.sort_and_number_quotes(
        read_table(spark, data_dir, "stored_quotes"), retrain_symbols
    )
    quotes.preview(training_quotes_df).show(truncate=False)
    return training_quotes_df


def quote_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five indicators for each quote with a symbol and event time, including warm-up rows.

    The indicators are the return, its five-row volatility, the five- and ten-row moving averages of the close,
    and the price difference.
    """
    return indicators.compute_quote_indicators(
        read_table(spark, data_dir, "stored_quotes")
    )


def refresh_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write indicators for the stored quotes, merge in new quotes from the topic, and return the table.

    The refresh is incremental: only rows from each symbol's first new quote onward are recomputed. The result
    matches a full recompute.
    """
    stored_df = read_table(spark, data_dir, "stored_quotes")
    incoming_df = decode_closes(
        read_table(spark, data_dir, "quote_messages"), keep=["message_id"]
    )
    return refresh.refresh_indicators(
        stored_df, incoming_df, create_scratch_folder(spark, "indicators")
    )


def complete_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table from quotes with all five indicators and no missing values.

    This table is the input to every model. A series with no invalid values loses only its nine warm-up rows.
    """
    return features.build_feature_table(read_table(spark, data_dir, "stored_quotes"))


def fit_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a min-max scaler for each symbol and feature, and return the saved table.

    The minimum and maximum are saved with the scale because they are needed to inverse-transform model outputs
    to prices.
    """
    return preparation.refit_scalers(
        read_table(spark, data_dir, "stored_quotes"),
        create_scratch_folder(spark, "scalers"),
    )


def scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale each feature row to a vector of six values in [0, 1].

    Each symbol has its own scaler, so model inputs have the same range regardless of price level. A constant
    feature scales to 0.
    """
    return features.apply_scalers(_read_feature_series(spark, data_dir))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sequences of 20 scaled feature rows with the next close as target, split 80/20 chronologically.

    This materializes the training data for use by other tools. A sample can span time gaps but never multiple
    symbols.
    """
    return samples.build_samples(_read_feature_series(spark, data_dir))


def cv_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the holdout split and three expanding-window cross-validation folds for each symbol.

    Fold 0 is the holdout. In every fold, the test samples come after the training samples. Symbols with fewer
    than five samples are skipped.
    """
    return preparation.lay_out_folds(
        read_table(spark, data_dir, "stored_quotes"),
        create_scratch_folder(spark, "folds"),
    )


def forecast_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each symbol's row count at every preparation stage and whether enough samples remain to train.

    Use this to diagnose why a requested symbol was skipped. A series with no invalid values needs at least 34 quotes.
    """
    retrain_symbols = quotes.get_retrain_symbols(
        read_table(spark, data_dir, "watchlist")
    )
    return samples.compute_training_readiness(
        read_table(spark, data_dir, "stored_quotes"), retrain_symbols
    )


def scaler_leakage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each scaler's range comes from the test period.

    Scalers are fitted on all rows by default. A low `range_share` indicates that this data leakage makes the
    symbol's test errors optimistic.
    """
    return samples.measure_scaler_leakage(_read_feature_series(spark, data_dir))


def _read_feature_series(spark: SparkSession, data_dir: str) -> Series:
    return features.build_feature_series(read_table(spark, data_dir, "stored_quotes"))
