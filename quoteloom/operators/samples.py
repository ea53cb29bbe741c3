"""Training samples and their train/test splits.

A sample is a target feature row plus the rows preceding it, `SEQUENCE_LENGTH` by default. Each symbol's samples
are split chronologically: the first `TRAIN_FRACTION` form the training set and the rest form the holdout.
Cross-validation uses expanding-window folds within the training set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    floor,
    greatest,
    inline,
    lag,
    lit,
    struct,
    when,
)

from quoteloom.functions.numbers import integer_divide
from quoteloom.functions.scaling import MIN_SPAN, scaled_vector
from quoteloom.operators.features import build_complete_rows, with_scaler
from quoteloom.operators.series import Series
from quoteloom.schemas import FEATURES

SEQUENCE_LENGTH = 20
TRAIN_FRACTION = 0.8

# Fold 0 is the final fit with its holdout; the others are for cross-validation.
HOLDOUT_FOLD = 0
FOLD_COUNT = 3


def sample_count(seq_length: Column | int = SEQUENCE_LENGTH) -> Column:
    """Return the number of samples with `seq_length` input rows for a symbol with `feature_count` rows."""
    return greatest(col("feature_count") - seq_length, lit(0))


def train_count(seq_length: Column | int = SEQUENCE_LENGTH) -> Column:
    """Return the number of training samples for a symbol."""
    return floor(sample_count(seq_length) * TRAIN_FRACTION)


def is_trainable(
    seq_length: Column | int = SEQUENCE_LENGTH, fold_count: int = FOLD_COUNT
) -> Column:
    """Check whether a symbol has enough data for at least one training and one test sample per fold."""
    return train_count(seq_length) > fold_count


def holdout_fold(seq_length: Column | int = SEQUENCE_LENGTH) -> Column:
    """Build the (`fold`, `train_count`, `test_count`) struct for the final fit of a symbol with `feature_count` rows.

    A fold trains on the first `train_count` samples and tests on the next `test_count`.
    """
    return _fold_struct(
        HOLDOUT_FOLD,
        train_count(seq_length),
        sample_count(seq_length) - train_count(seq_length),
    )


def expanding_folds(num_samples: Column, fold_count: int = FOLD_COUNT) -> list[Column]:
    """Build the cross-validation fold structs. Test sets are equal in size, and the last fold ends at the final sample."""
    test_size = integer_divide(num_samples, fold_count + 1)
    return [
        _fold_struct(fold_count - i, num_samples - (i + 1) * test_size, test_size)
        for i in range(fold_count)
    ]


def build_samples(features: Series) -> DataFrame:
    """Build one row per sample. `y` is the target's scaled close and `x` holds the preceding vectors, oldest first."""

    def build_input_sequence(window: WindowSpec) -> dict[str, Column]:
        return {
            "x": array(
                *(
                    lag("vector", offset).over(window)
                    for offset in range(SEQUENCE_LENGTH, 0, -1)
                )
            )
        }

    vectors = with_scaler(features).with_columns({"vector": scaled_vector()})
    targets = vectors.with_neighbours(
        build_input_sequence, before=SEQUENCE_LENGTH
    ).rows.where(col("feature_no") >= SEQUENCE_LENGTH)
    sample_no = col("feature_no") - SEQUENCE_LENGTH
    return targets.select(
        "symbol",
        sample_no.alias("sample_no"),
        "event_time",
        "x",
        col("vector")[FEATURES.index("close")].alias("y"),
        (sample_no < train_count()).alias("is_train"),
    )


def compute_fold_periods(features: Series) -> DataFrame:
    """Compute the train end, test start and test end times for each fold of every trainable symbol."""
    trainable = features.with_count("feature_count").rows.where(is_trainable())
    fold_cols = inline(array(holdout_fold(), *expanding_folds(train_count())))
    folds = trainable.select(
        "symbol",
        "event_time",
        (col("feature_no") - SEQUENCE_LENGTH).alias("sample_no"),
        fold_cols,
    )
    first_test_no = col("train_count")
    bounds = {
        "train_end": first_test_no - 1,
        "test_start": first_test_no,
        "test_end": first_test_no + col("test_count") - 1,
    }
    times = [
        F.min(when(col("sample_no") == bound, col("event_time"))).alias(name)
        for name, bound in bounds.items()
    ]
    boundary_rows = folds.where(col("sample_no").isin(*bounds.values()))
    return boundary_rows.groupBy("symbol", "fold", "train_count", "test_count").agg(
        *times
    )


def compute_training_readiness(quotes: DataFrame, requested: DataFrame) -> DataFrame:
    """Count the rows remaining after each sample preparation step, for every quoted or requested symbol."""
    quotes_by_symbol = quotes.where(col("symbol").isNotNull()).groupBy("symbol")
    counts = (
        quotes_by_symbol.agg(
            count("*").alias("quote_count"), count("event_time").alias("timed_count")
        )
        .join(
            build_complete_rows(quotes)
            .rows.groupBy("symbol")
            .agg(count("*").alias("feature_count")),
            "symbol",
            "left",
        )
        .join(
            requested.select("symbol", lit(True).alias("requested")), "symbol", "full"
        )
        .fillna(
            {"requested": False, "quote_count": 0, "timed_count": 0, "feature_count": 0}
        )
    )
    return counts.select(
        "symbol",
        "requested",
        "quote_count",
        "timed_count",
        "feature_count",
        sample_count().alias("sample_count"),
        train_count().alias("train_count"),
        (sample_count() - train_count()).alias("test_count"),
        is_trainable().alias("ready"),
    )


def is_training_row(seq_length: Column | int = SEQUENCE_LENGTH) -> Column:
    """Check whether a feature row is an input or the target of a training sample."""
    return col("feature_no") < train_count(seq_length) + seq_length


def measure_scaler_leakage(features: Series) -> DataFrame:
    """Compute the training range per symbol and feature, and measure how much the test period exceeds it.

    Fitting a scaler on all rows leaks the test period's minimum and maximum. `range_share` is the
    training range as a fraction of the full range.
    """
    with_counts = features.with_count("feature_count")
    train_values = {name: when(is_training_row(), col(name)) for name in FEATURES}
    minima = {f"train_min_{name}": F.min(value) for name, value in train_values.items()}
    maxima = {f"train_max_{name}": F.max(value) for name, value in train_values.items()}
    with_ranges = with_counts.with_totals({**minima, **maxima}).rows.where(
        train_count() >= 1
    )

    def build_leakage_stats(name: str) -> Column:
        value = col(name)
        train_min = col(f"train_min_{name}")
        train_max = col(f"train_max_{name}")
        full_range = F.max(value) - F.min(value)
        range_share = when(full_range < MIN_SPAN, 1.0).otherwise(
            (F.max(train_max) - F.min(train_min)) / full_range
        )
        return struct(
            lit(name).alias("feature"),
            F.min(train_min).alias("train_min"),
            F.max(train_max).alias("train_max"),
            count_if(
                (value < train_min - MIN_SPAN) | (value > train_max + MIN_SPAN)
            ).alias("outside_count"),
            range_share.alias("range_share"),
        )

    per_symbol = with_ranges.groupBy("symbol").agg(
        array(*map(build_leakage_stats, FEATURES)).alias("features")
    )
    return per_symbol.select("symbol", inline("features"))


def _fold_struct(fold_no: int, train_size: Column, test_size: Column) -> Column:
    return struct(
        lit(fold_no).alias("fold"),
        train_size.alias("train_count"),
        test_size.alias("test_count"),
    )
