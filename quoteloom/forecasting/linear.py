"""Ridge regression that predicts the next scaled close from a sample's scaled history.

Spark aggregates the cross-products for the normal equations, so a fit over any number of samples reduces
to one row of a few dozen values per model.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    greatest,
    lag,
    lead,
    least,
    lit,
    zeroifnull,
)

from quoteloom.functions.arrow import arrow_function
from quoteloom.functions.scaling import scaled
from quoteloom.operators.samples import SEQUENCE_LENGTH, train_count
from quoteloom.operators.series import Series
from quoteloom.schemas import FEATURES

RIDGE_PENALTY = 0.01

# Closes at lags 1 and 2 from a sample's latest feature row.
LAGGED_CLOSE_COLUMNS = ("close_1", "close_2")

_COEFFICIENTS_SCHEMA = "struct<intercept double, weights array<double>>"


@dataclass(frozen=True)
class LinearModelSpec:
    """A linear model that predicts `base` plus an intercept plus a weighted sum of `inputs`."""

    base: Column
    inputs: Sequence[Column]

    def fit(
        self, samples_df: DataFrame, by: Sequence[str], penalty: float = RIDGE_PENALTY
    ) -> DataFrame:
        """Fit an `intercept` and `weights` on each group's training samples, or one global model if `by` is empty.

        Minimises the sum of squared errors plus `penalty` times the squared L2 norm of the weights.
        """
        exprs = [lit(1.0), *self.inputs, col("y") - self.base]
        terms = {f"term_{index}": expr for index, expr in enumerate(exprs)}
        pairs = combinations_with_replacement(map(col, terms), 2)
        sums = array(*(zeroifnull(F.sum(left * right)) for left, right in pairs))
        moments_df = (
            samples_df.where("is_train")
            .withColumns(terms)
            .groupBy(*by)
            .agg(sums.alias("sums"))
        )
        coefficients = arrow_function(
            _make_ridge_solver(len(terms), penalty), _COEFFICIENTS_SCHEMA
        )("sums")
        return moments_df.select(*by, coefficients.alias("solution")).select(
            *by, "solution.*"
        )

    def output(self, intercept: Column, weights: Column) -> Column:
        """Return the predicted scaled close for each sample, given the fitted coefficients."""
        return sum(
            (weights[index] * feature for index, feature in enumerate(self.inputs)),
            self.base + intercept,
        )


def with_targets(features: Series) -> DataFrame:
    """Add `LAGGED_CLOSE_COLUMNS` to each feature row, plus `target_time` and `target_close` from the next row.

    The linear models need nothing else from a sample, so this avoids building its sequence of twenty feature vectors.
    """

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        lags = {
            name: lag("close", offset).over(window)
            for offset, name in enumerate(LAGGED_CLOSE_COLUMNS, start=1)
        }
        targets = {
            "target_time": lead("event_time").over(window),
            "target_close": lead("close").over(window),
        }
        return lags | targets

    return features.with_neighbours(
        build_lag_lead_columns, before=len(LAGGED_CLOSE_COLUMNS), after=1
    ).rows


def build_flat_samples(features_df: DataFrame, scalers_df: DataFrame) -> DataFrame:
    """Select the `with_targets` rows that end a sample, join their scalers, and add `sample_no`, `is_train` and `y`."""
    sample_no = col("feature_no") - (SEQUENCE_LENGTH - 1)
    samples_df = features_df.where(
        (sample_no >= 0) & col("target_close").isNotNull()
    ).join(scalers_df, "symbol")
    return samples_df.withColumns(
        {
            "sample_no": sample_no,
            "is_train": sample_no < train_count(),
            "y": scaled("close", "target_close"),
        }
    )


def build_latest_features_spec() -> LinearModelSpec:
    """Build a model spec with one weight for each feature of the latest row."""
    return LinearModelSpec(base=lit(0.0), inputs=[scaled(name) for name in FEATURES])


def build_jump_reversal_spec() -> LinearModelSpec:
    """Build a model spec that adjusts the latest close for its level and its jump from the median of the last three.

    Small jumps tend to persist, while large ones are mostly bad ticks that revert. The cubic term lets one model
    capture both; without it, a few bad ticks would bias the model towards treating every jump as noise.
    """
    median = greatest(
        least(*LAGGED_CLOSE_COLUMNS), least(greatest(*LAGGED_CLOSE_COLUMNS), "close")
    )
    latest_close = scaled("close")
    jump = latest_close - scaled("close", median)
    return LinearModelSpec(
        base=latest_close, inputs=[latest_close, jump, jump * jump * jump]
    )


def _make_ridge_solver(n_terms: int, penalty: float) -> Callable[[pa.Array], pa.Array]:
    """Return a vectorised solver that maps each model's summed cross-products of `n_terms` terms to coefficients."""

    def solve(sums: pa.Array) -> pa.Array:
        rows, columns = np.triu_indices(n_terms)
        moments = np.empty((len(sums), n_terms, n_terms))
        moments[:, rows, columns] = moments[:, columns, rows] = (
            sums.flatten().to_numpy().reshape(-1, len(rows))
        )
        # Centring eliminates the intercept from the system, so it is not penalised.
        totals = moments[:, 0, 1:]
        means = totals / np.maximum(moments[:, 0, :1], 1)
        centred = moments[:, 1:, 1:] - means[:, :, None] * totals[:, None, :]
        weights = np.linalg.solve(
            centred[:, :-1, :-1] + penalty * np.eye(n_terms - 2), centred[:, :-1, -1:]
        )[:, :, 0]
        intercepts = means[:, -1] - np.vecdot(weights, means[:, :-1])
        weights_array = pa.array(list(weights), pa.list_(pa.float64()))
        return pa.StructArray.from_arrays(
            [intercepts, weights_array], ["intercept", "weights"]
        )

    return solve
