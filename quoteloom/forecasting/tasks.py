"""Executor-side training and inference for one network on a bounded chunk of a symbol's feature rows.

Feature rows arrive flattened and unscaled, because each model has its own scaler.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from quoteloom.forecasting.network import Network
from quoteloom.functions.scaling import MIN_SPAN
from quoteloom.operators.indicators import (
    LONG_MA_WINDOW,
    SHORT_MA_WINDOW,
    VOLATILITY_WINDOW,
    WARM_UP_ROWS,
)
from quoteloom.schemas import FEATURES

_FEISTEL_ROUNDS = 6
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def next_closes(model: Mapping, values: np.ndarray) -> np.ndarray:
    """Predict the next close for each sliding window of `sequence_length` feature rows."""
    windows = _sliding_windows(
        _scale(model, _to_feature_matrix(values)), model["sequence_length"]
    )
    return _predict_prices(Network(model["layers"]), model, windows)


def closes_ahead(model: Mapping, values: np.ndarray, horizon: int) -> list[np.ndarray]:
    """Forecast `horizon` prices per independent block of feature rows, feeding each prediction back as a new row.

    A block covers the model's sequence length or the indicator warm-up period, whichever is longer.
    """
    network = Network(model["layers"])
    steps = model["sequence_length"]
    series = _to_feature_matrix(values).reshape(
        -1, max(steps, WARM_UP_ROWS), len(FEATURES)
    )
    for _ in range(horizon):
        predicted = _predict_prices(network, model, _scale(model, series[:, -steps:]))
        closes = np.column_stack([series[:, :, 0], predicted])
        series = np.concatenate(
            [series, _compute_latest_features(closes)[:, None]], axis=1
        )
    return list(series[:, steps:, 0])


def fit_whole(fit: Mapping, values: np.ndarray) -> dict:
    """Run all epochs of a fit in one task and return the result. `values` must hold all of its feature rows."""
    sample_indices, samples = _extract_samples(
        fit, {"start": 0, "size": None, "values": values}
    )
    state = _FitState(fit)
    while not state.is_finished:
        positions = _compute_shuffle_positions(
            fit, len(state.history) + 1, sample_indices
        )
        state.train(samples, np.argsort(positions)[np.sum(positions < 0) :])
        state.end_epoch(state.measure(sample_indices, samples))
    return state.outcome()


def turns_in_chunk(fit: Mapping, epoch_no: int, chunk: Mapping) -> np.ndarray:
    """Return the epoch's shuffle position for each sample that starts in `chunk`, or -1 for non-training samples."""
    return _compute_shuffle_positions(fit, epoch_no, _extract_samples(fit, chunk)[0])


def train_piece(
    fit: Mapping, progress: Mapping | None, values: np.ndarray | None
) -> dict:
    """Train on an epoch's next segment. `values` holds the samples in order, each as its input rows and target row."""
    state = _FitState(fit, progress)
    if values is not None:
        state.train_in_order(values)
    return state.progress()


def train_days(
    fit: Mapping, progress: Mapping | None, parts: Sequence[Mapping]
) -> dict:
    """Train like `train_piece` on parts of consecutive days, and also return the start-of-day weights."""
    state = _FitState(fit, progress)
    start_of_day_weights = []
    for part in parts:
        if part["starts_day"]:
            start_of_day_weights.append(
                {"day_no": part["day_no"], "layers": state.network.export()}
            )
        state.train_in_order(part["values"])
    return {"progress": state.progress(), "mornings": start_of_day_weights}


def measure_chunk(fit: Mapping, progress: Mapping, chunk: Mapping) -> np.ndarray:
    """Return the sums of squared and absolute errors for the validation samples that start in `chunk`."""
    return _FitState(fit, progress).measure(*_extract_samples(fit, chunk))


def end_epoch(fit: Mapping, progress: Mapping, chunk_sums: np.ndarray) -> dict:
    """Record an epoch's metrics from the concatenated results of `measure_chunk`."""
    state = _FitState(fit, progress)
    state.end_epoch(chunk_sums.reshape(-1, 2).sum(axis=0))
    return state.progress()


def outcome_of(fit: Mapping, progress: Mapping) -> dict:
    """Return the result of a fit trained in segments, in the same format as `fit_whole`."""
    return _FitState(fit, progress).outcome()


class _FitState:
    """The state of a running fit. `progress` is a checkpoint from which another task can resume deterministically."""

    def __init__(self, fit: Mapping, progress: Mapping | None = None):
        layers = (
            fit["layers"]
            if fit["start_layers"] is None
            else _with_weights(fit["layers"], fit["start_layers"])
        )
        self.fit = fit
        self.network = Network(layers, _make_rng(fit), np.float32)
        # Per epoch: loss, MAE, validation loss and validation MAE.
        self.history = np.empty((0, 4))
        self.training_sums = np.zeros(2)
        self.best_weights = None
        if progress is not None:
            self.network.state[:] = progress["state"].reshape(self.network.state.shape)
            self.network.steps_taken = int(progress["steps_taken"])
            self.history = progress["history"].reshape(-1, 4)
            self.training_sums = progress["training_sums"]
            self.best_weights = progress["best_weights"]

    @property
    def best_epoch(self) -> int:
        """The first epoch with the lowest validation loss, or 0 if no epoch has a finite one yet."""
        return int(np.nanargmin([np.inf, *self.history[:, 2]]))

    @property
    def is_finished(self) -> bool:
        return len(self.history) >= min(
            self.fit["max_epochs"], self.best_epoch + self.fit["patience"]
        )

    def train(self, samples: np.ndarray, order: np.ndarray) -> None:
        network = self.network
        batch_size = self.fit["batch_size"]
        for start in range(0, len(order), batch_size):
            batch = samples[order[start : start + batch_size]]
            dropout_rng = _make_rng(self.fit, 1, network.steps_taken)
            errors, gradient = network.gradient(
                batch[:, :-1], batch[:, -1, 0], dropout_rng
            )
            network.descend(gradient, self.fit["learning_rate"])
            self.training_sums = self.training_sums + _sum_errors(errors)

    def train_in_order(self, values: np.ndarray) -> None:
        samples = _scale(self.fit, _to_feature_matrix(values)).reshape(
            -1, self.fit["sequence_length"] + 1, len(FEATURES)
        )
        self.train(samples, np.arange(len(samples)))

    def measure(self, sample_indices: np.ndarray, samples: np.ndarray) -> np.ndarray:
        """Sum the validation errors, in double precision if the network will be saved, so reloading gives the same loss."""
        fit = self.fit
        network = (
            Network(_with_weights(fit["layers"], self.network.export()))
            if fit["is_saved"]
            else self.network
        )
        val_samples = samples[
            slice(
                *np.searchsorted(
                    sample_indices, [fit["validation_start"], fit["validation_end"]]
                )
            )
        ]
        return _sum_errors(network.predict(val_samples[:, :-1]) - val_samples[:, -1, 0])

    def end_epoch(self, validation_sums: np.ndarray) -> None:
        penalty = np.array([self.network.penalty(), 0])
        train_metrics = self.training_sums / self.fit["training_end"] + penalty
        val_metrics = (
            validation_sums
            / max(self.fit["validation_end"] - self.fit["validation_start"], 1)
            + penalty
        )
        self.history, self.training_sums = np.vstack(
            [self.history, [*train_metrics, *val_metrics]]
        ), np.zeros(2)
        if self.best_epoch == len(self.history):
            self.best_weights = self.network.state[0].copy()

    def progress(self) -> dict:
        return {
            "state": self.network.state.ravel(),
            "steps_taken": self.network.steps_taken,
            "training_sums": self.training_sums,
            "history": self.history.ravel(),
            "best_weights": self.best_weights,
            "is_finished": self.is_finished,
        }

    def outcome(self) -> dict:
        final_layers = self.network.export() if self.fit["is_saved"] else None
        if self.best_weights is not None:
            self.network.state[0] = self.best_weights
        fields = ("epoch_no", "loss", "mae", "val_loss", "val_mae")
        return {
            "history": [
                dict(zip(fields, (epoch_no, *metrics)))
                for epoch_no, metrics in enumerate(self.history, 1)
            ],
            "best_epoch": self.best_epoch or len(self.history),
            "best_layers": self.network.export(),
            "final_layers": final_layers,
        }


def _extract_samples(fit: Mapping, chunk: Mapping) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and scaled rows (inputs plus target) of the first `size` samples from feature row `start`."""
    samples = _sliding_windows(
        _scale(fit, _to_feature_matrix(chunk["values"])), fit["sequence_length"] + 1
    )[: chunk["size"]]
    return np.arange(len(samples)) + chunk["start"] - fit["first_sample"], samples


def _compute_shuffle_positions(
    fit: Mapping, epoch_no: int, sample_indices: np.ndarray
) -> np.ndarray:
    """Compute shuffle positions from the seed, fit and epoch alone, so each task can order its samples independently.

    A Feistel network permutes the integers below a power of four. Cycle walking, which reapplies it to out-of-range
    results, restricts the permutation to the training samples (Black and Rogaway 2002).
    """
    count = int(fit["training_end"])
    half_bits = (count.bit_length() + 1) // 2
    round_keys = _make_rng(fit, 2, epoch_no).integers(
        1 << 64, size=_FEISTEL_ROUNDS, dtype=np.uint64
    )

    def feistel_permute(indices: np.ndarray) -> np.ndarray:
        left, right = np.divmod(indices.astype(np.uint64), 1 << half_bits)
        for key in round_keys:
            mixed = (right ^ key) * _HASH_MULTIPLIER
            left, right = right, left ^ (
                (mixed ^ (mixed >> 32)) * _HASH_MULTIPLIER >> (64 - half_bits)
            )
        return (left << half_bits) | right

    # A task that holds all samples visits most of the domain, so precompute the permutation as a lookup table.
    permute = (
        feistel_permute(np.arange(4**half_bits)).take
        if count <= len(sample_indices)
        else feistel_permute
    )
    pending = (sample_indices >= 0) & (sample_indices < count)
    positions = np.where(pending, sample_indices, -1)
    while pending.any():
        positions[pending] = permute(positions[pending])
        pending = positions >= count
    return positions


def _sum_errors(errors: np.ndarray) -> np.ndarray:
    return np.array([errors @ errors, np.abs(errors).sum()])


def _make_rng(fit: Mapping, *context: int) -> np.random.Generator:
    return np.random.default_rng([abs(fit["seed"]), *context])


def _with_weights(
    specs: Sequence[Mapping], saved_layers: Sequence[Mapping]
) -> list[dict]:
    return [{**spec, **saved} for spec, saved in zip(specs, saved_layers, strict=True)]


def _to_feature_matrix(values: np.ndarray) -> np.ndarray:
    return values.reshape(-1, len(FEATURES))


def _sliding_windows(rows: np.ndarray, length: int) -> np.ndarray:
    if len(rows) < length:
        return np.empty((0, length, len(FEATURES)))
    return sliding_window_view(rows, length, axis=0).transpose(0, 2, 1)


def _get_scaler_spans(scaler: Mapping) -> np.ndarray:
    spans = scaler["data_max"] - scaler["data_min"]
    return np.where(spans < MIN_SPAN, 1.0, spans)


def _scale(scaler: Mapping, rows: np.ndarray) -> np.ndarray:
    return (rows - scaler["data_min"]) / _get_scaler_spans(scaler)


def _predict_prices(network: Network, scaler: Mapping, x: np.ndarray) -> np.ndarray:
    return network.predict(x) * _get_scaler_spans(scaler)[0] + scaler["data_min"][0]


def _compute_latest_features(closes: np.ndarray) -> np.ndarray:
    """Compute the feature row for the last close of each series. A return after a close of 0 is treated as 0."""
    current = closes[:, -VOLATILITY_WINDOW:]
    previous = closes[:, -VOLATILITY_WINDOW - 1 : -1]
    returns = (
        np.divide(current, previous, out=np.ones_like(current), where=previous != 0) - 1
    )
    features = {
        "close": closes[:, -1],
        "returns": returns[:, -1],
        "volatility": returns.std(axis=1, ddof=1),
        "moving_avg_5": closes[:, -SHORT_MA_WINDOW:].mean(axis=1),
        "moving_avg_10": closes[:, -LONG_MA_WINDOW:].mean(axis=1),
        "price_diff": closes[:, -1] - closes[:, -2],
    }
    return np.column_stack([features[name] for name in FEATURES])
