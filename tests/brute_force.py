"""Naive reference implementations of the library's calculations, sharing no logic with it."""

from __future__ import annotations

import json
import math
import statistics
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence

import numpy as np

from quoteloom.schemas import FEATURES, NUMBER_FIELDS

NOT_JSON = object()

_ACTIVATIONS = {
    "tanh": np.tanh,
    "sigmoid": lambda z: np.exp(-np.logaddexp(0, -z)),
    "relu": lambda z: z.clip(0),
}


def parse_json(text: str | None) -> object:
    """Parse `text` as strict JSON, returning `NOT_JSON` if it is invalid."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return NOT_JSON


def json_kind(value: object) -> str | None:
    """Return the JSON type name of a parsed value."""
    type_names = {
        dict: "object",
        list: "array",
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
    }
    return "null" if value is None else type_names.get(type(value))


def group_rows(rows: Iterable[Mapping], *keys: str) -> dict:
    """Group rows by a single key's value, or by a tuple of values for a composite key."""
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[keys[0]] if len(keys) == 1 else tuple(row[key] for key in keys)
        ].append(row)
    return dict(groups)


def get_priced_closes(quotes: Iterable[Mapping]) -> dict[str, list[float]]:
    """Return each symbol's finite, positive close prices in event-time order."""
    valid_quotes = [
        row
        for row in quotes
        if None not in (row["symbol"], row["event_time"], row["close"])
        and 0 < row["close"] < math.inf
    ]
    valid_quotes.sort(key=lambda row: (row["event_time"], row["close"]))
    return {
        symbol: [row["close"] for row in rows]
        for symbol, rows in group_rows(valid_quotes, "symbol").items()
    }


def compute_returns(closes: Sequence[float]) -> list[float]:
    """Compute simple returns between consecutive closes."""
    return [current / previous - 1 for previous, current in zip(closes, closes[1:])]


def compute_latest_features(closes: Sequence[float]) -> list[float]:
    """Compute the feature vector for the last of at least ten closes. A return after a zero close counts as 0."""
    returns = [
        closes[i] / closes[i - 1] - 1 if closes[i - 1] else 0.0 for i in range(-5, 0)
    ]
    moving_averages = [statistics.fmean(closes[-5:]), statistics.fmean(closes[-10:])]
    return [
        closes[-1],
        returns[-1],
        statistics.stdev(returns),
        *moving_averages,
        closes[-1] - closes[-2],
    ]


def build_feature_rows(quotes: Iterable[Mapping]) -> dict[str, list[dict]]:
    """Build each symbol's complete feature rows as dicts with `event_time` and `vector`."""
    tiebreakers = (
        "close",
        "open",
        "high",
        "low",
        "volume",
        "previous_close",
        "timestamp",
    )
    cleaned = [
        {
            **row,
            **{
                name: None
                for name in NUMBER_FIELDS
                if row[name] is None or not math.isfinite(row[name])
            },
        }
        for row in quotes
        if row["symbol"] is not None and row["event_time"] is not None
    ]
    cleaned.sort(
        key=lambda row: (
            row["event_time"],
            *(math.inf if row[name] is None else row[name] for name in tiebreakers),
        )
    )
    features = defaultdict(list)
    for symbol, rows in group_rows(cleaned, "symbol").items():
        for index in range(9, len(rows)):
            closes = [row["close"] for row in rows[index - 9 : index + 1]]
            if (
                None not in closes
                and 0 not in closes[-6:-1]
                and None not in rows[index].values()
            ):
                features[symbol].append(
                    {
                        "event_time": rows[index]["event_time"],
                        "vector": compute_latest_features(closes),
                    }
                )
    return dict(features)


def get_scaler_ranges(
    data_min: Sequence[float], data_max: Sequence[float]
) -> np.ndarray:
    """Return the per-feature ranges for min-max scaling, replacing near-zero ranges with 1."""
    return np.array(
        [
            1.0 if high - low < 1e-9 else high - low
            for low, high in zip(data_min, data_max)
        ]
    )


def predict_price(model: Mapping, vectors: Sequence[Sequence[float]]) -> float:
    """Predict the next price from a saved model and a sequence of unscaled feature vectors."""
    ranges = get_scaler_ranges(model["data_min"], model["data_max"])
    steps = [(np.array(vector) - model["data_min"]) / ranges for vector in vectors]
    for layer in model["layers"]:
        if layer["kind"] == "lstm":
            steps = _run_lstm(layer, steps)
        elif layer["kind"] == "batch_norm":
            scale = np.array(layer["gamma"]) / np.sqrt(
                np.array(layer["moving_var"]) + 0.001
            )
            steps = [
                scale * (step - layer["moving_mean"]) + layer["beta"] for step in steps
            ]
        elif layer["kind"] == "dense":
            steps = [steps[-1] @ layer["kernel"] + layer["bias"][0]]
    return steps[-1] * ranges[FEATURES.index("close")] + model["data_min"][0]


def is_near_percentile(
    estimate: float, values: Iterable[float], percentile: float, margin: float
) -> bool:
    """Check whether `estimate` lies between the exact percentiles `margin` points below and above `percentile`."""
    low, high = np.percentile(
        list(values), [percentile - margin, percentile + margin], method="inverted_cdf"
    )
    return low - 1e-12 <= estimate <= high + 1e-12


def _run_lstm(layer: Mapping, steps: list[np.ndarray]) -> list[np.ndarray]:
    units = layer["units"]
    activation = _ACTIVATIONS[layer["activation"]]
    sigmoid = _ACTIVATIONS["sigmoid"]
    kernel, recurrent = (
        np.reshape(layer[name], (-1, 4 * units)) for name in ("kernel", "recurrent")
    )
    hidden = np.zeros(units)
    cell = np.zeros(units)
    outputs = []
    for step in steps:
        i, f, g, o = np.split(step @ kernel + hidden @ recurrent + layer["bias"], 4)
        cell = sigmoid(f) * cell + sigmoid(i) * activation(g)
        hidden = sigmoid(o) * activation(cell)
        outputs.append(hidden)
    return outputs
