"""NumPy implementation of the forecasting networks, executed inside Spark tasks.

MLlib has no recurrent model, so the four layer types that presets use are implemented here: LSTM
(Hochreiter and Schmidhuber 1997; Gers et al. 2000), batch normalisation (Ioffe and Szegedy 2015), dropout
(Srivastava et al. 2014) and a linear output. They are trained with Adam (Kingma and Ba 2015).

Activations between layers have the shape (steps, width, samples). Each layer function returns its output and
a backward function that maps the output gradient to the input gradient and stores the weight gradients. Both
are valid only until the layer processes its next batch.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, pairwise, zip_longest
from typing import NamedTuple

import numpy as np

from quoteloom.schemas import FEATURES

# Standard hyperparameters for batch normalisation and Adam.
_NORM_MOMENTUM, _NORM_EPSILON = 0.99, 1e-3
_ADAM_BETA_1 = 0.9
_ADAM_BETA_2 = 0.999
_ADAM_EPSILON = 1e-7

_PREDICTION_BATCH_SIZE = 48

# Training and validation each use two shapes: full batches and a final partial batch.
_MAX_CACHED_BATCH_SHAPES = 4

# Each activation's derivative, expressed in terms of its output.
_ACTIVATION_DERIVATIVES = {
    "tanh": lambda a: 1 - a * a,
    "sigmoid": lambda a: a * (1 - a),
    "relu": np.sign,
    "linear": np.ones_like,
}


class _Layer(NamedTuple):
    """A layer with its weights stacked in one matrix. `parts` maps each saved field to its row slice."""

    spec: Mapping
    parts: dict[str, slice]
    weights: np.ndarray
    gradient: np.ndarray
    is_first: bool
    unrolled: dict[tuple, _UnrolledLstm]


class _TrainingStep(NamedTuple):
    number: int
    rng: np.random.Generator


class Network:
    """A network built from layer specs. Missing weights are randomly initialised.

    `state` has three rows: the flattened weights and Adam's first and second moment estimates. Together with
    `steps_taken`, it is all that another task needs to resume training.
    """

    def __init__(
        self,
        layers: Sequence[Mapping],
        rng: np.random.Generator | None = None,
        dtype=np.float64,
    ):
        width, initial_weights = len(FEATURES), []
        for spec in layers:
            initial_weights.append(_init_weights(spec, width, rng))
            width = int(spec["units"]) if spec["kind"] in ("lstm", "dense") else width
        flat_weights = np.concatenate(
            [array.ravel() for arrays in initial_weights for array in arrays.values()]
        )
        self.state = np.zeros((3, len(flat_weights)), dtype)
        self.state[0] = flat_weights
        self.steps_taken = 0
        self._gradient = np.zeros(len(flat_weights), dtype)
        self._layers = list(
            _build_layers(layers, initial_weights, self.state[0], self._gradient)
        )
        self._last_lstm = [
            layer for layer in self._layers if layer.spec["kind"] == "lstm"
        ][-1]

    def export(self) -> list[dict]:
        """Serialise the layers to match `schemas.SAVED_LAYERS`."""
        return [
            {
                "kind": spec["kind"],
                "units": spec["units"] and int(spec["units"]),
                "activation": spec["activation"],
                **{
                    name: weights[rows].astype(np.float64).ravel()
                    for name, rows in row_slices.items()
                },
            }
            for spec, row_slices, weights, *_ in self._layers
        ]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Return a prediction for each sample of `x`, which has the shape (samples, steps, features)."""
        batches = (
            x[start : start + _PREDICTION_BATCH_SIZE]
            for start in range(0, len(x), _PREDICTION_BATCH_SIZE)
        )
        return np.concatenate(
            [np.empty(0), *(self._forward(batch, None)[0] for batch in batches)]
        )

    def penalty(self) -> float:
        """Return the L2 regularisation term of the loss."""
        return sum(
            l2 * np.square(kernel, dtype=np.float64).sum()
            for l2, kernel, _ in self._penalised_kernels()
        )

    def gradient(
        self, x: np.ndarray, y: np.ndarray, rng: np.random.Generator
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a batch's errors in training mode and the gradient of the loss (MSE plus L2 penalty)."""
        output, backward_fns = self._forward(
            x, _TrainingStep(self.steps_taken + 1, rng)
        )
        errors = output - y
        grad_output = (2 * errors / len(errors)).astype(output.dtype).reshape(1, 1, -1)
        for backward in reversed(backward_fns):
            grad_output = backward(grad_output)
        for l2, kernel, gradient in self._penalised_kernels():
            gradient += 2 * l2 * kernel
        return errors, self._gradient

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Take one Adam step."""
        weights, mean, mean_square = self.state
        self.steps_taken += 1
        delta = gradient - mean
        square = gradient * gradient
        mean += np.multiply(delta, 1 - _ADAM_BETA_1, delta)
        square -= mean_square
        mean_square += np.multiply(square, 1 - _ADAM_BETA_2, square)
        bias_correction = (1 - _ADAM_BETA_2**self.steps_taken) ** 0.5 / (
            1 - _ADAM_BETA_1**self.steps_taken
        )
        denominator = np.add(np.sqrt(mean_square, square), _ADAM_EPSILON, square)
        weights -= np.divide(
            np.multiply(mean, learning_rate * bias_correction, delta),
            denominator,
            delta,
        )

    def _forward(self, x: np.ndarray, training: _TrainingStep | None):
        activations = x.transpose(1, 2, 0).astype(self.state.dtype)
        backward_fns = []
        for layer in self._layers:
            activations, backward = _LAYER_FUNCTIONS[layer.spec["kind"]](
                layer, activations, training
            )
            backward_fns.append(backward)
            if layer is self._last_lstm:
                activations = activations[-1:]
        return activations[0, 0].copy(), backward_fns

    def _penalised_kernels(self):
        for spec, row_slices, weights, gradient, *_ in self._layers:
            if spec.get("l2"):
                yield spec["l2"], weights[row_slices["kernel"]], gradient[
                    row_slices["kernel"]
                ]


def _init_weights(
    spec: Mapping, width: int, rng: np.random.Generator | None
) -> dict[str, np.ndarray]:
    """Load saved weights, or initialise Glorot-uniform kernels, orthogonal recurrent weights and a forget bias of 1."""
    if spec["kind"] == "dropout":
        return {}
    if spec["kind"] == "batch_norm":
        defaults = {"gamma": 1.0, "beta": 0.0, "moving_mean": 0.0, "moving_var": 1.0}
        return {
            name: np.full(
                (1, width), defaults[name] if spec.get(name) is None else spec[name]
            )
            for name in defaults
        }
    units = int(spec["units"])
    is_lstm = spec["kind"] == "lstm"
    fan_out = 4 * units if is_lstm else units
    if spec.get("kernel") is not None:
        names = ("kernel", "bias", "recurrent") if is_lstm else ("kernel", "bias")
        return {name: np.reshape(spec[name], (-1, fan_out)) for name in names}
    limit = (6 / (width + fan_out)) ** 0.5
    weights = {
        "kernel": rng.uniform(-limit, limit, (width, fan_out)),
        "bias": np.zeros((1, fan_out)),
    }
    if is_lstm:
        q, r = np.linalg.qr(rng.standard_normal((fan_out, units)))
        weights["recurrent"] = (q * np.sign(np.diag(r))).T
        weights["bias"][0, units : 2 * units] = 1
    return weights


def _build_layers(
    specs: Sequence[Mapping],
    initial_weights: Sequence[Mapping[str, np.ndarray]],
    weights: np.ndarray,
    gradient: np.ndarray,
) -> Iterator[_Layer]:
    """Yield layers with views into the flat weight and gradient vectors, shaped like their stacked initial weights."""
    start = 0
    for index, (spec, arrays) in enumerate(zip(specs, initial_weights, strict=True)):
        offsets = list(accumulate(map(len, arrays.values()), initial=0))
        row_slices = {
            name: slice(*rows)
            for name, rows in zip(arrays, pairwise(offsets), strict=True)
        }
        span = slice(start, start + sum(array.size for array in arrays.values()))
        shape = (max(offsets[-1], 1), -1)
        yield _Layer(
            spec,
            row_slices,
            weights[span].reshape(shape),
            gradient[span].reshape(shape),
            index == 0,
            {},
        )
        start = span.stop


def _sum_outer_products(left: np.ndarray, right: np.ndarray, out: np.ndarray) -> None:
    """Sum the outer products over all steps and samples."""
    left, right = (
        values.transpose(1, 0, 2).reshape(values.shape[1], -1)
        for values in (left, right)
    )
    np.dot(left, right.T, out)


def _dense(layer: _Layer, x: np.ndarray, training: _TrainingStep | None):
    kernel = layer.weights[:-1]
    bias = layer.weights[-1:]

    def backward(grad_output):
        _sum_outer_products(x, grad_output, layer.gradient[:-1])
        layer.gradient[-1] = grad_output.sum((0, 2))
        return kernel @ grad_output

    return kernel.T @ x + bias.T, backward


def _lstm(layer: _Layer, x: np.ndarray, training: _TrainingStep | None):
    cache_key = (x.shape, training is not None)
    if cache_key not in layer.unrolled:
        if len(layer.unrolled) == _MAX_CACHED_BATCH_SHAPES:
            layer.unrolled.clear()
        layer.unrolled[cache_key] = _UnrolledLstm(layer, *cache_key)
    unrolled = layer.unrolled[cache_key]
    return unrolled.forward(x), unrolled.backward


class _UnrolledLstm:
    """Preallocated LSTM buffers and their per-step views for one batch shape.

    Each step is so small that allocating, slicing or broadcasting costs more than the arithmetic. That work is done
    once up front, so the loops only operate in place on contiguous arrays.
    """

    def __init__(self, layer: _Layer, shape: tuple[int, int, int], is_training: bool):
        (steps, width, samples), units, dtype = (
            shape,
            int(layer.spec["units"]),
            layer.weights.dtype,
        )
        self.weights = layer.weights
        self.gradient = layer.gradient
        self.is_first = layer.is_first
        self.activation = layer.spec["activation"]
        self.width = width
        self.units = units
        self.slope = _ACTIVATION_DERIVATIVES[self.activation]
        # Store constants as arrays to avoid converting Python scalars at every step.
        self.zero = np.zeros((units, samples), dtype)
        self.half = np.array(0.5, dtype)
        self.matrix = np.empty(layer.weights.T.shape, dtype)
        self.shares = np.empty((2, units, samples), dtype)

        # Stack the input, a 1 for the bias and the previous hidden state, so one matrix product computes all gates.
        self.seen = np.zeros((steps + 1, len(layer.weights), samples), dtype)
        self.seen[:, width] = 1
        self.hidden = self.seen[1:, width + 1 :]
        # Per step: output, input and forget gates, candidate, and previous cell state. Only training keeps past steps.
        self.blocks = np.zeros(
            (steps + 1 if is_training else 1, 5, units, samples), dtype
        )
        self.shown = np.empty((steps if is_training else 1, units, samples), dtype)
        self.steps_forward = [self._forward_views(step) for step in range(steps)]
        if is_training:
            self.by_block = np.empty((5, steps, units, samples), dtype)
            self.factors = np.empty_like(self.by_block)
            self.gate_flow = np.empty((steps, 4 * units, samples), dtype)
            gate_grads = self.gate_flow.reshape(steps, 4, units, samples).swapaxes(0, 1)
            self.steps_back = list(
                zip(*self.factors, self.by_block[2], self.gate_flow, *gate_grads)
            )[::-1]
            # The weight gradient needs one column per step and sample. A void dtype copies a step's samples as one item.
            sources = (self.seen[:-1], self.gate_flow)
            void_dtype = f"V{samples * dtype.itemsize}"
            self.columns = [
                np.empty((src.shape[1], steps * samples), dtype) for src in sources
            ]
            self.copies = [
                (dst.view(void_dtype), src.view(void_dtype)[:, :, 0].T)
                for dst, src in zip(self.columns, sources)
            ]

    def _forward_views(self, step: int) -> tuple[np.ndarray, ...]:
        block, next_block = (
            self.blocks[index % len(self.blocks)] for index in (step, step + 1)
        )
        gates = block[:4].reshape(4 * self.units, -1)
        tanh_inputs = block[: 4 if self.activation in ("tanh", "sigmoid") else 3]
        sigmoids = block[: 4 if self.activation == "sigmoid" else 3]
        outputs = next_block[4], self.shown[step % len(self.shown)], self.hidden[step]
        return (
            self.seen[step],
            gates,
            tanh_inputs,
            sigmoids,
            block[0],
            block[3],
            block[1:3],
            block[3:],
            *outputs,
        )

    def forward(self, x: np.ndarray) -> np.ndarray:
        add = np.add
        multiply = np.multiply
        tanh = np.tanh
        maximum = np.maximum
        dot = self.matrix.dot
        activation = self.activation
        units = self.units
        zero = self.zero
        half = self.half
        cell_terms = self.shares
        input_term, forget_term = cell_terms
        self.seen[:-1, : self.width], self.blocks[0, 4] = x, 0
        # Compute sigmoid(z) as 0.5 * tanh(z / 2) + 0.5 to avoid overflow.
        self.matrix[:units], self.matrix[units:] = (
            self.weights.T[-units:],
            self.weights.T[:-units],
        )
        self.matrix[: (4 if activation == "sigmoid" else 3) * units] *= half
        for views in self.steps_forward:
            (
                inputs,
                gates,
                tanh_inputs,
                sigmoids,
                output_gate,
                candidate,
                cell_gates,
                cell_inputs,
                cell,
                cell_act,
                hidden,
            ) = views
            dot(inputs, gates)
            tanh(tanh_inputs, tanh_inputs)
            add(multiply(sigmoids, half, sigmoids), half, sigmoids)
            if activation == "relu":
                maximum(candidate, zero, out=candidate)
            multiply(cell_gates, cell_inputs, cell_terms)
            add(forget_term, input_term, cell)
            if activation == "tanh":
                tanh(cell, cell_act)
            elif activation == "relu":
                maximum(cell, zero, out=cell_act)
            elif activation == "sigmoid":
                add(
                    multiply(
                        tanh(multiply(cell, half, cell_act), cell_act), half, cell_act
                    ),
                    half,
                    cell_act,
                )
            else:
                cell_act[:] = cell
            multiply(output_gate, cell_act, hidden)
        return self.hidden

    def backward(self, grad_output: np.ndarray) -> np.ndarray | None:
        """Backpropagate through time and return the input gradient, or None for the first layer, which needs none."""
        self._find_factors()
        add = np.add
        multiply = np.multiply
        dot = self.weights[self.width + 1 :].dot
        grad_hidden, grad_cell, grad_via_hidden = np.zeros(
            (3, *self.zero.shape), self.zero.dtype
        )
        next_grad_gates = None
        for views, step_grad in zip_longest(self.steps_back, grad_output[::-1]):
            (
                d_output,
                d_input,
                d_forget,
                d_candidate,
                d_cell,
                forget_gate,
                grad_gates,
                grad_i,
                grad_f,
                grad_g,
                grad_o,
            ) = views
            if next_grad_gates is not None:
                dot(next_grad_gates, grad_hidden)
            if step_grad is not None:
                add(grad_hidden, step_grad, grad_hidden)
            add(grad_cell, multiply(grad_hidden, d_cell, grad_via_hidden), grad_cell)
            multiply(d_input, grad_cell, grad_i)
            multiply(d_forget, grad_cell, grad_f)
            multiply(d_candidate, grad_cell, grad_g)
            multiply(d_output, grad_hidden, grad_o)
            multiply(grad_cell, forget_gate, grad_cell)
            next_grad_gates = grad_gates
        for dst, src in self.copies:
            dst[:] = src
        np.dot(self.columns[0], self.columns[1].T, self.gradient)
        return None if self.is_first else self.weights[: self.width] @ self.gate_flow

    def _find_factors(self) -> None:
        """Compute each step's local derivatives for the backward pass.

        The hidden state is differentiated with respect to the output gate's pre-activation and the cell state,
        and the cell state with respect to the remaining pre-activations.
        """
        self.by_block[:] = self.blocks[:-1].swapaxes(0, 1)
        output_gate, input_gate, _, candidate, _ = self.by_block
        d_output, _, _, d_candidate, d_cell = self.factors
        gates = self.by_block[:3]
        d_gates = self.factors[:3]
        np.multiply(np.subtract(1, gates, d_gates), gates, d_gates)
        d_output *= self.shown
        d_gates[1:] *= self.by_block[3:]
        np.multiply(input_gate, self.slope(candidate), d_candidate)
        np.multiply(output_gate, self.slope(self.shown), d_cell)


def _batch_norm(layer: _Layer, x: np.ndarray, training: _TrainingStep | None):
    steps, _, samples = x.shape
    count = steps * samples

    def sum_per_feature(values):
        return values.sum(0).sum(1)

    def expand(values):
        return values[:, None].repeat(samples, axis=1)

    gamma, beta, moving_mean, moving_var = layer.weights
    mean = sum_per_feature(x) / count if training else moving_mean
    centred = x - expand(mean)
    variance = sum_per_feature(centred * centred) / count if training else moving_var
    if training:
        update_rate = 1 - _NORM_MOMENTUM
        if layer.spec.get("moving_mean") is None:
            # A new layer starts with a cumulative average, or a short fit would stay biased towards the initial values.
            update_rate = max(update_rate, 1 / training.number)
        moving_mean += update_rate * (mean - moving_mean)
        moving_var += update_rate * (variance - moving_var)
    std = np.sqrt(variance + _NORM_EPSILON)
    scale = expand(gamma / std)

    def backward(grad_output):
        grad_gamma, grad_beta = layer.gradient[:2] = sum_per_feature(
            grad_output * centred
        ) / std, sum_per_feature(grad_output)
        return scale * (
            grad_output
            - expand(grad_beta / count)
            - centred * expand(grad_gamma / std / count)
        )

    return centred * scale + expand(beta), backward


def _dropout(layer: _Layer, x: np.ndarray, training: _TrainingStep | None):
    if not training:
        return x, None
    rate = layer.spec["rate"]
    mask = (training.rng.random(x.shape, np.float32) >= rate) * x.dtype.type(
        1 / (1 - rate)
    )
    return x * mask, lambda grad_output: grad_output * mask


_LAYER_FUNCTIONS = {
    "lstm": _lstm,
    "batch_norm": _batch_norm,
    "dropout": _dropout,
    "dense": _dense,
}
