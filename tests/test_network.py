"""Test the neural network computations that run inside training tasks."""

import tracemalloc

import numpy as np
import pytest

from quoteloom.forecasting.network import Network
from quoteloom.forecasting.presets import get_built_in_presets, network_size_columns
from quoteloom.schemas import WEIGHT_FIELDS
from tests.builders import TINY_LAYERS, collect_rows

NORMALISED_OUTPUT_LAYERS = [
    TINY_LAYERS[0],
    TINY_LAYERS[1],
    TINY_LAYERS[2],
    TINY_LAYERS[-1],
]


@pytest.mark.parametrize("layers", [TINY_LAYERS, NORMALISED_OUTPUT_LAYERS])
def test_gradients_match_finite_differences(layers):
    rng = np.random.default_rng(0)
    network = Network(layers, rng)
    weights = network.state[0]
    weights += rng.uniform(0, 0.2, len(weights))
    x, y = rng.random((4, 7, 6)), rng.random(4)

    def compute_loss_and_gradient():
        errors, gradient = network.gradient(x, y, np.random.default_rng(1))
        return np.mean(errors**2) + network.penalty(), gradient.copy()

    def compute_central_difference(index, epsilon=1e-6):
        weights[index] += epsilon
        loss_plus, _ = compute_loss_and_gradient()
        weights[index] -= 2 * epsilon
        loss_minus, _ = compute_loss_and_gradient()
        weights[index] += epsilon
        return (loss_plus - loss_minus) / (2 * epsilon)

    np.testing.assert_allclose(
        compute_loss_and_gradient()[1],
        [compute_central_difference(index) for index in range(len(weights))],
        atol=1e-7,
    )


def test_first_adam_step_updates_weights_by_learning_rate():
    network = Network(TINY_LAYERS, np.random.default_rng(0))
    initial_weights = network.state[0].copy()
    gradient = np.resize([3.0, -0.5, 0.0], len(initial_weights))
    network.descend(gradient, learning_rate=0.01)
    np.testing.assert_allclose(
        network.state[0] - initial_weights, -0.01 * np.sign(gradient), atol=1e-6
    )


def test_exported_weights_reproduce_predictions():
    rng = np.random.default_rng(0)
    network = Network(TINY_LAYERS, rng)
    x = rng.random((300, 20, 6))
    network.descend(network.gradient(x[:16], x[:16, -1, 0], rng)[1], 0.01)
    np.testing.assert_array_equal(
        Network(network.export()).predict(x), network.predict(x)
    )


def test_built_in_presets_have_expected_parameter_counts(spark):
    presets = collect_rows(
        get_built_in_presets(spark).select("*", *network_size_columns())
    )
    assert {row["preset"]: row["parameter_count"] for row in presets} == {
        "wide": 90273,
        "compact": 8273,
        "deep": 34001,
    }
    for row in presets:
        layers = Network(row["layers"], np.random.default_rng(0)).export()
        assert (
            sum(len(layer.get(name, [])) for layer in layers for name in WEIGHT_FIELDS)
            == row["parameter_count"]
        )


def test_resumed_training_updates_batch_norm_statistics_with_momentum():
    rng = np.random.default_rng(0)
    fresh_network = Network(TINY_LAYERS, rng)
    saved_layers = fresh_network.export()
    loaded_network = Network(
        [
            {**spec, **weights}
            for spec, weights in zip(TINY_LAYERS, saved_layers, strict=True)
        ]
    )
    x, y = rng.random((16, 20, 6)), rng.random(16)
    for network in (fresh_network, loaded_network):
        network.gradient(x, y, np.random.default_rng(1))
    layer_index = [spec["kind"] for spec in TINY_LAYERS].index("batch_norm")
    for name in ("moving_mean", "moving_var"):
        batch_stat = fresh_network.export()[layer_index][name]
        assert loaded_network.export()[layer_index][name] == pytest.approx(
            0.99 * saved_layers[layer_index][name] + 0.01 * batch_stat
        )


def test_training_step_after_warmup_allocates_less_than_one_gate_buffer():
    rng, units = np.random.default_rng(0), 32
    network = Network([{**TINY_LAYERS[0], "units": units}, TINY_LAYERS[-1]], rng)
    x, y = rng.random((16, 20, 6)), rng.random(16)
    network.gradient(x, y, rng)
    tracemalloc.start()
    try:
        network.descend(network.gradient(x, y, rng)[1], 0.01)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 16 * 20 * 4 * units * x.itemsize


@pytest.mark.parametrize("activation", ["tanh", "sigmoid", "relu", "linear"])
def test_state_does_not_leak_between_batches(activation):
    rng = np.random.default_rng(0)
    layers = [
        {**TINY_LAYERS[0], "units": units, "activation": activation} for units in (5, 1)
    ]
    reused_network = Network(layers, np.random.default_rng(1))
    for batch_size, timesteps in [
        (16, 20),
        (16, 20),
        (1, 20),
        (16, 1),
        (100, 3),
        (16, 20),
    ]:
        x = rng.random((batch_size, timesteps, 6))
        y = rng.random(batch_size)
        fresh_network = Network(layers, np.random.default_rng(1))
        np.testing.assert_array_equal(
            reused_network.gradient(x, y, rng)[1], fresh_network.gradient(x, y, rng)[1]
        )
        np.testing.assert_allclose(
            reused_network.predict(x),
            fresh_network.gradient(x, y, rng)[0] + y,
            atol=1e-12,
        )
