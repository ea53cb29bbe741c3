"""NumPy implementation of the quality classifier: a small byte-level convolutional network.

Each text is split into overlapping chunks. Each chunk goes through a 1D convolution, global max pooling and a hidden
layer. The hidden activations are averaged over all chunks, and a sigmoid output gives the probability.
Chunks are short so that the network also detects locally missing patterns, such as a span of one repeated word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from quoteloom.llm.tasks import lengths_to_offsets, concat_ranges

CHUNK_BYTES = 64
CHUNK_STRIDE = 56
FILTER_BYTES = 4
FILTERS = 32
HIDDEN_UNITS = 32

# This byte never occurs in valid UTF-8, so it can pad texts shorter than a chunk.
_PADDING = 0xFF
# Sized so that a batch's activations fit in the CPU cache.
_CHUNKS_PER_BATCH = 1024

_DOCS_PER_STEP = 32
_CHUNKS_PER_DOC_AND_STEP = 8
_LEARNING_RATE = 0.01


class Network(NamedTuple):
    """Model weights. `filters[offset, byte]` is the contribution of a byte at that window offset to each filter."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray


def compute_chunk_offsets(
    offsets: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return chunk starts, chunk stops and per-text chunk counts for the texts delimited by `offsets`.

    Every text has at least one chunk, and its last chunk is aligned with the end of the text.
    """
    last_start = np.maximum(np.diff(offsets) - CHUNK_BYTES, 0)
    counts = -(-last_start // CHUNK_STRIDE) + 1
    relative_starts = np.minimum(
        concat_ranges(0, counts) * CHUNK_STRIDE, np.repeat(last_start, counts)
    )
    starts = np.repeat(offsets[:-1], counts) + relative_starts
    return (
        starts,
        np.minimum(starts + CHUNK_BYTES, np.repeat(offsets[1:], counts)),
        counts,
    )


def read_chunks(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Return a padded byte matrix with one chunk per column."""
    indices = starts + np.arange(CHUNK_BYTES)[:, None]
    values = data.take(indices, mode="clip") if len(data) else 0
    return np.where(indices < stops, values, np.uint8(_PADDING))


def predict_proba(
    network: Network, data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the probability of label 1 for each text delimited by `offsets`, using all of its chunks."""
    starts, stops, counts = compute_chunk_offsets(offsets)
    chunk_logits = np.empty(len(starts))
    for batch_start in range(0, len(starts), _CHUNKS_PER_BATCH):
        batch = slice(batch_start, batch_start + _CHUNKS_PER_BATCH)
        chunks = read_chunks(data, starts[batch], stops[batch]).astype(np.intp)
        pooled = _convolve(network, chunks, 0, 1)[0]
        for pos in range(1, CHUNK_BYTES - FILTER_BYTES + 1):
            np.maximum(pooled, _convolve(network, chunks, pos, pos + 1)[0], out=pooled)
        chunk_logits[batch] = (
            _compute_hidden_activations(network, pooled.astype(np.float64))
            @ network.output
        )
    return _sigmoid(
        np.add.reduceat(chunk_logits, lengths_to_offsets(counts)[:-1]) / counts
        + network.output_bias
    )


def train(
    chunks: np.ndarray, counts: np.ndarray, labels: np.ndarray, steps: int, seed: int
) -> Network:
    """Train the network with Adam on cross-entropy loss. `chunks` has one column per chunk, `counts` chunks per text.

    Mini-batches are class-balanced, and the output bias is then corrected for the true class prior. If either class
    has no examples, the network predicts the smoothed prior of label 1 for every text.
    """
    rng = np.random.default_rng(seed)
    network = _init_network(rng)
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    doc_offsets = lengths_to_offsets(counts)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, steps + 1) if all(map(len, class_indices)) else ():
        docs = np.concatenate(
            [rng.choice(indices, _DOCS_PER_STEP // 2) for indices in class_indices]
        )[:, None]
        chunk_indices = doc_offsets[docs] + rng.integers(
            counts[docs], size=(len(docs), _CHUNKS_PER_DOC_AND_STEP)
        )
        lr = _LEARNING_RATE * min(1, 2 * (1 - step / (steps + 1)))
        grads = compute_gradients(
            network, chunks[:, chunk_indices.ravel()], labels[docs[:, 0]]
        )
        for weights, grad, (exp_avg, exp_avg_sq) in zip(network, grads, moments):
            exp_avg += 0.1 * (grad - exp_avg)
            exp_avg_sq += 0.001 * (grad * grad - exp_avg_sq)
            weights -= (
                lr
                * exp_avg
                / (1 - 0.9**step)
                / (np.sqrt(exp_avg_sq / (1 - 0.999**step)) + 1e-8)
            )
    network.output_bias[:] += np.log(
        (len(class_indices[1]) + 1) / (len(class_indices[0]) + 1)
    )
    return network


def compute_gradients(
    network: Network, chunks: np.ndarray, labels: np.ndarray
) -> Network:
    """Return the gradient of the mean cross-entropy for each weight. All texts must have the same chunk count."""
    feature_maps = _convolve(network, chunks, 0, CHUNK_BYTES - FILTER_BYTES + 1)
    pooled = feature_maps.max(axis=0)
    argmax = (feature_maps == pooled).argmax(axis=0)
    hidden = _compute_hidden_activations(network, pooled)
    logits = (hidden @ network.output).reshape(len(labels), -1).mean(
        axis=1
    ) + network.output_bias
    d_logits = np.repeat(_sigmoid(logits) - labels, len(hidden) // len(labels)) / len(
        hidden
    )
    d_preactivation = np.outer(d_logits, network.output) * (hidden > 0)
    d_pooled = np.einsum("cu,fu->cf", d_preactivation, network.hidden).ravel()
    d_filters = np.empty_like(network.filters)
    for offset in range(FILTER_BYTES):
        bins = chunks[argmax + offset, np.arange(len(argmax))[:, None]].astype(
            np.intp
        ) * FILTERS + np.arange(FILTERS)
        d_filters[offset] = np.bincount(bins.ravel(), d_pooled, 256 * FILTERS).reshape(
            256, FILTERS
        )
    d_weights = np.einsum("cf,cu->fu", pooled, d_preactivation)
    return Network(
        d_filters,
        d_weights,
        d_preactivation.sum(axis=0),
        d_logits @ hidden,
        d_logits.sum(keepdims=True),
    )


def _init_network(rng: np.random.Generator) -> Network:
    return Network(
        rng.normal(0, 0.1, (FILTER_BYTES, 256, FILTERS)).astype(np.float32),
        rng.normal(0, FILTERS**-0.5, (FILTERS, HIDDEN_UNITS)),
        np.zeros(HIDDEN_UNITS),
        np.zeros(HIDDEN_UNITS),
        np.zeros(1),
    )


def _convolve(
    network: Network, chunks: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Apply each filter to the windows starting in [`start`, `stop`). The output shape is (window, chunk, filter)."""
    feature_maps = network.filters[0].take(chunks[start:stop], axis=0)
    for offset in range(1, FILTER_BYTES):
        feature_maps += network.filters[offset].take(
            chunks[start + offset : stop + offset], axis=0
        )
    return feature_maps


def _compute_hidden_activations(network: Network, pooled: np.ndarray) -> np.ndarray:
    return np.maximum(pooled @ network.hidden + network.hidden_bias, 0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
