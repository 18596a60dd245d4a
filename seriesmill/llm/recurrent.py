"""A NumPy bidirectional LSTM that scores every time step in a batch of sequences.

Sequences are concatenated into a single array. Time step t is computed for all sequences still
active at t, in both directions, with one matrix multiplication and no padding.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np

Weights = dict[str, np.ndarray]

# Input vectors, sequence lengths, and labels (0, 1, or NaN if unlabelled).
Batch = tuple[np.ndarray, np.ndarray, np.ndarray]

_EMBEDDED, _HIDDEN = 48, 24
_LEARNING_RATE = 0.012
_MOMENTUM = 0.9
_SCALE_MOMENTUM = 0.99
_WEIGHT_DECAY = 0.03


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _schedule_time_steps(lengths: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return the time-major row indices for each direction and the slice for each time step."""
    sequence_ids = np.repeat(np.arange(len(lengths)), lengths)
    positions = (
        np.arange(len(sequence_ids)) - (np.cumsum(lengths) - lengths)[sequence_ids]
    )
    forward = np.lexsort((-lengths[sequence_ids], positions))
    backward = forward + (lengths[sequence_ids] - 1 - 2 * positions)[forward]
    bounds = itertools.pairwise([0, *np.cumsum(np.bincount(positions)).tolist()])
    return np.stack([forward, backward]), [slice(*step) for step in bounds]


def embed(weights: Weights, inputs: np.ndarray) -> np.ndarray:
    """Apply the dense ReLU layer that precedes the LSTM to each row independently."""
    return np.maximum(inputs @ weights["embedding"] + weights["embedding_bias"], 0)


def _unroll(
    weights: Weights, packed_inputs: np.ndarray, steps: list[slice]
) -> Iterator[tuple]:
    """Yield each time step's hidden state and the activations cached for backpropagation."""
    hidden = cell = np.zeros(
        (2, steps[0].stop if steps else 0, _HIDDEN), packed_inputs.dtype
    )
    for step in steps:
        n_active = step.stop - step.start
        step_inputs = np.concatenate([packed_inputs[:, step], hidden[:, :n_active]], 2)
        prev_cell = cell[:, :n_active]
        preact = step_inputs @ weights["gates"] + weights["gate_bias"]
        gates, candidate = _sigmoid(preact[..., _HIDDEN:]), np.tanh(
            preact[..., :_HIDDEN]
        )
        forget_gate, input_gate, output_gate = (
            gates[..., i : i + _HIDDEN] for i in range(0, 3 * _HIDDEN, _HIDDEN)
        )
        cell = forget_gate * prev_cell + input_gate * candidate
        cell_tanh = np.tanh(cell)
        hidden = output_gate * cell_tanh
        yield hidden, (
            step_inputs,
            prev_cell,
            gates,
            candidate,
            forget_gate,
            input_gate,
            output_gate,
            cell_tanh,
        )


def _apply_readout(
    weights: Weights, order: np.ndarray, outputs: np.ndarray
) -> np.ndarray:
    direction_logits = (outputs @ weights["readout"]).ravel()
    return np.bincount(order.ravel(), direction_logits) + weights["readout_bias"]


def compute_logits(
    weights: Weights, embedded: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return each row's logit, conditioned on its entire sequence."""
    order, steps = _schedule_time_steps(lengths)
    outputs = [hidden for hidden, _ in _unroll(weights, embedded[order], steps)]
    return _apply_readout(weights, order, np.concatenate(outputs, 1))


def compute_gradients(weights: Weights, batch: Batch) -> Weights:
    """Compute gradients of the mean cross-entropy loss using backpropagation through time."""
    inputs, lengths, labels = batch
    embedded, (order, steps) = embed(weights, inputs), _schedule_time_steps(lengths)
    outputs, caches = zip(*_unroll(weights, embedded[order], steps))
    outputs = np.concatenate(outputs, 1)
    d_logits = np.nan_to_num(
        _sigmoid(_apply_readout(weights, order, outputs)) - labels
    ) / len(labels)
    d_logits = d_logits.astype(embedded.dtype)[order][..., None]

    d_outputs = d_logits * weights["readout"].mT
    d_preact = np.empty((2, len(labels), 4 * _HIDDEN), embedded.dtype)
    d_hidden_next, d_cell_next = np.zeros((2, 2, len(lengths), _HIDDEN), embedded.dtype)
    recurrent_weights = weights["gates"][:, _EMBEDDED:].mT
    for step, cache in zip(reversed(steps), reversed(caches)):
        (
            _,
            prev_cell,
            gates,
            candidate,
            forget_gate,
            input_gate,
            output_gate,
            cell_tanh,
        ) = cache
        n_active = step.stop - step.start
        d_hidden = d_outputs[:, step] + d_hidden_next[:, :n_active]
        d_cell = d_hidden * output_gate * (1 - cell_tanh**2) + d_cell_next[:, :n_active]
        d_gates = np.concatenate(
            [d_cell * prev_cell, d_cell * candidate, d_hidden * cell_tanh], 2
        )
        d_preact[:, step, :_HIDDEN] = d_cell * input_gate * (1 - candidate**2)
        d_preact[:, step, _HIDDEN:] = d_gates * gates * (1 - gates)
        d_hidden_next[:, :n_active], d_cell_next[:, :n_active] = (
            d_preact[:, step] @ recurrent_weights,
            d_cell * forget_gate,
        )

    d_embedded = np.zeros_like(embedded)
    for row_indices, d_packed_inputs in zip(
        order, d_preact @ weights["gates"][:, :_EMBEDDED].mT
    ):
        d_embedded[row_indices] += d_packed_inputs
    d_embedded *= embedded > 0
    return {
        "embedding": inputs.T @ d_embedded,
        "embedding_bias": d_embedded.sum(0),
        "gates": np.concatenate([cache[0] for cache in caches], 1).mT @ d_preact,
        "gate_bias": d_preact.sum(1, keepdims=True),
        "readout": outputs.mT @ d_logits,
        "readout_bias": d_logits[0].sum(0),
    }


def initialize_weights(input_dim: int, rng: np.random.Generator) -> Weights:
    weights = {
        "embedding": rng.normal(0, 0.1, (input_dim, _EMBEDDED)),
        "embedding_bias": np.zeros(_EMBEDDED),
        "gates": rng.normal(0, 0.1, (2, _EMBEDDED + _HIDDEN, 4 * _HIDDEN)),
        "gate_bias": np.zeros((2, 1, 4 * _HIDDEN)),
        "readout": rng.normal(0, 0.1, (2, _HIDDEN, 1)),
        "readout_bias": np.zeros(1),
    }
    # Initialize the forget gate bias to 1 so that gradients reach long-range context.
    weights["gate_bias"][..., _HIDDEN : 2 * _HIDDEN] = 1
    return {name: values.astype(np.float32) for name, values in weights.items()}


def train(weights: Weights, next_batch: Callable[[], Batch], n_steps: int) -> Weights:
    """Train ``weights`` in place using AdamW with linear learning rate decay."""
    first_moments = dict.fromkeys(weights, 0.0)
    second_moments = dict.fromkeys(weights, 0.0)
    for step in range(1, n_steps + 1):
        learning_rate = _LEARNING_RATE * (1 - (step - 1) / n_steps)
        for name, grad in compute_gradients(weights, next_batch()).items():
            first_moments[name] = (
                _MOMENTUM * first_moments[name] + (1 - _MOMENTUM) * grad
            )
            second_moments[name] = (
                _SCALE_MOMENTUM * second_moments[name] + (1 - _SCALE_MOMENTUM) * grad**2
            )
            denominator = (
                np.sqrt(second_moments[name] / (1 - _SCALE_MOMENTUM**step)) + 1e-6
            )
            update = first_moments[name] / (1 - _MOMENTUM**step) / denominator
            weights[name] -= learning_rate * (update + _WEIGHT_DECAY * weights[name])
    return weights
