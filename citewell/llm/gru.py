"""A byte-level bidirectional GRU (Cho et al., 2014) for sequence labeling.

Text segments are batched as the columns of one array, so each time step is vectorized across all
segments and both directions.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np

# Pads a segment past the end of its text.
PAD_SYMBOL = 256
_VOCAB_SIZE = 257
_GATES, _DIRECTIONS = 3, 2


class _StepActivations(NamedTuple):
    """The activations of one time step, each with shape (direction, segment, unit)."""

    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    previous: np.ndarray
    state: np.ndarray


def _bidirectional_indices(segments: np.ndarray) -> np.ndarray:
    """Return the input embedding index for each (step, direction, segment)."""
    return np.stack([segments, segments[::-1] + _VOCAB_SIZE], axis=1)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=1, keepdims=True))
    return weights / weights.sum(axis=1, keepdims=True)


class ByteGru(NamedTuple):
    """GRU weights. ``inputs`` is an embedding table indexed by gate and (direction, symbol), including gate biases."""

    inputs: np.ndarray
    recurrent: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls, hidden_size: int, num_labels: int, rng: np.random.Generator
    ) -> Self:
        weights = (
            rng.normal(0, 0.5, (_GATES, _DIRECTIONS * _VOCAB_SIZE, hidden_size)),
            rng.normal(
                0, hidden_size**-0.5, (_GATES, _DIRECTIONS, hidden_size, hidden_size)
            ),
            rng.normal(0, hidden_size**-0.5, (_DIRECTIONS, num_labels, hidden_size)),
            np.zeros((num_labels, 1)),
        )
        return cls(*(array.astype(np.float32) for array in weights))

    def _steps(self, segments: np.ndarray) -> Iterator[_StepActivations]:
        state = np.zeros(
            (_DIRECTIONS, segments.shape[1], self.inputs.shape[-1]), self.inputs.dtype
        )
        for symbols in _bidirectional_indices(segments):
            input_proj = self.inputs.take(symbols, axis=1)
            hidden_proj = state @ self.recurrent
            # Compute the sigmoid via tanh, which is faster and cannot overflow.
            gates = input_proj[:2]
            gates += hidden_proj[:2]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            update, reset = gates
            candidate = np.tanh(input_proj[2] + reset * hidden_proj[2])
            previous = state
            state = state + update * (candidate - state)
            yield _StepActivations(
                update, reset, hidden_proj[2], candidate, previous, state
            )

    def _label(self, steps: Iterator[_StepActivations]) -> np.ndarray:
        logits = np.stack([self.outputs @ step.state.mT for step in steps])
        return _softmax(logits[:, 0] + logits[::-1, 1] + self.bias)

    def probabilities(self, segments: np.ndarray) -> np.ndarray:
        """Predict probabilities of shape (position, label, segment) from symbols of shape (position, segment)."""
        return self._label(self._steps(segments))

    def gradient(self, segments: np.ndarray, labels: np.ndarray) -> Self:
        """Compute the mean cross-entropy gradient over non-padding positions by backpropagation through time."""
        steps = list(self._steps(segments))
        valid_mask = (segments != PAD_SYMBOL)[:, None]
        errors = self._label(iter(steps))
        errors[:, labels, np.arange(len(labels))] -= 1
        errors *= valid_mask / valid_mask.sum()

        grads = type(self)(*map(np.zeros_like, self))
        grads.bias[:, 0] = errors.sum(axis=(0, 2))
        step_errors = np.stack([errors, errors[::-1]], axis=1)
        grad_state, grad_inputs = 0, []
        for step, error in zip(reversed(steps), step_errors[::-1], strict=True):
            grads.outputs[:] += error @ step.state
            grad_state = grad_state + error.mT @ self.outputs
            grad_candidate = grad_state * step.update * (1 - step.candidate**2)
            grad_update = (
                grad_state
                * (step.candidate - step.previous)
                * step.update
                * (1 - step.update)
            )
            grad_reset = grad_candidate * step.recalled * step.reset * (1 - step.reset)
            grad_hidden_proj = np.stack(
                [grad_update, grad_reset, grad_candidate * step.reset]
            )
            grads.recurrent[:] += step.previous.mT @ grad_hidden_proj
            grad_state = grad_state * (1 - step.update) + (
                grad_hidden_proj @ self.recurrent.mT
            ).sum(axis=0)
            grad_inputs.append((grad_update, grad_reset, grad_candidate))

        rows = _bidirectional_indices(segments).ravel()
        grad_inputs = np.array(grad_inputs[::-1])
        for gate, unit in np.ndindex(_GATES, self.inputs.shape[-1]):
            weights = grad_inputs[:, gate, ..., unit].ravel()
            grads.inputs[gate, :, unit] = np.bincount(
                rows, weights, _DIRECTIONS * _VOCAB_SIZE
            )
        return grads


def train(
    network: ByteGru,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    num_steps: int,
    learning_rate: float = 0.05,
) -> None:
    """Train the network in place on (segments, labels) batches, using Adam with linear learning rate decay."""
    first_moments, second_moments = (
        [np.zeros_like(param) for param in network] for _ in range(2)
    )
    for step, batch in zip(range(num_steps), batches, strict=False):
        step_size = (
            learning_rate
            * (1 - step / num_steps)
            * (1 - 0.99 ** (step + 1)) ** 0.5
            / (1 - 0.9 ** (step + 1))
        )
        for param, grad, m, v in zip(
            network,
            network.gradient(*batch),
            first_moments,
            second_moments,
            strict=True,
        ):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            param -= step_size * m / (np.sqrt(v) + 1e-7)
