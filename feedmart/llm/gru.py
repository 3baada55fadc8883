"""A bidirectional GRU that classifies each byte in fixed-length windows.

Both directions are stacked in the same arrays. The axis order, where present, is: position, gate
(update, reset, candidate), direction, window, hidden unit.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

# Token used to right-pad a window. Its embedding is fixed at zero, so the backward hidden state
# stays zero until it reaches the text.
PADDING = 256
_VOCAB_SIZE = PADDING + 1


class _StepCache(NamedTuple):
    """Activations from one time step, cached for backpropagation."""

    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


@dataclass(frozen=True)
class ByteTagger:
    """A GRU with gate embeddings per direction and byte, recurrent weights and an output layer."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def untrained(
        cls,
        hidden_size: int,
        num_classes: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> "ByteTagger":
        """Initialise a network with small random weights."""
        inputs = rng.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, hidden_size))
        inputs[:, PADDING::_VOCAB_SIZE] = 0
        recurrent = rng.normal(0, hidden_size**-0.5, (3, 2, hidden_size, hidden_size))
        output = rng.normal(0, hidden_size**-0.5, (2, num_classes, hidden_size))
        return cls(
            *(
                param.astype(dtype)
                for param in (inputs, recurrent, output, np.zeros(num_classes))
            )
        )

    @property
    def parameters(self) -> list[np.ndarray]:
        """The trainable weights, in the same order as ``gradients``."""
        return [self.inputs, self.recurrent, self.output, self.bias]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with shape (position, class, window), with padding masked to 0."""
        states = [step.state for step in self._run(_bidirectional_indices(windows))]
        return self._read_out(states) * (windows.T != PADDING)[:, None]

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Compute gradients of the mean per-byte cross-entropy by backpropagation through time."""
        token_ids = _bidirectional_indices(windows)
        steps = list(self._run(token_ids))
        states = np.stack([step.state for step in steps])
        valid_mask = windows.T != PADDING
        d_logits = self._read_out(states)
        d_logits[:, labels, np.arange(len(windows))] -= 1
        d_logits *= valid_mask[:, None] / max(valid_mask.sum(), 1)
        d_directional_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_output_states = d_directional_logits.swapaxes(2, 3) @ self.output

        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        d_inputs = np.empty((len(steps), 3, *states.shape[1:]), states.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_carry = np.zeros_like(states[0])
        for t in reversed(range(len(steps))):
            (update, reset), candidate_proj, candidate, _ = steps[t]
            d_state = d_carry + d_output_states[t]
            d_gates = d_inputs[t]
            d_gates[0] = d_state * (prev_states[t] - candidate) * update * (1 - update)
            d_gates[2] = d_state * (1 - update) * (1 - candidate * candidate)
            d_gates[1] = d_gates[2] * candidate_proj * reset * (1 - reset)
            d_proj = np.stack([d_gates[0], d_gates[1], d_gates[2] * reset])
            d_recurrent += prev_states[t].swapaxes(1, 2) @ d_proj
            d_carry = d_state * update + (d_proj @ self.recurrent.swapaxes(2, 3)).sum(
                axis=0
            )

        return [
            self._by_symbol(token_ids, d_inputs),
            d_recurrent,
            (d_directional_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2)),
        ]

    def _run(self, token_ids: np.ndarray) -> Iterator[_StepCache]:
        """Run the forward pass. This is the hot loop, so it uses in-place operations."""
        state = np.zeros(
            (*token_ids.shape[1:], self.inputs.shape[2]), self.inputs.dtype
        )
        for step_ids in token_ids:
            embeddings = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = embeddings[:2], embeddings[2]
            gates += hidden_proj[:2]
            _sigmoid_in_place(gates)
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[0]
            state += candidate
            yield _StepCache(gates, hidden_proj[2], candidate, state)

    def _read_out(self, states: list[np.ndarray] | np.ndarray) -> np.ndarray:
        directional_logits = np.stack(
            [self.output @ state.swapaxes(1, 2) for state in states]
        )
        logits = (
            directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias[:, None]
        )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _by_symbol(self, token_ids: np.ndarray, d_inputs: np.ndarray) -> np.ndarray:
        """Compute embedding gradients by summing the gate input gradients per token id."""
        indices = (
            np.arange(self.inputs.size)
            .reshape(self.inputs.shape)[:, token_ids]
            .swapaxes(0, 1)
        )
        sums = np.bincount(indices.ravel(), d_inputs.ravel(), self.inputs.size)
        sums = sums.reshape(self.inputs.shape).astype(self.inputs.dtype)
        sums[:, PADDING::_VOCAB_SIZE] = 0
        return sums


def _bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return embedding indices into ``inputs`` with shape (position, direction, window)."""
    forward = windows.T.astype(np.intp)
    return np.stack([forward, forward[::-1] + _VOCAB_SIZE], axis=1)


def _sigmoid_in_place(values: np.ndarray) -> None:
    np.negative(values, out=values)
    np.exp(values, out=values)
    values += 1
    np.reciprocal(values, out=values)
