"""A small bidirectional GRU that classifies every byte of a window.

With ``x`` the current byte's three embeddings and ``h`` the hidden state, each direction computes

    reset  = clip(x[0] + h @ U[0], 0, 1)
    update = clip(x[1] + h @ U[1], 0, 1)
    h     += update * (tanh(x[2] + reset * (h @ U[2])) - h)

The gates are hard sigmoids, which cost a sixth as much as smooth ones and saturate at exactly zero, so
the padding byte leaves the state unchanged. A softmax over both directions' states classifies each position.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

PADDING = 0xFF
"""A byte that never occurs in valid UTF-8."""

_LANES = 1024


@dataclass(frozen=True)
class BidirectionalGru:
    """A byte-level bidirectional GRU. Input windows are byte arrays of shape (position, window)."""

    inputs: np.ndarray
    """Input embeddings of shape (direction, gate, byte, unit)."""
    recurrent: np.ndarray
    """Recurrent weights of shape (direction, gate, unit, unit)."""
    output: np.ndarray
    """Output weights of shape (direction, label, unit)."""
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_units: int, n_labels: int, rng: np.random.Generator, dtype=np.float32
    ) -> "BidirectionalGru":
        inputs = rng.normal(0, 0.03, (2, 3, 256, n_units))
        inputs[:, 0] += 0.7
        inputs[:, 1] += 0.3
        inputs[:, 1, PADDING] = -1e4
        recurrent = rng.normal(0, 0.3 / np.sqrt(n_units), (2, 3, n_units, n_units))
        output = rng.normal(0, 1 / np.sqrt(n_units), (2, n_labels, n_units))
        return cls(
            *(
                array.astype(dtype)
                for array in (inputs, recurrent, output, np.zeros((n_labels, 1)))
            )
        )

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        return self.inputs, self.recurrent, self.output, self.bias

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (position, label, window), with zeros at padded positions."""
        logits = np.empty(
            (len(windows), len(self.bias), windows.shape[1]), self.bias.dtype
        )
        logits[:] = self.bias
        for direction in (0, 1):
            for position, state, _, _ in self._steps(direction, windows):
                logits[position] += self.output[direction] @ state.T
        return _softmax(logits, windows != PADDING)

    def pooled(self, windows: np.ndarray) -> np.ndarray:
        """Sum each window's probabilities over its positions, processing windows in cache-sized batches."""
        batches = map(
            np.ascontiguousarray,
            np.hsplit(windows, range(_LANES, windows.shape[1], _LANES)),
        )
        return np.concatenate(
            [self.probabilities(batch).sum(axis=0).T for batch in batches]
        )

    def _steps(
        self, direction: int, windows: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (position, hidden state, gates, projection of the previous state) for each step in ``direction``."""
        state = np.zeros((windows.shape[1], self.recurrent.shape[-1]), self.bias.dtype)
        for position in range(len(windows))[:: -1 if direction else 1]:
            gates = self.inputs[direction].take(windows[position], axis=1, mode="clip")
            state_proj = state @ self.recurrent[direction]
            sigmoid_gates = gates[:2]
            sigmoid_gates += state_proj[:2]
            sigmoid_gates.clip(0, 1, out=sigmoid_gates)
            reset, update, candidate = gates
            candidate += reset * state_proj[2]
            np.tanh(candidate, out=candidate)
            next_state = candidate - state
            next_state *= update
            next_state += state
            state = next_state
            yield position, state, gates, state_proj

    def gradients(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Compute gradients of the mean cross-entropy over unpadded positions by backpropagation through time."""
        traces = [list(self._steps(direction, windows)) for direction in (0, 1)]
        states = [
            np.stack([state for _, state, _, _ in trace])
            for trace in (traces[0], traces[1][::-1])
        ]
        valid_mask = windows != PADDING
        d_logits = _softmax(
            self.output[0] @ states[0].mT + self.output[1] @ states[1].mT + self.bias,
            valid_mask,
        )
        d_logits[:, labels, np.arange(len(labels))] -= valid_mask
        d_logits /= max(valid_mask.sum(), 1)

        d_inputs, d_recurrent, d_output = map(np.zeros_like, self.parameters[:3])
        for direction, trace in enumerate(traces):
            d_output[direction] = (d_logits @ states[direction]).sum(axis=0)
            d_state_from_output = d_logits.mT @ self.output[direction]
            d_gates = np.empty((3, *d_state_from_output.shape), d_logits.dtype)
            d_state = np.zeros_like(d_state_from_output[0])
            prev_states = [
                np.zeros_like(d_state),
                *(state for _, state, _, _ in trace[:-1]),
            ]
            for (
                position,
                _,
                (reset, update, candidate),
                state_proj,
            ), prev_state in zip(trace[::-1], prev_states[::-1]):
                d_state += d_state_from_output[position]
                d_candidate = d_state * update * (1 - candidate * candidate)
                d_reset = d_candidate * state_proj[2] * ((reset > 0) & (reset < 1))
                d_update = (
                    d_state * (candidate - prev_state) * ((update > 0) & (update < 1))
                )
                d_gates[:, position] = d_reset, d_update, d_candidate
                d_state_proj = np.stack([d_reset, d_update, d_candidate * reset])
                d_recurrent[direction] += prev_state.T @ d_state_proj
                d_state = d_state * (1 - update) + (
                    d_state_proj @ self.recurrent[direction].mT
                ).sum(axis=0)
            for gate, unit in np.ndindex(3, d_gates.shape[-1]):
                d_inputs[direction, gate, :, unit] = np.bincount(
                    windows.ravel(), d_gates[gate, ..., unit].ravel(), 256
                )
        return d_inputs, d_recurrent, d_output, d_logits.sum(axis=(0, 2))[:, None]

    def train(
        self,
        batches: Iterator[tuple[np.ndarray, np.ndarray]],
        steps: int,
        learning_rate: float,
    ) -> None:
        """Run Adam on ``steps`` (windows, labels) batches, with gradient clipping and linear learning rate decay."""
        first_moments = [np.zeros_like(parameter) for parameter in self.parameters]
        second_moments = [np.zeros_like(parameter) for parameter in self.parameters]
        for step, batch in zip(range(1, steps + 1), batches):
            gradients = self.gradients(*batch)
            clip_scale = 1 / max(
                1.0, np.sqrt(sum(np.square(gradient).sum() for gradient in gradients))
            )
            step_size = (
                learning_rate
                * (1 - (step - 1) / steps)
                * np.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for parameter, gradient, m, v in zip(
                self.parameters, gradients, first_moments, second_moments
            ):
                m += 0.1 * (clip_scale * gradient - m)
                v += 0.01 * (np.square(clip_scale * gradient) - v)
                parameter -= step_size * m / (np.sqrt(v) + 1e-8)


def _softmax(logits: np.ndarray, valid_mask: np.ndarray) -> np.ndarray:
    logits -= logits.max(axis=1, keepdims=True)
    np.exp(logits, out=logits)
    logits *= valid_mask[:, None] / logits.sum(axis=1, keepdims=True)
    return logits
