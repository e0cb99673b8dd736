"""A bidirectional GRU that classifies every byte in a batch of windows.

Windows are the columns of an integer matrix, padded with `PAD`. The forward and backward directions
are computed together, stacked along an axis of length two.
"""

from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass

import numpy as np

PAD = 256
_VOCAB_SIZE = PAD + 1
_KEEP, _RESET, _NEW = range(3)
_MAX_GRADIENT_NORM = 1.0


@dataclass
class ByteGru:
    # Input embeddings, shaped (gate, direction * symbol, unit).
    inputs: np.ndarray
    # Hidden-to-hidden weights, shaped (gate, direction, unit, unit).
    recurrent: np.ndarray
    # Output projection from hidden states to logits: (direction, class, unit) and (class, 1).
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(
        cls, n_units: int, n_classes: int, rng: np.random.Generator
    ) -> "ByteGru":
        inputs = rng.normal(0, 0.3, (3, 2 * _VOCAB_SIZE, n_units))
        # Bias the update gate so units have different time scales and padding preserves the state.
        inputs[_KEEP] += np.linspace(-1, 3, n_units)
        inputs[_KEEP, PAD::_VOCAB_SIZE] = 100
        recurrent = rng.normal(0, n_units**-0.5, (3, 2, n_units, n_units))
        output = rng.normal(0, n_units**-0.5, (2, n_classes, n_units))
        weights = (inputs, recurrent, output, np.zeros((n_classes, 1)))
        return cls(*(values.astype(np.float32) for values in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities shaped `(position, class, window)`, with zeros for padding."""
        logits = [
            self.output @ state.mT
            for state, *_ in self._steps(_to_bidirectional_indices(windows))
        ]
        return self._softmax(np.stack(logits), windows)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteGru":
        """Compute gradients of the mean per-position log loss by backpropagation through time.

        `labels` holds the true class of every position, or of every window.
        """
        indices = _to_bidirectional_indices(windows)
        is_text = windows != PAD
        states, gates, hidden_proj, candidate = map(
            np.stack, zip(*self._steps(indices))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])

        d_logits = self._softmax(self.output @ states.mT, windows)
        position, window = np.indices(windows.shape)
        d_logits[position, labels, window] -= is_text
        d_logits /= is_text.sum()
        d_directional_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        update, reset = gates[:, _KEEP], gates[:, _RESET]
        candidate_deriv = (1 - update) * (1 - candidate**2)
        update_deriv = (prev_states - candidate) * update * (1 - update)
        reset_deriv = candidate_deriv * hidden_proj * reset * (1 - reset)
        hidden_proj_deriv = np.stack(
            [update_deriv, reset_deriv, candidate_deriv * reset], axis=1
        )
        d_states = d_directional_logits.mT @ self.output
        for t in range(len(windows) - 1, 0, -1):
            d_prev_per_gate = (hidden_proj_deriv[t] * d_states[t]) @ self.recurrent.mT
            d_states[t - 1] += update[t] * d_states[t] + d_prev_per_gate.sum(axis=0)

        n_units = states.shape[-1]
        flat_indices = (indices[..., None] * n_units + np.arange(n_units)).ravel()
        d_inputs = [
            np.bincount(flat_indices, (deriv * d_states).ravel(), self.inputs[0].size)
            for deriv in (update_deriv, reset_deriv, candidate_deriv)
        ]
        return ByteGru(
            np.reshape(d_inputs, self.inputs.shape),
            (prev_states.mT[:, None] @ (hidden_proj_deriv * d_states[:, None])).sum(
                axis=0
            ),
            (d_directional_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def fit(
        self,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
        learning_rates: Iterable[float],
    ) -> None:
        """Run one gradient-clipped Adam step per `(windows, labels)` batch and learning rate."""
        weights = list(vars(self).values())
        first_moments, second_moments = (
            [np.zeros_like(param) for param in weights] for _ in range(2)
        )
        for step, (lr, batch) in enumerate(zip(learning_rates, batches), start=1):
            grads = astuple(self.gradients(*batch))
            norm = np.sqrt(sum(np.vdot(grad, grad) for grad in grads))
            for param, grad, m, v in zip(weights, grads, first_moments, second_moments):
                grad = grad / max(1, norm / _MAX_GRADIENT_NORM)
                m += 0.1 * (grad - m)
                v += 0.01 * (grad**2 - v)
                denom = np.sqrt(v / (1 - 0.99**step)) + 1e-8
                param -= lr * m / (1 - 0.9**step) / denom

    def _steps(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each step's state, both gates, candidate hidden projection and candidate state."""
        state = np.zeros((*indices.shape[1:], self.inputs.shape[-1]), self.inputs.dtype)
        for step_indices in indices:
            input_proj = self.inputs.take(step_indices, axis=1)
            hidden_proj = state @ self.recurrent
            gates = input_proj[:_NEW]
            candidate = input_proj[_NEW]
            gates += hidden_proj[:_NEW]
            _sigmoid_in_place(gates)
            candidate += gates[_RESET] * hidden_proj[_NEW]
            np.tanh(candidate, out=candidate)
            state = state - candidate
            state *= gates[_KEEP]
            state += candidate
            yield state, gates, hidden_proj[_NEW], candidate

    def _softmax(
        self, directional_logits: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        logits = directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias
        probs = np.exp(logits - logits.max(axis=1, keepdims=True))
        probs *= (windows != PAD)[:, None] / probs.sum(axis=1, keepdims=True)
        return probs


def _to_bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return input embedding indices shaped `(position, direction, window)`."""
    return np.stack([windows, windows[::-1] + _VOCAB_SIZE], axis=1).astype(np.intp)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
