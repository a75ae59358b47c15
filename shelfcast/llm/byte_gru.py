"""A bidirectional GRU for per-byte classification, implemented in NumPy.

Texts are split into consecutive windows so that each time step takes only a few vectorized
operations. Symbol arrays have shape (time, window).
"""

from typing import NamedTuple

import numpy as np

from shelfcast.llm.tasks import lengths_to_offsets

WINDOW_BYTES = 128

# Pads a window past the end of its text. It saturates the update gate, leaving the state unchanged.
PADDING_ID = 256

_RESET, _UPDATE, _CANDIDATE = range(3)
_SATURATED_GATE_BIAS = 50.0
_MAX_GRADIENT_NORM = 1.0


class Windows(NamedTuple):
    """Fixed-size windows covering every byte in a batch of texts."""

    data: np.ndarray
    text: np.ndarray
    start: np.ndarray
    text_end: np.ndarray

    @classmethod
    def over(cls, data: np.ndarray, offsets: np.ndarray) -> "Windows":
        """Split the texts in a byte array, delimited by ``offsets``, into windows."""
        counts = -(-np.diff(offsets) // WINDOW_BYTES)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        start = offsets[text_idx] + WINDOW_BYTES * (
            np.arange(len(text_idx)) - lengths_to_offsets(counts)[text_idx]
        )
        return cls(data, text_idx, start, offsets[text_idx + 1])

    def symbols(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the padded bytes of the selected windows."""
        positions = self.start[indices] + np.arange(WINDOW_BYTES)[:, None]
        content = self.data.take(positions, mode="clip")
        return np.where(
            positions < self.text_end[indices], content, np.intp(PADDING_ID)
        )


class ByteGru(NamedTuple):
    """GRU weights. Except for the bias, the first axis is the direction (forward, backward)."""

    inputs: np.ndarray  # direction, gate, symbol, unit
    recurrent: np.ndarray  # direction, gate, unit, unit
    outputs: np.ndarray  # direction, class, unit
    bias: np.ndarray  # class

    @classmethod
    def untrained(
        cls, num_classes: int, units: int, rng: np.random.Generator
    ) -> "ByteGru":
        """Initialize small random weights, with update gates biased toward retaining state."""
        inputs = rng.normal(0, 0.5, (2, 3, PADDING_ID + 1, units))
        inputs[:, _UPDATE] += np.linspace(-0.5, 1.5, units)
        inputs[:, _UPDATE, PADDING_ID] = _SATURATED_GATE_BIAS
        recurrent = rng.normal(0, 0.5 / np.sqrt(units), (2, 3, units, units))
        outputs = rng.normal(0, 0.1, (2, num_classes, units))
        return cls(
            *(
                w.astype(np.float32)
                for w in (inputs, recurrent, outputs, np.zeros(num_classes))
            )
        )

    def label(self, symbols: np.ndarray) -> np.ndarray:
        """Predict probabilities with shape (class, time, window). Padded positions are all zero."""
        return self._classify(
            symbols, self._sweep(0, symbols), self._sweep(1, symbols[::-1])
        )

    def gradient(
        self, symbols: np.ndarray, labels: np.ndarray
    ) -> tuple[float, "ByteGru"]:
        """Return the mean per-byte cross-entropy and its gradient, given one label per window."""
        tapes: tuple[list, list] = ([], [])
        states = [
            self._sweep(0, symbols, tapes[0]),
            self._sweep(1, symbols[::-1], tapes[1]),
        ]
        probabilities = self._classify(symbols, *states)
        one_hot = (np.arange(len(self.bias))[:, None, None] == labels) & (
            symbols != PADDING_ID
        )
        loss = -np.log(probabilities[one_hot] + 1e-30).mean()
        d_logits = (probabilities - one_hot) / int(one_hot.sum())

        forward = self._back_through_time(0, symbols, states[0], tapes[0], d_logits)
        backward = self._back_through_time(
            1, symbols[::-1], states[1], tapes[1], d_logits[:, ::-1]
        )
        return float(loss), ByteGru(
            *map(np.stack, zip(forward, backward)), d_logits.sum(axis=(1, 2))
        )

    def _sweep(
        self, direction: int, symbols: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Run one direction and return the initial hidden state and the state after each step.

        If ``tape`` is given, append the activations needed for backpropagation to it.
        """
        inputs = self.inputs[direction]
        recurrent = self.recurrent[direction]
        states = np.zeros(
            (len(symbols) + 1, symbols.shape[1], inputs.shape[-1]), inputs.dtype
        )
        for step_symbols, state, next_state in zip(symbols, states, states[1:]):
            gates = inputs.take(step_symbols, axis=1)
            hidden_proj = state @ recurrent
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2, which is faster.
            sigmoid_gates = gates[:_CANDIDATE]
            candidate = gates[_CANDIDATE]
            sigmoid_gates += hidden_proj[:_CANDIDATE]
            np.tanh(sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates += 1
            sigmoid_gates *= 0.5
            candidate += gates[_RESET] * hidden_proj[_CANDIDATE]
            np.tanh(candidate, out=candidate)
            np.subtract(state, candidate, out=next_state)
            next_state *= gates[_UPDATE]
            next_state += candidate
            if tape is not None:
                tape.append((gates, hidden_proj[_CANDIDATE]))
        return states

    def _classify(self, symbols: np.ndarray, *states: np.ndarray) -> np.ndarray:
        forward, backward = (
            (outputs @ hidden[1:].reshape(symbols.size, -1).T).reshape(
                -1, *symbols.shape
            )
            for outputs, hidden in zip(self.outputs, states)
        )
        scores = forward + backward[:, ::-1] + self.bias[:, None, None]
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (symbols != PADDING_ID) / scores.sum(axis=0)
        return scores

    def _back_through_time(
        self,
        direction: int,
        symbols: np.ndarray,
        states: np.ndarray,
        tape: list,
        d_logits: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compute the gradients of one direction's input, recurrent and output weights."""
        units = states.shape[-1]
        recurrent_t = self.recurrent[direction].transpose(0, 2, 1).copy()
        d_outputs = np.tensordot(d_logits, self.outputs[direction], (0, 0))
        d_input_proj, d_hidden_proj = np.empty((2, 3, *d_outputs.shape), states.dtype)
        d_state = np.zeros_like(states[0])
        for step in reversed(range(len(symbols))):
            (reset, update, candidate), hidden_proj = tape[step]
            d_state = d_state + d_outputs[step]
            d_candidate = d_state * (1 - update)
            d_preactivation = d_candidate * (1 - candidate * candidate)
            d_input_proj[_RESET, step] = (
                d_preactivation * hidden_proj * 2 * reset * (1 - reset)
            )
            d_input_proj[_UPDATE, step] = (
                d_candidate * (states[step] - candidate) * 2 * update
            )
            d_input_proj[_CANDIDATE, step] = d_preactivation
            d_hidden_proj[:, step] = d_input_proj[:, step]
            d_hidden_proj[_CANDIDATE, step] *= reset
            d_state = d_state * update + (d_hidden_proj[:, step] @ recurrent_t).sum(
                axis=0
            )

        order = np.argsort(symbols, axis=None)
        unique_symbols, group_starts = np.unique(
            symbols.ravel()[order], return_index=True
        )
        d_inputs = np.zeros_like(self.inputs[direction])
        grads_by_symbol = d_input_proj.reshape(3, -1, units).take(order, axis=1)
        d_inputs[:, unique_symbols] = np.add.reduceat(
            grads_by_symbol, group_starts, axis=1
        )
        d_recurrent = states[:-1].reshape(-1, units).T @ d_hidden_proj.reshape(
            3, -1, units
        )
        return (
            d_inputs,
            d_recurrent,
            d_logits.reshape(len(d_logits), -1) @ states[1:].reshape(-1, units),
        )


def train(
    windows: Windows,
    text_labels: np.ndarray,
    units: int,
    steps: int,
    seed: int,
    batch_size: int = 64,
    learning_rate: float = 0.03,
) -> ByteGru:
    """Train a GRU with Adam and class-balanced sampling, given one label per text."""
    rng = np.random.default_rng(seed)
    model = ByteGru.untrained(text_labels.max() + 1, units, rng)
    labels = text_labels[windows.text]
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in model] for _ in range(2)
    )
    for step, batch_indices in enumerate(batches, start=1):
        _, grads = model.gradient(windows.symbols(batch_indices), labels[batch_indices])
        grad_norm = np.sqrt(sum(np.square(grad).sum() for grad in grads))
        step_lr = learning_rate * min(1, 2 * (steps - step + 1) / steps)
        for weights, grad, m, v in zip(model, grads, first_moments, second_moments):
            grad = grad / max(1, grad_norm / _MAX_GRADIENT_NORM)
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            weights -= (
                step_lr * m / (1 - 0.9**step) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
            )
    return model
