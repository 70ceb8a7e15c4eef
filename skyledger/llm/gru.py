"""A GRU language model over symbols, with a class-factored softmax (Goodman, 2001).

Symbol ``s`` is member ``s % members`` of class ``s // members``. Its probability is
``P(class) * P(member | class)``, which takes two small softmaxes instead of one large one.

A stream is a concatenation of whole documents, each terminated by ``END``. The first symbol of a
document is predicted from an ``END`` input and a zero hidden state. Hidden states and gates have
one column per sequence in the batch.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from skyledger.llm.batches import sizes_to_offsets

END = 0

_SCORED_AT_ONCE = 8192
_MOST_LANES = 512
_MIN_UPDATES = 128


@dataclass(frozen=True)
class Architecture:
    hidden: int = 16
    classes: int = 32
    members: int = 32

    @property
    def symbols(self) -> int:
        return self.classes * self.members

    @property
    def shapes(self) -> dict[str, tuple[int, ...]]:
        """Parameter shapes by layer. The last column of each output layer is its bias."""
        return {
            "embedding": (self.symbols, self.hidden),
            "from_input": (3 * self.hidden, self.hidden),
            "from_state": (3 * self.hidden, self.hidden),
            "gate_bias": (3 * self.hidden, 1),
            "to_class": (self.classes, self.hidden + 1),
            "to_member": (self.classes, self.members, self.hidden + 1),
        }


class Network:
    """A GRU with all parameters in the flat ``weights`` vector and views of it in ``layers``."""

    def __init__(self, architecture: Architecture, weights: np.ndarray) -> None:
        self.architecture = architecture
        self.weights = weights
        shapes = architecture.shapes
        parts = np.split(
            weights, np.cumsum([np.prod(shape) for shape in shapes.values()])
        )
        self.layers = {
            name: part.reshape(shapes[name]) for name, part in zip(shapes, parts)
        }

    def __reduce__(self):
        return Network, (self.architecture, self.weights)

    @classmethod
    def untrained(
        cls, architecture: Architecture, frequencies: np.ndarray, seed: int
    ) -> Network:
        """Initialize a network that predicts the unigram distribution regardless of context."""
        size = sum(np.prod(shape) for shape in architecture.shapes.values())
        weights = np.random.default_rng(seed).normal(
            0, 0.5 / np.sqrt(architecture.hidden), size
        )
        network = cls(architecture, weights.astype(np.float32))
        layers = network.layers
        by_class = frequencies.reshape(architecture.classes, -1)
        for name in ("gate_bias", "to_class", "to_member"):
            layers[name][:] = 0
        # Spread the update gate biases so memory timescales range from one symbol to a few dozen.
        layers["gate_bias"][: architecture.hidden, 0] = np.linspace(
            -1, 3, architecture.hidden
        )
        layers["to_class"][:, -1] = np.log(by_class.sum(axis=1) / by_class.sum())
        layers["to_member"][:, :, -1] = np.log(
            by_class / by_class.sum(axis=1, keepdims=True)
        )
        return network

    def log_likelihoods(self, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the log-likelihood (natural log) of each document.

        Documents are batched in descending order of length and scored in windows of bounded size.
        Each document's hidden state is carried across windows until the document ends.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        totals = np.zeros(len(order))
        for start in range(0, len(order), _MOST_LANES):
            batch = order[start : start + _MOST_LANES]
            totals[batch] = self._side_by_side(
                stream, offsets[batch], np.diff(offsets)[batch]
            )
        return totals

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the truncated BPTT gradient of a window's mean loss and the final hidden state."""
        size = self.architecture.hidden
        layers = self.layers
        grads = Network(self.architecture, np.zeros_like(self.weights))
        embedded = layers["embedding"].take(inputs, axis=0)
        cache = []
        state_mask = (inputs != END).astype(state.dtype)
        states = self._advance(embedded, state, state_mask, cache)
        d_outputs = _HierarchicalSoftmax(self, states, targets).backward(grads)

        d_gates = np.empty((3 * size, inputs.shape[1]), state.dtype)
        d_embedded = np.empty((size, *inputs.shape), state.dtype)
        d_state = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            prev_state, recurrent, gates, candidate = cache[step]
            d_state += d_outputs[step]
            d_carry = d_state * gates[:size]
            np.multiply(
                d_state - d_carry, 1 - candidate * candidate, out=d_gates[2 * size :]
            )
            np.multiply(d_state, prev_state - candidate, out=d_gates[:size])
            np.multiply(d_gates[2 * size :], recurrent, out=d_gates[size : 2 * size])
            d_gates[: 2 * size] *= gates * (1 - gates)
            grads.layers["from_input"] += d_gates @ embedded[step]
            grads.layers["gate_bias"] += d_gates.sum(axis=1, keepdims=True)
            d_embedded[:, step] = layers["from_input"].T @ d_gates
            d_gates[2 * size :] *= gates[size:]
            grads.layers["from_state"] += d_gates @ prev_state.T
            d_state = (d_carry + layers["from_state"].T @ d_gates) * state_mask[step]
        ids = inputs.ravel().astype(np.intp)
        for unit, values in enumerate(d_embedded.reshape(size, -1)):
            grads.layers["embedding"][:, unit] = np.bincount(
                ids, values, len(layers["embedding"])
            )
        return grads.weights / inputs.size, states[-1]

    def _side_by_side(
        self, stream: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        totals, position = np.zeros(len(starts)), 0
        state = np.zeros((self.architecture.hidden, len(starts)), self.weights.dtype)
        while n_active := np.count_nonzero(lengths > position):
            steps = np.arange(
                position, min(position + _SCORED_AT_ONCE // n_active, lengths[0])
            )[:, None]
            mask = steps < lengths[:n_active]
            indices = starts[:n_active] + steps * mask
            inputs = np.where(steps > 0, stream[indices - 1], END)
            states = self._advance(
                self.layers["embedding"].take(inputs, axis=0), state[:, :n_active]
            )
            log_probs = _HierarchicalSoftmax(
                self, states, stream[indices]
            ).log_probabilities()
            totals[:n_active] += log_probs.sum(axis=0, where=mask, dtype=np.float64)
            state = states[-1]
            position = position + len(steps)
        return totals

    def _advance(
        self,
        embedded: np.ndarray,
        state: np.ndarray,
        state_mask: np.ndarray | None = None,
        cache: list | None = None,
    ) -> np.ndarray:
        """Return each step's hidden state, saving activations in ``cache`` for backpropagation."""
        size = self.architecture.hidden
        state_weights = self.layers["from_state"]
        input_projs = self.layers["from_input"] @ embedded.transpose(0, 2, 1)
        input_projs += self.layers["gate_bias"]
        states = np.empty((len(input_projs), *state.shape), state.dtype)
        for step, input_proj in enumerate(input_projs):
            prev_state = state if state_mask is None else state * state_mask[step]
            state_proj = state_weights @ prev_state
            gates = state_proj[: 2 * size]
            recurrent = state_proj[2 * size :]
            gates += input_proj[: 2 * size]
            _sigmoid_in_place(gates)
            candidate = gates[size:] * recurrent
            candidate += input_proj[2 * size :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, gates[:size] * (prev_state - candidate), out=states[step]
            )
            if cache is not None:
                cache.append((prev_state, recurrent, gates, candidate))
        return states


class _HierarchicalSoftmax:
    """Class and member softmaxes for a window, with tokens sorted to allow one matmul per class."""

    def __init__(
        self, network: Network, states: np.ndarray, targets: np.ndarray
    ) -> None:
        self.layers = network.layers
        self.shape = targets.shape
        classes, members = np.divmod(targets.ravel(), network.architecture.members)
        self.order = np.argsort(classes, kind="stable")
        bounds = sizes_to_offsets(np.bincount(classes)).tolist()
        self.runs = [
            (n, slice(a, b))
            for n, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if a < b
        ]
        augmented = np.ones((*targets.shape, states.shape[1] + 1), states.dtype)
        augmented[:, :, :-1] = states.transpose(0, 2, 1)
        self.inputs = augmented.reshape(targets.size, -1).take(self.order, axis=0)

        member_logits = np.empty(
            (network.architecture.members, targets.size), states.dtype
        )
        for class_id, run in self.runs:
            np.matmul(
                self.layers["to_member"][class_id],
                self.inputs[run].T,
                out=member_logits[:, run],
            )
        self.logits = self.layers["to_class"] @ self.inputs.T, member_logits
        rows = (labels[self.order].astype(np.intp) for labels in (classes, members))
        self.chosen = [row * targets.size + np.arange(targets.size) for row in rows]
        for logits in self.logits:
            logits -= logits.max(axis=0)

    def log_probabilities(self) -> np.ndarray:
        result = np.empty(len(self.order), self.inputs.dtype)
        result[self.order] = sum(
            logits.take(target_indices) - np.log(np.exp(logits, out=logits).sum(axis=0))
            for logits, target_indices in zip(self.logits, self.chosen)
        )
        return result.reshape(self.shape)

    def backward(self, grads: Network) -> np.ndarray:
        """Write the output layer gradients to ``grads`` and return the hidden state gradients."""
        for d_logits, target_indices in zip(self.logits, self.chosen):
            np.exp(d_logits, out=d_logits)
            d_logits *= 1 / d_logits.sum(axis=0)
            d_logits.ravel()[target_indices] -= 1
        d_class_logits, d_member_logits = self.logits
        grads.layers["to_class"][:] = d_class_logits @ self.inputs
        d_inputs = d_class_logits.T @ self.layers["to_class"][:, :-1]
        for class_id, run in self.runs:
            grads.layers["to_member"][class_id] = (
                d_member_logits[:, run] @ self.inputs[run]
            )
            d_inputs[run] += (
                d_member_logits[:, run].T @ self.layers["to_member"][class_id, :, :-1]
            )
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return (
            d_inputs.take(inverse_order, axis=0)
            .reshape(*self.shape, -1)
            .transpose(0, 2, 1)
        )


class Trainer:
    """Trains a copy of a network using truncated backpropagation through time (BPTT) and Adam."""

    def __init__(self, network: Network, learning_rate: float, window: int) -> None:
        self.network = Network(network.architecture, network.weights.copy())
        self.learning_rate = learning_rate
        self.window = window
        self.updates = 0
        self._mean = np.zeros_like(network.weights)
        self._square = np.zeros_like(network.weights)

    def learn(self, stream: np.ndarray) -> None:
        """Train one pass on a stream split into parallel sequences, keeping state across windows."""
        batch_size = int(
            np.clip(len(stream) // (self.window * _MIN_UPDATES), 8, _MOST_LANES)
        )
        shape = (batch_size, -(-len(stream) // batch_size))
        inputs, targets = (
            np.resize(s, shape).T.copy() for s in (np.roll(stream, 1), stream)
        )
        state = np.zeros((self.network.architecture.hidden, batch_size), np.float32)
        for start in range(0, len(inputs), self.window):
            steps = slice(start, start + self.window)
            gradient, state = self.network.gradient(
                inputs[steps], targets[steps], state
            )
            self._update(gradient / max(1.0, float(np.linalg.norm(gradient))))

    def _update(self, gradient: np.ndarray) -> None:
        self.updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        mean = self._mean / (1 - 0.9**self.updates)
        rms = np.sqrt(self._square / (1 - 0.99**self.updates))
        self.network.weights -= self.learning_rate * mean / (rms + 1e-5)


def _sigmoid_in_place(values: np.ndarray) -> None:
    values *= 0.5
    np.tanh(values, out=values)
    values *= 0.5
    values += 0.5
