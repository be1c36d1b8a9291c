"""A GRU with a class-factored softmax, trained by truncated backpropagation through time (BPTT).

A symbol id is ``class * class_size + member``. One softmax predicts the class, and a per-class softmax
predicts the member. Symbol 0 marks both the end of one sequence and the start of the next.

Sequences are batched into parallel streams (lanes). Arrays have shape (step, unit, batch), so every
operation works on long contiguous rows.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

END_SYMBOL = 0

Weights = dict[str, np.ndarray]


@dataclass(frozen=True)
class NetworkShape:
    """Network dimensions, BPTT length (``window``) and maximum batch size (``n_lanes``)."""

    n_units: int = 16
    n_classes: int = 32
    class_size: int = 32
    window: int = 16
    n_lanes: int = 512

    @property
    def n_symbols(self) -> int:
        """The number of symbols, which is the maximum symbol id plus one."""
        return self.n_classes * self.class_size


def initial_weights(shape: NetworkShape, counts: np.ndarray, seed: int = 0) -> Weights:
    """Initialize weights so that the network predicts the unigram distribution given by ``counts``."""
    rng = np.random.default_rng(seed)
    n_units = shape.n_units
    member_counts = counts.reshape(shape.n_classes, shape.class_size) + 1e-6
    class_counts = member_counts.sum(axis=1)
    gate_bias = np.zeros((3 * n_units, 1))
    # Spread the initial update gates from 0.5 to near 0 so the units cover a range of time scales.
    gate_bias[:n_units, 0] = np.linspace(0, -4, n_units)
    weights = {
        "embedding": rng.normal(0, 0.5, (n_units, shape.n_symbols)),
        "input": rng.normal(0, n_units**-0.5, (3 * n_units, n_units)),
        "recurrent": rng.normal(0, 0.3 * n_units**-0.5, (3 * n_units, n_units)),
        "gate_bias": gate_bias,
        "class": np.zeros((shape.n_classes, n_units)),
        "class_bias": np.log(class_counts / class_counts.sum())[:, None],
        "member": np.zeros((shape.n_classes, shape.class_size, n_units)),
        "member_bias": np.log(member_counts / class_counts[:, None])[..., None],
    }
    return {name: values.astype(np.float32) for name, values in weights.items()}


def flatten(weights: Weights) -> np.ndarray:
    """Concatenate all weights into a single vector."""
    return np.concatenate([values.ravel() for values in weights.values()])


def unflatten(vector: np.ndarray, template: Weights) -> Weights:
    """Split ``vector`` into views with the same names and shapes as ``template``."""
    ends = np.cumsum([values.size for values in template.values()])
    return {
        name: part.reshape(template[name].shape)
        for name, part in zip(template, np.split(vector, ends[:-1]))
    }


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax in place over the second-to-last axis."""
    logits -= logits.max(axis=-2, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=-2, keepdims=True)
    return logits


class ForwardPass:
    """A forward pass over (step, batch) ``inputs`` and ``targets`` that caches activations for backprop."""

    def __init__(
        self,
        weights: Weights,
        state: np.ndarray,
        inputs: np.ndarray,
        targets: np.ndarray,
    ) -> None:
        self.weights, self.inputs = weights, inputs
        n_steps, (n_units, batch_size) = len(inputs), state.shape
        self.embedded = (
            weights["embedding"].take(inputs, axis=1, mode="clip").swapaxes(0, 1)
        )
        self.gates = weights["input"] @ self.embedded
        self.gates += weights["gate_bias"]
        self.goes_on = (inputs != END_SYMBOL).astype(state.dtype)
        self.before, self.after = np.empty(
            (2, n_steps, n_units, batch_size), state.dtype
        )
        self.recalled = np.empty_like(self.gates)
        for step, gates in enumerate(self.gates):
            prev_state = np.multiply(state, self.goes_on[step], out=self.before[step])
            hidden_proj = np.matmul(
                weights["recurrent"], prev_state, out=self.recalled[step]
            )
            sigmoid_gates = gates[: 2 * n_units]
            candidate = gates[2 * n_units :]
            sigmoid_gates += hidden_proj[: 2 * n_units]
            np.tanh(0.5 * sigmoid_gates, out=sigmoid_gates)
            sigmoid_gates *= 0.5
            sigmoid_gates += 0.5
            candidate += sigmoid_gates[n_units:] * hidden_proj[2 * n_units :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                prev_state,
                sigmoid_gates[:n_units] * (candidate - prev_state),
                out=self.after[step],
            )
        self._predict(targets)

    def _predict(self, targets: np.ndarray) -> None:
        weights = self.weights
        class_size = weights["member"].shape[1]
        classes, members = np.divmod(targets, class_size)
        logits = weights["class"] @ self.after
        logits += weights["class_bias"]
        self.class_chances = _softmax(logits)
        n_steps, n_classes, batch_size = logits.shape
        self.true_classes = (
            np.arange(n_steps)[:, None] * n_classes + classes
        ) * batch_size + np.arange(batch_size)
        self.log_chances = np.log(self.class_chances.take(self.true_classes) + 1e-30)
        self.places = np.argsort(classes.ravel().astype(np.uint16), kind="stable")
        self.bounds = np.searchsorted(
            classes.take(self.places), np.arange(n_classes + 1)
        )
        self.states = (
            self.after.swapaxes(0, 1)
            .reshape(-1, targets.size)
            .take(self.places, axis=1)
        )
        logits = np.empty((class_size, len(self.places)), logits.dtype)
        for class_id, class_slice in self._parts():
            np.add(
                weights["member"][class_id] @ self.states[:, class_slice],
                weights["member_bias"][class_id],
                out=logits[:, class_slice],
            )
        self.member_chances = _softmax(logits)
        self.true_members = members.take(self.places), np.arange(len(self.places))
        self.log_chances.ravel()[self.places] += np.log(
            self.member_chances[self.true_members] + 1e-30
        )

    def _parts(self) -> Iterator[tuple[int, slice]]:
        bounds = self.bounds.tolist()
        return (
            (i, slice(*span))
            for i, span in enumerate(zip(bounds, bounds[1:]))
            if span[0] < span[1]
        )

    def gradients(self) -> Weights:
        """Return the gradients of the negative log-likelihood, truncated at the start of the window.

        Call this only once, as it overwrites the cached probabilities.
        """
        weights = self.weights
        n_units = self.after.shape[1]
        grads = {name: np.zeros_like(values) for name, values in weights.items()}
        d_output = self._output_gradients(grads)
        update, reset, candidate = (
            self.gates[:, i * n_units : (i + 1) * n_units] for i in range(3)
        )
        d_input_proj = np.empty_like(self.gates)
        d_hidden_proj = np.empty_like(self.gates)
        d_carry = 0
        for step in reversed(range(len(self.gates))):
            d_state = d_output[step] + d_carry
            d_candidate = d_state * update[step]
            retention = 1 - update[step]
            d_gates = d_input_proj[step]
            np.multiply(
                d_candidate * retention,
                candidate[step] - self.before[step],
                out=d_gates[:n_units],
            )
            d_pre_tanh = np.multiply(
                d_candidate, 1 - candidate[step] ** 2, out=d_gates[2 * n_units :]
            )
            d_candidate_proj = np.multiply(
                d_pre_tanh, reset[step], out=d_hidden_proj[step, 2 * n_units :]
            )
            np.multiply(
                d_candidate_proj * self.recalled[step, 2 * n_units :],
                1 - reset[step],
                out=d_gates[n_units : 2 * n_units],
            )
            d_hidden_proj[step, : 2 * n_units] = d_gates[: 2 * n_units]
            d_carry = (
                d_state * retention + weights["recurrent"].T @ d_hidden_proj[step]
            ) * self.goes_on[step]
        grads["recurrent"] = _outer_sum(d_hidden_proj, self.before)
        grads["input"] = _outer_sum(d_input_proj, self.embedded)
        grads["gate_bias"][:, 0] = d_input_proj.sum(axis=0).sum(axis=1)
        symbols = self.inputs.ravel().astype(np.intp)
        for row, values in zip(
            grads["embedding"], (weights["input"].T @ d_input_proj).swapaxes(0, 1)
        ):
            row[:] = np.bincount(symbols, values.ravel(), len(row))
        return grads

    def _output_gradients(self, grads: Weights) -> np.ndarray:
        """Write the gradients of both softmax layers to ``grads`` and return the hidden state gradients."""
        d_class_logits = self.class_chances
        d_member_logits = self.member_chances
        d_class_logits.ravel()[self.true_classes] -= 1
        d_member_logits[self.true_members] -= 1
        grads["class"] = _outer_sum(d_class_logits, self.after)
        grads["class_bias"][:, 0] = d_class_logits.sum(axis=0).sum(axis=1)
        d_member_states = np.empty_like(self.states)
        for class_id, class_slice in self._parts():
            grads["member"][class_id] = (
                d_member_logits[:, class_slice] @ self.states[:, class_slice].T
            )
            grads["member_bias"][class_id, :, 0] = d_member_logits[:, class_slice].sum(
                axis=1
            )
            d_member_states[:, class_slice] = (
                self.weights["member"][class_id].T @ d_member_logits[:, class_slice]
            )
        inverse_order = np.empty(self.inputs.shape, np.intp)
        inverse_order.ravel()[self.places] = np.arange(len(self.places))
        return self.weights["class"].T @ d_class_logits + d_member_states.take(
            inverse_order, axis=1
        ).swapaxes(0, 1)


def _outer_sum(d_outputs: np.ndarray, inputs: np.ndarray) -> np.ndarray:
    return (d_outputs @ inputs.swapaxes(1, 2)).sum(axis=0)


class AdamOptimizer:
    """An Adam optimizer that trains its own copy of the weights."""

    def __init__(self, weights: Weights, shape: NetworkShape, rate: float) -> None:
        self.vector = flatten(weights)
        self.weights = unflatten(self.vector, weights)
        self.shape = shape
        self.rate = rate
        self._mean, self._square, self._n_updates = (
            np.zeros_like(self.vector),
            np.zeros_like(self.vector),
            0,
        )

    def learn(self, symbols: np.ndarray, min_updates: int) -> None:
        """Run one training pass over concatenated sequences.

        The batch size is reduced as needed to reach ``min_updates`` updates, given enough data.
        """
        window = self.shape.window
        batch_size = int(
            np.clip(len(symbols) // (window * min_updates), 1, self.shape.n_lanes)
        )
        n_steps = -(-len(symbols) // batch_size)
        # Pad the end of the batch by wrapping around to the first symbols.
        padded = np.resize(symbols, batch_size * n_steps)
        inputs, targets = (
            seq.reshape(batch_size, n_steps).T.copy()
            for seq in (np.append(END_SYMBOL, padded[:-1]), padded)
        )
        state = np.zeros((self.shape.n_units, batch_size), np.float32)
        for start in range(0, n_steps, window):
            steps = slice(start, start + window)
            forward = ForwardPass(self.weights, state, inputs[steps], targets[steps])
            state = forward.after[-1]
            self._update(flatten(forward.gradients()) / (window * batch_size))

    def _update(self, gradient: np.ndarray) -> None:
        self._n_updates += 1
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient**2 - self._square)
        step_size = (
            self.rate * (1 - 0.99**self._n_updates) ** 0.5 / (1 - 0.9**self._n_updates)
        )
        self.vector -= step_size * self._mean / (np.sqrt(self._square) + 1e-5)


def log_likelihoods(
    weights: Weights, shape: NetworkShape, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the natural log probability of each sequence, carrying the hidden state across windows.

    Sequences are batched by length, and the window grows as shorter sequences finish.
    """
    lengths = np.diff(offsets)
    totals = np.zeros(len(offsets) - 1)
    inputs = np.append(np.uint16(END_SYMBOL), symbols[:-1])
    length_order = np.argsort(-lengths, kind="stable")
    for start in range(0, len(lengths), shape.n_lanes):
        seq_ids = length_order[start : start + shape.n_lanes]
        state = np.zeros((shape.n_units, len(seq_ids)), weights["input"].dtype)
        position = 0
        while n_active := int((lengths[seq_ids] > position).sum()):
            seq_ids = seq_ids[:n_active]
            n_steps = min(
                shape.window * shape.n_lanes // n_active,
                8 * shape.window,
                lengths[seq_ids[0]] - position,
            )
            steps = position + np.arange(n_steps)[:, None]
            indices = offsets[seq_ids] + steps
            batch_inputs = inputs.take(indices, mode="clip")
            batch_targets = symbols.take(indices, mode="clip")
            forward = ForwardPass(
                weights, state[:, :n_active], batch_inputs, batch_targets
            )
            totals[seq_ids] += (forward.log_chances * (steps < lengths[seq_ids])).sum(
                axis=0, dtype=np.float64
            )
            state = forward.after[-1]
            position = position + n_steps
    return totals
