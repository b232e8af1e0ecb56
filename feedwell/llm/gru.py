"""A GRU language model over token ids (Cho et al., EMNLP 2014) that runs within a single task.

The output layer is a class-factored softmax: one softmax over token classes, then one over the
tokens in the target class (Goodman, ICASSP 2001). With as many classes as tokens per class, a
prediction costs 2 * sqrt(vocabulary size). Activations are laid out as (unit, batch), so that each
gate is contiguous in memory.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from feedwell.llm.learning import Adam
from feedwell.llm.texts import sizes_to_offsets

# Ends each text and also serves as the start token of the next one.
EOS_TOKEN_ID = 0
WINDOW_TOKENS = 16

_MOST_LANES, _LEAST_WINDOWS = 512, 32
_SCORED_AT_ONCE = 1 << 13
_CACHE_LINE_BYTES = 64


def _empty_aligned(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized array, aligned so SIMD instructions do not cross cache lines."""
    num_bytes = math.prod(shape) * dtype.itemsize
    buffer = np.empty(num_bytes + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(shape, dtype, buffer, -buffer.ctypes.data % _CACHE_LINE_BYTES)


class _FactoredSoftmax:
    """Class-factored softmax for a batch of targets, given their preceding hidden states as rows.

    Negative targets are padding and contribute no loss or gradient.
    """

    def __init__(
        self, weights: dict[str, np.ndarray], states: np.ndarray, targets: np.ndarray
    ):
        self._classes = weights["classes"]
        self._members = weights["members"]
        num_classes = len(self._classes)
        self._rows = len(targets)
        classes = np.where(targets < 0, num_classes, targets // num_classes).astype(
            np.min_scalar_type(num_classes)
        )
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(
            classes.take(order), np.arange(num_classes + 1, dtype=classes.dtype)
        )
        bounds = bounds.tolist()
        self._order = order[: bounds[-1]]
        self._runs = [
            (i, slice(a, b))
            for i, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if a < b
        ]

        # The last input is always 1, which makes the last weight a bias.
        self._inputs = np.ones((len(self._order), states.shape[1] + 1), states.dtype)
        self._inputs[:, :-1] = states.take(self._order, axis=0)

        # Pad the row stride to an odd number of cache lines to avoid conflict misses.
        items_per_line = _CACHE_LINE_BYTES // states.itemsize
        stride = (math.ceil(len(self._order) / items_per_line) | 1) * items_per_line
        self._cells = _empty_aligned((num_classes * stride,), states.dtype)
        self._logits = self._cells.reshape(num_classes, stride)[:, : len(self._order)]
        targets = targets.take(self._order).astype(np.intp)
        columns = np.arange(len(self._order))
        classes = targets // num_classes
        self._chosen = (
            classes * stride + columns,
            (targets - classes * num_classes) * stride + columns,
        )

    def _of_classes(self) -> np.ndarray:
        """Compute the class logits in place and return the flat indices of the target classes."""
        np.matmul(self._classes, self._inputs.T, out=self._logits)
        return self._chosen[0]

    def _of_members(self) -> np.ndarray:
        """Compute within-class logits in place and return the flat indices of the target tokens."""
        for class_id, span in self._runs:
            np.matmul(
                self._members[class_id], self._inputs[span].T, out=self._logits[:, span]
            )
        return self._chosen[1]

    def _to_odds(self) -> tuple[np.ndarray, np.ndarray]:
        """Exponentiate max-shifted logits in place. Return each column's max logit and exp sum."""
        max_logits = self._logits.max(axis=0)
        self._logits -= max_logits
        return max_logits, np.exp(self._logits, out=self._logits).sum(axis=0)

    def _loss(self, target_indices: np.ndarray) -> np.ndarray:
        target_logits = self._cells.take(target_indices)
        max_logits, exp_sums = self._to_odds()
        return np.log(exp_sums) - (target_logits - max_logits)

    def _at_logits(self, target_indices: np.ndarray) -> np.ndarray:
        _, exp_sums = self._to_odds()
        self._logits *= 1 / exp_sums
        self._cells[target_indices] -= 1
        return self._logits

    @property
    def losses(self) -> np.ndarray:
        """The cross-entropy loss of each target."""
        losses = np.zeros(self._rows)
        losses[self._order] = self._loss(self._of_classes()) + self._loss(
            self._of_members()
        )
        return losses

    def gradients(self) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the total loss with respect to the output weights and states."""
        # All padding targets map to one extra row of zeros.
        d_inputs = _empty_aligned(
            (len(self._order) + 1, self._inputs.shape[1] - 1), self._inputs.dtype
        )
        d_inputs[-1] = 0
        d_logits = self._at_logits(self._of_classes())
        d_classes = d_logits @ self._inputs
        d_members = np.zeros_like(self._members)
        np.matmul(d_logits.T, self._classes[:, :-1], out=d_inputs[:-1])
        d_logits = self._at_logits(self._of_members())
        for class_id, span in self._runs:
            d_span_logits = d_logits[:, span]
            d_span_inputs = d_inputs[span]
            np.matmul(d_span_logits, self._inputs[span], out=d_members[class_id])
            d_span_inputs += d_span_logits.T @ self._members[class_id, :, :-1]
        inverse_order = np.full(self._rows, len(self._order))
        inverse_order[self._order] = np.arange(len(self._order))
        return {"classes": d_classes, "members": d_members}, d_inputs.take(
            inverse_order, axis=0
        )


@dataclass(frozen=True)
class GRUNetwork:
    """A GRU language model, with its weights keyed by name."""

    weights: dict[str, np.ndarray]

    @classmethod
    def unigram(cls, counts: np.ndarray, hidden: int, seed: int) -> GRUNetwork:
        """Initialize random weights, with unigram output biases from positive token ``counts``."""
        rng = np.random.default_rng(seed)
        num_classes = math.isqrt(len(counts) - 1) + 1
        probs = np.full(num_classes * num_classes, 1e-12 / num_classes)
        probs[: len(counts)] = counts / counts.sum()
        probs = probs.reshape(num_classes, num_classes)
        weights = {
            "embedding": rng.normal(0, 0.1, (len(counts), hidden)),
            "input": rng.normal(0, hidden**-0.5, (3 * hidden, hidden)),
            # Start the update gate with a negative bias so the state persists for several tokens.
            "bias": np.repeat([0.0, -1.5, 0.0], hidden)[:, None],
            "recurrent": rng.normal(0, 0.5 * hidden**-0.5, (3 * hidden, hidden)),
            "classes": rng.normal(0, 0.05, (num_classes, hidden + 1)),
            "members": rng.normal(0, 0.05, (num_classes, num_classes, hidden + 1)),
        }
        weights["classes"][:, -1] = np.log(probs.sum(axis=1))
        weights["members"][:, :, -1] = np.log(probs / probs.sum(axis=1, keepdims=True))
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    def as_vector(self) -> np.ndarray:
        """Flatten all weights into a single vector."""
        return np.concatenate(
            [values.ravel() for values in self.weights.values()], dtype=float
        )

    def from_vector(self, vector: np.ndarray) -> GRUNetwork:
        """Return a network of the same shape with weights taken from a flat vector."""
        parts = np.split(
            vector, np.cumsum([values.size for values in self.weights.values()])[:-1]
        )
        pairs = zip(self.weights.items(), parts)
        return GRUNetwork(
            {name: part.reshape(w.shape).astype(w.dtype) for (name, w), part in pairs}
        )

    def start(self, batch_size: int) -> np.ndarray:
        """Return the initial hidden state for ``batch_size`` sequences."""
        return np.zeros(
            (self.weights["input"].shape[1], batch_size), self.weights["input"].dtype
        )

    def _unroll(
        self, inputs: np.ndarray, state: np.ndarray, tape: list | None = None
    ) -> np.ndarray:
        """Run the forward pass and return the hidden state after each time step.

        ``EOS_TOKEN_ID`` resets the state. ``tape`` records the activations for backpropagation.
        """
        (hidden, batch_size), dtype = state.shape, state.dtype
        # sigmoid(x) = (1 + tanh(x / 2)) / 2. Halve the gate weights once to avoid halving every x.
        half = np.array(0.5, dtype)
        scale = np.array([[0.5], [0.5], [1]], dtype).repeat(hidden, 0)
        w_input, bias, w_recurrent = (
            self.weights[n] * scale for n in ("input", "bias", "recurrent")
        )
        embedded = self.weights["embedding"].take(inputs, axis=0)
        activations = _empty_aligned((len(inputs), 3 * hidden, batch_size), dtype)
        np.matmul(w_input, embedded.transpose(0, 2, 1), out=activations)
        activations += bias.repeat(batch_size, axis=1)

        states = _empty_aligned((len(inputs), hidden, batch_size), dtype)
        hidden_proj = _empty_aligned((3 * hidden, batch_size), dtype)
        gate_proj = hidden_proj[:-hidden]
        candidate_proj = hidden_proj[-hidden:]
        state_mask = inputs != EOS_TOKEN_ID
        views = activations[:, :-hidden], *np.split(activations, 3, axis=1)
        steps = zip(state_mask.all(axis=1).tolist(), states, *views)
        state = np.ascontiguousarray(state)
        for t, (no_eos, next_state, gates, reset, update, candidate) in enumerate(
            steps
        ):
            prev_state = state if no_eos else state * state_mask[t].astype(dtype)
            np.matmul(w_recurrent, prev_state, out=hidden_proj)
            gates += gate_proj
            np.tanh(gates, out=gates)
            gates *= half
            gates += half
            candidate += np.multiply(reset, candidate_proj, out=next_state)
            np.tanh(candidate, out=candidate)
            np.subtract(candidate, prev_state, out=next_state)
            next_state *= update
            state = np.add(next_state, prev_state, out=next_state)
            if tape is not None:
                tape.append(
                    (embedded[t], prev_state, candidate_proj.copy(), activations[t])
                )
        return states

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Return the gradients of the total loss over one window, and the final hidden state.

        Token ids are laid out as (time, batch), and negative targets are padding.
        """
        (hidden, batch_size), dtype, tape = state.shape, state.dtype, []
        states = self._unroll(inputs, state, tape)
        flat_states = states.transpose(0, 2, 1).reshape(-1, hidden)
        grads, d_states = _FactoredSoftmax(
            self.weights, flat_states, targets.ravel()
        ).gradients()
        d_states = d_states.reshape(len(inputs), batch_size, hidden)

        w_input = self.weights["input"]
        w_recurrent = self.weights["recurrent"]
        d_state, d_candidate, d_carry = _empty_aligned((3, hidden, batch_size), dtype)
        d_hidden_proj, derivatives = _empty_aligned((2, 3 * hidden, batch_size), dtype)
        d_reset, d_update, d_candidate_proj = d_hidden_proj.reshape(
            3, hidden, batch_size
        )
        d_embedded = _empty_aligned((len(inputs), hidden, batch_size), dtype)
        d_w_input = np.empty((len(inputs), *w_input.shape), dtype)
        d_w_recurrent = np.zeros_like(w_recurrent)
        d_carry[:] = 0
        for t in reversed(range(len(inputs))):
            embedded, prev_state, candidate_proj, activations = tape[t]
            reset, update, candidate = activations.reshape(3, hidden, batch_size)
            d_state[:] = d_states[t].T
            d_state += d_carry
            np.multiply(d_state, update, out=d_candidate)
            np.subtract(candidate, prev_state, out=d_update)
            d_update *= d_state
            # From here on, the activations are overwritten with the pre-activation gradients.
            candidate *= candidate
            np.subtract(1, activations, out=derivatives)
            np.multiply(d_candidate, derivatives[-hidden:], out=candidate)
            np.multiply(candidate, candidate_proj, out=d_reset)
            np.multiply(candidate, reset, out=d_candidate_proj)
            derivatives[:-hidden] *= activations[:-hidden]
            d_hidden_proj[:-hidden] *= derivatives[:-hidden]
            activations[:-hidden] = d_hidden_proj[:-hidden]
            d_w_recurrent += d_hidden_proj @ prev_state.T
            np.matmul(activations, embedded, out=d_w_input[t])
            np.matmul(w_input.T, activations, out=d_embedded[t])
            np.matmul(w_recurrent.T, d_hidden_proj, out=d_carry)
            d_carry += d_state
            d_carry -= d_candidate
            d_carry *= (inputs[t] != EOS_TOKEN_ID).astype(dtype)

        ids = inputs.ravel().astype(np.intp)
        vocab_size = len(self.weights["embedding"])
        unit_grads = (g.astype(float).ravel() for g in d_embedded.transpose(1, 0, 2))
        d_w_embedding = np.array(
            [np.bincount(ids, g, vocab_size) for g in unit_grads], dtype
        )
        return (
            grads
            | {
                "embedding": np.ascontiguousarray(d_w_embedding.T),
                "input": d_w_input.sum(axis=0),
                "bias": sum(d_preact for *_, d_preact in tape).sum(
                    axis=1, keepdims=True
                ),
                "recurrent": d_w_recurrent,
            },
            states[-1],
        )

    def learn(self, ids: np.ndarray, optimizer: Adam, rate: float) -> None:
        """Train one epoch on concatenated texts, with batched BPTT truncated at each window."""
        batch_size = int(
            np.clip(len(ids) // (_LEAST_WINDOWS * WINDOW_TOKENS), 1, _MOST_LANES)
        )
        padding = -len(ids) % batch_size
        inputs = (
            np.pad(np.roll(ids, 1), (0, padding), constant_values=EOS_TOKEN_ID)
            .reshape(batch_size, -1)
            .T
        )
        targets = (
            np.pad(ids, (0, padding), constant_values=-1).reshape(batch_size, -1).T
        )
        state = self.start(batch_size)
        for t in range(0, len(inputs), WINDOW_TOKENS):
            window = (
                np.ascontiguousarray(x[t : t + WINDOW_TOKENS])
                for x in (inputs, targets)
            )
            grads, state = self.gradients(*window, state)
            optimizer.step({name: g / batch_size for name, g in grads.items()}, rate)

    def log_likelihoods(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text concatenated in ``ids``.

        Texts are scored as one batch, window by window, each keeping its state until it ends.
        """
        order = np.argsort(-lengths, kind="stable")
        starts = sizes_to_offsets(lengths)[order]
        remaining = lengths[order]
        inputs = np.roll(ids, 1)
        state = self.start(len(order))
        log_probs = np.zeros(len(order))
        while num_active := np.count_nonzero(remaining > 0):
            steps = np.arange(min(max(_SCORED_AT_ONCE // num_active, 1), remaining[0]))[
                :, None
            ]
            mask = steps < remaining[:num_active]
            indices = np.where(mask, starts[:num_active] + steps, 0)
            states = self._unroll(
                np.where(mask, inputs[indices], -1), state[:, :num_active]
            )
            flat_states = states.transpose(0, 2, 1).reshape(mask.size, -1)
            softmax = _FactoredSoftmax(
                self.weights, flat_states, np.where(mask, ids[indices], -1).ravel()
            )
            log_probs[order[:num_active]] -= softmax.losses.reshape(mask.shape).sum(
                axis=0
            )
            starts = starts + len(steps)
            remaining = remaining - len(steps)
            state = states[-1]
        return log_probs
