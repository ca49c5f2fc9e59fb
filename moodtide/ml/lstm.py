"""NumPy forward and backward passes over a mini-batch: an embedding layer, one LSTM layer and a sigmoid output."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np


@dataclass(frozen=True)
class LstmNetwork:
    """The network's layer sizes. Weights are stored in one flat array to simplify broadcasting and averaging."""

    n_tokens: int
    width: int
    units: int

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        """Shapes of the embeddings, the LSTM's input, recurrent and bias weights, and the output weights and bias.

        The gate order is input, forget, output, candidate.
        """
        gate_dim = 4 * self.units
        return [
            (self.n_tokens, self.width),
            (self.width, gate_dim),
            (self.units, gate_dim),
            (gate_dim,),
            (self.units,),
            (1,),
        ]

    def layers(self, flat: np.ndarray) -> list[np.ndarray]:
        """Split a flat array into views matching ``shapes``."""
        bounds = pairwise(accumulate(map(math.prod, self.shapes), initial=0))
        return [
            flat[start:stop].reshape(shape)
            for (start, stop), shape in zip(bounds, self.shapes)
        ]

    def initial_weights(self, seed: int) -> np.ndarray:
        """Return small uniform random weights, with the forget gate bias set to 1."""
        size = sum(math.prod(shape) for shape in self.shapes)
        weights = (
            np.random.default_rng(seed).uniform(-0.08, 0.08, size).astype(np.float32)
        )
        self.layers(weights)[3][self.units : 2 * self.units] = 1
        return weights

    def predict(
        self, weights: np.ndarray, sequences: Sequence[np.ndarray]
    ) -> np.ndarray:
        """Return the probability of label 1 for each sequence of token IDs."""
        batch = _Batch.of(sequences)
        probabilities, _ = self._forward(self.layers(weights), batch)
        return probabilities[np.argsort(batch.order)]

    def gradient(
        self, weights: np.ndarray, sequences: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return the batch's distinct token IDs and the per-layer gradients of the mean log loss.

        The embedding gradient is sparse: it has rows for the returned tokens only.
        """
        layers = embeddings, w_input, w_hidden, _, w_output, _ = self.layers(weights)
        batch, cache = _Batch.of(sequences), []
        probabilities, final_hidden = self._forward(layers, batch, cache)

        d_logits = ((probabilities - labels[batch.order]) / len(final_hidden)).astype(
            weights.dtype
        )
        d_hiddens = np.outer(d_logits, w_output)
        d_cells = np.zeros_like(final_hidden)
        d_gates = np.empty((len(batch.places), 4 * self.units), weights.dtype)
        d_by_gate = self._by_gate(d_gates)
        prev_hidden = np.empty((len(d_gates), self.units), weights.dtype)
        for step, n in reversed(batch.steps):
            prev_hidden[step], prev_cell, gates, tanh_cell = cache.pop()
            input_gate, forget_gate, output_gate, candidate = gates
            d_hidden, d_cell = d_hiddens[:n], d_cells[:n]
            d_cell += d_hidden * (output_gate * (1 - tanh_cell * tanh_cell))
            d_input_gate, d_forget_gate, d_output_gate, d_candidate = d_step = 1 - gates
            d_step *= gates
            d_input_gate *= candidate
            d_forget_gate *= prev_cell
            d_step[:2] *= d_cell
            d_output_gate *= tanh_cell
            d_output_gate *= d_hidden
            np.multiply(
                input_gate * (1 - candidate * candidate), d_cell, out=d_candidate
            )
            d_by_gate[:, step] = d_step
            if step.start:
                d_cell *= forget_gate
                np.matmul(d_gates[step], w_hidden.T, out=d_hidden)

        d_embeddings = batch.sum_by_token(d_gates @ w_input.T)
        inputs = embeddings.take(batch.tokens[batch.places], axis=0)
        d_recurrent = [inputs.T @ d_gates, prev_hidden.T @ d_gates, d_gates.sum(axis=0)]
        return batch.tokens, [
            d_embeddings,
            *d_recurrent,
            final_hidden.T @ d_logits,
            d_logits.sum(keepdims=True),
        ]

    def _forward(
        self, layers: list[np.ndarray], batch: "_Batch", cache: list | None = None
    ) -> tuple:
        """Return the probabilities and final hidden states, computing the input projection once per distinct token."""
        embeddings, w_input, w_hidden, bias, w_output, output_bias = layers
        inputs = embeddings[batch.tokens] @ w_input
        inputs += bias
        inputs = inputs.reshape(-1, self.units)
        input_rows = 4 * batch.places + np.arange(4)[:, None]
        hidden, cell, final_hidden = np.zeros(
            (3, len(batch.order), self.units), bias.dtype
        )
        for step, n in batch.steps:
            prev_hidden, prev_cell = hidden[:n], cell[:n]
            input_gate, forget_gate, output_gate, candidate = gates = inputs.take(
                input_rows[:, step], axis=0
            )
            if step.start:
                gates += self._by_gate(prev_hidden @ w_hidden)
            _activate_gates(gates)
            cell = forget_gate * prev_cell
            cell += input_gate * candidate
            tanh_cell = np.tanh(cell)
            final_hidden[:n] = hidden = output_gate * tanh_cell
            if cache is not None:
                cache.append((prev_hidden, prev_cell, gates, tanh_cell))
        return _sigmoid(final_hidden @ w_output + output_bias), final_hidden

    def _by_gate(self, matrix: np.ndarray) -> np.ndarray:
        """Return a view that splits the columns into four matrices, one per gate."""
        return matrix.reshape(-1, 4, self.units).transpose(1, 0, 2)


class Adam:
    """In-place Adam optimizer (Kingma and Ba, 2015). Embeddings are updated only for the tokens in each batch.

    The rows of ``state`` hold the weights and the first and second moment estimates of their gradients after
    ``steps`` updates.
    """

    def __init__(
        self, network: LstmNetwork, state: np.ndarray, learning_rate: float, steps: int
    ):
        self._layers = [network.layers(flat) for flat in state]
        self._learning_rate = learning_rate
        self._steps = steps

    def update(self, tokens: np.ndarray, gradients: list[np.ndarray]) -> None:
        """Apply one optimizer step using the output of ``LstmNetwork.gradient``."""
        self._steps += 1
        step_size = (
            self._learning_rate
            * math.sqrt(1 - 0.999**self._steps)
            / (1 - 0.9**self._steps)
        )
        (*embedding_state, d_embeddings), *dense_layers = zip(*self._layers, gradients)
        active_rows = [table.take(tokens, axis=0) for table in embedding_state]
        for weights, first_moment, second_moment, gradient in [
            (*active_rows, d_embeddings),
            *dense_layers,
        ]:
            buffer = 0.1 * gradient
            first_moment *= 0.9
            first_moment += buffer
            np.square(gradient, out=buffer)
            buffer *= 0.001
            second_moment *= 0.999
            second_moment += buffer
            np.sqrt(second_moment, out=buffer)
            buffer += 1e-7
            weights -= np.divide(step_size * first_moment, buffer, out=buffer)
        for table, rows in zip(embedding_state, active_rows):
            table[tokens] = rows


class _Batch(NamedTuple):
    """Sequences packed in time-major order, longest first, to avoid padding and truncation.

    ``order`` holds the indices that sort the sequences, ``tokens`` the distinct token IDs by descending frequency, and
    ``places`` the index into ``tokens`` for each packed position. ``steps`` holds each time step's slice of ``places``
    and its batch size.
    """

    order: np.ndarray
    tokens: np.ndarray
    places: np.ndarray
    steps: list[tuple[slice, int]]

    @classmethod
    def of(cls, sequences: Sequence[np.ndarray]) -> "_Batch":
        lengths = np.array([len(sequence) for sequence in sequences])
        order = np.argsort(-lengths, kind="stable")
        packed_indices, steps = _time_major_order(lengths[order])
        packed_tokens = np.concatenate([sequences[row] for row in order.tolist()])[
            packed_indices
        ]
        tokens, token_indices, counts = np.unique(
            packed_tokens, return_inverse=True, return_counts=True
        )
        frequency_order = np.argsort(-counts, kind="stable")
        return cls(
            order,
            tokens[frequency_order],
            np.argsort(frequency_order)[token_indices],
            steps,
        )

    def sum_by_token(self, rows: np.ndarray) -> np.ndarray:
        """Sum ``rows`` by token, given one row per packed position."""
        packed_indices, steps = _time_major_order(np.bincount(self.places))
        occurrences = np.argsort(self.places, kind="stable")[packed_indices]
        sums = rows.take(occurrences[: len(self.tokens)], axis=0)
        for step, n in steps[1:]:
            sums[:n] += rows.take(occurrences[step], axis=0)
        return sums


def _time_major_order(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, int]]]:
    """Return the indices that put concatenated sequences, sorted longest first, into time-major order.

    Also returns each time step's slice of those indices and its batch size.
    """
    time_steps = np.arange(lengths.sum()) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    batch_sizes = np.bincount(time_steps)
    steps = [
        (slice(end - n, end), n)
        for end, n in zip(np.cumsum(batch_sizes).tolist(), batch_sizes.tolist())
    ]
    return np.argsort(time_steps, kind="stable"), steps


def _activate_gates(gates: np.ndarray) -> None:
    """Apply sigmoid to the input, forget and output gates and tanh to the candidate, in place."""
    sigmoid_gates = gates[:3]
    sigmoid_gates *= 0.5
    np.tanh(gates, out=gates)
    sigmoid_gates *= 0.5
    sigmoid_gates += 0.5


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
