"""A bidirectional LSTM for binary sequence labelling (Hochreiter and Schmidhuber, 1997).

A batch consists of the concatenated rows of its sequences, plus their lengths. Each timestep processes only the
sequences that are still active, so no padding is needed.
"""

from dataclasses import dataclass

import numpy as np

from gistmill.functions.batches import row_offsets
from gistmill.llm.logistic import sigmoid


@dataclass(frozen=True)
class BiLstm:
    """A dense embedding layer, one LSTM cell per direction, and a logistic output layer over all three."""

    weights: dict[str, np.ndarray]

    @classmethod
    def untrained(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLstm":
        shapes = {"embed": (input_size, 2 * hidden_size), "read": (4 * hidden_size,)}
        for direction in ("forward", "backward"):
            shapes |= {
                f"{direction}_in": (2 * hidden_size, 4 * hidden_size),
                f"{direction}_loop": (hidden_size, 4 * hidden_size),
            }
        weights = {
            name: rng.normal(0, min(shape[0], 32) ** -0.5, shape)
            for name, shape in shapes.items()
        }
        weights |= {"embed_bias": np.zeros(2 * hidden_size), "read_bias": np.zeros(1)}
        weights |= {
            name: np.repeat([0.0, 1.0, 0.0, 0.0], hidden_size)
            for name in ("forward_bias", "backward_bias")
        }
        return cls(
            {name: values.astype(np.float32) for name, values in weights.items()}
        )

    @classmethod
    def fit(
        cls,
        sequences: list[np.ndarray],
        labels: list[np.ndarray],
        hidden_size: int = 16,
        epochs: int = 8,
        batch_size: int = 32,
    ) -> "BiLstm":
        """Minimize the log loss with Adam, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(0)
        model = cls.untrained(sequences[0].shape[1], hidden_size, rng)
        exp_avg, exp_avg_sq = (
            {name: np.zeros_like(values) for name, values in model.weights.items()}
            for _ in range(2)
        )
        order = np.concatenate([rng.permutation(len(sequences)) for _ in range(epochs)])
        batches = np.array_split(order, -(-len(order) // batch_size))
        for step, batch_indices in enumerate(batches, 1):
            rows, targets = (
                np.concatenate([arrays[i] for i in batch_indices])
                for arrays in (sequences, labels)
            )
            lengths = np.array([len(labels[i]) for i in batch_indices])
            step_size = (
                0.02
                * (1 - (step - 1) / len(batches))
                * (1 - 0.999**step) ** 0.5
                / (1 - 0.9**step)
            )
            for name, gradient in model.gradients(rows, lengths, targets).items():
                exp_avg[name] += 0.1 * (gradient - exp_avg[name])
                exp_avg_sq[name] += 0.001 * (gradient**2 - exp_avg_sq[name])
                model.weights[name] -= step_size * (
                    exp_avg[name] / (np.sqrt(exp_avg_sq[name]) + 1e-8)
                    + 0.05 * model.weights[name]
                )
        return model

    def logits(self, rows: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        return (
            self._states(rows, lengths, None) @ self.weights["read"]
            + self.weights["read_bias"]
        )

    def gradients(
        self, rows: np.ndarray, lengths: np.ndarray, targets: np.ndarray
    ) -> dict[str, np.ndarray]:
        """Compute the gradient of the mean log loss for each weight using backpropagation through time."""
        weights = self.weights
        tapes = {"forward": [], "backward": []}
        states = self._states(rows, lengths, tapes)
        d_logits = (
            sigmoid(states @ weights["read"] + weights["read_bias"]) - targets
        ) / len(rows)
        gradients = {
            "read": d_logits @ states,
            "read_bias": d_logits.sum(keepdims=True),
        }
        hidden_size = len(weights["forward_loop"])
        embedded = states[:, : 2 * hidden_size]
        d_embedded, *d_outputs = np.split(
            np.outer(d_logits, weights["read"]),
            [2 * hidden_size, 3 * hidden_size],
            axis=1,
        )
        for (direction, tape), d_output in zip(tapes.items(), d_outputs):
            d_gates, gradients[f"{direction}_loop"] = _backward_pass(
                tape, d_output, weights[f"{direction}_loop"]
            )
            gradients |= {
                f"{direction}_in": embedded.T @ d_gates,
                f"{direction}_bias": d_gates.sum(axis=0),
            }
            d_embedded = d_embedded + d_gates @ weights[f"{direction}_in"].T
        d_embedded *= 1 - embedded**2
        return gradients | {
            "embed": rows.T @ d_embedded,
            "embed_bias": d_embedded.sum(axis=0),
        }

    def _states(
        self, rows: np.ndarray, lengths: np.ndarray, tapes: dict[str, list] | None
    ) -> np.ndarray:
        weights = self.weights
        longest_first = np.argsort(-lengths, kind="stable")
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        first_indices = row_offsets(lengths)[:-1][longest_first]
        last_indices = row_offsets(lengths)[1:][longest_first] - 1
        layer_outputs = [np.tanh(rows @ weights["embed"] + weights["embed_bias"])]
        for direction, starts, stride in (
            ("forward", first_indices, 1),
            ("backward", last_indices, -1),
        ):
            step_indices = (
                starts[:count] + stride * step
                for step, count in enumerate(active_counts)
            )
            inputs = (
                layer_outputs[0] @ weights[f"{direction}_in"]
                + weights[f"{direction}_bias"]
            )
            layer_outputs.append(
                _forward_pass(
                    inputs,
                    step_indices,
                    len(lengths),
                    weights[f"{direction}_loop"],
                    tapes and tapes[direction],
                )
            )
        return np.hstack(layer_outputs)


def _forward_pass(
    inputs: np.ndarray,
    step_indices,
    batch_size: int,
    recurrent_weights: np.ndarray,
    tape: list | None,
) -> np.ndarray:
    """Compute the LSTM output for each row. The gate order is input, forget, output, cell candidate."""
    hidden_size = len(recurrent_weights)
    outputs = np.empty((len(inputs), hidden_size), inputs.dtype)
    output, cell = np.zeros((2, batch_size, hidden_size), inputs.dtype)
    for indices in step_indices:
        prev_output = output[: len(indices)]
        prev_cell = cell[: len(indices)]
        gates = (
            (inputs[indices] + prev_output @ recurrent_weights)
            .reshape(len(indices), 4, hidden_size)
            .swapaxes(0, 1)
        )
        (input_gate, forget_gate, output_gate), candidate = sigmoid(gates[:3]), np.tanh(
            gates[3]
        )
        cell = forget_gate * prev_cell + input_gate * candidate
        tanh_cell = np.tanh(cell)
        outputs[indices] = output = output_gate * tanh_cell
        if tape is not None:
            tape.append(
                (
                    indices,
                    prev_output,
                    prev_cell,
                    input_gate,
                    forget_gate,
                    output_gate,
                    candidate,
                    tanh_cell,
                )
            )
    return outputs


def _backward_pass(
    tape: list, d_outputs: np.ndarray, recurrent_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the gradients for each row's gate inputs and for the recurrent weights."""
    d_inputs = np.empty(
        (len(d_outputs), recurrent_weights.shape[1]), recurrent_weights.dtype
    )
    d_recurrent = np.zeros_like(recurrent_weights)
    d_output_next, d_cell_next = np.zeros(
        (2, len(tape[0][0]), len(recurrent_weights)), recurrent_weights.dtype
    )
    for (
        indices,
        prev_output,
        prev_cell,
        input_gate,
        forget_gate,
        output_gate,
        candidate,
        tanh_cell,
    ) in reversed(tape):
        d_output = d_outputs[indices] + d_output_next[: len(indices)]
        d_cell = (
            d_output * output_gate * (1 - tanh_cell**2) + d_cell_next[: len(indices)]
        )
        d_inputs[indices] = d_gates = np.concatenate(
            [
                d_cell * candidate * input_gate * (1 - input_gate),
                d_cell * prev_cell * forget_gate * (1 - forget_gate),
                d_output * tanh_cell * output_gate * (1 - output_gate),
                d_cell * input_gate * (1 - candidate**2),
            ],
            axis=1,
        )
        d_recurrent += prev_output.T @ d_gates
        d_output_next[: len(indices)], d_cell_next[: len(indices)] = (
            d_gates @ recurrent_weights.T,
            d_cell * forget_gate,
        )
    return d_inputs, d_recurrent
