"""The arithmetic of a gated recurrent network with a class-factored softmax, for the sequences of one task.

The network predicts numbered units. Unit 0 ends a document: it is the input before every first word, and it resets
the state. Consecutive units form a class, and P(unit) = P(its class) * P(unit within the class), so that a prediction
costs about two square roots of the number of units. Sequences run side by side in lanes: arrays of units are laid out
as (step, lane), and states as (step, feature, lane).
"""

import heapq
import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from visitcast.llm.batches import lengths_to_offsets

END, PADDING = 0, -1

_MAX_BATCH_SIZE = 512
# Fewer lanes are used where a stream would otherwise yield fewer updates than this.
_MIN_UPDATES = 64
_UNITS_PER_SCORED_WINDOW = 1 << 14
# Single precision holds the exponentials of logits up to this size, and their sums.
_MAX_SAFE_LOGIT = 60


class Weights(NamedTuple):
    """Named views into one flat vector. Gate rows are in the order update, reset, candidate."""

    embedding: np.ndarray
    input: np.ndarray
    recurrent: np.ndarray
    gate_bias: np.ndarray
    class_output: np.ndarray
    class_bias: np.ndarray
    unit_output: np.ndarray
    unit_bias: np.ndarray


class _ActivationCache(NamedTuple):
    """What backpropagation needs of one window."""

    embedded: np.ndarray
    carried: np.ndarray
    before: np.ndarray
    echoes: np.ndarray
    gates: np.ndarray
    after: np.ndarray


class Network:
    """A network of ``hidden`` features whose classes lie between ``class_bounds``, with its parameters in ``flat``."""

    def __init__(
        self, hidden: int, class_bounds: np.ndarray, flat: np.ndarray | None = None
    ) -> None:
        self.hidden = hidden
        self.class_bounds = class_bounds
        units = int(class_bounds[-1])
        classes = len(class_bounds) - 1
        gate_shapes = [(3 * hidden, hidden), (3 * hidden, hidden), (3 * hidden, 1)]
        self.shapes = [
            (units, hidden),
            *gate_shapes,
            (classes, hidden),
            (classes, 1),
            (units, hidden),
            (units, 1),
        ]
        self.flat = (
            np.zeros(sum(map(math.prod, self.shapes)), np.float32)
            if flat is None
            else flat
        )

    @classmethod
    def untrained(
        cls, hidden: int, classes: int, unit_masses: np.ndarray, seed: int
    ) -> "Network":
        """A network that predicts every unit by its mass alone. Classes hold equal sums of the masses' square roots."""
        roots = np.sqrt(unit_masses)
        unit_classes = ((np.cumsum(roots) - roots) * classes // roots.sum()).astype(int)
        network = cls(hidden, lengths_to_offsets(np.unique_counts(unit_classes).counts))
        weights = network.views(network.flat)
        random = np.random.default_rng(seed)
        for matrix in (weights.embedding, weights.input, weights.recurrent):
            matrix[:] = random.normal(0, hidden**-0.5, matrix.shape)
        # Features start with memories from one step to about twenty.
        weights.gate_bias[:hidden, 0] = np.linspace(-1, 3, hidden)
        weights.class_bias[:, 0] = np.log(
            np.add.reduceat(unit_masses, network.class_bounds[:-1])
        )
        weights.unit_bias[:, 0] = np.log(unit_masses)
        return network

    def with_parameters(self, flat: np.ndarray) -> "Network":
        """A network of the same shape with other parameters."""
        return Network(self.hidden, self.class_bounds, flat)

    def views(self, flat: np.ndarray) -> Weights:
        """Read a vector of parameters or gradients as matrices."""
        parts = np.split(
            flat, np.cumsum([math.prod(shape) for shape in self.shapes])[:-1]
        )
        return Weights(
            *(part.reshape(shape) for part, shape in zip(parts, self.shapes))
        )

    def log_likelihoods(self, units: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """The natural log probability of each document. Its state is carried from window to window."""
        targets, owners = _pack_documents(units, bounds)
        inputs = np.vstack([np.full_like(targets[:1], END), targets[:-1]])
        weights = self.views(self.flat)
        state = np.zeros((self.hidden, targets.shape[1]), self.flat.dtype)
        of_classes = _Softmax(
            weights.class_output,
            weights.class_bias,
            np.array([0, len(weights.class_bias)]),
        )
        of_units = _Softmax(weights.unit_output, weights.unit_bias, self.class_bounds)
        totals = np.zeros(len(bounds) - 1)
        steps = math.ceil(_UNITS_PER_SCORED_WINDOW / targets.shape[1])
        for window in (
            slice(first, first + steps) for first in range(0, len(targets), steps)
        ):
            states = self._run(weights, inputs[window], state)
            order, chosen, classes, rows = self._by_target(states, targets[window])
            found = of_classes.log_shares(rows, classes) + of_units.log_shares(
                rows, chosen
            )
            totals += np.bincount(owners[window].take(order), found, len(totals))
            state = states[-1]
        return totals

    def train(
        self, units: np.ndarray, squares: np.ndarray, window: int, learning_rate: float
    ) -> None:
        """One pass of AdaGrad over a stream of whole documents. ``squares`` holds the sums of squared gradients.

        The state runs on from one ``window`` of steps to the next, but gradients stop at its start.
        """
        lanes = min(max(len(units) // (window * _MIN_UPDATES), 1), _MAX_BATCH_SIZE)
        padded = np.pad(units, (1, -len(units) % lanes), constant_values=(END, PADDING))
        inputs, targets = (
            np.ascontiguousarray(part.reshape(lanes, -1).T)
            for part in (padded[:-1], padded[1:])
        )
        state = np.zeros((self.hidden, lanes), self.flat.dtype)
        for first in range(0, len(targets), window):
            gradient, state = self.gradient(
                inputs[first : first + window], targets[first : first + window], state
            )
            squares += gradient * gradient
            self.flat -= learning_rate * gradient / np.sqrt(squares)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """The gradient of one window's negative log likelihood, and the state after it."""
        flat_gradient = np.zeros_like(self.flat)
        weights = self.views(self.flat)
        gradients = self.views(flat_gradient)
        size = self.hidden
        tape = self._unroll(weights, inputs, state)
        by_state = self._output_gradients(weights, tape.after, targets, gradients)

        by_drive = np.empty_like(tape.gates)
        by_echo = np.empty_like(tape.gates)
        from_later = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            update, reset, candidate = tape.gates[step].reshape(3, size, -1)
            flow = by_state[step] + from_later
            kept = flow * update
            replaced = flow - kept
            by_candidate = np.multiply(
                replaced, 1 - candidate * candidate, out=by_drive[step, 2 * size :]
            )
            through_reset = np.multiply(
                by_candidate, reset, out=by_echo[step, 2 * size :]
            )
            np.multiply(
                replaced * update,
                tape.before[step] - candidate,
                out=by_echo[step, :size],
            )
            np.multiply(
                through_reset * (1 - reset),
                tape.echoes[step, 2 * size :],
                out=by_echo[step, size : 2 * size],
            )
            from_later = (kept + weights.recurrent.T @ by_echo[step]) * tape.carried[
                step
            ]
        by_drive[:, : 2 * size] = by_echo[:, : 2 * size]

        gradients.input[:] = (by_drive @ tape.embedded).sum(axis=0)
        gradients.recurrent[:] = (by_echo @ tape.before.mT).sum(axis=0)
        gradients.gate_bias[:, 0] = by_drive.sum(axis=(0, 2))
        by_embedded = weights.input.T @ by_drive
        rows = inputs.ravel().astype(np.intp).clip(min=END)
        for feature in range(size):
            gradients.embedding[:, feature] = np.bincount(
                rows, by_embedded[:, feature].ravel(), len(weights.embedding)
            )
        return flat_gradient, tape.after[-1]

    def _unroll(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> _ActivationCache:
        size = self.hidden
        embedded = weights.embedding.take(inputs, axis=0)
        gates = weights.input @ embedded.mT
        gates += weights.gate_bias.repeat(state.shape[1], axis=1)
        carried = (inputs != END).astype(state.dtype)
        before, after = np.empty((2, len(inputs), *state.shape), state.dtype)
        echoes = np.empty_like(gates)
        for step, drive in enumerate(gates):
            previous = np.multiply(state, carried[step], out=before[step])
            echo = np.matmul(weights.recurrent, previous, out=echoes[step])
            # The logistic function, written so that it cannot overflow.
            both = drive[: 2 * size]
            both += echo[: 2 * size]
            both *= 0.5
            np.tanh(both, out=both)
            both *= 0.5
            both += 0.5
            update = drive[:size]
            reset = drive[size : 2 * size]
            candidate = drive[2 * size :]
            np.tanh(candidate + reset * echo[2 * size :], out=candidate)
            state = np.add(candidate, update * (previous - candidate), out=after[step])
        return _ActivationCache(embedded, carried, before, echoes, gates, after)

    def _run(
        self, weights: Weights, inputs: np.ndarray, state: np.ndarray
    ) -> np.ndarray:
        """The states of :meth:`_unroll` without a tape, and from exponentials, which cost half as much as tanh."""
        size = self.hidden
        # The logistic function is 1 / (1 + exp(-x)), and tanh is 2 / (1 + exp(-2 x)) - 1.
        factors = np.repeat([-1, -1, -2], size).astype(state.dtype)[:, None]
        of_input = factors * np.hstack([weights.input, weights.gate_bias])
        of_state = factors * weights.recurrent
        embedding = np.hstack([weights.embedding, np.ones_like(weights.unit_bias)])
        carried = (inputs != END).astype(state.dtype)
        states = np.empty((len(inputs), *state.shape), state.dtype)
        for step, embedded in enumerate(embedding.take(inputs, axis=0)):
            state = np.multiply(state, carried[step], out=states[step])
            drive = of_input @ embedded.T
            echo = of_state @ state
            both = drive[: 2 * size]
            candidate = drive[2 * size :]
            both += echo[: 2 * size]
            _scaled_sigmoid_inplace(both, 1)
            candidate += both[size:] * echo[2 * size :]
            _scaled_sigmoid_inplace(candidate, 2)
            candidate -= 1
            state -= candidate
            state *= both[:size]
            state += candidate
        return states

    def _by_target(
        self, states: np.ndarray, targets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """By ascending target, padding aside: their places, the targets, their classes, and the states as rows."""
        order = np.argsort(targets, axis=None, kind="stable")[
            np.count_nonzero(targets == PADDING) :
        ]
        units = targets.take(order).astype(np.intp)
        rows = states.mT.reshape(-1, self.hidden).take(order, axis=0)
        counts = np.diff(np.searchsorted(units, self.class_bounds))
        return order, units, np.repeat(np.arange(len(counts)), counts), rows

    def _output_gradients(
        self,
        weights: Weights,
        states: np.ndarray,
        targets: np.ndarray,
        gradients: Weights,
    ) -> np.ndarray:
        """Fill in the ``gradients`` of the output layers, and return those of the states."""
        order, units, classes, rows = self._by_target(states, targets)
        errors = _logit_gradients(
            weights.class_output, weights.class_bias, rows, classes
        )
        gradients.class_output[:], gradients.class_bias[:, 0] = (
            errors @ rows,
            errors.sum(axis=1),
        )
        by_row = errors.T @ weights.class_output
        for members, own in _iter_class_slices(self.class_bounds, units):
            output = weights.unit_output[members]
            bias = weights.unit_bias[members]
            errors = _logit_gradients(
                output, bias, rows[own], units[own] - members.start
            )
            gradients.unit_output[members], gradients.unit_bias[members, 0] = (
                errors @ rows[own],
                errors.sum(axis=1),
            )
            by_row[own] += errors.T @ output

        by_state = np.zeros((targets.size, self.hidden), states.dtype)
        by_state[order] = by_row
        return by_state.reshape(*targets.shape, -1).mT


class _Softmax:
    """An output layer for scoring, in which the outputs between two ``bounds`` compete.

    Unless logits could overflow, they need no shift, and the biases enter their sum as factors.
    """

    def __init__(
        self, output: np.ndarray, bias: np.ndarray, bounds: np.ndarray
    ) -> None:
        self.output, self.bounds = output, bounds
        self.bias = bias[:, 0] - np.maximum.reduceat(bias[:, 0], bounds[:-1]).repeat(
            np.diff(bounds)
        )
        # States lie between -1 and 1.
        self.may_overflow = (
            np.abs(output).sum(axis=1).max() - self.bias.min() > _MAX_SAFE_LOGIT
        )
        self.log_factors = np.zeros_like(self.bias) if self.may_overflow else self.bias
        self.factors = np.exp(self.log_factors)

    def log_shares(self, rows: np.ndarray, choices: np.ndarray) -> np.ndarray:
        """The log probability of each row's choice. ``choices`` ascend."""
        found = self.log_factors.take(choices)
        totals = np.ones(len(rows), rows.dtype)
        for members, own in _iter_class_slices(self.bounds, choices):
            logits = self.output[members] @ rows[own].T
            if self.may_overflow:
                logits += self.bias[members, None]
                logits -= logits.max(axis=0)
            found[own] += logits.take(
                _flat_target_indices(choices[own] - members.start)
            )
            totals[own] = self.factors[members] @ np.exp(logits, out=logits)
        return found - np.log(totals)


def _logit_gradients(
    output: np.ndarray, bias: np.ndarray, rows: np.ndarray, choices: np.ndarray
) -> np.ndarray:
    """The gradient of the negative log probability of each row's choice by the logits."""
    logits = output @ rows.T
    logits += bias
    logits -= logits.max(axis=0)
    shares = np.exp(logits, out=logits)
    shares *= 1 / shares.sum(axis=0)
    shares.ravel()[_flat_target_indices(choices)] -= 1
    return shares


def _iter_class_slices(
    bounds: np.ndarray, choices: np.ndarray
) -> Iterator[tuple[slice, slice]]:
    """The outputs between two bounds, if there are several, and the ascending choices among them, if there are any."""
    for (low, high), (first, stop) in zip(
        pairwise(bounds.tolist()), pairwise(choices.searchsorted(bounds).tolist())
    ):
        if first < stop and high - low > 1:
            yield slice(low, high), slice(first, stop)


def _flat_target_indices(choices: np.ndarray) -> np.ndarray:
    """The flat places of the choices in a matrix with a column for each."""
    return choices * len(choices) + np.arange(len(choices))


def _scaled_sigmoid_inplace(values: np.ndarray, height: int) -> None:
    """Replace every x with height / (1 + exp(x)). An exponential that overflows gives the right limit."""
    with np.errstate(over="ignore"):
        np.exp(values, out=values)
    values += 1
    np.divide(height, values, out=values)


def _pack_documents(
    units: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deal documents, longest first, to the emptiest lane. Returns the units and their documents by step and lane."""
    lengths = np.diff(bounds)
    lanes = [
        (0, lane)
        for lane in range(min(math.ceil(len(units) / lengths.max()), _MAX_BATCH_SIZE))
    ]
    places = []
    for document in np.argsort(-lengths, kind="stable").tolist():
        filled, lane = lanes[0]
        heapq.heapreplace(lanes, (filled + lengths[document], lane))
        places.append((document, lane, slice(filled, filled + lengths[document])))

    laid = np.full((len(lanes), max(lanes)[0]), PADDING, units.dtype)
    owners = np.zeros(laid.shape, np.int32)
    for document, lane, steps in places:
        laid[lane, steps], owners[lane, steps] = (
            units[bounds[document] : bounds[document + 1]],
            document,
        )
    return np.ascontiguousarray(laid.T), np.ascontiguousarray(owners.T)
