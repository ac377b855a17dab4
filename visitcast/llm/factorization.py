"""A second-order factorization machine for binary classification over sparse features (Rendle, 2010).

The log odds are the sum of a bias, a linear weight per active feature, and the dot product of the latent vectors of
each pair of active features. The pairwise sum takes linear time and generalises to pairs that never co-occur in training.
"""

import math
from dataclasses import dataclass

import numpy as np

from visitcast.llm.batches import lengths_to_offsets, distinct, spans_to_indices

_BATCH_ROWS = 512
# All-zero latent vectors have no gradient and never recover, so their penalty is ramped up while they learn interactions.
_WARM_UP_STEPS = 100


@dataclass(frozen=True)
class OptimizerConfig:
    """Latent dimension, AdaGrad step count and learning rate, and regularisation of the loss summed over rows.

    ``sparsity`` is an L1 penalty on the weights and ``pair_sparsity`` a group lasso penalty on the latent vectors, so
    either stays non-zero only if the data support it. Each step drops a ``dropout`` fraction of the features, so that
    features which usually co-occur are also predictive on their own.
    """

    rank: int = 8
    steps: int = 800
    rate: float = 1.0
    sparsity: float = 0.05
    pair_sparsity: float = 0.5
    dropout: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters. Feature i has input value ``values[i]`` when present; ``factors`` has one column per feature."""

    values: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, row_indices: np.ndarray, features: np.ndarray, n_rows: int
    ) -> np.ndarray:
        """Predict the probability of label 1 for each of ``n_rows`` rows, given distinct (row, feature) pairs."""
        return self.forward(row_indices, features, n_rows)[0]

    def forward(
        self, row_indices: np.ndarray, features: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probabilities and, per (row, feature) pair, the summed vectors of the row's other features."""
        values = self.values[features]
        vectors = self.factors.take(features, axis=1) * values
        other_sums = (
            _sum_by_key(row_indices, vectors, n_rows).take(row_indices, axis=1)
            - vectors
        )
        contributions = self.weights[features] * values + 0.5 * np.einsum(
            "ij,ij->j", vectors, other_sums
        )
        return (
            0.5
            + 0.5
            * np.tanh(
                0.5 * (self.bias + np.bincount(row_indices, contributions, n_rows))
            ),
            other_sums,
        )


def fit_factorization_machine(
    features: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    weight_scales: np.ndarray,
    config: OptimizerConfig,
) -> FactorizationMachine:
    """Minimise regularised log loss with proximal AdaGrad. ``lengths`` gives the number of ``features`` in each row.

    Feature i's linear weight is learned in units of ``weight_scales[i]``. Latent vectors share one scale, since a
    feature's main effect says nothing about its interactions. Each step updates only the features in its mini-batch;
    the rest are regularised lazily, when they next occur.
    """
    rng = np.random.default_rng(config.seed)
    n_features = len(weight_scales)
    prior_log_odds = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    bias = np.array([prior_log_odds])
    weights = np.zeros(n_features, np.float32)
    factors = 0.1 * rng.standard_normal((config.rank, n_features), np.float32)
    # The pair count is quadratic in row length. This value keeps the initial pairwise sum equally small at any mean length.
    feature_value = math.sqrt((len(lengths) + 1) / (lengths.sum() + 1))
    values = np.full(n_features, feature_value, np.float32)
    weight_units = weight_scales / feature_value
    bias_sq_grads = 1.0
    sq_grads = np.ones((2, n_features), np.float32)
    row_starts = lengths_to_offsets(lengths)[:-1]
    batch_size = min(_BATCH_ROWS, len(labels))
    penalties = (
        np.array([config.sparsity, config.pair_sparsity], np.float32)
        * batch_size
        / max(len(labels), 1)
    )
    last_update_step = np.zeros(n_features, np.float32)
    local_index = np.zeros(n_features, np.intp)

    for step in range(config.steps if n_features else 0):
        batch = rng.choice(len(labels), batch_size, replace=False)
        indices = spans_to_indices(row_starts[batch], lengths[batch])
        keep_mask = rng.random(len(indices)) >= config.dropout
        row_indices = np.repeat(np.arange(batch_size), lengths[batch])[keep_mask]
        batch_features = features[indices[keep_mask]]
        active = distinct(batch_features).astype(np.intp)
        local_index[active] = np.arange(len(active))
        batch_features = local_index[batch_features]
        active_sq_grads = sq_grads.take(active, axis=1)
        active_weights, active_factors = parameters = weights[active], factors.take(
            active, axis=1
        )
        step_penalties = penalties * np.float32(
            [1, min((step + 1) / _WARM_UP_STEPS, 1)]
        )
        _soft_threshold(
            parameters,
            np.outer(step_penalties, step - last_update_step[active])
            * config.rate
            / np.sqrt(active_sq_grads),
        )

        model = FactorizationMachine(
            values[active], bias, active_weights * weight_units[active], active_factors
        )
        predictions, other_sums = model.forward(row_indices, batch_features, batch_size)
        errors = (predictions - labels[batch]).astype(np.float32)
        gradients = (
            np.bincount(batch_features, errors[row_indices], len(active))
            * weight_scales[active],
            _sum_by_key(
                batch_features,
                other_sums * (errors * feature_value)[row_indices],
                len(active),
            ),
        )
        bias_sq_grads += errors.sum() ** 2
        bias -= config.rate / math.sqrt(bias_sq_grads) * errors.sum()
        for parameter, gradient, accumulator in zip(
            parameters, gradients, active_sq_grads
        ):
            accumulator += _squared_norms(gradient)
            parameter -= config.rate / np.sqrt(accumulator) * gradient
        for target, updated in zip(
            (weights, *factors, *sq_grads),
            (active_weights, *active_factors, *active_sq_grads),
        ):
            target[active] = updated
        last_update_step[active] = step

    _soft_threshold(
        (weights, factors),
        np.outer(penalties, config.steps - last_update_step)
        * config.rate
        / np.sqrt(sq_grads),
    )
    return FactorizationMachine(values, bias, weights * weight_units, factors)


def _soft_threshold(parameters: tuple[np.ndarray, ...], thresholds: np.ndarray) -> None:
    """Shrink each parameter's column norms in place by its row of ``thresholds``, clipping at 0."""
    for parameter, threshold in zip(parameters, thresholds):
        parameter *= (1 - threshold / np.sqrt(_squared_norms(parameter) + 1e-24)).clip(
            min=0
        )


def _sum_by_key(keys: np.ndarray, vectors: np.ndarray, n_keys: int) -> np.ndarray:
    return np.array(
        [np.bincount(keys, component, n_keys) for component in vectors], vectors.dtype
    ).reshape(len(vectors), n_keys)


def _squared_norms(columns: np.ndarray) -> np.ndarray:
    return np.square(np.atleast_2d(columns)).sum(axis=0)
