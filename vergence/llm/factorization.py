"""A second-order factorization machine (Rendle, 2010) for binary classification.

Each feature has a linear weight and a latent factor vector. Each pair of co-occurring features adds
the inner product of their vectors to the score, which captures interactions between features that
are not predictive on their own.
"""

from dataclasses import dataclass

import numpy as np

from vergence.llm.arrays import concat_ranges, sigmoid

N_FACTORS = 8

_STEPS = 600
_BATCH_SIZE = 256
_LEARNING_RATE = 0.05
_ADAM_DECAYS = 0.9, 0.999

# Variances of the Gaussian priors. Their regularising effect shrinks as the training set grows.
_BIAS_VARIANCE = 100.0
_WEIGHT_VARIANCE = 0.1
_FACTOR_VARIANCE = 0.33


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in CSR format. Row i has the entries ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        """Return a matrix containing the selected rows."""
        lengths = self.bounds[row_indices + 1] - self.bounds[row_indices]
        entries = concat_ranges(self.bounds[row_indices], lengths)
        offsets = np.append(0, lengths.cumsum())
        return SparseRows(
            offsets, self.features[entries].astype(np.intp), self.values[entries]
        )

    def row_sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum ``entry_values`` by row. It must have one element per stored entry."""
        non_empty_rows = np.flatnonzero(np.diff(self.bounds))
        sums = np.zeros((len(self.bounds) - 1, *entry_values.shape[1:]))
        sums[non_empty_rows] = np.add.reduceat(
            entry_values, self.bounds[non_empty_rows]
        )
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a one-element bias array, and a weight and factor vector per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def _forward(
        self, rows: SparseRows
    ) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        scaled_factors = [
            factor[rows.features] * rows.values for factor in self.factors.T
        ]
        factor_sums = [rows.row_sums(entries) for entries in scaled_factors]
        unary_terms = self.weights[rows.features] * rows.values - 0.5 * sum(
            map(np.square, scaled_factors)
        )
        return (
            self.bias
            + rows.row_sums(unary_terms)
            + 0.5 * sum(map(np.square, factor_sums)),
            scaled_factors,
            factor_sums,
        )

    def probabilities(self, rows: SparseRows) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        return sigmoid(self._forward(rows)[0])

    def gradients(
        self, rows: SparseRows, labels: np.ndarray, sample_weights: np.ndarray
    ) -> list[np.ndarray]:
        """Compute weighted log loss gradients with respect to the bias, weights and factors."""
        logits, scaled_factors, factor_sums = self._forward(rows)
        errors = sample_weights * (sigmoid(logits) - labels)
        lengths = np.diff(rows.bounds)
        factor_gradients = np.zeros_like(self.factors)
        gradient_terms = (
            errors.astype(factor_gradients.dtype).repeat(lengths) * rows.values
        )
        for gradient, scaled_factor, factor_sum in zip(
            factor_gradients.T, scaled_factors, factor_sums
        ):
            sum_of_others = (
                factor_sum.astype(factor_gradients.dtype).repeat(lengths)
                - scaled_factor
            )
            np.add.at(gradient, rows.features, gradient_terms * sum_of_others)
        weight_gradients = np.bincount(rows.features, gradient_terms, len(self.weights))
        return [errors.sum(keepdims=True), weight_gradients, factor_gradients]


def fit(
    rows: SparseRows,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    prior_weights: np.ndarray,
    variance_scales: np.ndarray,
    n_factors: int = N_FACTORS,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimise the regularised log loss with mini-batch Adam.

    Each weight is regularised towards its prior, more strongly when the prior is close to zero.
    ``variance_scales`` holds a multiplier in (0, 1] for each feature's prior variances.
    """
    rng = np.random.default_rng(seed)
    factors = (
        rng.normal(0, 0.05, (len(prior_weights), n_factors))
        * np.sqrt(variance_scales)[:, None]
    )
    parameters = [
        np.zeros(1),
        prior_weights.copy(),
        np.asfortranarray(factors, np.float32),
    ]
    model = FactorizationMachine(*parameters)
    if not len(labels):
        return model
    prior_means = [0, prior_weights, 0]
    prior_variances = [
        _BIAS_VARIANCE,
        _WEIGHT_VARIANCE * variance_scales + prior_weights**2,
        _FACTOR_VARIANCE * variance_scales.astype(np.float32)[:, None],
    ]
    first_moments, second_moments = (
        [np.zeros_like(p) for p in parameters] for _ in _ADAM_DECAYS
    )
    beta1, beta2 = _ADAM_DECAYS
    for step in range(1, _STEPS + 1):
        batch = rng.choice(len(labels), min(len(labels), _BATCH_SIZE), replace=False)
        batch_weights = sample_weights[batch] * len(labels) / len(batch)
        gradients = model.gradients(rows.take(batch), labels[batch], batch_weights)
        learning_rate = _LEARNING_RATE * min(1, 2 - 2 * step / _STEPS)
        learning_rate *= (1 - beta2**step) ** 0.5 / (1 - beta1**step)
        for k, parameter in enumerate(parameters):
            gradient = gradients[k] + (parameter - prior_means[k]) / prior_variances[k]
            first_moments[k] += (1 - beta1) * (gradient - first_moments[k])
            second_moments[k] += (1 - beta2) * (gradient**2 - second_moments[k])
            parameter -= (
                learning_rate * first_moments[k] / (np.sqrt(second_moments[k]) + 1e-8)
            )
    return model
