"""A second-order factorization machine (Rendle, 2010) for sparse rows, with logistic loss."""

from dataclasses import dataclass

import numpy as np

from kilotrace.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    offsets_to_row_indices,
)

_BATCH_ROWS = 32
_MIN_STEPS = 200
_LEARNING_RATE = 0.5
_FACTOR_RATE = 0.15
_DAMPING = 0.5
_DECAY = 0.01


@dataclass
class FactorizationMachine:
    """logit = bias + sum of w[i] x[i] + sum over pairs i < j of <v[i], v[j]> x[i] x[j].

    ``factors`` has a column v[i] for each feature. Rows are ragged arrays of ``features`` and ``values``.
    """

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(
        self, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        return self._forward(features, values, offsets)[0]

    def _forward(
        self, features: np.ndarray, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run the forward pass, summing pairwise interactions in linear time as (squared sum - sum of squares) / 2."""
        scaled_factors = self.factors.take(features, axis=1) * values
        factor_sums = _row_sums(scaled_factors, offsets)
        unary_terms = _row_sums(
            self.weights[features] * values
            - 0.5 * np.einsum("ij,ij->j", scaled_factors, scaled_factors),
            offsets,
        )
        logits = (
            self.bias
            + unary_terms.astype(np.float64)
            + 0.5 * (factor_sums**2).sum(axis=0)
        )
        return np.exp(-np.logaddexp(0, -logits)), scaled_factors, factor_sums

    def fit(
        self,
        features: np.ndarray,
        values: np.ndarray,
        offsets: np.ndarray,
        labels: np.ndarray,
        epochs: int,
    ) -> None:
        """Train with mini-batch AdaGrad, shuffling with a fixed seed for reproducibility."""
        rng = np.random.default_rng(0)
        lengths = np.diff(offsets)
        n_batches = -(-len(labels) // _BATCH_ROWS)
        bias_accumulator = 0.0
        weight_accumulator = np.zeros_like(self.weights)
        factor_accumulator = np.zeros_like(self.weights)
        for _ in range(max(epochs, _MIN_STEPS // n_batches) if n_batches else 0):
            for batch in np.array_split(rng.permutation(len(labels)), n_batches):
                entry_indices = expand_ranges(offsets[batch], lengths[batch])
                batch_offsets = lengths_to_offsets(lengths[batch])
                predictions, scaled_factors, factor_sums = self._forward(
                    features[entry_indices], values[entry_indices], batch_offsets
                )
                errors, row_indices = predictions - labels[
                    batch
                ], offsets_to_row_indices(batch_offsets)
                active_features, inverse_indices = np.unique(
                    features[entry_indices], return_inverse=True
                )
                entry_grads = errors[row_indices] * values[entry_indices]

                bias_accumulator += errors.sum() ** 2
                self.bias -= (
                    _LEARNING_RATE * errors.sum() / np.sqrt(_DAMPING + bias_accumulator)
                )
                weight_grads = np.bincount(inverse_indices, entry_grads)
                weight_accumulator[active_features] += weight_grads**2
                self.weights[active_features] -= (
                    _LEARNING_RATE
                    * weight_grads
                    / np.sqrt(_DAMPING + weight_accumulator[active_features])
                )
                factor_grads = np.stack(
                    [
                        np.bincount(inverse_indices, entry_grads * other_sums)
                        for other_sums in factor_sums.take(row_indices, axis=1)
                        - scaled_factors
                    ]
                )
                factor_grads = factor_grads + _DECAY * self.factors[:, active_features]
                factor_accumulator[active_features] += (factor_grads**2).mean(axis=0)
                self.factors[:, active_features] -= (
                    _FACTOR_RATE
                    * factor_grads
                    / np.sqrt(_DAMPING + factor_accumulator[active_features])
                )


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((*values.shape[:-1], len(is_nonempty)), values.dtype)
    sums[..., is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], axis=-1)
    return sums
