"""A factorisation machine for binary classification (Rendle, ICDM 2010)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A row's unique feature indices and their values.
SparseRow = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """AdaGrad settings for logistic loss. Small datasets get extra epochs, up to ``min_steps``."""

    rank: int = 8
    epochs: int = 3
    min_steps: int = 4000
    learning_rate: float = 0.1
    decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class FactorisationMachine:
    """Linear weights plus pairwise interactions, weighted by inner products of latent factors."""

    weights: np.ndarray
    factors: np.ndarray

    def margin(self, indices: np.ndarray, values: np.ndarray) -> float:
        """Return the log-odds. The pairwise term is (square of sum - sum of squares) / 2."""
        terms = self.factors[indices] * values[:, None]
        interactions = np.square(terms.sum(axis=0)).sum() - np.square(terms).sum()
        return float(self.weights[indices] @ values + interactions / 2)

    def probability(self, indices: np.ndarray, values: np.ndarray) -> float:
        return float(1 + np.tanh(self.margin(indices, values) / 2)) / 2


def fit_factorisation_machine(
    rows: Sequence[SparseRow],
    labels: Sequence[int],
    lr_scales: np.ndarray,
    config: TrainingConfig,
) -> FactorisationMachine:
    """Train the model with AdaGrad. ``lr_scales`` holds one learning rate multiplier per feature.

    Features absent from the training data keep zero factors, so they never affect a score.
    """
    rng = np.random.default_rng(config.seed)
    is_used = np.zeros(len(lr_scales), bool)
    for indices, _ in rows:
        is_used[indices] = True
    params = np.zeros((len(lr_scales), 1 + config.rank), np.float32)
    params[is_used, 1:] = rng.normal(0, 0.01, (is_used.sum(), config.rank))
    model = FactorisationMachine(params[:, 0], params[:, 1:])
    grad_sq_sums = np.full_like(params, 0.01)
    epochs = max(config.epochs, config.min_steps // len(rows)) if rows else 0
    for _ in range(epochs):
        for row_index in rng.permutation(len(rows)):
            indices, values = rows[row_index]
            error = model.probability(indices, values) - labels[row_index]
            row_params = params[indices]
            terms = row_params * values[:, None]
            # A factor's gradient is its feature's value times the sum of the other features' terms.
            margin_grads = (terms.sum(axis=0) - terms) * values[:, None]
            margin_grads[:, 0] = values
            gradient = error * margin_grads + config.decay * row_params
            grad_sq_sums[indices] = row_grad_sq_sums = grad_sq_sums[
                indices
            ] + np.square(gradient)
            step_sizes = (
                config.learning_rate
                * lr_scales[indices, None]
                / np.sqrt(row_grad_sq_sums)
            )
            params[indices] = row_params - step_sizes * gradient
    return model
