"""A small logistic regression for a bounded training sample: ridge-penalised Newton steps on standardised features."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Log odds are kept within this distance of 0.
CERTAIN = 12.0


@dataclass(frozen=True)
class Logistic:
    """Weights of a fitted model; ``logit`` gives the log odds of label 1 for a feature matrix."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def logit(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights[1:] + self.weights[0]


def fit(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0, steps: int = 25) -> Logistic:
    """Fit on the given rows. Without both labels present the model gives every row their smoothed share."""
    if not len(labels):
        return Logistic(np.zeros(features.shape[1]), np.ones(features.shape[1]), np.zeros(features.shape[1] + 1))
    mean, scale = features.mean(axis=0), features.std(axis=0)
    scale = np.where(scale > 1e-9, scale, 1.0)
    x = np.column_stack([np.ones(len(labels)), np.clip((features - mean) / scale, -8, 8)])
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights = np.zeros(x.shape[1])
    weights[0] = np.log(share / (1 - share))
    if labels.min() < labels.max():
        penalty = np.full(x.shape[1], ridge)
        penalty[0] = 1e-6
        for _ in range(steps):
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
            step = np.linalg.solve(hessian, x.T @ (labels - p) - penalty * weights)
            weights += np.clip(step, -3, 3)
            if np.abs(step).max() < 1e-6:
                break
    return Logistic(mean, scale, weights)


def log_odds(features: Column, model: Logistic) -> Column:
    """Log odds of label 1 for a column of feature arrays, as a plain Spark expression."""
    total = F.lit(float(model.weights[0]))
    for i, (mean, scale, weight) in enumerate(zip(model.mean, model.scale, model.weights[1:], strict=True)):
        total = total + F.greatest(F.lit(-8.0), F.least(F.lit(8.0), (features[i] - float(mean)) / float(scale))) * float(weight)
    return F.greatest(F.lit(-CERTAIN), F.least(F.lit(CERTAIN), total))


def probability(features: Column, model: Logistic) -> Column:
    return 1 / (1 + F.exp(-log_odds(features, model)))
