"""Fit ensemble weights that minimise the log loss of blended model probabilities.

The loss is convex in the weights. Newton's method needs only its gradient and Hessian, which are sums over the rows,
so each iteration runs one aggregation and collects just a few values per model pair to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, log

_MAX_ITERATIONS = 200


def blend_loss(likelihood_cols: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the blend's mean log loss. Each column holds one model's predicted probability of the true label."""
    return -avg(log(_blend_likelihoods(likelihood_cols, weights)))


def fit_blend_weights(
    df: DataFrame, likelihood_cols: Sequence[str], tolerance: float = 1e-7
) -> list[float]:
    """Fit non-negative weights that sum to 1 and whose ``blend_loss`` is provably within ``tolerance`` of the minimum."""
    weights = candidate = np.full(len(likelihood_cols), 1 / len(likelihood_cols))
    best_loss = np.inf
    for _ in range(_MAX_ITERATIONS):
        loss, gradient, hessian = _compute_loss_and_derivatives(
            df, likelihood_cols, candidate
        )
        # By convexity, the Frank-Wolfe duality gap is an upper bound on any further loss reduction.
        if gradient @ candidate - gradient.min() <= tolerance:
            return (candidate / candidate.sum()).tolist()
        if loss <= best_loss:
            best_loss = loss
            weights = candidate
            candidate = _solve_newton_subproblem(candidate, gradient, hessian)
        else:
            candidate = (weights + candidate) / 2
    raise RuntimeError(
        f"The blend did not come within {tolerance} of its lowest loss in {_MAX_ITERATIONS} passes"
    )


def _blend_likelihoods(
    likelihood_cols: Sequence[str], weights: Sequence[float]
) -> Column:
    return sum(
        col(name) * float(weight)
        for name, weight in zip(likelihood_cols, weights, strict=True)
    )


def _compute_loss_and_derivatives(
    df: DataFrame, likelihood_cols: Sequence[str], weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    ratios = [col(name) / col("_blend") for name in likelihood_cols]
    hessian_terms = (
        avg(left * right) for left, right in combinations_with_replacement(ratios, 2)
    )
    blended_df = df.withColumn("_blend", _blend_likelihoods(likelihood_cols, weights))
    loss, mean_ratios, upper_triangle = blended_df.agg(
        -avg(log("_blend")), array(*map(avg, ratios)), array(*hessian_terms)
    ).first()
    hessian = np.zeros((len(weights), len(weights)))
    hessian[np.triu_indices(len(weights))] = upper_triangle
    return loss, -np.array(mean_ratios), np.maximum(hessian, hessian.T)


def _solve_newton_subproblem(
    weights: np.ndarray, gradient: np.ndarray, hessian: np.ndarray
) -> np.ndarray:
    """Minimise the quadratic approximation of the loss over the probability simplex by pairwise coordinate descent."""
    new_weights = weights.copy()
    for _ in range(2000 * len(weights)):
        approx_gradient = gradient + hessian @ (new_weights - weights)
        best = approx_gradient.argmin()
        worst = np.where(new_weights > 0, approx_gradient, -np.inf).argmax()
        if approx_gradient[worst] - approx_gradient[best] < 1e-10:
            break
        curvature = (
            hessian[best, best] + hessian[worst, worst] - 2 * hessian[best, worst]
        )
        step = min(
            (approx_gradient[worst] - approx_gradient[best]) / max(curvature, 1e-300),
            new_weights[worst],
        )
        new_weights[best] += step
        new_weights[worst] -= step
    return new_weights
