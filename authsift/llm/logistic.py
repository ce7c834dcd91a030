"""L2-regularised logistic regression on sparse binary features."""

from collections import deque
from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The bias is weakly regularised towards prior odds of 1:9.
PRIOR_BIAS, BIAS_PENALTY = -np.log(9), 0.1
MAX_STEPS = 200
LBFGS_HISTORY_SIZE = 10
CONVERGENCE_TOLERANCE = 1e-7


def fit_logistic(
    active_features: pa.Array,
    targets: np.ndarray,
    scales: np.ndarray,
    l2_penalty: float,
) -> tuple[np.ndarray, float]:
    """Fit the model and return the per-feature log-odds coefficients and the bias.

    ``active_features`` lists each row's feature indices, and ``targets`` lie between 0 and 1. An active feature has
    the value ``scales[feature]``. The loss adds ``l2_penalty / 2`` times the squared weights of the scaled features.
    """
    features, offsets = (
        active_features.flatten().to_numpy(),
        active_features.offsets.to_numpy(),
    )
    offsets = offsets - offsets[0]

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        margins = row_sums((weights * scales)[features], offsets) + bias + PRIOR_BIAS
        errors = sigmoid(margins) - targets
        weight_gradient = scales * np.bincount(
            features, np.repeat(errors, np.diff(offsets)), len(scales)
        )
        penalty_gradient = np.append(l2_penalty * weights, BIAS_PENALTY * bias)
        loss = (
            np.logaddexp(0, margins) - targets * margins
        ).sum() + penalty_gradient @ params / 2
        return loss, np.append(weight_gradient, errors.sum()) + penalty_gradient

    params = _minimize(loss_and_gradient, np.zeros(len(scales) + 1))
    return params[:-1] * scales, float(params[-1] + PRIOR_BIAS)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(offsets) - 1)
    non_empty = np.diff(offsets) > 0
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return sums


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _minimize(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function using L-BFGS with a backtracking line search."""
    (loss, gradient), history = objective(params), deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(gradient @ step) <= CONVERGENCE_TOLERANCE * max(loss, 1):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(vector: np.ndarray, history: deque) -> np.ndarray:
    """Multiply ``vector`` by the inverse Hessian approximated from recent steps and gradient differences."""
    if not history:
        return vector / max(np.linalg.norm(vector), 1)
    alphas = []
    for step, gradient_diff in reversed(history):
        alphas.append(step @ vector / (step @ gradient_diff))
        vector = vector - alphas[-1] * gradient_diff
    step, gradient_diff = history[-1]
    vector = vector * (step @ gradient_diff) / (gradient_diff @ gradient_diff)
    for (step, gradient_diff), alpha in zip(history, reversed(alphas)):
        vector = (
            vector + (alpha - gradient_diff @ vector / (step @ gradient_diff)) * step
        )
    return vector
