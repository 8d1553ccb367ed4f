"""Exact solvers for L2-regularised linear and logistic regression with a small number of features.

Spark aggregates the gradient and Hessian, and only those aggregates are collected to the driver. Unlike
MLlib's gradient-based solvers, this converges to near machine precision on unscaled features.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

_MAX_ITERATIONS = 200
# Newton's method stops when its next step would lower the objective by less than about this much.
_CONVERGENCE_TOLERANCE = 1e-12


def fit_ridge(
    df: DataFrame, features: Sequence[str], penalty: float = 1.0
) -> tuple[int, dict[str, float]]:
    """Fit a ridge regression of ``outcome`` in one pass.

    Minimises the sum of squared errors plus ``penalty`` times the sum of squared feature weights.
    Returns the row count and the coefficients, ``intercept`` first. The coefficients are empty if ``df`` is.
    """
    columns = [*features, "outcome"]
    count, means, covariances = df.selectExpr(
        "count(*)",
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(f'covar_pop({feature}, {name})' for feature in features for name in columns)})",
    ).first()
    if count == 0:
        return 0, {}
    moments = count * np.reshape(covariances, (len(features), len(columns)))
    weights = _solve(moments[:, :-1] + penalty * np.eye(len(features)), moments[:, -1])
    intercept = means[-1] - weights @ means[:-1]
    return count, {
        "intercept": float(intercept),
        **dict(zip(features, weights.tolist())),
    }


def fit_logistic(
    df: DataFrame, features: Sequence[str], penalty: float = 1.0
) -> tuple[int, dict[str, float]]:
    """Fit a logistic regression of the 0/1 ``outcome``, weighting each row by ``copies``.

    Minimises the log loss plus ``penalty / 2`` times the sum of squared feature weights. Returns the
    weighted row count and the coefficients, ``intercept`` first. The coefficients are empty unless both
    classes are present. ``df`` is read once per Newton step and should be checkpointed.
    """
    count, positives = df.selectExpr(
        "coalesce(sum(copies), 0)", "coalesce(sum(copies * outcome), 0)"
    ).first()
    if positives in (0, count):
        return count, {}
    penalty_matrix = penalty * np.diag([0.0] + [1.0] * len(features))
    coefficients = np.append(
        np.log(positives / (count - positives)), np.zeros(len(features))
    )
    best_loss = np.inf
    step = np.zeros_like(coefficients)
    for _ in range(_MAX_ITERATIONS):
        candidate = coefficients - step
        loss, gradient, hessian = _log_loss(df, features, candidate)
        loss += candidate @ penalty_matrix @ candidate / 2
        if loss > best_loss * (1 + 1e-10):
            step = step / 2
            continue
        gradient += penalty_matrix @ candidate
        coefficients = candidate
        best_loss = loss
        step = _solve(hessian + penalty_matrix, gradient)
        if gradient @ step < _CONVERGENCE_TOLERANCE:
            return count, dict(
                zip(["intercept", *features], (coefficients - step).tolist())
            )
    raise ArithmeticError(
        f"The logistic model did not converge in {_MAX_ITERATIONS} passes"
    )


def _log_loss(
    df: DataFrame, features: Sequence[str], coefficients: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log loss, its gradient and its Hessian."""
    inputs = ["1", *features]
    margin_sql = " + ".join(
        f"{value!r}D * {name}" for value, name in zip(coefficients.tolist(), inputs)
    )
    scored_df = df.withColumn("margin", expr(margin_sql)).withColumn(
        "chance", expr("1 / (1 + exp(-margin))")
    )
    gradient_exprs = [f"sum(copies * (chance - outcome) * {name})" for name in inputs]
    hessian_exprs = [
        f"sum(copies * chance * (1 - chance) * {x_i} * {x_j})"
        for x_i in inputs
        for x_j in inputs
    ]
    loss, gradient, hessian = scored_df.selectExpr(
        "sum(copies * (greatest(margin, 0) - outcome * margin + log1p(exp(-abs(margin)))))",
        f"array({', '.join(gradient_exprs)})",
        f"array({', '.join(hessian_exprs)})",
    ).first()
    return loss, np.array(gradient), np.reshape(hessian, (len(inputs), len(inputs)))


def _solve(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Solve a symmetric system, first scaling it to a unit diagonal because feature scales vary widely."""
    scale = np.sqrt(np.diag(matrix))
    return (
        np.linalg.lstsq(matrix / np.outer(scale, scale), vector / scale, rcond=None)[0]
        / scale
    )
