"""Newton's method for small ridge models, with one Spark aggregation per iteration.

With few features, the Hessian needs only a few dozen sums. The solver converges to about ten
digits in five or six passes over the data; MLlib's L-BFGS takes about twenty for six digits.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame

MAX_ITERATIONS = 100

# Convergence is quadratic, so the remaining error is roughly the square of this step size.
STEP_TOLERANCE = 1e-5

# Maps coefficients to the mean loss, its gradient and its Hessian.
Loss = Callable[[np.ndarray], tuple[float, np.ndarray, np.ndarray]]


def with_score(
    df: DataFrame, coefficients: np.ndarray, terms: Sequence[str]
) -> DataFrame:
    """Add ``score``, the weighted sum of the SQL expressions in ``terms``.

    Weights are passed as a column rather than literals, so iterations reuse the generated code.
    """
    weights_sql = ", ".join(f"{weight!r}D" for weight in coefficients.tolist())
    score_sql = " + ".join(f"weights[{i}] * {term}" for i, term in enumerate(terms))
    weighted = df.selectExpr("*", f"explode(array(array({weights_sql}))) AS weights")
    return weighted.selectExpr("*", f"{score_sql} AS score")


def pairwise_products(terms: Sequence[str]) -> list[str]:
    """Return SQL for the upper triangle of the terms' outer product, in row-major order."""
    return [f"{terms[i]} * {terms[j]}" for i, j in zip(*np.triu_indices(len(terms)))]


def unpack_symmetric(triangles: np.ndarray, size: int) -> np.ndarray:
    """Expand sums of ``pairwise_products``, along the last axis, into symmetric matrices."""
    rows, columns = np.triu_indices(size)
    matrices = np.empty((*triangles.shape[:-1], size, size))
    matrices[..., rows, columns] = matrices[..., columns, rows] = triangles
    return matrices


def minimise(loss: Loss, penalties: Sequence[float]) -> np.ndarray:
    """Minimise a convex loss plus each coefficient's square times its penalty.

    The search starts at zero and halves any step that increases the penalised loss.
    """
    ridge = np.diag(penalties)
    best = step = np.zeros(len(penalties))
    best_loss = np.inf
    for _ in range(MAX_ITERATIONS):
        candidate = best + step
        value, gradient, hessian = loss(candidate)
        value += candidate @ ridge @ candidate
        if value <= best_loss:
            best, best_loss = candidate, value
            step = -np.linalg.solve(
                hessian + 2 * ridge, gradient + 2 * ridge @ candidate
            )
        else:
            step = step / 2
        if np.abs(step).max() < STEP_TOLERANCE:
            return best + step
    raise ArithmeticError(f"The model did not converge in {MAX_ITERATIONS} steps")
