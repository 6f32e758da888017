"""A solver for sparse linear systems with vectors stored as DataFrames."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillvoice.sources.workspace import IterationMaterializer


class ConvergenceError(RuntimeError):
    """The solver did not converge within the maximum number of iterations."""


def conjugate_gradient(
    system: DataFrame,
    matvec: Callable[[DataFrame], DataFrame],
    tolerance: float = 1e-8,
    max_steps: int = 500,
) -> DataFrame:
    """Solve a symmetric positive definite system with Jacobi-preconditioned conjugate gradients.

    Each iteration materializes one matrix-vector product to shared storage. Its four dot products
    are computed in a single pass, and only those scalars are collected to the driver.

    Args:
        system: one row per unknown, with the matrix `diagonal` and the right-hand side, `target`.
        matvec: takes those rows with a vector in `direction`, and adds the matrix-vector product
            as `product`.
        tolerance: the convergence threshold for the residual norm, scaled by the diagonal.

    Returns:
        `system` with an added `solution` column.
    """
    residual = col("residual")
    direction = col("direction")
    product = col("product")
    diagonal = col("diagonal")
    target = col("target")
    materializer = IterationMaterializer()
    state = materializer.store(system).withColumns(
        {"solution": lit(0.0), "residual": target, "direction": target / diagonal}
    )
    for _ in range(max_steps):
        state = materializer.store(matvec(state))
        residual_norm_sq, curvature, cross_term, product_norm_sq = state.select(
            F.sum(residual * residual / diagonal),
            F.sum(direction * product),
            F.sum(residual * product / diagonal),
            F.sum(product * product / diagonal),
        ).first()
        if not residual_norm_sq:
            return state.select(*system.columns, "solution")
        alpha = residual_norm_sq / curvature
        next_residual_norm_sq = (
            residual_norm_sq - 2 * alpha * cross_term + alpha**2 * product_norm_sq
        )
        next_residual = residual - alpha * product
        state = state.withColumns(
            {
                "solution": col("solution") + alpha * direction,
                "residual": next_residual,
                "direction": next_residual / diagonal
                + next_residual_norm_sq / residual_norm_sq * direction,
            }
        ).drop("product")
        if next_residual_norm_sq <= tolerance**2:
            return state.select(*system.columns, "solution")
    raise ConvergenceError(f"no solution within {tolerance} after {max_steps} steps")
