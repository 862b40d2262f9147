"""Iterative solvers for systems of equations built from aggregated sales.

A sparse matrix is a DataFrame with one ``coefficient`` per ``equation`` (row) and ``unknown``
(column). The matrix and vectors stay distributed, and each iteration is one staged pass.
"""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.cluster.joins import Lookup, fits_broadcast, lookup_join
from tillbook.cluster.scratch import stage, stage_with_count, stage_with_metrics

MAX_ITERATIONS = 5_000
TOLERANCE = 1e-11
# Conjugate gradient convergence threshold for the residual, relative to the right-hand side.
_RESIDUAL_TOLERANCE = 1e-13


def solve_conjugate_gradient(matrix: DataFrame, rhs: DataFrame) -> DataFrame:
    """Solve a consistent, symmetric, positive semidefinite linear system.

    ``rhs`` has a ``total`` per ``unknown``, and the result has a ``value`` per ``unknown``. Uses
    Jacobi (diagonal) preconditioning and computes both inner products of an iteration in a single
    pass (Chronopoulos and Gear, 1989).
    """
    matrix = stage(matrix)
    diagonal = matrix.where("equation = unknown").selectExpr(
        "unknown", "coefficient AS diagonal"
    )
    state = stage(
        rhs.join(diagonal, "unknown").selectExpr(
            "unknown",
            "diagonal",
            "0D AS direction",
            "0D AS effect",
            "0D value",
            "total residual",
        )
    )
    use_broadcast = fits_broadcast(state)
    initial_error = prev_error = alpha = None
    for _ in range(MAX_ITERATIONS):
        state, metrics = stage_with_metrics(
            _with_matrix_vector_product(
                matrix, state, "residual / diagonal", use_broadcast
            ),
            F.expr("coalesce(sum(residual * residual / diagonal), 0) AS error"),
            F.expr("sum(product * residual / diagonal) AS curvature"),
        )
        error = metrics["error"]
        initial_error = initial_error or metrics["error"]
        if error <= _RESIDUAL_TOLERANCE**2 * initial_error:
            return state.select("unknown", "value")
        beta = error / prev_error if alpha else 0.0
        alpha = error / (metrics["curvature"] - beta * error / (alpha or 1))
        prev_error = error
        state = state.withColumns(
            {
                "direction": F.expr("residual / diagonal") + beta * F.col("direction"),
                "effect": F.col("product") + beta * F.col("effect"),
            }
        ).withColumns(
            {
                "value": F.col("value") + alpha * F.col("direction"),
                "residual": F.col("residual") - alpha * F.col("effect"),
            }
        )
    raise ArithmeticError(f"No solution within {MAX_ITERATIONS} steps")


def power_iteration(transitions: DataFrame, states: DataFrame) -> DataFrame:
    """Compute a Markov chain's stationary distribution: a ``value`` per ``unknown`` in ``states``.

    Each ``coefficient`` is the transition probability from ``unknown`` to ``equation``. The
    remaining probability mass is spread uniformly over all states (teleportation).
    """
    transitions = stage(transitions)
    states, num_states = stage_with_count(states)
    use_broadcast = fits_broadcast(states)
    uniform_prob = 1 / max(num_states, 1)
    distribution = states.withColumn("value", F.lit(uniform_prob))
    for _ in range(MAX_ITERATIONS):
        product_df, metrics = stage_with_metrics(
            _with_matrix_vector_product(
                transitions, distribution, "value", use_broadcast
            ),
            F.expr("1 - coalesce(sum(product), 0) AS jumping"),
            # Teleportation adds the same mass to every state, so equal deltas imply convergence.
            F.expr(
                "coalesce(max(product - value) - min(product - value), 0) AS change"
            ),
        )
        next_prob = F.col("product") + metrics["jumping"] * uniform_prob
        distribution = product_df.select("unknown", next_prob.alias("value"))
        if metrics["change"] <= 10 * TOLERANCE * uniform_prob:
            return distribution
    raise ArithmeticError(f"No steady shares within {MAX_ITERATIONS} steps")


def _with_matrix_vector_product(
    matrix: DataFrame, vectors: DataFrame, vector_expr: str, use_broadcast: bool
) -> DataFrame:
    """Add ``product`` to ``vectors``: ``matrix`` times the vector defined by ``vector_expr``."""
    vector_lookup = Lookup(
        vectors.selectExpr("unknown", f"{vector_expr} AS factor"), use_broadcast
    )
    terms = lookup_join(matrix, vector_lookup, ["unknown"]).selectExpr(
        "equation AS unknown", "coefficient * factor AS product"
    )
    vectors = vectors.withColumn("product", F.lit(0.0))
    return (
        vectors.unionByName(terms, allowMissingColumns=True)
        .groupBy("unknown")
        .agg(
            *[F.sum(name).alias(name) for name in vectors.columns if name != "unknown"]
        )
    )


def solve_fixed_point(
    update_fn: Callable[[np.ndarray], np.ndarray], initial_params: np.ndarray
) -> np.ndarray:
    """Iterate ``update_fn`` until the parameters converge to a fixed point.

    Each update is a Spark job, so Anderson acceleration extrapolates from recent results to reduce
    the number of iterations. An extrapolation that does not reduce the residual is reverted.
    """
    params = initial_params
    results = []
    residuals = []
    for _ in range(MAX_ITERATIONS):
        result = update_fn(params)
        residual = result - params
        if np.all(np.abs(residual) <= TOLERANCE * (1 + np.abs(result))):
            return result
        if len(residuals) > 1 and not np.linalg.norm(residual) < np.linalg.norm(
            residuals[0]
        ):
            params, results, residuals = results[-1], [], []
            continue
        results = [*results[-7:], result]
        residuals = [*residuals[-7:], residual]
        weights = np.linalg.lstsq(np.diff(residuals, axis=0).T, residual, rcond=None)[0]
        params = result - np.diff(results, axis=0).T @ weights
    raise ArithmeticError(f"No fixed point within {MAX_ITERATIONS} sweeps")
