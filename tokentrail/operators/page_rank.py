"""PageRank on weighted edges (`node`, `other`, `weight`), with a guaranteed error bound.

If dangling nodes distribute their score uniformly, PageRank is proportional to the solution of
mass = 1 + damping * (incoming mass). The state holds each node's accumulated mass and the residual
it has yet to propagate. The maximum residual bounds the relative error of every score.
"""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, zeroifnull

from tokentrail.operators.joins import join_aggregate
from tokentrail.session import stage

# Propagation steps per pass; the state is staged after each pass.
STEPS = 8
RESIDUALS = [f"residual_{step}" for step in range(STEPS + 1)]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Return (`node`, `score`) for all `nodes`, with relative error within `tolerance`."""
    state = stage(
        nodes.select("node", lit(0.0).alias("mass"), lit(1.0).alias(RESIDUALS[0]))
    )
    out_weights = edges.groupBy("node").agg(F.sum("weight").alias("outgoing"))
    transition_weight = (damping * col("weight") / col("outgoing")).alias("share")
    # Add a self-loop with a null `share` to carry each node's own state into the next step.
    transitions = stage(
        join_aggregate(edges, out_weights, ["node"])
        .select("node", "other", transition_weight)
        .unionByName(
            state.select("node", col("node").alias("other")), allowMissingColumns=True
        )
    )
    max_residual = 0.0 if state.isEmpty() else 1.0
    while max_residual > tolerance / 2:
        state, max_residual = _update_state(
            _propagate_residuals(state, transitions), damping
        )
    total_mass = state.agg(F.sum("mass")).scalar()
    return state.select("node", (col("mass") / total_mass).alias("score"))


def _propagate_residuals(state: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add a residual column for each step of a pass. All steps reuse one shuffle of the edges."""
    for step in range(STEPS):
        state_cols = ["mass", *RESIDUALS[: step + 1]]
        state_aggs = (
            expr(f"sum({name}) FILTER (WHERE share IS NULL) AS {name}")
            for name in state_cols
        )
        incoming = zeroifnull(F.sum(col(RESIDUALS[step]) * col("share")))
        state = (
            join_aggregate(transitions, state, ["node"])
            .groupBy(col("other").alias("node"))
            .agg(*state_aggs, incoming.alias(RESIDUALS[step + 1]))
        )
    return stage(state)


def _update_state(propagated: DataFrame, damping: float) -> tuple[DataFrame, float]:
    """Return the updated state and its maximum residual after a propagation pass.

    Fixed-point iteration adds each step's residual to the mass with weight 1. Weighting the steps
    to minimize the residual (restarted GMRES) takes far fewer passes, and is used whenever it
    achieves at least the reduction that fixed-point iteration guarantees.
    """
    weighted = _apply_residuals(propagated, _solve_step_weights(propagated))
    norm_before, norm_after, max_residual = weighted.agg(
        F.sum(F.abs("before")), F.sum(F.abs(RESIDUALS[0])), F.max(F.abs(RESIDUALS[0]))
    ).first()
    if norm_after <= norm_before * damping**STEPS:
        return weighted.drop("before"), max_residual
    unweighted = _apply_residuals(propagated, np.ones(STEPS))
    return (
        unweighted.drop("before"),
        unweighted.agg(F.max(F.abs(RESIDUALS[0]))).first()[0],
    )


def _apply_residuals(propagated: DataFrame, weights: np.ndarray) -> DataFrame:
    """Add each step's weighted residual to the mass and return the new state."""

    def combine_residuals(coeffs: np.ndarray) -> Column:
        return sum(col(name) * float(coeff) for name, coeff in zip(RESIDUALS, coeffs))

    residual_coeffs = np.append(1, weights) - np.append(weights, 0)
    return propagated.select(
        "node",
        (col("mass") + combine_residuals(weights)).alias("mass"),
        combine_residuals(residual_coeffs).alias(RESIDUALS[0]),
        col(RESIDUALS[0]).alias("before"),
    )


def _solve_step_weights(propagated: DataFrame) -> np.ndarray:
    """Solve for the least-squares step weights, aggregating the normal equations in Spark."""
    deltas = [f"({RESIDUALS[step]} - {RESIDUALS[step + 1]})" for step in range(STEPS)]
    dot_products = (
        f"sum({delta} * {other})"
        for delta in deltas
        for other in [*deltas, RESIDUALS[-1]]
    )
    augmented = np.array(propagated.selectExpr(*dot_products).first()).reshape(
        STEPS, STEPS + 1
    )
    gram, rhs = augmented[:, :-1], augmented[:, -1]
    scale = np.sqrt(np.where(gram.diagonal() > 0, gram.diagonal(), 1))
    correction = np.linalg.lstsq(
        gram / np.outer(scale, scale), rhs / scale, rcond=1e-13
    )[0]
    return 1 + correction / scale
