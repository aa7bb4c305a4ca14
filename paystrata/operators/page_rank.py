"""Weighted PageRank with a guaranteed relative error bound for every node.

The scores are proportional to the solution of ``visits = 1 + damping * inflow(visits)``, in which
dangling nodes need no special handling. An estimate leaves a *residual* at each node, stored in the
``gap`` columns. Adding the residual to the estimate cancels it, but propagates a smaller one along
the node's outgoing edges; repeating this is standard power iteration. Here the residuals of several
steps are added at once, with least-squares weights that minimize the remaining residual (reduced
rank extrapolation), which halves the number of steps.

An estimate is the exact solution of the equation with ``1 - residual`` in place of 1. The solution
increases monotonically with each of these constants, so once they are all within the tolerance of
each other, every score is within the tolerance of its limit.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from paystrata.workspace import materialize

_STEPS_PER_PASS = 8
_RESIDUAL_COLUMNS = [f"gap{step}" for step in range(_STEPS_PER_PASS + 1)]


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Return the ``score`` of each ``node``: its stationary probability under a random walk.

    With probability ``damping`` the walk follows an edge (``source``, ``target``) in proportion
    to its ``weight``. Otherwise, and always from a dangling node, it teleports to a random node.
    """
    if not 0 <= damping < 1 or tolerance <= 0:
        raise ValueError("damping must be in [0, 1) and tolerance above 0")
    transitions = materialize(_build_transitions(nodes, edges, damping))
    estimate = nodes.select("node", lit(0.0).alias("visits"), lit(1.0).alias("gap0"))
    extrapolate, prev_norm = True, float("inf")
    while True:
        residuals = materialize(_propagate_residuals(estimate, transitions))
        weights = (
            _least_squares_weights(residuals)
            if extrapolate
            else [1.0] * _STEPS_PER_PASS
        )
        estimate = _apply_residuals(residuals, weights)
        min_residual, max_residual, residual_norm, total_visits = estimate.agg(
            F.min("gap0"), F.max("gap0"), F.sum(F.abs("gap0")), F.sum("visits")
        ).first()
        if total_visits is None or 1 - min_residual < (1 - max_residual) * (
            1 + tolerance
        ):
            return estimate.select(
                "node", (col("visits") / lit(total_visits)).alias("score")
            )
        # Extrapolation can stall on unusual graphs; fall back to power iteration, which cannot.
        extrapolate = extrapolate and residual_norm < prev_norm * damping ** (
            _STEPS_PER_PASS / 2
        )
        prev_norm = residual_norm


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Return each edge's damped probability, ``share``, and self-loops that ``keep`` node state."""
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("leaving"))
    share = (damping * col("weight") / col("leaving")).alias("share")
    transitions = edges.join(out_weights, "source").select(
        col("source").alias("node"), "target", share
    )
    self_loops = nodes.select(
        "node", col("node").alias("target"), lit(1.0).alias("keep")
    )
    return transitions.unionByName(self_loops, allowMissingColumns=True).fillna(
        0.0, ["share", "keep"]
    )


def _propagate_residuals(estimate: DataFrame, transitions: DataFrame) -> DataFrame:
    """Add ``gap1``, ``gap2`` and so on by repeatedly propagating the residual along the edges."""
    aggs = [expr("sum(keep * visits) AS visits")]
    for current_col, next_col in zip(_RESIDUAL_COLUMNS, _RESIDUAL_COLUMNS[1:]):
        aggs.append(expr(f"sum(keep * {current_col}) AS {current_col}"))
        estimate = (
            transitions.join(estimate.hint("shuffle_hash"), "node")
            .groupBy(col("target").alias("node"))
            .agg(*aggs, expr(f"sum(share * {current_col}) AS {next_col}"))
        )
    return estimate


def _least_squares_weights(residuals: DataFrame) -> list[float]:
    """Return the per-step weights that minimize the sum of squares of the remaining residual."""
    deltas = [
        f"({current_col} - {next_col})"
        for current_col, next_col in zip(_RESIDUAL_COLUMNS, _RESIDUAL_COLUMNS[1:])
    ]
    dot_products = [
        f"sum({left} * {right})"
        for left in deltas
        for right in [*deltas, _RESIDUAL_COLUMNS[-1]]
    ]
    sums = [value or 0.0 for value in residuals.selectExpr(*dot_products).first()]
    equations = np.reshape(sums, (len(deltas), -1))
    corrections = np.linalg.lstsq(equations[:, :-1], equations[:, -1], rcond=None)[0]
    return (1 + corrections).tolist()


def _apply_residuals(residuals: DataFrame, weights: list[float]) -> DataFrame:
    """Add the weighted residuals to the estimate and compute the remaining residual."""
    applied = sum(
        weight * col(name) for weight, name in zip(weights, _RESIDUAL_COLUMNS)
    )
    propagated = sum(
        weight * col(name) for weight, name in zip(weights, _RESIDUAL_COLUMNS[1:])
    )
    visits = col("visits") + applied
    residual = col("gap0") - applied + propagated
    return residuals.select("node", visits.alias("visits"), residual.alias("gap0"))
