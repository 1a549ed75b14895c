"""Connected components and PageRank, implemented as iterative joins and aggregations.

Each pass is materialized to shared storage to truncate lineage, so query plans stay small and
losing an executor only requires recomputing one pass.
"""

import math
from itertools import combinations_with_replacement
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import salted_lookup
from starloom.operators.rows import filter_not_null, union_all
from starloom.workspace import materialize

# Nodes with more edges than this are hubs, which are too large for a single task.
HUB_EDGES = 1_000_000

_STEPS_PER_PASS = 10
_RESIDUAL_COLUMNS = ["rest", *(f"rest_{step + 1}" for step in range(_STEPS_PER_PASS))]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(a, b)`` with its ``component``.

    A component is identified by its minimum node, which is omitted from the output. The loop
    alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even long chains converge in a few passes and adjacency lists
    are never collected.
    """
    links = edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS other"
    )
    links = materialize(links.distinct(), "components")
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links), links), "components")
    return links.withColumnRenamed("other", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum node in its neighborhood."""
    min_neighbors = edges.groupBy(F.col("node").alias("other")).agg(
        F.min("other").alias("lowest")
    )
    joined = salted_lookup(edges, min_neighbors, ["other"], salt_by=["node"])
    return joined.selectExpr("node", "coalesce(lowest, other) AS other").distinct()


def _small_star(edges: DataFrame, keys_like: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the minimum node among them."""
    min_neighbors = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    joined = salted_lookup(
        edges, min_neighbors, ["node"], "inner", keys_like=keys_like, salt_by=["other"]
    )
    return joined.selectExpr(
        "IF(other = lowest, node, other) AS node", "lowest AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, other, false) AS (node, points_down)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.expr("any(points_down) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-7
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``: its stationary probability in a random walk.

    ``edges`` has one row per ``source`` and ``target``, with a ``weight``. With probability
    ``damping`` the walk follows an edge, chosen by weight. Otherwise, and at dangling nodes, it
    teleports to a random node. Both inputs are read multiple times.

    Scores are proportional to the visit counts of walks that start once at every node and stop at
    their first teleport. The loop tracks the accumulated visits and the residual (``rest``) still
    to be propagated. Once no residual exceeds ``tolerance``, the relative error of each node's
    visit count is at most ``tolerance``. Self-loops would slow convergence, so their contribution
    is computed in closed form.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, not {damping}.")
    if not (node_count := nodes.count()):
        return nodes.withColumn("score", F.lit(0.0))

    # A walk that reaches a node visits it ``total / scale`` times before leaving or teleporting.
    self_loop_weight = "sum(IF(source = target, weight, 0))"
    totals = edges.groupBy("source").agg(
        F.sum("weight").alias("total"),
        F.expr(f"sum(weight) - {damping}D * {self_loop_weight} AS scale"),
    )
    totals = materialize(totals, "totals")
    non_loop_edges = edges.filter("source != target")
    transitions = salted_lookup(
        non_loop_edges, totals, ["source"], "inner", salt_by=["target"]
    ).selectExpr("source AS node", "target", f"{damping}D * weight / scale AS share")
    # Filter nulls up front. Otherwise Spark infers this filter from the joins for only some uses
    # of a step, which prevents shuffle reuse.
    transitions = filter_not_null(materialize(transitions, "flows"), "node", "target")

    has_hubs = (
        not transitions.groupBy("node")
        .count()
        .filter(F.col("count") > HUB_EDGES)
        .isEmpty()
    )

    # Each step multiplies the total residual by at most ``damping``, which bounds the step count.
    max_steps = math.log(tolerance / node_count, damping) if damping else 1
    state = nodes.selectExpr("node", "0D AS visits", "1D AS rest")
    total_steps = 0
    pass_steps = _STEPS_PER_PASS
    prev_residual = 1.0
    while total_steps < max_steps + 2 * _STEPS_PER_PASS:
        residual_cols = _RESIDUAL_COLUMNS[: pass_steps + 1]
        steps = materialize(
            _propagate_residuals(state, transitions, residual_cols, has_hubs), "walks"
        )
        state, max_residual = _extrapolate(steps, residual_cols)
        if max_residual <= tolerance:
            break
        total_steps += pass_steps
        pass_steps = _next_pass_steps(
            max_residual, (max_residual / prev_residual) ** (1 / pass_steps), tolerance
        )
        prev_residual = max_residual
    else:
        raise ArithmeticError(
            "The ranks do not converge. Are all weights positive and finite?"
        )

    self_loop_factors = totals.filter("total != scale").selectExpr(
        "source AS node", "total / scale AS stay"
    )
    visits = F.expr("visits * coalesce(stay, 1D)")
    state = state.join(self_loop_factors, "node", "left").withColumn("visits", visits)
    score = F.col("visits") / state.agg(F.sum("visits")).scalar()
    return state.select("node", score.alias("score"))


def _next_pass_steps(residual: float, decay_factor: float, tolerance: float) -> int:
    """Return the estimated number of steps to convergence plus one, capped at a full pass."""
    step_counts = (
        n + 1
        for n in range(1, _STEPS_PER_PASS)
        if residual * decay_factor**n <= tolerance
    )
    return next(step_counts, _STEPS_PER_PASS)


def _propagate_residuals(
    state: DataFrame, transitions: DataFrame, residual_cols: list[str], has_hubs: bool
) -> DataFrame:
    """Run one pass, adding a column with each node's residual after each step.

    The edges are shuffled once, and each join reuses the previous step's partitioning. Only graphs
    with hubs need a second shuffle per step, to salt the hubs' edges. Each step shuffles only its
    own residuals, and Spark reuses those shuffles to combine the columns into one row per node.
    """
    # The union needs no extra shuffle when all its inputs are partitioned by node.
    steps = [state.repartition("node")]
    residuals = state.select("node", "rest")
    for name in residual_cols[1:]:
        if has_hubs:
            contributions = salted_lookup(
                transitions, residuals, ["node"], "inner", salt_by=["target"]
            )
        else:
            contributions = transitions.join(residuals, "node")
        residuals = contributions.groupBy(F.col("target").alias("node")).agg(
            F.expr("coalesce(sum(rest * share), 0D) AS rest")
        )
        steps.append(residuals.withColumnRenamed("rest", name))
    agg_exprs = (F.sum(name).alias(name) for name in ("visits", *residual_cols))
    zero_filled = {name: F.coalesce(name, F.lit(0.0)) for name in residual_cols[1:]}
    return union_all(steps).groupBy("node").agg(*agg_exprs).withColumns(zero_filled)


def _extrapolate(steps: DataFrame, residual_cols: list[str]) -> tuple[DataFrame, float]:
    """Combine a pass's steps to minimize the residual; return the new state and maximum residual.

    Uses reduced rank extrapolation, which speeds up convergence when clusters of nodes trap the
    walk and residuals decay slowly. Falls back to the last step if its residual is smaller.
    """
    candidate_weights = [
        np.eye(len(residual_cols))[-1],
        _least_squares_weights(steps, residual_cols),
    ]

    def weighted_sum(weights: np.ndarray) -> Column:
        return F.expr(
            " + ".join(
                f"{w}D * {name}" for w, name in zip(weights, residual_cols, strict=True)
            )
        )

    abs_residuals = (F.abs(weighted_sum(weights)) for weights in candidate_weights)
    norms = steps.select(
        *(F.struct(F.sum(residual), F.max(residual)) for residual in abs_residuals)
    ).first()
    (_, max_residual), best_weights = min(
        zip(norms, candidate_weights, strict=True), key=itemgetter(0)
    )
    visits = F.col("visits") + weighted_sum(1 - best_weights.cumsum())
    return (
        steps.select(
            "node", visits.alias("visits"), weighted_sum(best_weights).alias("rest")
        ),
        max_residual,
    )


def _least_squares_weights(steps: DataFrame, residual_cols: list[str]) -> np.ndarray:
    """Solve for the weights, summing to 1, that minimize the L2 norm of the combined residual."""
    dot_products = (
        f"sum({a} * {b})" for a, b in combinations_with_replacement(residual_cols, 2)
    )
    gram = np.zeros((len(residual_cols), len(residual_cols)))
    gram[np.triu_indices_from(gram)] = steps.selectExpr(*dot_products).first()
    gram += np.triu(gram, 1).T

    # Successive residuals are nearly collinear, so scale the system and add a small ridge term.
    norms = np.sqrt(gram.diagonal()).clip(1e-100)
    scaled = gram / np.outer(norms, norms) + 1e-13 * np.eye(len(residual_cols))
    weights = np.linalg.solve(scaled, 1 / norms) / norms
    return weights / weights.sum()
