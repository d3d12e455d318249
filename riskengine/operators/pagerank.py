"""Weighted PageRank, iterated to convergence.

Teleportation is uniform, so the scores are proportional to the fixed point of "score = 1 + sum of
incoming contributions". Each step is one join and one aggregation. After each pass of several
steps, reduced rank extrapolation combines the last few iterates so that their errors cancel, which
saves about two thirds of the passes.
"""

from itertools import count, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from riskengine.operators.joins import fits_broadcast, join_dimension
from riskengine.sources.scratch import ScratchScope, materialize, materialize_with_count

STEPS_PER_PASS = 8

# A node's scores from the last five steps, most recent first.
_SCORE_COLUMNS = [f"score_{lag}" for lag in range(5)]


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute PageRank over distinct edges (`src`, `dst`, `weight`).

    Returns `node`, `out_weight`, `in_weight` and `score`. Dangling nodes teleport uniformly to any
    node. The scores sum to 1, and the L1 norm of the last step's change is at most `tolerance`.
    """
    with ScratchScope(edges.sparkSession) as scope:
        return scope.keep(_iterate_until_converged(edges, damping, tolerance))


def _iterate_until_converged(
    edges: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    endpoints = edges.selectExpr(
        "stack(2, src, bigint(weight), 0L, dst, 0L, bigint(weight)) AS (node, sent, got)"
    )
    nodes, node_count = materialize_with_count(
        endpoints.groupBy("node").agg(
            F.sum("sent").alias("out_weight"), F.sum("got").alias("in_weight")
        )
    )
    if not node_count:
        return nodes.withColumn("score", F.lit(0.0))
    transitions = materialize(_build_transitions(edges, nodes, damping))
    if fits_broadcast(transitions):
        transitions = F.broadcast(transitions)
    scores, initial_score, latest_score = nodes, F.lit(1.0), F.col(_SCORE_COLUMNS[0])
    for step_count in count(STEPS_PER_PASS, STEPS_PER_PASS):
        scores = scores.select(
            "node", *(initial_score.alias(name) for name in _SCORE_COLUMNS)
        )
        for _ in range(STEPS_PER_PASS):
            scores = _propagate_scores(scores, transitions)
        scores, metrics = _materialize_with_metrics(scores)
        if metrics["change"] <= tolerance * metrics["total"]:
            return nodes.join(
                scores.select("node", (latest_score / metrics["total"]).alias("score")),
                "node",
            )
        # Plain iteration always meets this error bound. Extrapolate only while it holds, to guarantee termination.
        is_within_bound = metrics["change"] <= 2 * node_count * damping**step_count
        initial_score = (
            _extrapolate_scores(np.array(metrics["overlaps"]))
            if is_within_bound
            else latest_score
        )


def _build_transitions(edges: DataFrame, nodes: DataFrame, damping: float) -> DataFrame:
    """Return damped transition probabilities, plus null-probability self-loops that carry score history."""
    out_weights = nodes.select(F.col("node").alias("src"), "out_weight")
    probability = damping * F.col("weight") / F.col("out_weight")
    transitions = join_dimension(edges, out_weights, ["src"], ["dst"]).select(
        "src", "dst", probability.alias("chance")
    )
    self_loops = nodes.selectExpr("node AS src", "node AS dst")
    return transitions.unionByName(self_loops, allowMissingColumns=True)


def _propagate_scores(scores: DataFrame, transitions: DataFrame) -> DataFrame:
    score_expr = f"1 + coalesce(sum({_SCORE_COLUMNS[0]} * chance), 0)"
    history_exprs = [
        f"max(if(chance IS NULL, {name}, NULL))" for name in _SCORE_COLUMNS[:-1]
    ]
    contributions = scores.withColumnRenamed("node", "src").join(transitions, "src")
    return (
        contributions.groupBy("dst")
        .agg(*map(F.expr, [score_expr, *history_exprs]))
        .toDF("node", *_SCORE_COLUMNS)
    )


def _materialize_with_metrics(scores: DataFrame) -> tuple[DataFrame, dict]:
    """Materialize the scores and observe their sum, the last delta's L1 norm and the deltas' Gram matrix."""
    deltas = [F.col(new) - F.col(old) for new, old in pairwise(_SCORE_COLUMNS)]
    observation = Observation()
    gram_matrix = F.array(
        *(F.array(*(F.sum(left * right) for right in deltas)) for left in deltas)
    )
    metrics = {
        "total": F.sum(_SCORE_COLUMNS[0]),
        "change": F.sum(F.abs(deltas[0])),
        "overlaps": gram_matrix,
    }
    materialized_df = materialize(
        scores.observe(observation, *(metrics[name].alias(name) for name in metrics))
    )
    return materialized_df, observation.get


def _extrapolate_scores(gram_matrix: np.ndarray) -> Column:
    """Return a weighted mean of recent scores, with weights that minimise the norm of the combined deltas."""
    norms = np.sqrt(np.diag(gram_matrix))
    regularized_gram = gram_matrix / np.outer(norms, norms) + 1e-12 * np.eye(len(norms))
    weights = np.linalg.solve(regularized_gram, 1 / norms) / norms
    return sum(
        F.col(name) * float(weight)
        for name, weight in zip(_SCORE_COLUMNS, weights / weights.sum())
    )
