"""Weighted PageRank on an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.skew import repeated_join
from grantmill.scratch import discard, materialize

# Materialize scores at this interval to keep query plans small and limit recomputation after executor loss.
_STEPS_PER_PLAN = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, num_iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return `node`, `score` and `degree` after exactly `num_iterations` iterations from uniform scores.

    Isolated nodes distribute their score evenly across all nodes. With no incoming edges, they all have the same
    score, which is tracked as a scalar on the driver to avoid a global aggregation in every iteration.
    """
    num_nodes, num_isolated = nodes.agg(
        F.count("*"), F.count_if(F.col("degree") == 0)
    ).first()
    uniform_score = isolated_score = 1 / max(num_nodes, 1)
    scores = last_materialized = nodes.select(
        "node", F.lit(uniform_score).alias("score"), "total_weight"
    )

    with repeated_join(edges, ["node"]) as join_edges:
        for iteration in range(1, num_iterations + 1):
            isolated_score = uniform_score * (
                1 - damping + damping * num_isolated * isolated_score
            )
            # Edges are symmetric, so a node's total incoming weight equals its total outgoing weight.
            scores = (
                join_edges(scores)
                .groupBy(F.col("neighbour").alias("node"))
                .agg(
                    (
                        isolated_score
                        + damping * F.expr("sum(score * weight / total_weight)")
                    ).alias("score"),
                    F.sum("weight").alias("total_weight"),
                )
            )
            if iteration % _STEPS_PER_PLAN == 0 or iteration == num_iterations:
                scores = materialize(scores)
                discard(last_materialized)
                last_materialized = scores

    scored = nodes.join(scores, "node", "left")
    return scored.select(
        "node", F.coalesce("score", F.lit(isolated_score)).alias("score"), "degree"
    )
