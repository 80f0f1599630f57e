"""Weighted PageRank on an undirected graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.operators.joins import join_lookup
from tollbook.workspace import checkpoint, stage

_ITERATIONS_PER_CHECKPOINT = 5


def symmetrise_edges(edges: DataFrame) -> DataFrame:
    """Emit each undirected edge ``a``, ``b`` in both directions, preserving its other columns."""
    return edges.select(
        F.stack(F.lit(2), "a", "b", "b", "a").alias("a", "b"),
        *edges.drop("a", "b").columns
    )


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the total ``weight`` and PageRank ``score`` of each ``node`` in the edge list ``a``, ``b``, ``weight``.

    Scores are initialised uniformly and sum to 1. Contributions to a high-degree node are aggregated
    map-side, and skew join handling splits the join that distributes its score.
    """
    directed_edges = stage(symmetrise_edges(edges))
    nodes = stage(directed_edges.groupBy("a").agg(F.sum("weight").alias("total")))
    uniform_score = 1 / max(nodes.count(), 1)
    transitions = stage(
        directed_edges.join(nodes, "a").select(
            "a", "b", (F.col("weight") / F.col("total")).alias("share")
        )
    )

    new_score = (1 - damping) * uniform_score + damping * F.sum(
        F.col("score") * F.col("share")
    )
    scores = nodes.select("a", F.lit(uniform_score).alias("score"))
    for iteration in range(1, iterations + 1):
        scores = (
            join_lookup(transitions, scores, ["a"])
            .groupBy(F.col("b").alias("a"))
            .agg(new_score.alias("score"))
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.join(scores, "a").toDF("node", "weight", "score")
