"""Community detection in a weighted graph by parallel greedy modularity maximisation.

Every node starts as its own community. In each iteration every community selects the neighbour
with the highest modularity gain (Clauset, Newman and Moore, 2004), and many of these merges are
applied at once. The graph is then contracted, so later iterations are cheaper. Modularity increases
with every iteration, and the algorithm stops when no merge of two communities would increase it.

Modularity is computed per connected component. Computed globally over many components, it would
favour leaving each component unsplit, increasingly so as the graph grows (the resolution limit).
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.operators.components import connected_components
from tollbook.operators.joins import join_lookup
from tollbook.operators.pagerank import symmetrise_edges
from tollbook.operators.ranking import running_total
from tollbook.workspace import stage


def _apply_merges(df: DataFrame, column: str, merges: DataFrame) -> DataFrame:
    joined = df.join(merges.toDF(column, "_host"), column, "left")
    return joined.withColumn(column, F.coalesce("_host", column)).select(df.columns)


def _propose_merges(directed_edges: DataFrame, seed: int) -> DataFrame:
    """Return each community ``a`` whose best merge target ``b`` ranks higher, with the modularity ``gain``.

    Communities are ranked by neighbour count, so all of a hub's neighbours can merge into it at once.
    Ties are broken by a hash that is reseeded each iteration.
    """
    degrees = directed_edges.groupBy("a").agg(
        F.sum("weight").cast("double").alias("degree"), F.count_if(F.expr("a != b"))
    )
    rank = {
        side: F.struct(f"links_{side}", F.xxhash64(side, F.lit(seed)), side)
        for side in "ab"
    }
    candidates = directed_edges.filter("a != b")
    for side in "ab":
        candidates = join_lookup(
            candidates, degrees.toDF(side, f"degree_{side}", f"links_{side}"), [side]
        )
    # Both endpoints use the same tie-breaker, so one of them always proposes the globally best merge.
    min_id = F.least("a", "b")
    max_id = F.greatest("a", "b")
    is_outranked = (rank["a"] < rank["b"]).alias("outranked")
    proposal = F.struct(
        "b", "gain", "total", F.col("degree_a").alias("degree"), is_outranked
    )
    return (
        candidates.withColumn(
            "gain",
            F.col("weight") - F.col("degree_a") * F.col("degree_b") / F.col("total"),
        )
        .filter(F.col("gain") > 0)
        .groupBy("a")
        .agg(
            F.max_by(
                proposal, F.struct("gain", F.xxhash64(min_id, max_id), min_id, max_id)
            ).alias("best")
        )
        .select("a", "best.*")
        .filter("outranked")
    )


def _safe_merges(proposals: DataFrame) -> DataFrame:
    """Select proposals that can be applied together: ``a`` merges into a target ``b`` with no proposal of its own.

    Communities with the same target also merge with each other. They are therefore ordered by gain per
    degree, and each is accepted only if its gain exceeds the cost of merging with all preceding ones.
    """
    gain, degree = F.col("gain"), F.col("degree")
    eligible = proposals.join(proposals.select(F.col("a").alias("b")), "b", "left_anti")
    ranked = running_total(
        eligible.withColumn("turn", F.struct(-gain / degree, "a")),
        ["b"],
        "turn",
        "degree",
        "so_far",
    )
    return ranked.filter(
        gain > degree * (F.col("so_far") - degree) / F.col("total")
    ).select("a", "b")


def find_communities(edges: DataFrame) -> DataFrame:
    """Return the ``component`` and ``community`` of each ``node`` in the edge list ``a``, ``b``, ``weight``.

    Components and communities are identified by one of their member nodes.
    """
    components = stage(connected_components(edges.hint("rebalance", "a")))
    directed_edges = symmetrise_edges(edges).join(
        components.withColumnRenamed("node", "a"), "a"
    )
    component_weights = directed_edges.groupBy("component").agg(
        F.sum("weight").alias("total")
    )
    directed_edges = stage(
        join_lookup(directed_edges, component_weights, ["component"]).drop("component")
    )
    assignments = components.withColumn("community", F.col("node"))
    for seed in count():
        proposals = stage(_propose_merges(directed_edges, seed))
        if proposals.isEmpty():
            return assignments
        merges = stage(_safe_merges(proposals))
        assignments = _apply_merges(assignments, "community", merges)
        relabelled_edges = _apply_merges(
            _apply_merges(directed_edges, "a", merges), "b", merges
        )
        directed_edges = stage(
            relabelled_edges.groupBy("a", "b", "total").agg(
                F.sum("weight").alias("weight")
            )
        )
