"""A graph of armed actors, with an edge between actors on opposing sides of an event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.events import actor_name, or_zero
from tollbook.operators.communities import find_communities
from tollbook.operators.components import connected_components
from tollbook.operators.joins import join_lookup
from tollbook.operators.pagerank import symmetrise_edges, pagerank
from tollbook.operators.versions import deduplicate_events
from tollbook.sources import tables
from tollbook.workspace import stage


def pair_actors(events: DataFrame) -> DataFrame:
    """Return actor pairs ``a`` <= ``b`` with their row count as ``weight``; an unopposed actor gets a self-loop."""
    side_counts = events.groupBy("side_a", "side_b").count()
    actors = side_counts.withColumns(
        {side: actor_name(side) for side in ("side_a", "side_b")}
    )
    pairs = actors.groupBy(
        F.least("side_a", "side_b").alias("a"),
        F.greatest("side_a", "side_b").alias("b"),
    )
    # Materialise before filtering; otherwise predicate pushdown would normalise the names on every event row.
    return stage(pairs.agg(F.sum("count").alias("weight"))).filter(
        F.col("a").isNotNull()
    )


def build_opponent_edges(historical: DataFrame) -> DataFrame:
    """Return edges between distinct actors, with the number of events between them as ``weight``."""
    return pair_actors(deduplicate_events(historical, "side_a", "side_b")).filter(
        "a != b"
    )


def group_into_networks(events: DataFrame) -> DataFrame:
    """Assign each actor a ``network``: its connected component, labelled with the member name that sorts first."""
    pairs = pair_actors(events)
    opponent_counts = (
        symmetrise_edges(pairs)
        .groupBy("a")
        .agg(F.count_if(F.expr("a != b")).alias("opponents"))
    )
    members = connected_components(pairs.hint("rebalance", "a"))
    networks = members.groupBy("component").agg(
        F.min("node").alias("network"), F.count("*").alias("network_size")
    )
    actors = members.join(opponent_counts.withColumnRenamed("a", "node"), "node")
    return join_lookup(actors, networks, ["component"]).select(
        F.col("node").alias("actor"), "network", "network_size", "opponents"
    )


def score_centrality(historical: DataFrame) -> DataFrame:
    """Return the ``events`` count and event-weighted PageRank ``score`` of each actor with an opponent."""
    return pagerank(build_opponent_edges(historical)).toDF("actor", "events", "score")


def _relabel_by_most_active(actors: DataFrame, group_column: str) -> DataFrame:
    """Relabel each group in ``group_column`` with the member that has the most events, and add the group size."""
    groups = actors.groupBy(group_column).agg(
        F.min_by("actor", F.struct(-F.col("events"), "actor")).alias("busiest"),
        F.count("*").alias(f"{group_column}_size"),
    )
    return (
        join_lookup(actors, groups, [group_column])
        .withColumn(group_column, F.col("busiest"))
        .drop("busiest")
    )


def group_into_communities(historical: DataFrame) -> DataFrame:
    """Assign each actor with an opponent to a conflict ``system`` and a ``community`` within that system.

    ``inside_share`` is the fraction of the actor's ``events`` whose opponent is in the same community.
    """
    edges = build_opponent_edges(historical)
    members = stage(find_communities(edges))
    internal_weight = F.when(
        F.col("community") == F.col("community_b"), F.col("weight")
    )
    labelled_edges = join_lookup(
        symmetrise_edges(edges),
        members.select("node", "community").toDF("b", "community_b"),
        ["b"],
    )
    actors = stage(
        join_lookup(labelled_edges, members.toDF("a", "system", "community"), ["a"])
        .groupBy(F.col("a").alias("actor"), "system", "community")
        .agg(
            F.sum("weight").alias("events"),
            (or_zero(F.sum(internal_weight)) / F.sum("weight")).alias("inside_share"),
        )
    )
    return _relabel_by_most_active(
        _relabel_by_most_active(actors, "community"), "system"
    ).select(
        "actor",
        "system",
        "system_size",
        "community",
        "community_size",
        "events",
        "inside_share",
    )


def actor_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conflict system of each armed actor across both feeds."""
    return group_into_networks(tables.events(spark, data_dir))


def actor_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each armed actor's centrality in the historical conflict graph."""
    return score_centrality(tables.historical(spark, data_dir))


def actor_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of actors within each conflict system that mostly fight one another."""
    return group_into_communities(tables.historical(spark, data_dir))
