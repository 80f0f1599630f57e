"""Cluster similar items from candidate buckets into connected components, without comparing all pairs in a bucket.

Items that are already connected need no comparison. Members of large buckets are therefore first compared
with just two others each, repeating for as long as this prunes enough pairs. That merges a large cluster of
near duplicates in linear time. A final pass compares the remaining pairs: those with a member outside the
bucket's largest component. The components are identical to those of an all-pairs comparison.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.operators.components import CHUNK_EDGES, connected_components
from tollbook.operators.joins import join_lookup, broadcast_if_small
from tollbook.workspace import release_shuffle_files, stage

SMALL_OUTSIDER_COUNT = 4
MEMBERS_PER_SLICE = 256

CandidateFilter = Callable[[Column, Column], Column]


def compute_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of each ``node`` in the staged edges ``a``, ``b``, using about half a chunk per task."""
    return stage(
        connected_components(edges.repartition(2 * edges.count() // CHUNK_EDGES + 1))
    )


def filter_paired_nodes(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Semi-join ``nodes`` to the staged pairs ``a``, ``b`` to avoid shuffling unreferenced rows."""
    return nodes.join(
        broadcast_if_small(pairs.select(F.explode(F.array("a", "b")).alias("node"))),
        "node",
        "left_semi",
    )


def with_both(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join ``nodes`` to both sides of the pairs ``a``, ``b``, as the structs ``left`` and ``right``."""
    for key, side in (("a", "left"), ("b", "right")):
        pairs = join_lookup(
            pairs,
            nodes.select(F.col("node").alias(key), F.struct("*").alias(side)),
            [key],
        )
    return pairs


def _find_unresolved_buckets(members: DataFrame, seed: int) -> DataFrame:
    """Return the buckets that span multiple components.

    ``main`` is the largest component, ``leader`` its representative node, and ``rival`` the representative of a
    pseudo-randomly chosen component.
    """
    components = members.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.min("rank").alias("rank"),
        F.min_by("node", "rank").alias("node"),
    )
    largest_component = F.min(F.struct(-F.col("size"), "rank", "node", "component"))
    buckets = components.groupBy("bucket").agg(
        F.sum("size").alias("size"),
        (F.sum("size") - F.max("size")).alias("outsiders"),
        largest_component["component"].alias("main"),
        largest_component["node"].alias("leader"),
        F.min_by("node", F.xxhash64("component", F.lit(seed))).alias("rival"),
    )
    return buckets.filter(F.col("outsiders") > 0)


def _generate_probe_pairs(
    members: DataFrame, buckets: DataFrame, seed: int
) -> DataFrame:
    """Pair each node outside a main component with the ``leader`` and ``rival`` of one of its buckets.

    The first round uses the node's largest bucket; later rounds choose one pseudo-randomly.
    """
    non_main_members = (
        members.select("bucket", "node", "component")
        .join(buckets, "bucket")
        .filter("component != main")
    )
    selected_bucket = F.max(
        F.struct(
            F.xxhash64("bucket", "node", F.lit(seed)) if seed else "size",
            "leader",
            "rival",
        )
    )
    probe_targets = non_main_members.groupBy("node").agg(
        F.array(selected_bucket["leader"], selected_bucket["rival"]).alias("partners")
    )
    return probe_targets.select(
        F.col("node").alias("a"), F.explode(F.array_distinct("partners")).alias("b")
    ).filter("a != b")


def _generate_remaining_pairs(
    members: DataFrame, buckets: DataFrame, candidate_filter: CandidateFilter
) -> DataFrame:
    """Return each bucket's cross-component pairs that pass ``candidate_filter``. Large buckets are salted to limit skew."""
    n_slices = F.ceil(F.col("size") / MEMBERS_PER_SLICE)
    member = F.struct(
        *members.drop("bucket", "rank").columns,
        (F.col("component") == F.col("main")).alias("is_main")
    )
    unresolved = members.join(buckets, "bucket")
    replicated = unresolved.filter("component != main").select(
        "bucket",
        F.explode(F.sequence(F.lit(0), n_slices - 1)).alias("slice"),
        member.alias("left"),
    )
    salted = unresolved.select(
        "bucket",
        F.pmod(F.xxhash64("node"), n_slices).alias("slice"),
        member.alias("right"),
    )
    left, right = F.col("left"), F.col("right")
    is_new_pair = (left["component"] != right["component"]) & (
        right["is_main"] | (left["node"] < right["node"])
    )
    return (
        replicated.join(salted, ["bucket", "slice"])
        .filter(is_new_pair & candidate_filter(left, right))
        .select(
            F.least("left.node", "right.node").alias("a"),
            F.greatest("left.node", "right.node").alias("b"),
        )
        .distinct()
    )


def cluster_nodes(
    postings: DataFrame,
    candidate_filter: CandidateFilter,
    verify_pairs: Callable[[DataFrame], DataFrame],
    features: DataFrame | None = None,
) -> DataFrame:
    """Return each linked ``node`` with its ``component``. Nodes link if they share a bucket and pass ``verify_pairs``.

    ``postings`` contains ``bucket``, ``node``, a ``rank`` (lower for more representative members of the bucket)
    and any small columns needed by ``candidate_filter``. That filter is a cheap predicate on two postings, which
    every true match must pass in at least one bucket. ``verify_pairs`` filters a staged DataFrame of pairs
    ``a``, ``b``. ``features`` has one row per ``node`` with extra columns for ``candidate_filter``, and is
    joined only in the final pass.
    """
    postings = stage(postings)
    members = postings.withColumn("component", F.col("node"))
    edge_dfs = []
    prev_n_pending = math.inf

    def update_components(pairs: DataFrame) -> DataFrame:
        edge_dfs.append(stage(verify_pairs(stage(pairs)).select("a", "b")))
        release_shuffle_files(pairs.sparkSession)
        return compute_components(reduce(DataFrame.unionByName, edge_dfs))

    for seed in count():
        buckets = stage(_find_unresolved_buckets(members, seed))
        large_buckets = buckets.filter(F.col("outsiders") > SMALL_OUTSIDER_COUNT)
        n_pending = large_buckets.agg(
            F.sum(F.col("outsiders").cast("double") * F.col("size"))
        ).first()[0]
        if (
            not n_pending
            or n_pending > prev_n_pending / 2
            or (edge_dfs and n_pending <= postings.count())
        ):
            enriched_members = (
                members if features is None else members.join(features, "node")
            )
            return update_components(
                _generate_remaining_pairs(enriched_members, buckets, candidate_filter)
            )
        components = update_components(
            _generate_probe_pairs(members, large_buckets, seed)
        )
        prev_n_pending = n_pending
        members = postings.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )
