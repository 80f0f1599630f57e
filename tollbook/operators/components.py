"""Connected components by repeated star contraction.

Each task contracts the edges in its partition to star graphs, in chunks of bounded size. A node
that belongs to several stars links their centres, and those edges form the next, much smaller graph.
Centres are chosen by hash, so even a long chain needs only a logarithmic number of passes, and a
high-degree node needs no dedicated task. Partitioning the edges by locality saves passes but is not required.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tollbook.operators.joins import join_lookup
from tollbook.schema import build_schema
from tollbook.workspace import checkpoint, stage

CHUNK_EDGES = 2_000_000


def label_components(src: np.ndarray, dst: np.ndarray, size: int) -> np.ndarray:
    """Label each node from 0 to ``size - 1`` with the smallest node in its connected component."""
    parents = np.arange(size)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        src, dst = parents[src], parents[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return parents


def _build_star_edges(edges: pa.Table) -> pa.RecordBatch:
    endpoints = pa.concat_arrays(
        [*edges["a"].chunks, *edges["b"].chunks]
    ).dictionary_encode()
    indices = endpoints.indices.to_numpy()
    ranks = np.empty(len(endpoints.dictionary), dtype=np.int64)
    ranks[indices] = np.concatenate(
        [edges["rank_a"].to_numpy(), edges["rank_b"].to_numpy()]
    )
    rank_order = np.argsort(ranks)
    src, dst = np.split(np.argsort(rank_order)[indices], 2)
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "centre": nodes.take(label_components(src, dst, len(nodes)))}
    )


def _contract_to_stars(
    batches: Iterator[pa.RecordBatch], chunk_edges: int
) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        for start in range(0, batch.num_rows, chunk_edges):
            chunk.append(batch.slice(start, chunk_edges))
            num_edges += chunk[-1].num_rows
            if num_edges >= chunk_edges:
                yield _build_star_edges(pa.Table.from_batches(chunk))
                chunk, num_edges = [], 0
    if chunk:
        yield _build_star_edges(pa.Table.from_batches(chunk))


def connected_components(edges: DataFrame, chunk_edges: int = CHUNK_EDGES) -> DataFrame:
    """Return each ``node`` of the undirected edges ``a``, ``b`` with its ``component``, identified by a member node."""
    node_type = edges.schema["a"].dataType
    ranked_edges = edges.select(
        "a", "b", F.xxhash64("a").alias("rank_a"), F.xxhash64("b").alias("rank_b")
    )
    # Materialise the result, because a retried task may produce different chunk boundaries.
    star_edges = stage(
        ranked_edges.mapInArrow(
            partial(_contract_to_stars, chunk_edges=chunk_edges),
            build_schema(node=node_type, centre=node_type),
        )
    )
    nodes = star_edges.groupBy("node").agg(
        F.min(F.struct(F.xxhash64("centre"), "centre"))["centre"].alias("component"),
        F.count("*").alias("stars"),
    )
    contracted_edges = checkpoint(
        join_lookup(star_edges, nodes.filter(F.col("stars") > 1), ["node"])
        .filter(F.col("component") != F.col("centre"))
        .select(F.col("component").alias("a"), F.col("centre").alias("b"))
        .hint("rebalance", "a")
    )
    if contracted_edges.isEmpty():
        return nodes.drop("stars")
    component_mapping = connected_components(contracted_edges, chunk_edges).toDF(
        "component", "merged"
    )
    return join_lookup(nodes, component_mapping, ["component"], "left").select(
        "node", F.coalesce("merged", "component").alias("component")
    )
