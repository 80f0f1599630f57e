"""Test graph jobs against pure Python reference implementations."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.support import get_data_dir, sort_rows, collect_sorted_rows, select_rows
from tollbook.operators import communities
from tollbook.operators.communities import find_communities
from tollbook.operators.components import connected_components
from tollbook.plans.networks.actors import actor_centrality, actor_communities
from tollbook.plans.spatial.neighbours import violence_clusters


def reference_components(edges) -> set[frozenset]:
    groups = {node: frozenset([node]) for edge in edges for node in edge}
    for a, b in edges:
        if b not in groups[a]:
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return set(groups.values())


def collect_groups(node_labels) -> set[frozenset]:
    groups = defaultdict(list)
    for node, label in node_labels:
        groups[label].append(node)
    assert len(node_labels) == len(dict(node_labels))
    return set(map(frozenset, groups.values()))


def load_edge_weights(folder: str) -> dict[str, Counter]:
    weights = defaultdict(Counter)
    query = "SELECT DISTINCT id, actor_a, actor_b FROM sides WHERE feed = 'historical' AND actor_a <> actor_b"
    for _, a, b in select_rows(query, folder):
        weights[a][b] += 1
        weights[b][a] += 1
    return weights


def modularity(weights: dict[str, Counter], groups: set[frozenset]) -> float:
    degrees = [sum(weights[actor].total() for actor in group) for group in groups]
    internal_weight = sum(
        weights[a][b] for group in groups for a in group for b in group
    )
    return (
        internal_weight / sum(degrees)
        - sum(degree**2 for degree in degrees) / sum(degrees) ** 2
    )


def greedy_merge_modularity(
    weights: dict[str, Counter], groups: set[frozenset]
) -> float:
    """Return the modularity after greedily merging the best pair of groups until no merge improves it."""
    candidates = [
        groups - {a, b} | {a | b} for a, b in combinations(sorted(groups, key=min), 2)
    ]
    best = max(
        [groups, *candidates], key=lambda candidate: modularity(weights, candidate)
    )
    return (
        modularity(weights, groups)
        if best is groups
        else greedy_merge_modularity(weights, best)
    )


def test_connected_components_match_reference_with_small_chunks(spark):
    rng = random.Random(0)
    edges = [(n, n + 1) for n in range(600)] + [(-1, -n) for n in range(1, 300)]
    edges += [
        (rng.randrange(1000, 1500), rng.randrange(1000, 1500)) for _ in range(300)
    ]
    rng.shuffle(edges)
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), chunk_edges=100
    )
    assert collect_groups(result_df.collect()) == reference_components(edges)


def test_violence_clusters_match_brute_force_components(spark, awkward_folder):
    for folder in (awkward_folder, get_data_dir("sf0.001")):
        query = "SELECT id, cell_row, cell_col, day, deaths FROM history WHERE located AND day IS NOT NULL"
        events = select_rows(query, folder)
        edges = [
            (a, b)
            for a in events
            for b in events
            if abs(a[1] - b[1]) <= 1
            and abs(a[2] - b[2]) in (0, 1, 719)
            and abs((a[3] - b[3]).days) <= 3
        ]
        expected = []
        for cluster in reference_components(edges):
            ids, rows, cols, days, deaths = zip(*cluster)
            expected.append(
                (
                    min(ids),
                    len(ids),
                    sum(deaths),
                    len(set(zip(rows, cols))),
                    min(days),
                    max(days),
                )
            )
        assert collect_sorted_rows(violence_clusters(spark, folder)) == sort_rows(
            expected
        )


def test_actor_centrality_matches_reference_pagerank(spark, awkward_folder):
    for folder in (awkward_folder, get_data_dir("sf0.01")):
        weights = load_edge_weights(folder)
        scores = dict.fromkeys(weights, 1 / len(weights))
        for _ in range(20):
            scores = {
                actor: 0.15 / len(weights)
                + 0.85
                * sum(scores[b] * w / weights[b].total() for b, w in edges.items())
                for actor, edges in weights.items()
            }
        actual = actor_centrality(spark, folder).collect()
        assert {row.actor: row.score for row in actual} == pytest.approx(
            scores, rel=1e-12
        )
        assert {row.actor: row.events for row in actual} == {
            actor: w.total() for actor, w in weights.items()
        }


def test_find_communities_detects_ring_of_cliques_despite_high_weight_component(spark):
    cliques = [range(start, start + 6) for start in range(0, 36, 6)]
    edges = [(a, b, 3) for clique in cliques for a, b in combinations(clique, 2)]
    edges += [(clique[-1], (clique[-1] + 1) % 36, 1) for clique in cliques]
    result_df = find_communities(
        spark.createDataFrame([*edges, (-1, -2, 10**6)], "a long, b long, weight long")
    )
    assert collect_groups(collect_sorted_rows(result_df, "node", "community")) == set(
        map(frozenset, [*cliques, (-1, -2)])
    )


def test_find_communities_converges_in_few_passes_on_hub_graph(spark, monkeypatch):
    passes = []
    safe_merges = communities._safe_merges
    monkeypatch.setattr(
        communities,
        "_safe_merges",
        lambda *args: passes.append(1) or safe_merges(*args),
    )
    spokes = range(400)
    edges = [(-1, a, 3) for a in spokes] + [
        (a, (a + step) % 400, 1) for a in spokes for step in (1, 7)
    ]
    assert (
        find_communities(
            spark.createDataFrame(edges, "a long, b long, weight long")
        ).count()
        == 401
    )
    assert len(passes) < 20


@pytest.mark.parametrize("scale", ["sf0.01", "awkward"])
def test_actor_communities_reach_local_modularity_optimum_per_component(
    spark, awkward_folder, scale
):
    folder = awkward_folder if scale == "awkward" else get_data_dir(scale)
    weights = load_edge_weights(folder)
    by_actor = {row.actor: row for row in actor_communities(spark, folder).collect()}
    components = collect_groups(
        [(actor, row.system) for actor, row in by_actor.items()]
    )
    assert components == reference_components(
        [(a, b) for a in weights for b in weights[a]]
    )

    for actor, row in by_actor.items():
        internal_weight = sum(
            w
            for other, w in weights[actor].items()
            if by_actor[other].community == row.community
        )
        assert row.inside_share == pytest.approx(
            internal_weight / weights[actor].total()
        )
    for component in components:
        groups = collect_groups(
            [(actor, by_actor[actor].community) for actor in component]
        )
        actual_modularity = modularity(weights, groups)
        assert greedy_merge_modularity(weights, groups) == pytest.approx(
            actual_modularity
        )
        assert (
            actual_modularity
            >= greedy_merge_modularity(
                weights, {frozenset([actor]) for actor in component}
            )
            - 0.05
        )
