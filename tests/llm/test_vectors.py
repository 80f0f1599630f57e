"""Tests for near-duplicate vector detection against exact pairwise cosine similarity."""

import numpy as np
import pytest

from tests.llm.samples import reference_components
from tests.support import collect_sorted_rows
from tollbook.llm.vectors import (
    estimate_cosines,
    near_duplicate_vectors,
    quantise,
    rotation,
    standard_errors,
)

SCHEMA = "vec_id long, embedding array<float>, label int, node string, kept string"


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("cosine", [0.3, 0.98])
def test_cosine_estimates_are_unbiased_and_within_error_bounds(cosine):
    rng = np.random.default_rng(0)
    first = l2_normalise(rng.normal(size=(1500, 320)))
    noise = rng.normal(size=(1500, 320))
    orthogonal = l2_normalise(
        noise - (noise * first).sum(axis=1, keepdims=True) * first
    )
    second = cosine * first + np.sqrt(1 - cosine**2) * orthogonal
    rotation_matrix = rotation(320, 320)
    codes, factors = quantise(first @ rotation_matrix)
    estimates = estimate_cosines(codes, factors, second @ rotation_matrix).diagonal()
    z_scores = (estimates - cosine) / standard_errors(factors, cosine, 320)
    assert (
        abs(z_scores.mean()) < 0.1
        and 0.9 < z_scores.std() < 1.1
        and abs(z_scores).max() < 5
    )


@pytest.mark.parametrize("tile_rows", [512, 30])
def test_neighbour_counts_and_components_match_brute_force(spark, tile_rows):
    rng = np.random.default_rng(1)
    centres = l2_normalise(rng.normal(size=(60, 64)))[
        np.concatenate([np.zeros(150, int), rng.integers(60, size=300)])
    ]
    vectors = centres + rng.normal(size=centres.shape) * rng.choice(
        [0, 0.01, 0.017, 0.03], (450, 1)
    )
    vectors, labels = (vectors * rng.choice([1, 2, 30], (450, 1))).astype(
        np.float32
    ), rng.integers(2, size=450)
    adjacency = (
        l2_normalise(vectors.astype(float)) @ l2_normalise(vectors.astype(float)).T
        >= 0.98
    ) & (labels[:, None] == labels)
    component_ids = reference_components(range(450), np.argwhere(adjacency).tolist())
    rows = [(i, vectors[i].tolist(), int(labels[i]), "x", "y") for i in range(450)]
    actual = near_duplicate_vectors(
        spark.createDataFrame(rows, SCHEMA), tile_rows=tile_rows
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (i, adjacency[i].sum() - 1, component_ids[i], component_ids[i] == i)
        for i in range(450)
    ]


def test_invalid_vectors_have_no_matches_and_duplicate_rows_count_once(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [(i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)] + [
        (12, [1.0, 1.0], None),
        (13, [1.0, 1.0], None),
    ]
    rows += [(14, [1.0, 1.0, 0.0], 1), (15, [1.0], 1), (None, [1.0, 1.0], 1)]
    rows += [(20, [3e38, 3e38], 1), (21, [1.0, 1.01], 1), (21, [1.0, 1.01], 1)]
    result_df = near_duplicate_vectors(
        spark.createDataFrame([(*row, None, None) for row in rows], SCHEMA)
    )
    assert sorted(collect_sorted_rows(result_df)) == [
        (i, 0, i, True) for i in range(16)
    ] + [(20, 1, 20, True), (21, 1, 20, False)]
    assert near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).isEmpty()
