"""Test proximity searches against brute force in dense areas, near the pole and across the antimeridian."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from tollbook.operators import tiling
from tollbook.operators.proximity import (
    count_in_bands,
    find_nearest_label,
    sum_recent_nearby,
)
from tollbook.schema import LONG, build_schema


@pytest.fixture(params=[500, 0], ids=["large tiles", "smallest tiles"], autouse=True)
def tile_size(request, monkeypatch):
    monkeypatch.setattr(tiling, "_MEAN_ROWS_PER_TILE", request.param)


def generate_points(seed: int) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    regions = [
        (10, 20, 0.3, 0.3, 1500),
        (60, 180, 2, 4, 400),
        (89.5, 0, 0.6, 180, 300),
        (-30, 5, 4, 4, 300),
    ]
    latitude = np.concatenate(
        [rng.uniform(lat - dlat, lat + dlat, n) for lat, _, dlat, _, n in regions]
    )
    longitude = np.concatenate(
        [rng.uniform(lon - dlon, lon + dlon, n) for _, lon, _, dlon, n in regions]
    )
    points = pd.DataFrame(
        {"latitude": latitude.clip(-90, 90), "longitude": (longitude + 180) % 360 - 180}
    )
    points.loc[:200] = 10.0, 20.0
    return points.assign(id=points.index, day=rng.integers(-12, 12, len(points)))


def haversine_km(origins: pd.DataFrame, targets: pd.DataFrame) -> np.ndarray:
    lat1, lon1 = (
        np.radians(origins[axis].to_numpy())[:, None]
        for axis in ("latitude", "longitude")
    )
    lat2, lon2 = (
        np.radians(targets[axis].to_numpy()) for axis in ("latitude", "longitude")
    )
    haversine = (
        np.sin((lat2 - lat1) / 2) ** 2
        + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(haversine))


def test_sum_recent_nearby_matches_brute_force(spark):
    events = generate_points(1)
    events["deaths"] = events["id"] % 7 - 1
    lags = np.subtract.outer(events["day"].to_numpy(), events["day"].to_numpy())
    expected = (
        (haversine_km(events, events) <= 25) & (lags >= 1) & (lags <= 7)
    ) @ events["deaths"].to_numpy()
    result_df = sum_recent_nearby(
        spark.createDataFrame(events), ["deaths"], 25, 7, chunk_rows=700
    )
    assert sorted(result_df.collect()) == list(enumerate(expected))


def test_count_in_bands_matches_brute_force(spark):
    sites = (
        generate_points(4)
        .groupby(["latitude", "longitude", "day"])
        .size()
        .reset_index(name="count")
    )
    distances = haversine_km(sites, sites)
    lags = np.subtract.outer(sites["day"].to_numpy(), sites["day"].to_numpy())
    distance_masks = [distances <= 5, (distances > 5) & (distances <= 30)]
    band_masks = [
        mask & (lags > low) & (lags <= high)
        for mask in distance_masks
        for low, high in ((0, 2), (2, 9))
    ]
    actual = sorted(
        count_in_bands(
            spark.createDataFrame(sites), [5, 30], [2, 9], chunk_rows=700
        ).collect()
    )
    assert [row.counts for row in actual] == (
        np.array(band_masks) @ sites["count"].to_numpy()
    ).T.tolist()


@pytest.mark.parametrize(
    "purpose",
    [{"summed": ["count"]}, {"nearest_within_km": 0}],
    ids=["sums", "nearest"],
)
def test_tiling_splits_hotspot_into_bounded_chunks_and_prunes_pairs(spark, purpose):
    rng = np.random.default_rng(5)
    hotspot = pd.DataFrame(
        {
            "latitude": rng.uniform(10, 10.1, 6000),
            "longitude": rng.uniform(20, 20.1, 6000),
        }
    )
    points_df = spark.createDataFrame(hotspot.assign(count=1))

    def count_rows(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        return pa.table({"searches": [len(queries)], "points": [len(candidates)]})

    sizes = tiling.Tiling(points_df, 25).apply(
        points_df, count_rows, build_schema(searches=LONG, points=LONG), 50, **purpose
    )
    sizes = np.array(sizes.collect())
    assert sizes.max() <= 50 and sizes.prod(axis=1).sum() < 0.5 * 6000**2


def test_find_nearest_label_matches_brute_force(spark):
    queries = generate_points(2)
    places = generate_points(3)
    places["name"] = [f"place {place_id * 37 % 1000:03}" for place_id in places["id"]]
    distances = haversine_km(queries, places)
    result_df = find_nearest_label(
        spark.createDataFrame(queries),
        spark.createDataFrame(places),
        "name",
        50,
        chunk_rows=700,
    )
    for row, row_distances in zip(sorted(result_df.collect()), distances, strict=True):
        if row_distances.min() > 50:
            assert row.name is None and row.distance_km is None
        else:
            assert row.distance_km == pytest.approx(row_distances.min(), abs=1e-9)
            assert (
                row.name
                == places["name"][row_distances <= row_distances.min() + 1e-6].min()
            )


def test_places_within_one_millimetre_tie_and_equal_coordinates_have_zero_distance(
    spark,
):
    coord_schema = "latitude double, longitude double"
    queries_df = spark.createDataFrame([(1, 5.0, 180.0)], f"id long, {coord_schema}")
    places = [("c", 5.0, -180.0), ("b", 5.0 + 5e-9, 180.0), ("a", 5.0 + 5e-8, 180.0)]
    result_df = find_nearest_label(
        queries_df,
        spark.createDataFrame(places, f"name string, {coord_schema}"),
        "name",
        50,
        chunk_rows=1,
    )
    assert result_df.collect() == [(1, "b", 0.0)]


def test_sum_recent_nearby_is_exact_when_entire_chunks_are_within_radius(spark):
    rng = np.random.default_rng(6)
    events = pd.DataFrame(
        rng.uniform(10, 10.2, (1500, 2)), columns=["latitude", "longitude"]
    )
    events = events.assign(
        id=events.index, day=rng.integers(3, size=1500), deaths=events.index % 5
    )
    lags = np.subtract.outer(events["day"].to_numpy(), events["day"].to_numpy())
    expected = ((haversine_km(events, events) <= 25) & (lags >= 1)) @ events[
        "deaths"
    ].to_numpy()
    result_df = sum_recent_nearby(
        spark.createDataFrame(events), ["deaths"], 25, 7, chunk_rows=60
    )
    assert sorted(result_df.collect()) == list(enumerate(expected))
