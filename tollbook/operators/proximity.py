"""Exact radius and nearest-neighbour queries on the sphere.

Spark co-locates queries and points in tiles of bounded size. Within a tile the queries are
recursively bisected, and at each step the points in range of all queries, or of none, are
resolved in bulk. Only boundary points are compared pairwise, so a dense hotspot costs far
less than a cross join, and pairs are never materialised as rows.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollbook.functions.events import sums
from tollbook.functions.geo import COORDINATE_COLUMNS, chord_to_km, km_to_chord
from tollbook.operators.tiling import CHUNK_ROWS, Tiling
from tollbook.schema import DOUBLE, LONG, select_fields, build_schema
from tollbook.workspace import stage

_PAIRS_PER_BLOCK = 1 << 16

# Takes query indices, candidate point indices and min/max distance bounds; returns a mask of candidates to keep.
_PointFilter = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray], np.ndarray]


def _unit_vectors(table: pa.Table) -> np.ndarray:
    latitude, longitude = (table[axis].to_numpy() for axis in COORDINATE_COLUMNS)
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(np.where(longitude == 180, -180, longitude))
    return np.stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )


def _squared_lengths(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("i...,i...->...", vectors, vectors)


def _iter_candidate_blocks(
    queries: np.ndarray, points: np.ndarray, prune: _PointFilter
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of small query groups, each with the indices of the candidate points that ``prune`` keeps.

    ``queries`` may have extra dimensions after the three spatial ones; groups are bisected along those too.
    """
    stack = (
        [(np.arange(queries.shape[1]), np.arange(points.shape[1]))]
        if queries.size and points.size
        else []
    )
    while stack:
        group, candidates = stack.pop()
        group_coords = queries.take(group, axis=1)
        low = group_coords.min(axis=1)
        high = group_coords.max(axis=1)
        centre = (low + high) / 2
        radius = np.sqrt(_squared_lengths(group_coords[:3] - centre[:3, None]).max())
        centre_dist = np.sqrt(
            _squared_lengths(points.take(candidates, axis=1) - centre[:3, None])
        )
        candidates = candidates[
            prune(group, candidates, centre_dist - radius, centre_dist + radius)
        ]
        split_axis = np.argmax(high - low)
        in_upper_half = group_coords[split_axis] > centre[split_axis]
        if len(group) * len(candidates) > _PAIRS_PER_BLOCK and in_upper_half.any():
            stack += [
                (group[in_upper_half], candidates),
                (group[~in_upper_half], candidates),
            ]
        elif len(candidates):
            yield group, candidates


def sum_recent_nearby(
    events: DataFrame,
    measures: Sequence[str],
    radius_km: float,
    lookback_days: int,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """For each ``id``, sum ``measures`` over events within ``radius_km`` and 1 to ``lookback_days`` days earlier.

    Events must have a unique ``id``, coordinates, a ``day`` number and integer ``measures``.
    """
    chord_radius = km_to_chord(radius_km)

    def sum_in_tile(queries: pa.Table, sites: pa.Table) -> pa.Table:
        query_days = queries["day"].to_numpy()
        days = sites["day"].to_numpy()
        values = np.stack([sites[name].to_numpy() for name in measures])
        totals = np.zeros((len(queries), len(measures)), dtype=np.int64)

        def sum_and_prune(
            group: np.ndarray,
            candidates: np.ndarray,
            min_dist: np.ndarray,
            max_dist: np.ndarray,
        ) -> np.ndarray:
            min_lag = query_days[group].min() - days[candidates]
            max_lag = query_days[group].max() - days[candidates]
            matches_all = (
                (max_dist <= chord_radius) & (min_lag >= 1) & (max_lag <= lookback_days)
            )
            totals[group] += values.take(candidates[matches_all], axis=1).sum(axis=1)
            return (
                ~matches_all
                & (min_dist <= chord_radius)
                & (max_lag >= 1)
                & (min_lag <= lookback_days)
            )

        # Scale one day to half the radius, so dense hotspots are split by day early.
        query_coords = np.vstack(
            [_unit_vectors(queries), query_days * chord_radius / 2]
        )
        site_coords = _unit_vectors(sites)
        for group, candidates in _iter_candidate_blocks(
            query_coords, site_coords, sum_and_prune
        ):
            in_radius = (
                query_coords[:3, group].T @ site_coords.take(candidates, axis=1)
                >= 1 - chord_radius**2 / 2
            )
            lags = np.subtract.outer(query_days[group], days[candidates])
            matches = in_radius & (lags >= 1) & (lags <= lookback_days)
            totals[group] += np.einsum(
                "ij,kj->ik", matches, values.take(candidates, axis=1)
            )
        return pa.table({"id": queries["id"], **dict(zip(measures, totals.T))})

    events = stage(events)
    sites = stage(events.groupBy(*COORDINATE_COLUMNS, "day").agg(*sums(*measures)))
    schema = build_schema(
        select_fields(events.schema, "id"), select_fields(sites.schema, *measures)
    )
    queries = events.select("id", *COORDINATE_COLUMNS, "day")
    tile_sums = Tiling(sites, radius_km, lookback_days).apply(
        queries, sum_in_tile, schema, chunk_rows, summed=measures
    )
    return tile_sums.groupBy("id").agg(*sums(*measures))


def count_in_bands(
    sites: DataFrame,
    band_km: Sequence[float],
    band_days: Sequence[int] = (),
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return event ``counts`` for each site, binned by distance band and then by time lag in days.

    ``sites`` must be materialised and hold distinct locations with a ``count``, plus a ``day`` if ``band_days``
    is given. Bands are defined by their upper bounds. Day bands start at a lag of 1; without them, a site's
    own events are counted too.
    """
    dist_bins = np.array([km_to_chord(km) for km in band_km])
    lag_bins = np.array([0, *band_days] if band_days else [-1, 0])
    keys = [*COORDINATE_COLUMNS, "day"] if band_days else list(COORDINATE_COLUMNS)
    band_cols = [
        f"band_{index}" for index in range(len(dist_bins) * (len(lag_bins) - 1))
    ]
    # Out-of-range distances and lags fall into overflow bins around the requested bands.
    shape = (len(dist_bins) + 1, len(lag_bins) + 1)
    num_bins = shape[0] * shape[1]

    def find_bin(chord: np.ndarray, lag: np.ndarray) -> np.ndarray:
        return np.searchsorted(dist_bins, chord) * shape[1] + np.searchsorted(
            lag_bins, lag
        )

    def count_in_tile(queries: pa.Table, points: pa.Table) -> pa.Table:
        query_days, days = (
            table["day"].to_numpy() if band_days else np.zeros(len(table), int)
            for table in (queries, points)
        )
        counts = points["count"].to_numpy()
        totals = np.zeros((len(queries), num_bins))

        def count_and_prune(
            group: np.ndarray,
            candidates: np.ndarray,
            min_dist: np.ndarray,
            max_dist: np.ndarray,
        ) -> np.ndarray:
            min_lag = query_days[group].min() - days[candidates]
            max_lag = query_days[group].max() - days[candidates]
            min_bin = find_bin(min_dist, min_lag)
            same_bin = min_bin == find_bin(max_dist, max_lag)
            totals[group] += np.bincount(
                min_bin[same_bin], counts[candidates[same_bin]], num_bins
            )
            return (
                ~same_bin
                & (min_dist <= dist_bins[-1])
                & (max_lag > lag_bins[0])
                & (min_lag <= lag_bins[-1])
            )

        query_coords = np.vstack(
            [_unit_vectors(queries), query_days * dist_bins[-1] / max(lag_bins[-1], 1)]
        )
        point_coords = _unit_vectors(points)
        for group, candidates in _iter_candidate_blocks(
            query_coords, point_coords, count_and_prune
        ):
            chords = np.sqrt(
                np.maximum(
                    2 - 2 * query_coords[:3, group].T @ point_coords[:, candidates], 0
                )
            )
            bin_ids = (
                find_bin(chords, np.subtract.outer(query_days[group], days[candidates]))
                + num_bins * np.arange(len(group))[:, None]
            )
            weights = np.tile(counts[candidates], len(group))
            totals[group] += np.bincount(
                bin_ids.ravel(), weights, num_bins * len(group)
            ).reshape(-1, num_bins)
        band_counts = (
            totals.reshape(-1, *shape)[:, :-1, 1:-1]
            .reshape(-1, len(band_cols))
            .astype(np.int64)
        )
        return pa.table(
            [*queries.select(keys).columns, *band_counts.T], names=[*keys, *band_cols]
        )

    schema = build_schema(
        select_fields(sites.schema, *keys), **dict.fromkeys(band_cols, LONG)
    )
    tiling = Tiling(sites, band_km[-1], band_days[-1] if band_days else None)
    tile_counts = tiling.apply(sites.select(keys), count_in_tile, schema, chunk_rows)
    return tile_counts.groupBy(keys).agg(
        F.array(*map(F.sum, band_cols)).alias("counts")
    )


def find_nearest_label(
    df: DataFrame,
    places: DataFrame,
    label: str,
    radius_km: float,
    tie_km: float = 1e-6,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return the ``label`` and ``distance_km`` of the nearest place in range for each row's unique ``id``.

    Places within ``tie_km`` of the minimum distance are tied, and the smallest label is chosen. Both
    columns are null if no place lies within ``radius_km``.
    """
    chord_radius = km_to_chord(radius_km)
    tie_tolerance = km_to_chord(tie_km)

    def find_nearest_in_tile(queries: pa.Table, points: pa.Table) -> pa.Table:
        def may_be_nearest(
            group: np.ndarray,
            candidates: np.ndarray,
            min_dist: np.ndarray,
            max_dist: np.ndarray,
        ) -> np.ndarray:
            return min_dist <= min(max_dist.min() + tie_tolerance, chord_radius)

        block_matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        query_coords = _unit_vectors(queries)
        point_coords = _unit_vectors(points)
        for group, candidates in _iter_candidate_blocks(
            query_coords, point_coords, may_be_nearest
        ):
            chords = np.sqrt(
                _squared_lengths(
                    query_coords[:, group, None] - point_coords[:, None, candidates]
                )
            )
            nearest = np.nonzero(
                chords
                <= np.minimum(
                    chords.min(axis=1, keepdims=True) + tie_tolerance, chord_radius
                )
            )
            block_matches.append(
                (group[nearest[0]], candidates[nearest[1]], chords[nearest])
            )
        query_idx, point_idx, chords = map(np.concatenate, zip(*block_matches))
        matched = pa.table(
            {
                "id": queries["id"].take(query_idx),
                label: points[label].take(point_idx),
                "chord": chords,
            }
        )
        unmatched = queries.select(["id"]).take(
            np.setdiff1d(np.arange(len(queries)), query_idx)
        )
        return pa.concat_tables([matched, unmatched], promote_options="default")

    points = stage(places.groupBy(*COORDINATE_COLUMNS).agg(F.min(label).alias(label)))
    schema = build_schema(
        select_fields(df.schema, "id"),
        select_fields(points.schema, label),
        chord=DOUBLE,
    )
    queries = stage(df.select("id", *COORDINATE_COLUMNS))
    tied_label = F.when(F.col("chord") <= F.col("least") + tie_tolerance, F.col(label))
    return (
        Tiling(points, radius_km)
        .apply(
            queries, find_nearest_in_tile, schema, chunk_rows, nearest_within_km=tie_km
        )
        .withColumn("least", F.min("chord").over(Window.partitionBy("id")))
        .groupBy("id")
        .agg(
            F.min(tied_label).alias(label),
            chord_to_km(F.min("chord")).alias("distance_km"),
        )
    )
