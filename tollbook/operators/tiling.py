"""Spatial partitioning that splits a great-circle distance search into tasks of bounded size."""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollbook.functions.events import sums
from tollbook.functions.geo import EARTH_RADIUS_KM, km_to_chord
from tollbook.operators.joins import broadcast_if_small
from tollbook.operators.patches import (
    assign_patches,
    compute_bounding_boxes,
    compute_separation_bounds,
)
from tollbook.workspace import stage

CHUNK_ROWS = 250_000
_MIN_CHUNK_ROWS = 10_000
_CHUNK_PAIR_KEYS = ("tile", "search_chunk", "point_chunk")

# Events are clustered, so non-empty tiles hold far more rows than this global mean.
_MEAN_ROWS_PER_TILE = 500
# Minimum tile width in search radii, which limits how many points are replicated into neighbouring tiles.
_MIN_RANGES_PER_TILE = 4
# Widens the margin by about ten centimetres, so that rounding errors cannot drop a point on the boundary.
_MARGIN_DEGREES = 1e-6


class Tiling:
    """A grid of latitude bands split into roughly square tiles, and into time periods if ``days`` is given.

    Each search covers ``radius_km`` around its position and up to ``days`` before its ``day``.
    Tile size decreases as the number of ``points`` grows.
    """

    def __init__(
        self, points: DataFrame, radius_km: float, days: int | None = None
    ) -> None:
        # Estimate the time span from the standard deviation, which a single outlier date barely affects.
        num_periods = math.sqrt(12) * F.stddev_pop("day") / days if days else F.lit(1)
        num_points, num_periods = points.agg(
            F.count("*"), F.greatest(num_periods, F.lit(1))
        ).first()
        num_ranges = 4 * math.pi * (EARTH_RADIUS_KM / radius_km) ** 2 * num_periods
        ranges_per_tile = (num_ranges * _MEAN_ROWS_PER_TILE / max(num_points, 1)) ** (
            1 / 3 if days else 1 / 2
        )
        ranges_per_tile = max(round(ranges_per_tile), _MIN_RANGES_PER_TILE)

        self._points = points
        self._days = days
        self._chord = km_to_chord(radius_km)
        self._period_days = days and ranges_per_tile * days
        self._angle = math.degrees(radius_km / EARTH_RADIUS_KM) + _MARGIN_DEGREES
        self._height = min(ranges_per_tile * self._angle, 180.0)

    def apply(
        self,
        searches: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
        chunk_rows: int = CHUNK_ROWS,
        summed: Sequence[str] = (),
        nearest_within_km: float | None = None,
    ) -> DataFrame:
        """Apply ``func`` to cogrouped searches and points, with each in-range pair in exactly one group.

        Searches in a skewed tile are salted into chunks, and the tile's points are replicated to each chunk.
        If a tile has more than ``chunk_rows`` points, both sides are instead split into patches by day and
        location, and only patches in range of each other are paired. A search may then appear in several
        groups, whose results the caller must combine.

        If ``func`` only sums the ``summed`` columns, patches entirely in range are pre-aggregated into one row.
        If it only needs points at most ``nearest_within_km`` farther away than the nearest one, patches that
        cannot contain such a point are pruned.
        """
        rows_per_task = (
            searches.count() // searches.sparkSession.sparkContext.defaultParallelism
        )
        search_chunk_rows = min(chunk_rows, max(rows_per_task // 2, _MIN_CHUNK_ROWS))
        # New attribute IDs avoid self-join ambiguity when searches and points come from the same table.
        searches = self._in_own_tile(searches.toDF(*searches.columns))
        points = self._in_tiles_within_range(self._points)
        tile_rows = searches.select("tile", F.lit(True).alias("is_search")).union(
            points.select("tile", F.lit(False))
        )
        skewed_tiles = stage(
            tile_rows.groupBy("tile")
            .agg(
                F.ceil(F.count_if("is_search") / search_chunk_rows).alias("chunks"),
                (F.count_if(~F.col("is_search")) > chunk_rows).alias("crowded"),
            )
            .filter("chunks > 1 OR crowded")
        )
        skew_lookup = broadcast_if_small(skewed_tiles)
        num_chunks = F.greatest("chunks", F.lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            uncrowded = df.join(skew_lookup, "tile", "left").filter(
                "crowded IS NOT TRUE"
            )
            return uncrowded.select(
                *df.columns,
                salt.alias("search_chunk"),
                F.lit(0).cast("long").alias("point_chunk"),
            )

        left = add_salt(searches, F.pmod(F.xxhash64(*searches.columns), num_chunks))
        right = add_salt(points, F.explode(F.sequence(F.lit(0), num_chunks - 1)))
        if not skewed_tiles.filter("crowded").isEmpty():
            crowded = (
                df.join(skew_lookup.filter("crowded"), "tile", "left_semi")
                for df in (searches, points)
            )
            patches = self._meeting_patches(
                *crowded, chunk_rows, summed, nearest_within_km
            )
            left, right = map(DataFrame.unionByName, (left, right), patches)
        return (
            left.groupBy(*_CHUNK_PAIR_KEYS)
            .cogroup(right.groupBy(*_CHUNK_PAIR_KEYS))
            .applyInArrow(func, schema)
        )

    def _meeting_patches(
        self,
        searches: DataFrame,
        points: DataFrame,
        size: int,
        summed: Sequence[str],
        nearest_within_km: float | None,
    ) -> tuple[DataFrame, DataFrame]:
        day = F.col("day") if self._days else F.lit(0)
        tolerance = math.radians(_MARGIN_DEGREES)
        searches = assign_patches(searches, day, size)
        points = assign_patches(points, day, size)
        min_lag, max_lag = (1, self._days) if self._days else (0, 0)
        min_chord = F.col("least_chord") - tolerance
        max_chord = F.col("most_chord") + tolerance
        patch_pairs = (
            compute_bounding_boxes(searches, day, "search")
            .join(compute_bounding_boxes(points, day, "point"), "tile")
            .withColumns(compute_separation_bounds(F.col("search"), F.col("point")))
            .filter(
                (min_chord <= self._chord)
                & (F.col("most_days") >= min_lag)
                & (F.col("least_days") <= max_lag)
            )
        )
        if nearest_within_km is not None:
            upper_bound = F.min(max_chord).over(
                Window.partitionBy("tile", "search")
            ) + km_to_chord(nearest_within_km)
            patch_pairs = patch_pairs.withColumn("bound", upper_bound).filter(
                min_chord <= F.col("bound")
            )
        fully_in_range = (
            (max_chord <= self._chord)
            & (F.col("least_days") >= min_lag)
            & (F.col("most_days") <= max_lag)
        )
        patch_pairs = stage(
            patch_pairs.select(
                "tile",
                "search.patch",
                "point.patch",
                fully_in_range & F.lit(bool(summed)),
            ).toDF(*_CHUNK_PAIR_KEYS, "whole")
        )

        # An extra group per search patch carries the pre-aggregated sums and retains searches that match no point.
        unaggregated_pairs = patch_pairs.filter("NOT whole").drop("whole")
        sentinel_chunk = F.lit(-1).cast("long")
        searches = searches.withColumnRenamed("patch", _CHUNK_PAIR_KEYS[1])
        points = points.withColumnRenamed("patch", _CHUNK_PAIR_KEYS[2])
        left = searches.join(unaggregated_pairs, ["tile", "search_chunk"]).unionByName(
            searches.withColumn("point_chunk", sentinel_chunk)
        )
        right = points.join(unaggregated_pairs, ["tile", "point_chunk"])
        if summed:
            representative = F.min(
                F.struct(*points.drop("tile", "point_chunk", *summed).columns)
            ).alias("anyone")
            patch_totals = points.groupBy("tile", "point_chunk").agg(
                representative, *sums(*summed)
            )
            in_range = patch_totals.join(
                patch_pairs.filter("whole"), ["tile", "point_chunk"]
            ).withColumn("point_chunk", sentinel_chunk)
            aggregated = in_range.groupBy(*_CHUNK_PAIR_KEYS).agg(
                F.min("anyone").alias("anyone"), *sums(*summed)
            )
            right = right.unionByName(
                aggregated.select(*_CHUNK_PAIR_KEYS, "anyone.*", *summed)
            )
        return left, right

    def _in_own_tile(self, df: DataFrame) -> DataFrame:
        band = self._band(F.col("latitude"))
        return df.withColumn(
            "tile",
            self._tile(band, self._column(band, F.col("longitude")), self._period(0)),
        )

    def _in_tiles_within_range(self, df: DataFrame) -> DataFrame:
        latitude, band = F.col("latitude"), F.col("_band")
        # A search circle that contains a pole spans every longitude.
        longitude_delta = F.when(F.abs(latitude) + self._angle >= 90, 180.0).otherwise(
            F.degrees(
                F.asin(
                    F.least(
                        math.sin(math.radians(self._angle))
                        / F.cos(F.radians(latitude)),
                        F.lit(1),
                    )
                )
            )
        )
        west, east = (
            self._column(band, F.col("longitude") + sign * F.col("_spread"))
            for sign in (-1, 1)
        )
        bands = F.sequence(
            self._band(latitude - self._angle), self._band(latitude + self._angle)
        )
        return (
            df.withColumn("_spread", longitude_delta)
            .withColumn("_band", F.explode(bands))
            .withColumn(
                "_column",
                F.explode(
                    F.sequence(west, F.least(east, west + self._columns_in(band) - 1))
                ),
            )
            .withColumn(
                "_period",
                F.explode(F.sequence(self._period(0), self._period(self._days))),
            )
            .select(
                *df.columns,
                self._tile(band, F.col("_column"), F.col("_period")).alias("tile"),
            )
        )

    def _band(self, latitude: Column) -> Column:
        return F.floor(
            (F.greatest(F.least(latitude, F.lit(90.0)), F.lit(-90.0)) + 90)
            / self._height
        )

    def _columns_in(self, band: Column) -> Column:
        circumference_degrees = 360 * F.sin(F.radians((band + 0.5) * self._height))
        return F.greatest(F.floor(circumference_degrees / self._height), F.lit(1))

    def _column(self, band: Column, longitude: Column) -> Column:
        return F.floor((longitude + 180) / 360 * self._columns_in(band))

    def _period(self, offset_days: int | None) -> Column:
        return (
            F.floor((F.col("day") + offset_days) / self._period_days)
            if self._days
            else F.lit(0)
        )

    def _tile(self, band: Column, column: Column, period: Column) -> Column:
        base = math.ceil(360 / self._height) + 1
        return (period * base + band) * base + F.pmod(column, self._columns_in(band))
