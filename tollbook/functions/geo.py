"""Geometry on a spherical Earth, for rows with ``latitude`` and ``longitude`` in degrees."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
HALF_DEGREE = 0.5
CELL_COLUMNS = ("cell_row", "cell_col")
COORDINATE_COLUMNS = ("latitude", "longitude")


def has_valid_coordinates() -> Column:
    """Check whether a row has valid coordinates; never null. (0, 0) is a placeholder and counts as invalid."""
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    return (
        latitude.isNotNull()
        & longitude.isNotNull()
        & latitude.between(-90, 90)
        & longitude.between(-180, 180)
        & ((latitude != 0) | (longitude != 0))
    )


def wrap_longitude(lon_col: str = "longitude") -> Column:
    """Map longitude 180 to -180, so that the antimeridian has a single value."""
    return F.when(F.col(lon_col) == 180, -180.0).otherwise(F.col(lon_col))


def grid_cell(cell_degrees: float = HALF_DEGREE) -> list[Column]:
    """Return ``cell_row`` and ``cell_col`` in a square grid, for a row with valid coordinates."""
    return [
        F.floor(F.col("latitude") / cell_degrees).try_cast("int").alias("cell_row"),
        F.floor(wrap_longitude() / cell_degrees).try_cast("int").alias("cell_col"),
    ]


def wrap_grid_column(cell_col: Column, cell_degrees: float = HALF_DEGREE) -> Column:
    """Wrap a grid column index, or the difference between two, around the antimeridian."""
    half_width = round(180 / cell_degrees)
    return F.pmod(cell_col + half_width, F.lit(2 * half_width)) - half_width


def unit_vector(lat_col: str = "latitude", lon_col: str = "longitude") -> list[Column]:
    """Convert coordinates to ``x``, ``y`` and ``z`` on the unit sphere."""
    lat_rad = F.radians(lat_col)
    lon_rad = F.radians(wrap_longitude(lon_col))
    return [
        (F.cos(lat_rad) * F.cos(lon_rad)).alias("x"),
        (F.cos(lat_rad) * F.sin(lon_rad)).alias("y"),
        F.sin(lat_rad).alias("z"),
    ]


def length(vector: Sequence[Column]) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    x, y, z = vector
    return F.sqrt(x * x + y * y + z * z)


def chord_to_km(chord: Column) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometres."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.when(chord > 2, 1.0).otherwise(chord / 2))


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance to a chord length; the inverse of :func:`chord_to_km`."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def distance_km(from_cols: Sequence[str], to_cols: Sequence[str]) -> Column:
    """Return the great-circle distance between two points, each given as (latitude, longitude) column names."""
    return chord_to_km(
        length([a - b for a, b in zip(unit_vector(*from_cols), unit_vector(*to_cols))])
    )
