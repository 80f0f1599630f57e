"""Cluster events into geographic zones with spherical k-means, using only their coordinates."""

import math
import warnings
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.geo import (
    COORDINATE_COLUMNS,
    has_valid_coordinates,
    unit_vector,
)
from tollbook.operators.versions import deduplicate_events
from tollbook.sources import tables
from tollbook.workspace import stage

Vector = Sequence[float]

_AXES = ("x", "y", "z")
_NORTH_POLE = (0.0, 0.0, 1.0)
# Squared distances up to this value are treated as floating-point error.
_COST_EPSILON = 1e-28


def _assign_nearest_centre(points: DataFrame, centres: Sequence[Vector]) -> DataFrame:
    """Add the ``zone_id`` of each point's nearest centre, and the squared distance ``cost`` to it."""
    costs = (
        " + ".join(
            f"pow({axis} - ({value!r}D), 2)" for axis, value in zip(_AXES, centre)
        )
        for centre in centres
    )
    with_costs = points.withColumn("_costs", F.expr(f"array({', '.join(costs)})"))
    min_cost = F.array_min("_costs")
    zone_id = (F.array_position("_costs", min_cost) - 1).cast("int")
    return with_costs.withColumns({"zone_id": zone_id, "cost": min_cost}).drop("_costs")


def _normalise_vector(vector: Vector) -> Vector:
    norm = math.hypot(*vector)
    return [float(value / norm) for value in vector] if norm else _NORTH_POLE


def _initialise_centres(points: DataFrame, num_zones: int, seed: int) -> list[Vector]:
    sample = points.select(*_AXES).take(num_zones + 1)
    if len(sample) <= num_zones or num_zones == 1:
        return sorted(map(list, sample))[:num_zones]
    vectors = points.withColumn("features", array_to_vector(F.array(*_AXES)))
    model = KMeans(k=num_zones, weightCol="count", maxIter=10, tol=1e-3, seed=seed).fit(
        vectors
    )
    return [_normalise_vector(centre) for centre in model.clusterCenters()]


def _find_highest_cost_points(assignments: DataFrame, limit: int) -> list[Vector]:
    off_centre = assignments.filter(F.col("cost") > _COST_EPSILON).orderBy(
        F.desc("cost"), *_AXES
    )
    return [list(point) for point in off_centre.select(*_AXES).take(limit)]


def _compute_cost_reduction(centre: Vector, total: Vector) -> float:
    """Return the cost reduction from moving ``centre`` to the direction of ``total``, the zone's vector sum."""
    return math.hypot(*total) * max(
        math.dist(_normalise_vector(total), centre) ** 2 - _COST_EPSILON, 0
    )


def fit_centres(
    points: DataFrame,
    num_zones: int,
    tolerance: float = 0.002,
    max_iterations: int = 100,
    seed: int = 0,
) -> list[Vector]:
    """Fit cluster centres on the unit sphere to distinct points ``x``, ``y``, ``z``, weighted by event ``count``.

    Spark's k-means provides the initial centres. Further iterations keep the centres on the sphere,
    reseed empty clusters with the highest-cost points, and stop when updating the centres would give
    a relative cost reduction of at most ``tolerance``. Only one row per zone is collected to the driver.
    """
    centres = _initialise_centres(points, num_zones, seed)
    if not centres:
        return [_NORTH_POLE]
    weighted_sums = [
        F.sum(F.col("count") * F.col(name)).alias(name) for name in (*_AXES, "cost")
    ]
    for _ in range(max_iterations):
        assignments = _assign_nearest_centre(points, centres)
        zones = sorted(assignments.groupBy("zone_id").agg(*weighted_sums).collect())
        centres = [centres[zone.zone_id] for zone in zones]
        vector_sums = [(zone.x, zone.y, zone.z) for zone in zones]
        if len(zones) < num_zones and (
            new_centres := _find_highest_cost_points(
                assignments, num_zones - len(zones)
            )
        ):
            centres += new_centres
        elif sum(map(_compute_cost_reduction, centres, vector_sums)) > tolerance * sum(
            zone.cost for zone in zones
        ):
            centres = [_normalise_vector(vector_sum) for vector_sum in vector_sums]
        else:
            break
    else:
        warnings.warn(
            f"the zones did not converge in {max_iterations} iterations", RuntimeWarning
        )
    return centres


def assign_zones(historical: DataFrame, num_zones: int = 20) -> DataFrame:
    """Return the ``zone_id`` and zone centre of each event with valid coordinates."""
    events = deduplicate_events(
        historical.filter(has_valid_coordinates()), *COORDINATE_COLUMNS
    ).select("id", *unit_vector())
    centres = fit_centres(stage(events.groupBy(*_AXES).count()), num_zones)
    latitudes = [math.degrees(math.atan2(z, math.hypot(x, y))) for x, y, z in centres]
    longitudes = [math.degrees(math.atan2(y, x)) for x, y, _ in centres]
    return _assign_nearest_centre(events, centres).select(
        "id",
        "zone_id",
        F.get(F.lit(latitudes), "zone_id").alias("centre_latitude"),
        F.get(F.lit(longitudes), "zone_id").alias("centre_longitude"),
    )


def event_location_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign historical events to twenty geographic zones."""
    return assign_zones(tables.historical(spark, data_dir))
