"""Split the rows of dense tiles into patches of bounded size that preserve spatial and temporal locality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.functions.geo import length, unit_vector
from tollbook.operators.ranking import running_total
from tollbook.workspace import stage

_AXES = ("x", "y", "z")
_Z_ORDER_BITS = 26


def _z_order_key() -> Column:
    """Interleave the bits of both coordinates, so that rows close in sort order are geographically close."""
    lat_cell, lon_cell = (
        F.floor((F.col(axis) + 180) / 361 * 2**_Z_ORDER_BITS)
        for axis in ("latitude", "longitude")
    )
    # Parsing binary digits as base 4 inserts a zero between adjacent bits.
    return 2 * F.conv(F.bin(lat_cell), 4, 10).cast("long") + F.conv(
        F.bin(lon_cell), 4, 10
    ).cast("long")


def assign_patches(df: DataFrame, day: Column, size: int) -> DataFrame:
    """Add a ``patch`` number that splits each ``tile`` into runs of up to ``size`` rows, sorted by day and Z-order."""
    sort_key = F.struct(day, _z_order_key(), F.xxhash64(*df.columns))
    with_sort_key = df.withColumns({"_order": sort_key, "_one": F.lit(1)})
    numbered = running_total(with_sort_key, ["tile"], "_order", "_one", "_number")
    return stage(
        numbered.select(*df.columns, F.expr(f"(_number - 1) div {size}").alias("patch"))
    )


def compute_bounding_boxes(
    patches: DataFrame, day: Column, output_col: str
) -> DataFrame:
    """Return the bounding box per ``tile`` and patch, as a struct ``output_col`` of ``patch``, ``low`` and ``high``."""
    axes = dict(zip((*_AXES, "day"), (*unit_vector(), day)))
    low, high = (
        F.struct(*[agg_fn(value).alias(axis) for axis, value in axes.items()])
        for agg_fn in (F.min, F.max)
    )
    boxes = patches.groupBy("tile", "patch").agg(low.alias("low"), high.alias("high"))
    return boxes.select("tile", F.struct("patch", "low", "high").alias(output_col))


def compute_separation_bounds(box_a: Column, box_b: Column) -> dict[str, Column]:
    """Bound the chord distance and day difference (``box_a`` minus ``box_b``) between rows of two bounding boxes."""
    deltas = [
        (
            box_a["low"][axis] - box_b["high"][axis],
            box_a["high"][axis] - box_b["low"][axis],
        )
        for axis in _AXES
    ]
    return {
        "least_chord": length(
            [F.greatest(low, -high, F.lit(0.0)) for low, high in deltas]
        ),
        "most_chord": length([F.greatest(-low, high) for low, high in deltas]),
        "least_days": box_a["low"]["day"] - box_b["high"]["day"],
        "most_days": box_a["high"]["day"] - box_b["low"]["day"],
    }
