"""Checks for events whose coordinates or region differ from the most frequent values for their place."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.geo import (
    COORDINATE_COLUMNS,
    distance_km,
    has_valid_coordinates,
)
from tollbook.operators.joins import join_lookup
from tollbook.operators.ranking import mode_per_group
from tollbook.operators.versions import deduplicate_events, get_earliest_records
from tollbook.sources import tables
from tollbook.workspace import stage

PLACE_KEYS = ("country", "where_coordinates")
MODAL_POSITION = ("usual_latitude", "usual_longitude")


def _add_modal_position(historical: DataFrame) -> DataFrame:
    """Return each event with the most frequent valid coordinates for its place, or nulls if there are none."""
    events = stage(deduplicate_events(historical, *PLACE_KEYS, *COORDINATE_COLUMNS))
    position_counts = (
        events.dropna(subset=PLACE_KEYS)
        .filter(has_valid_coordinates())
        .groupBy(*PLACE_KEYS, *COORDINATE_COLUMNS)
        .count()
    )
    return join_lookup(
        events,
        mode_per_group(position_counts, PLACE_KEYS, COORDINATE_COLUMNS),
        PLACE_KEYS,
        "left",
    )


def _is_near_modal_position(tolerance_km: float) -> Column:
    return has_valid_coordinates() & (
        distance_km(COORDINATE_COLUMNS, MODAL_POSITION) <= tolerance_km
    )


def find_position_outliers(
    historical: DataFrame, tolerance_km: float = 100
) -> DataFrame:
    """Return events with valid coordinates more than ``tolerance_km`` from their place's modal position."""
    return (
        _add_modal_position(historical.filter(has_valid_coordinates()))
        .select(
            "id",
            *MODAL_POSITION,
            distance_km(COORDINATE_COLUMNS, MODAL_POSITION).alias("distance_km"),
        )
        .filter(F.col("distance_km") > tolerance_km)
    )


def _shift_decimal_point(value: Column, places: int) -> Column:
    return value * 10**places if places > 0 else value / 10**-places


def propose_coordinate_repairs(
    historical: DataFrame, tolerance_km: float = 100
) -> DataFrame:
    """Propose coordinates for each event with a missing, invalid or outlying position, and name the ``repair``.

    Fixes for common data entry errors are tried in order, and the first that moves the event near its place
    is used, which preserves the event's precision. Otherwise, the place's modal position is proposed.
    An event is ``unrepairable`` if neither it nor its place has a valid position.
    """
    latitude, longitude = map(F.col, COORDINATE_COLUMNS)
    shifts = [
        partial(_shift_decimal_point, places=places) for places in (-1, 1, -2, 2, -3, 3)
    ]
    repairs = [
        ("latitude_sign", -latitude, longitude),
        ("longitude_sign", latitude, -longitude),
        ("both_signs", -latitude, -longitude),
        ("swapped", longitude, latitude),
        *[("latitude_point", shift(latitude), longitude) for shift in shifts],
        *[("longitude_point", latitude, shift(longitude)) for shift in shifts],
        *[("both_points", shift(latitude), shift(longitude)) for shift in shifts],
        ("usual_position", *map(F.col, MODAL_POSITION)),
        ("unrepairable", F.lit(None), F.lit(None)),
    ]
    stacked_repairs = F.stack(
        F.lit(len(repairs)),
        *[
            field
            for priority, repair in enumerate(repairs)
            for field in map(F.lit, (priority, *repair))
        ],
    )
    eligible_repairs = (
        _add_modal_position(historical)
        .filter(~_is_near_modal_position(tolerance_km))
        .select(
            "id",
            *MODAL_POSITION,
            stacked_repairs.alias("turn", "repair", *COORDINATE_COLUMNS),
        )
        .filter(
            _is_near_modal_position(tolerance_km) | (F.col("repair") == "unrepairable")
        )
    )
    return get_earliest_records(eligible_repairs, ["id"], ["turn"]).select(
        "id", "repair", *COORDINATE_COLUMNS
    )


def find_region_mismatches(historical: DataFrame) -> DataFrame:
    """Return events whose region is null or differs from the most frequent region for their country."""
    events = deduplicate_events(historical, "country", "region")
    modal_regions = mode_per_group(
        events.dropna().groupBy("country", "region").count(), ["country"], ["region"]
    )
    return join_lookup(events, modal_regions, ["country"], "left").filter(
        "region IS NULL OR region != usual_region"
    )


def misplaced_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical events more than 100 km from their place's modal position."""
    return find_position_outliers(tables.historical(spark, data_dir))


def coordinate_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose repairs for missing or implausible coordinates in the historical feed."""
    return propose_coordinate_repairs(tables.historical(spark, data_dir))


def region_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical events with an incorrect or missing region."""
    return find_region_mismatches(tables.historical(spark, data_dir))
