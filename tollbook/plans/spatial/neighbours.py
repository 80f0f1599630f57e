"""Proximity analysis: nearby prior events, nearest known places and spatiotemporal clusters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.functions.events import deaths, start_day, sums, event_and_death_totals
from tollbook.functions.geo import (
    CELL_COLUMNS,
    COORDINATE_COLUMNS,
    grid_cell,
    has_valid_coordinates,
    wrap_grid_column,
)
from tollbook.operators.components import connected_components
from tollbook.operators.proximity import find_nearest_label, sum_recent_nearby
from tollbook.operators.versions import deduplicate_events, get_latest_records
from tollbook.schema import RELEASE_ORDER
from tollbook.sources import tables
from tollbook.workspace import stage

_DAYS_PER_TASK = 256


def count_prior_violence(
    historical: DataFrame, radius_km: float = 25, lookback_days: int = 7
) -> DataFrame:
    """For each geocoded, dated event, count events and deaths within ``radius_km`` in the prior ``lookback_days``."""
    epoch_day = F.unix_date(start_day()).alias("day")
    events = deduplicate_events(
        historical.filter(has_valid_coordinates()),
        *COORDINATE_COLUMNS,
        epoch_day,
        deaths(),
    ).dropna()
    prior_totals = sum_recent_nearby(
        events.withColumn("events", F.lit(1)),
        ["events", "deaths"],
        radius_km,
        lookback_days,
    )
    return prior_totals.toDF("id", "prior_events", "prior_deaths")


def find_nearest_place(
    candidates: DataFrame, historical: DataFrame, radius_km: float = 50
) -> DataFrame:
    """Find the nearest named historical place within ``radius_km`` of each geocoded candidate event."""
    events = (
        get_latest_records(candidates, ["id"], RELEASE_ORDER)
        .filter(has_valid_coordinates())
        .select("id", *COORDINATE_COLUMNS)
    )
    places = historical.filter(
        has_valid_coordinates() & F.col("where_coordinates").isNotNull()
    )
    places = places.select(
        *COORDINATE_COLUMNS, F.col("where_coordinates").alias("place_name")
    )
    return find_nearest_label(events, places, "place_name", radius_km)


def cluster_events(historical: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Return one row per cluster of events linked by half-degree cell adjacency within ``max_gap_days``.

    Two cells are adjacent if and only if they share a corner. Linking each cell-day to the previous
    one at each corner therefore gives the same connected components as linking all nearby pairs,
    with at most four edges per cell-day.
    """
    cell_days = stage(
        deduplicate_events(
            historical.filter(has_valid_coordinates()),
            *grid_cell(),
            start_day(),
            deaths(),
        )
        .filter(F.col("day").isNotNull())
        .groupBy(*CELL_COLUMNS, "day")
        .agg(F.min("id").alias("node"), *event_and_death_totals())
    )
    corner_window = Window.partitionBy("corner_row", "corner_col").orderBy(
        "day", "node"
    )
    edges = (
        cell_days.withColumn(
            "corner_row", F.explode(F.array("cell_row", F.col("cell_row") + 1))
        )
        .withColumn(
            "corner_col",
            F.explode(F.array("cell_col", wrap_grid_column(F.col("cell_col") + 1))),
        )
        .select(
            F.col("node").alias("a"),
            F.lag("node").over(corner_window).alias("b"),
            F.datediff("day", F.lag("day").over(corner_window)).alias("gap"),
            F.floor(F.unix_date("day") / _DAYS_PER_TASK).alias("period"),
        )
        .filter(F.col("gap") <= max_gap_days)
        .hint("rebalance", "period")
    )
    return (
        cell_days.join(connected_components(edges), "node", "left")
        .groupBy(F.coalesce("component", "node").alias("wave"))
        .agg(
            F.min("node").alias("cluster_id"),
            *sums("events", "deaths"),
            F.count_distinct(*CELL_COLUMNS).alias("cells"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
        .drop("wave")
    )


def nearby_prior_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and deaths within 25 km in the week before each historical event."""
    return count_prior_violence(tables.historical(spark, data_dir))


def nearest_known_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reverse-geocode each candidate event to the nearest known place."""
    return find_nearest_place(
        tables.candidates(spark, data_dir), tables.historical(spark, data_dir)
    )


def violence_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find spatiotemporal clusters of historical events across conflicts and borders."""
    return cluster_events(tables.historical(spark, data_dir))
