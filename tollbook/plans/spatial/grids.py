"""Aggregate events by grid cell. The global grid has a fixed cell count, which bounds every grouping."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.functions.dates import month_start
from tollbook.functions.events import (
    deaths,
    or_zero,
    start_day,
    sums,
    event_and_death_totals,
)
from tollbook.functions.geo import (
    CELL_COLUMNS,
    grid_cell,
    has_valid_coordinates,
    wrap_grid_column,
)
from tollbook.operators.versions import deduplicate_events
from tollbook.sources import tables

# The map's finest zoom level and its cell size. Each level below has cells four times as wide.
MAX_ZOOM, FINEST_DEGREES = 4, 0.0625


def build_grid_panel(historical: DataFrame) -> DataFrame:
    """Compute monthly totals per half-degree cell, with prior-month deaths in the cell and its neighbours.

    Only cell-months with events are returned. Each cell-month is exploded to its 3x3 neighbourhood
    in the following month, so a single aggregation replaces nine self-joins.
    """
    cell_months = (
        deduplicate_events(
            historical.filter(has_valid_coordinates()),
            *grid_cell(),
            month_start(start_day()).alias("month"),
            deaths()
        )
        .filter(F.col("month").isNotNull())
        .groupBy(*CELL_COLUMNS, "month")
        .agg(*event_and_death_totals())
    )
    offsets = [(0, 0, 0)] + [
        (row_offset, col_offset, 1)
        for row_offset in (-1, 0, 1)
        for col_offset in (-1, 0, 1)
    ]
    row_offset, col_offset, month_offset = (F.get("step", index) for index in range(3))
    is_same_month = month_offset == 0
    is_same_cell = (row_offset == 0) & (col_offset == 0)
    death_count = F.col("deaths")
    return (
        cell_months.withColumn(
            "step", F.explode(F.lit([list(offset) for offset in offsets]))
        )
        .groupBy(
            (F.col("cell_row") + row_offset).alias("cell_row"),
            wrap_grid_column(F.col("cell_col") + col_offset).alias("cell_col"),
            F.add_months("month", month_offset).alias("month"),
        )
        .agg(
            F.sum(F.when(is_same_month, F.col("events"))).alias("events"),
            F.sum(F.when(is_same_month, death_count)).alias("deaths"),
            or_zero(F.sum(F.when(~is_same_month & is_same_cell, death_count))).alias(
                "deaths_before"
            ),
            or_zero(F.sum(F.when(~is_same_cell, death_count))).alias(
                "deaths_around_before"
            ),
        )
        .filter(F.col("events").isNotNull())
    )


def build_map_cells(events: DataFrame) -> DataFrame:
    """Compute event and death totals and the deadliest conflict per zoom level and non-empty map cell."""
    max_zoom_cells = (
        events.filter(has_valid_coordinates())
        .select(*grid_cell(FINEST_DEGREES), "conflict_name", deaths())
        .groupBy(*CELL_COLUMNS, "conflict_name")
        .agg(*event_and_death_totals())
    )
    cell_at_zoom = [
        F.call_function("shiftright", axis, 2 * (MAX_ZOOM - F.col("zoom"))).alias(axis)
        for axis in CELL_COLUMNS
    ]
    conflict_sort_key = F.when(
        F.col("conflict_name").isNotNull(), F.struct(-F.col("deaths"), "conflict_name")
    )
    return (
        max_zoom_cells.withColumn("zoom", F.explode(F.lit(list(range(MAX_ZOOM + 1)))))
        .groupBy("zoom", *cell_at_zoom, "conflict_name")
        .agg(*sums("events", "deaths"))
        .groupBy("zoom", *CELL_COLUMNS)
        .agg(
            *sums("events", "deaths"),
            F.min(conflict_sort_key)["conflict_name"].alias("top_conflict")
        )
    )


def compute_footprint_changes(historical: DataFrame) -> DataFrame:
    """Count total, new, retained and vacated half-degree cells per conflict and year."""
    year = F.col("year")
    cell_window = Window.partitionBy("conflict_name", *CELL_COLUMNS).orderBy("year")
    footprints = (
        historical.filter(has_valid_coordinates())
        .select("conflict_name", "year", *grid_cell())
        .dropna(subset=["conflict_name", "year"])
        .distinct()
        .withColumn("last_visit", F.lag(year).over(cell_window))
        .groupBy("conflict_name", "year")
        .agg(
            F.count("*").alias("cells"),
            F.count_if(F.isnull("last_visit")).alias("new_cells"),
            F.count_if(F.col("last_visit") + 1 == year).alias("kept_cells"),
        )
    )
    conflict_window = Window.partitionBy("conflict_name").orderBy("year")
    prior_year_cells = or_zero(
        F.when(
            F.lag(year).over(conflict_window) + 1 == year,
            F.lag("cells").over(conflict_window),
        )
    )
    return footprints.withColumn("left_cells", prior_year_cells - F.col("kept_cells"))


def grid_month_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the historical grid-by-month panel used in conflict research."""
    return build_grid_panel(tables.historical(spark, data_dir))


def map_density_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's map cells at five zoom levels from both feeds."""
    return build_map_cells(tables.events(spark, data_dir))


def conflict_footprint_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report year-over-year changes in each conflict's geographic footprint."""
    return compute_footprint_changes(tables.historical(spark, data_dir))
