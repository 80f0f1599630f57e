"""Dashboard summary metrics, computed over all rows of both feeds."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.functions.events import (
    NON_STATE,
    ONE_SIDED,
    STATE_BASED,
    deaths,
    or_zero,
    sums,
    event_and_death_totals,
    violence,
)
from tollbook.sinks.publish import Table
from tollbook.sources import tables

# Maps each dashboard filter column to the flag marking rows aggregated over all of its values.
FILTERS = {"region": "all_regions", "year": "all_years", "violence": "all_types"}


def count_by_year(events: DataFrame) -> DataFrame:
    """Count events per ``year``, including a group for null years."""
    return events.groupBy("year").agg(F.count("*").alias("events"))


def rank_regions(events: DataFrame) -> DataFrame:
    """Return ``events`` and ``deaths_total`` per region, with its rank by deaths as ``position``."""
    region_totals = events.groupBy("region").agg(
        F.count("*").alias("events"), F.sum(deaths()).alias("deaths_total")
    )
    # There are only a few regions, so a single-partition window is safe.
    position = F.row_number().over(
        Window.orderBy(F.desc("deaths_total"), F.asc_nulls_last("region"))
    )
    return region_totals.withColumn("position", position.cast("long"))


def build_dashboard_cube(events: DataFrame) -> DataFrame:
    """Aggregate events, distinct conflicts and deaths for every combination of dashboard filters."""
    # The cube expands each input row into eight, so pre-aggregate the events by conflict.
    conflict_totals = (
        events.select("region", "year", violence(), "conflict_name", deaths())
        .groupBy(*FILTERS, "conflict_name")
        .agg(*event_and_death_totals())
    )
    return conflict_totals.cube(*FILTERS).agg(
        *[(F.grouping(column) == 1).alias(flag) for column, flag in FILTERS.items()],
        *sums("events"),
        F.count_distinct("conflict_name").alias("conflicts"),
        *sums("deaths"),
    )


def pivot_by_violence_type(events: DataFrame) -> DataFrame:
    """Pivot deaths by violence type per region and year, and add the civilian share of deaths."""

    def sum_deaths_for_type(code: int) -> Column:
        return or_zero(
            F.sum(F.when(F.col("type_of_violence") == code, F.col("deaths")))
        )

    known_types = {
        "state_based": STATE_BASED,
        "non_state": NON_STATE,
        "one_sided": ONE_SIDED,
    }
    total_deaths = F.sum("deaths")
    return (
        events.select("*", deaths())
        .groupBy("region", "year")
        .agg(
            *[
                sum_deaths_for_type(code).alias(name)
                for name, code in known_types.items()
            ],
            (total_deaths - sum(map(sum_deaths_for_type, known_types.values()))).alias(
                "other_types"
            ),
            F.when(
                total_deaths > 0, or_zero(F.sum("deaths_civilians")) / total_deaths
            ).alias("civilian_share"),
        )
    )


def events_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count organised violence events per year."""
    return count_by_year(tables.events(spark, data_dir))


def worst_hit_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank regions by total deaths."""
    return rank_regions(tables.events(spark, data_dir))


def dashboard_totals(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Publish the totals for every filter combination as a table, and return its rows."""
    table = table or Table.fresh(spark, "dashboard_totals")
    table.write(build_dashboard_cube(tables.events(spark, data_dir)))
    return table.read(spark)


def violence_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deaths by violence type for each region and year."""
    return pivot_by_violence_type(tables.events(spark, data_dir))
