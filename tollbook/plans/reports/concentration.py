"""Metrics for how concentrated each region's deaths are in its largest events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.functions.events import deaths
from tollbook.sources import tables


def measure_concentration(events: DataFrame) -> DataFrame:
    """Compute each region's median deaths, fewest events covering half its deaths, and Gini coefficient.

    Only events with at least one death are included. All metrics are derived from a histogram of
    deaths per event. A region with T deaths has fewer than sqrt(2T) distinct death counts, so the
    histogram stays small regardless of the number of events.
    """
    event_deaths = F.col("deaths")
    frequency = F.col("count")
    region_window = Window.partitionBy("region")
    cumulative_window = region_window.orderBy(F.desc("deaths"))
    histogram = (
        events.select("region", deaths())
        .groupBy("region", "deaths")
        .count()
        .filter(event_deaths > 0)
        .withColumns(
            {
                "n": F.sum(frequency).over(region_window),
                "total": F.sum(frequency * event_deaths).over(region_window),
                "larger": F.sum(frequency).over(cumulative_window) - frequency,
                "larger_deaths": F.sum(frequency * event_deaths).over(cumulative_window)
                - frequency * event_deaths,
            }
        )
    )
    n, n_larger = F.col("n"), F.col("larger")

    def get_deaths_at_rank(rank: Column) -> Column:
        return F.min(F.when(n_larger < rank, event_deaths))

    # Deaths still needed to reach half the total, doubled to keep odd totals in integer arithmetic.
    doubled_shortfall = F.col("total") - 2 * F.col("larger_deaths")
    n_needed = F.call_function(
        "div", doubled_shortfall + 2 * event_deaths - 1, 2 * event_deaths
    )
    # Across all pairs, an event's deaths are added once per smaller event and subtracted once per larger event.
    pairwise_diff_sum = F.sum(
        (frequency * event_deaths).cast("double") * (n - frequency - 2 * n_larger)
    )
    return histogram.groupBy("region").agg(
        F.max(n).alias("events"),
        F.max("total").alias("deaths"),
        ((get_deaths_at_rank(n / 2) + get_deaths_at_rank((n + 1) / 2)) / 2).alias(
            "median_deaths"
        ),
        F.min(
            F.when(
                (doubled_shortfall > 0) & (n_needed <= frequency), n_larger + n_needed
            )
        ).alias("events_for_half"),
        (pairwise_diff_sum / F.max(n) / F.max("total")).alias("gini"),
    )


def death_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how unevenly each region's deaths are distributed across its events."""
    return measure_concentration(tables.events(spark, data_dir))
