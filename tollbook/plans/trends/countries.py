"""Yearly, monthly and daily event aggregates per country.

Events are pre-aggregated, so each window partition has one row per date even when countries are skewed.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.functions.dates import month_number, month_start
from tollbook.functions.events import (
    deaths,
    end_day,
    or_zero,
    start_day,
    sums,
    event_and_death_totals,
)
from tollbook.operators.versions import deduplicate_events
from tollbook.sources import tables

FIRST_YEAR, LAST_YEAR = 1989, 2023


def aggregate_by_country_year(events: DataFrame, *measures: str) -> DataFrame:
    """Count ``events`` and sum each measure per country and year, including null keys."""
    return events.groupBy("country", "year").agg(
        F.count("*").alias("events"), *sums(*measures)
    )


def build_year_panel(
    events: DataFrame, first_year: int = FIRST_YEAR, last_year: int = LAST_YEAR
) -> DataFrame:
    """Return one row per country and year in the range, zero-filling years with no events."""
    events_in_range = events.filter(
        F.col("country").isNotNull() & F.col("year").between(first_year, last_year)
    )
    totals = (
        aggregate_by_country_year(events_in_range.select("*", deaths()), "deaths")
        .groupBy("country")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("year", F.struct("events", "deaths")))
            ).alias("tolls")
        )
    )
    years = F.sequence(F.lit(first_year).cast("long"), F.lit(last_year).cast("long"))
    year_totals = F.try_element_at("tolls", "year")
    country_window = Window.partitionBy("country").orderBy("year")
    return (
        totals.withColumn("year", F.explode(years))
        .select(
            "country",
            "year",
            *[or_zero(year_totals[name]).alias(name) for name in ("events", "deaths")],
        )
        .withColumns(
            {
                "deaths_change": F.col("deaths") - F.lag("deaths").over(country_window),
                "deaths_to_date": F.sum("deaths").over(country_window),
            }
        )
    )


def prorate_by_month(historical: DataFrame) -> DataFrame:
    """Compute monthly deaths per country, prorating each fatal event's deaths evenly over its days."""
    events = deduplicate_events(historical, "country", start_day(), end_day(), deaths())
    month_offsets = F.sequence(F.lit(0), month_number("last_day") - month_number("day"))
    overlap_days = (
        F.datediff(F.least("last_day", F.last_day("month")), F.greatest("day", "month"))
        + 1
    )
    share = overlap_days / (F.datediff("last_day", "day") + 1)
    return (
        events.filter(F.col("day").isNotNull() & (F.col("deaths") > 0))
        .withColumn("offset", F.explode(month_offsets))
        .withColumn("month", F.add_months(month_start("day"), "offset"))
        .withColumn("deaths", F.col("deaths") * share)
        .groupBy("country", "month")
        .agg(*event_and_death_totals())
    )


def compute_rolling_totals(events: DataFrame) -> DataFrame:
    """Compute rolling 30- and 365-day deaths and active conflicts for each country and day with events.

    A conflict becomes active on its first event after a period of inactivity and expires 30 days after
    its latest event. A running sum of these deltas gives the exact distinct count of active conflicts.
    """
    short_days, long_days = 30, 365
    day = F.col("day")
    conflict_window = Window.partitionBy("country", "conflict_name").orderBy("day")
    has_name = F.col("conflict_name").isNotNull()
    conflict_days = (
        events.select(
            "country", "conflict_name", F.unix_date(start_day()).alias("day"), deaths()
        )
        .dropna(subset=["country", "day"])
        .groupBy("country", "conflict_name", "day")
        .agg(*sums("deaths"))
        .withColumns(
            {
                "opens": has_name
                & ~(day - F.lag(day).over(conflict_window) <= short_days).eqNullSafe(
                    True
                ),
                "closes": has_name
                & ~(F.lead(day).over(conflict_window) - day <= short_days).eqNullSafe(
                    True
                ),
            }
        )
    )

    def build_delta(
        effective_day: Column,
        death_count: Column,
        active_delta: Column,
        has_events: bool,
    ) -> Column:
        return F.struct(
            effective_day.alias("day"),
            death_count.alias("deaths"),
            active_delta.alias("active"),
            F.lit(has_events).alias("violent"),
        )

    deltas = F.array(
        build_delta(day, F.col("deaths"), F.col("opens").cast("int"), True),
        build_delta(
            day + short_days, F.lit(0).cast("long"), -F.col("closes").cast("int"), False
        ),
    )
    country_window = Window.partitionBy("country").orderBy("day")

    def sum_rolling_deaths(days: int) -> Column:
        # Subtract two cumulative sums: Spark updates them incrementally but recomputes a sliding frame per row.
        expired = F.sum("deaths").over(
            country_window.rangeBetween(Window.unboundedPreceding, -days)
        )
        return (F.sum("deaths").over(country_window) - or_zero(expired)).alias(
            f"deaths_{days}d"
        )

    return (
        conflict_days.select("country", F.inline(deltas))
        .filter(F.col("violent") | (F.col("active") != 0))
        .groupBy("country", "day")
        .agg(*sums("deaths", "active"), F.bool_or("violent").alias("violent"))
        .select(
            "*",
            sum_rolling_deaths(short_days),
            sum_rolling_deaths(long_days),
            F.sum("active").over(country_window).alias("conflicts_30d"),
        )
        .filter("violent")
        .withColumn("day", F.date_from_unix_date("day"))
        .drop("active", "violent")
    )


def country_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a dense country-year panel from both feeds, with year-over-year change and running totals."""
    return build_year_panel(tables.events(spark, data_dir))


def prorated_monthly_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical deaths per country and month, prorating events that span multiple months."""
    return prorate_by_month(tables.historical(spark, data_dir))


def rolling_country_deaths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each country's rolling death totals and active conflicts across both feeds."""
    return compute_rolling_totals(tables.events(spark, data_dir))
