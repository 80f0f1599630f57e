"""Death totals and rankings by conflict, actor and event."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.events import (
    actor_name,
    deaths,
    or_zero,
    start_day,
    sums,
    event_and_death_totals,
)
from tollbook.operators.ranking import top_per_group
from tollbook.plans.revisions.rereleases import deduplicate_feeds
from tollbook.sources import tables


def rank_conflicts(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` deadliest conflicts per year, with their share of that year's conflict deaths."""
    conflict_totals = (
        events.dropna(subset=["year", "conflict_name"])
        .select("year", "conflict_name", deaths())
        .groupBy("year", "conflict_name")
        .agg(*event_and_death_totals())
    )
    yearly_totals = conflict_totals.groupBy("year").agg(
        F.sum("deaths").alias("year_deaths")
    )
    top_conflicts = top_per_group(
        conflict_totals, ["year"], [F.desc("deaths"), "conflict_name"], top_n
    )
    share = F.when(F.col("year_deaths") > 0, F.col("deaths") / F.col("year_deaths"))
    return top_conflicts.join(yearly_totals, "year").select(
        "year",
        "position",
        "conflict_name",
        "events",
        "deaths",
        share.alias("year_share"),
    )


def rank_events(events: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` deadliest events per country. The input must already be deduplicated."""
    detail_columns = ["conflict_name", "where_coordinates", "date_start"]
    events_with_country = events.filter(F.col("country").isNotNull()).select(
        "country", "id", deaths(), *detail_columns
    )
    top_events = top_per_group(
        events_with_country, ["country"], [F.desc("deaths"), "id"], top_n
    )
    return top_events.select("country", "position", "id", "deaths", *detail_columns)


def profile_conflicts(events: DataFrame) -> DataFrame:
    """Summarise each conflict's totals, date range, countries, number of active years and deadliest year."""
    date_range_aggs = [
        F.min("first_day").alias("first_day"),
        F.max("last_day").alias("last_day"),
    ]
    country_year_totals = (
        events.filter(F.col("conflict_name").isNotNull())
        .select(
            "conflict_name", "year", "country", "active_year", deaths(), start_day()
        )
        .groupBy("conflict_name", "year", "country")
        .agg(
            *event_and_death_totals(),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.bool_or("active_year").alias("active"),
        )
    )
    # Each conflict now has one row per country and year. Both remaining aggregations reuse this shuffle.
    yearly_totals = (
        country_year_totals.repartition("conflict_name")
        .groupBy("conflict_name", "year")
        .agg(
            *sums("events", "deaths"),
            *date_range_aggs,
            F.bool_or("active").alias("active"),
            F.collect_list("country").alias("countries"),
        )
    )
    has_year = F.col("year").isNotNull()
    countries = F.sort_array(F.array_distinct(F.flatten(F.collect_list("countries"))))
    return yearly_totals.groupBy("conflict_name").agg(
        *sums("events", "deaths"),
        *date_range_aggs,
        F.array_join(countries, "|").alias("countries"),
        F.count_if(has_year & F.col("active")).alias("active_years"),
        F.min_by("year", F.when(has_year, F.struct(-F.col("deaths"), "year"))).alias(
            "worst_year"
        ),
    )


def sum_deaths_by_actor(events: DataFrame) -> DataFrame:
    """Sum own, opponent and civilian deaths per armed actor and year, whether the actor is side A or B."""

    def to_actor_struct(
        side_column: str, own_deaths_column: str, opponent_deaths_column: str
    ) -> Column:
        return F.struct(
            actor_name(side_column).alias("actor"),
            or_zero(own_deaths_column).alias("own_deaths"),
            or_zero(opponent_deaths_column).alias("opponent_deaths"),
            or_zero("deaths_civilians").alias("civilian_deaths"),
        )

    # Pre-aggregate so that names are normalised once per actor pair and year rather than once per event.
    pair_totals = events.groupBy("side_a", "side_b", "year").agg(
        F.count("*").alias("involvements"),
        *sums("deaths_a", "deaths_b", "deaths_civilians"),
    )
    sides = F.array(
        to_actor_struct("side_a", "deaths_a", "deaths_b"),
        to_actor_struct("side_b", "deaths_b", "deaths_a"),
    )
    return (
        pair_totals.select("year", "involvements", F.inline(sides))
        .filter(F.col("actor").isNotNull())
        .groupBy("actor", "year")
        .agg(*sums("involvements", "own_deaths", "opponent_deaths", "civilian_deaths"))
    )


def top_conflicts_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten deadliest conflicts per year."""
    return rank_conflicts(tables.events(spark, data_dir))


def deadliest_events_per_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten deadliest events per country after deduplicating re-released events."""
    historical = tables.historical(spark, data_dir)
    candidates = tables.candidates(spark, data_dir)
    return rank_events(deduplicate_feeds(historical, candidates))


def conflict_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for every conflict in either feed."""
    return profile_conflicts(tables.events(spark, data_dir))


def actor_year_tolls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return own, opponent and civilian deaths per armed actor and year."""
    return sum_deaths_by_actor(tables.events(spark, data_dir))
