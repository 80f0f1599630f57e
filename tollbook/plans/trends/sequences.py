"""Event sequence analysis: escalations, episodes, and attacks on civilians that follow battles.

Events are pre-aggregated, so each window partition has one row per date even when keys are skewed.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.functions.dates import month_number, month_start
from tollbook.functions.events import (
    NON_STATE,
    ONE_SIDED,
    STATE_BASED,
    deaths,
    end_day,
    or_zero,
    start_day,
    sums,
    event_and_death_totals,
)
from tollbook.operators.joins import join_lookup
from tollbook.operators.versions import deduplicate_events
from tollbook.sources import tables


def find_escalations(
    historical: DataFrame, min_deaths: int = 25, factor: int = 3
) -> DataFrame:
    """Find conflict-months with at least ``min_deaths`` and over ``factor`` times the prior 12-month mean."""
    prior_year_window = (
        Window.partitionBy("conflict_name")
        .orderBy(month_number("month"))
        .rangeBetween(-12, -1)
    )
    death_count = F.col("deaths")
    return (
        deduplicate_events(
            historical,
            "conflict_name",
            month_start(start_day()).alias("month"),
            deaths(),
        )
        .dropna(subset=["conflict_name", "month"])
        .groupBy("conflict_name", "month")
        .agg(*sums("deaths"))
        .withColumn(
            "deaths_prior_year", or_zero(F.sum(death_count).over(prior_year_window))
        )
        .filter(
            (death_count >= min_deaths)
            & (12 * death_count > factor * F.col("deaths_prior_year"))
        )
    )


def sessionise_episodes(historical: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Split each conflict into episodes wherever more than ``max_gap_days`` pass after all earlier events end."""
    daily_totals = (
        deduplicate_events(
            historical, "conflict_name", start_day(), end_day(), deaths()
        )
        .dropna(subset=["conflict_name", "day"])
        .groupBy("conflict_name", "day")
        .agg(F.max("last_day").alias("last_day"), *event_and_death_totals())
    )
    conflict_window = Window.partitionBy("conflict_name").orderBy("day")
    latest_prior_end = F.max("last_day").over(
        conflict_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.datediff("day", latest_prior_end)
    return (
        daily_totals.withColumn("lull", F.when(gap > max_gap_days, gap))
        .withColumn("episode", (F.count("lull").over(conflict_window) + 1).cast("int"))
        .groupBy("conflict_name", "episode")
        .agg(
            F.min("day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            *sums("events", "deaths"),
            F.max("lull").alias("gap_days"),
        )
    )


def link_attacks_to_battles(historical: DataFrame) -> DataFrame:
    """Match each attack on civilians to the latest battle in the same country on an earlier day.

    The as-of match is precomputed in a lookup table with one row per country and day with events.
    Attacks are then equi-joined to that table.
    """
    violence_type = F.col("type_of_violence")
    events = historical.select(
        "id", "country", start_day(), violence_type, deaths()
    ).dropna(subset=["country", "day"])
    battle_id = F.when(violence_type.isin(STATE_BASED, NON_STATE), F.col("id"))
    country_days = events.groupBy("country", "day").agg(
        F.min(battle_id).alias("id"), F.min_by("deaths", battle_id).alias("deaths")
    )
    prior_days_window = (
        Window.partitionBy("country")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    battle = F.when(F.col("id").isNotNull(), F.struct("id", "day", "deaths"))
    battle_lookup = country_days.select(
        "country",
        "day",
        F.last(battle, ignorenulls=True).over(prior_days_window).alias("battle"),
    )
    attacks = deduplicate_events(
        events.filter(violence_type == ONE_SIDED), "country", "day"
    )
    return join_lookup(attacks, battle_lookup, ["country", "day"]).select(
        "id",
        F.col("battle.id").alias("battle_id"),
        F.datediff("day", "battle.day").alias("gap_days"),
        F.col("battle.deaths").alias("battle_deaths"),
    )


def escalation_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report months in which a conflict's deaths spiked relative to the preceding 12 months."""
    return find_escalations(tables.historical(spark, data_dir))


def conflict_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conflict's episodes of fighting, separated by more than 30 days of inactivity."""
    return sessionise_episodes(tables.historical(spark, data_dir))


def attacks_after_battles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most recent battle before each attack on civilians."""
    return link_attacks_to_battles(tables.historical(spark, data_dir))
