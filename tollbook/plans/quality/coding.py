"""Checks for inconsistent event coding: duplicate incidents, spelling variants and reliance on few sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.events import deaths, start_day, sums, event_and_death_totals
from tollbook.functions.text import fold_name
from tollbook.operators.joins import join_lookup, broadcast_if_small
from tollbook.operators.ranking import mode_per_group
from tollbook.operators.versions import deduplicate_events
from tollbook.schema import DEATH_COLUMNS
from tollbook.sources import tables
from tollbook.workspace import stage

NAME_COLUMNS = ("country", "conflict_name", "side_a", "side_b")


def find_duplicate_incidents(historical: DataFrame) -> DataFrame:
    """Return events that match another on day, conflict, place and all four death counts, with their group.

    A first pass shuffles only a hash of these keys, leaving a few candidate rows to compare in full.
    Each event then references its group's minimum id, so large groups are never expanded into pairs.
    """
    incident_keys = ["day", "conflict", "place", *DEATH_COLUMNS]
    hashed = historical.select(
        "id",
        start_day(),
        fold_name("conflict_name").alias("conflict"),
        fold_name("where_coordinates").alias("place"),
        *DEATH_COLUMNS,
    ).withColumn("hash", F.xxhash64(*incident_keys))
    hashed = hashed.filter(
        F.col("day").isNotNull() & (F.col("conflict") != "") & (F.col("place") != "")
    )
    duplicate_hashes = (
        hashed.groupBy("hash")
        .agg((F.min("id") < F.max("id")).alias("shared"))
        .filter("shared")
    )
    events = stage(
        hashed.join(broadcast_if_small(stage(duplicate_hashes)), "hash", "left_semi")
        .drop("hash")
        .distinct()
    )
    duplicate_groups = (
        events.groupBy(incident_keys)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("group_size"))
        .filter(F.col("group_size") > 1)
    )
    return join_lookup(events, duplicate_groups, incident_keys).select(
        "id", "first_id", "group_size"
    )


def find_spelling_variants(
    events: DataFrame, columns: Sequence[str] = NAME_COLUMNS
) -> DataFrame:
    """Return spellings that differ from a name's most frequent spelling only in case or whitespace."""
    name_keys = ["column_name", "folded"]
    spelling_counts = (
        events.unpivot([], list(columns), "column_name", "spelling")
        .filter(F.col("spelling").isNotNull())
        .groupBy("column_name", "spelling")
        .count()
        .withColumn("folded", fold_name("spelling"))
    )
    return (
        join_lookup(
            spelling_counts,
            mode_per_group(spelling_counts, name_keys, ["spelling"]),
            name_keys,
        )
        .filter(F.col("spelling") != F.col("usual_spelling"))
        .select(
            "column_name", "spelling", "usual_spelling", F.col("count").alias("records")
        )
    )


def count_by_source(historical: DataFrame) -> DataFrame:
    """Count events by country and cited original source. Events that cite none are counted under null."""
    is_single_source = (F.col("number_of_sources") == 1).alias("single")
    citations = (
        deduplicate_events(
            historical, "country", "source_original", deaths(), is_single_source
        )
        .groupBy("country", "source_original")
        .agg(
            *event_and_death_totals(),
            F.count_if("single").alias("single_report_events"),
        )
    )
    source_names = F.transform(F.split("source_original", ";"), fold_name)
    source_totals = (
        citations.withColumn(
            "source_name", F.explode_outer(F.array_except(source_names, F.lit([""])))
        )
        .groupBy("country", "source_name")
        .agg(*sums("events", "deaths", "single_report_events"))
    )
    country_totals = citations.groupBy("country").agg(
        F.sum("events").alias("country_events")
    )
    share = F.col("events") / F.col("country_events")
    return join_lookup(source_totals, country_totals, ["country"]).select(
        *source_totals.columns, share.alias("country_share")
    )


def suspected_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find historical incidents that appear to be coded more than once under different ids."""
    return find_duplicate_incidents(tables.historical(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spelling variants that split the report's rows, each with its canonical spelling."""
    return find_spelling_variants(tables.events(spark, data_dir))


def source_reliance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each country's historical events rely on each original source."""
    return count_by_source(tables.historical(spark, data_dir))
