"""Distinct counts, quantiles and frequent values with bounded error."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.events import deaths
from tollbook.sinks.publish import write_parquet
from tollbook.sources import tables
from tollbook.workspace import new_scratch_path

# A sketch of 2^14 registers takes at most 16 KiB and has a standard error of about 0.8%.
SKETCH_BITS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def _has_place() -> Column:
    return F.col("country").isNotNull() & F.col("where_coordinates").isNotNull()


def sketch_places(events: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the distinct ``places`` and ``events`` per region and year."""
    place_hash = F.when(_has_place(), F.xxhash64("country", "where_coordinates"))
    return events.groupBy("region", "year").agg(
        F.hll_sketch_agg(place_hash, SKETCH_BITS).alias("places"),
        F.hll_sketch_agg("id", SKETCH_BITS).alias("events"),
    )


def estimate_places(sketches: DataFrame) -> DataFrame:
    """Estimate distinct places and events per region and year, per region and overall, using only the sketches.

    Sketches from different loads can be passed together; overlapping values are counted once.
    """
    scope = F.get(
        F.lit(["year", "region", "all"]), F.grouping("region") + F.grouping("year")
    )
    estimates = [
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in ("places", "events")
    ]
    return (
        sketches.rollup("region", "year")
        .agg(scope.alias("scope"), *estimates)
        .select("scope", "region", "year", "places", "events")
    )


def estimate_toll_quantiles(events: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate quantiles of deaths per event by region and type of violence, to within ``rank_error``."""
    quantiles = F.percentile_approx(
        deaths(), list(QUANTILES.values()), round(1 / rank_error)
    )
    group_stats = events.groupBy("region", "type_of_violence").agg(
        F.count("*").alias("events"), quantiles.alias("quantiles")
    )
    quantile_columns = {
        name: F.get("quantiles", index) for index, name in enumerate(QUANTILES)
    }
    return group_stats.withColumns(quantile_columns).drop("quantiles")


def find_frequent_places(events: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return the places that account for at least ``1 / inverse_support`` of the rows that have a place.

    Partial aggregation before the shuffle makes exact counts as cheap as approximate ones.
    """
    place_counts = (
        events.filter(_has_place())
        .groupBy("country", "where_coordinates")
        .agg(F.count("*").alias("events"))
    )
    return place_counts.filter(
        F.col("events") * inverse_support >= place_counts.agg(F.sum("events")).scalar()
    )


def approx_places_affected(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write sketches per region and year to ``folder``, and estimate distinct places and events from them."""
    sketches = sketch_places(tables.events(spark, data_dir))
    return estimate_places(
        write_parquet(sketches, folder or new_scratch_path(spark, "sketches"))
    )


def approx_death_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of deaths per event."""
    return estimate_toll_quantiles(tables.events(spark, data_dir))


def approx_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the places where events occur most frequently."""
    return find_frequent_places(tables.events(spark, data_dir))
