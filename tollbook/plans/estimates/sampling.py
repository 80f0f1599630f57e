"""Stratified sampling of events for manual review by coders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.operators.joins import join_lookup
from tollbook.operators.ranking import top_per_group
from tollbook.operators.versions import deduplicate_events
from tollbook.sources import tables


def draw_stratified_sample(
    historical: DataFrame,
    strata: Sequence[str] = ("region", "type_of_violence"),
    size: int = 50,
    seed: int = 0,
) -> DataFrame:
    """Sample up to ``size`` events per stratum, with a ``weight`` that scales them to the stratum total.

    Selects the events with the smallest hash of id and ``seed``, so the sample is independent of
    row order and remains mostly stable as new events arrive.
    """
    events = deduplicate_events(historical, *strata)
    sampled = top_per_group(
        events.withColumn("lot", F.xxhash64("id", F.lit(seed))),
        strata,
        ["lot", "id"],
        size,
    )
    weight = F.col("count") / F.least("count", F.lit(size))
    return join_lookup(sampled, events.groupBy(*strata).count(), strata).select(
        "id", *strata, weight.alias("weight")
    )


def review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of up to 50 historical events per region and type of violence."""
    return draw_stratified_sample(tables.historical(spark, data_dir))
