"""Fit a power law to the tail of the deaths-per-event distribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.events import deaths
from tollbook.operators.versions import deduplicate_events
from tollbook.sources import tables


def fit_power_law_tails(
    historical_df: DataFrame, tail_threshold: int = 10, large_threshold: int = 100
) -> DataFrame:
    """Return the exponent ``alpha`` and the expected and observed large-event counts per region and violence type.

    ``alpha`` is the discrete maximum-likelihood estimate of Clauset, Shalizi and Newman (2009), which subtracts
    0.5 from each threshold as a continuity correction. A lower ``alpha`` means very large events are more likely.
    """
    tail_bound = tail_threshold - 0.5
    large_bound = large_threshold - 0.5
    death_count = F.col("deaths")
    event_count = F.count("*")
    alpha = 1 + event_count / F.sum(F.log(death_count / tail_bound))
    return (
        deduplicate_events(historical_df, "region", "type_of_violence", deaths())
        .filter(death_count >= tail_threshold)
        .groupBy("region", "type_of_violence")
        .agg(
            event_count.alias("tail_events"),
            alpha.alias("alpha"),
            (event_count * F.pow(large_bound / tail_bound, 1 - alpha)).alias(
                "expected_large"
            ),
            F.count_if(death_count >= large_threshold).alias("observed_large"),
        )
    )


def severity_tail_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the risk of very large events across regions and violence types."""
    return fit_power_law_tails(tables.historical(spark, data_dir))
