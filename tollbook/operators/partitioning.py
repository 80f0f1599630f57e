"""Increase parallelism for inputs that are small but expensive to process."""

from pyspark.sql import Column, DataFrame


def ensure_min_partitions(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a scan to the default parallelism if it has fewer partitions; otherwise return it unchanged.

    Raw pages and files compress so well that a single input split can take minutes to parse.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions, *keys)
    )
