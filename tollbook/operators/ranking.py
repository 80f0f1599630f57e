"""Ranks, row numbers and running totals that avoid shuffling an entire table or group to a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollbook.operators.joins import join_lookup
from tollbook.workspace import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    output_col: str = "position",
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based row number in ``output_col``.

    For limits up to 1,000, Spark applies the limit to each input partition before the shuffle
    (a partial ``WindowGroupLimit``), so skewed groups are pruned on the map side.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(output_col, row_number).filter(F.col(output_col) <= limit)


def mode_per_group(
    counts_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``value_cols`` with the highest ``count`` per key as ``usual_<name>``. Ties go to the smallest values."""
    mode = F.min(F.struct(-F.col("count"), *value_cols))
    return counts_df.groupBy(*keys).agg(
        *[mode[name].alias(f"usual_{name}") for name in value_cols]
    )


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a global 1-based row number sorted by ``order_by``. Output partitions follow the same order.

    Range partitions are sorted and numbered in parallel; only their row counts are collected to the driver.
    """
    partitioned_df = (
        df.repartitionByRange(partitions, *order_by)
        if partitions
        else df.repartitionByRange(*order_by)
    )
    numbered_df = checkpoint(
        partitioned_df.sortWithinPartitions(*order_by).select(
            "*",
            F.spark_partition_id().alias("_range"),
            F.monotonically_increasing_id()
            .bitwiseAND(_ROW_INDEX_MASK)
            .alias(output_col),
        )
    )
    row_counts = dict(numbered_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (row_counts.get(index, 0) for index in range(max(row_counts, default=0))),
        initial=1,
    )
    partition_offset = F.expr(f"array({', '.join(map(str, offsets))})[_range]")
    return numbered_df.withColumn(
        output_col, F.col(output_col) + partition_offset
    ).drop("_range")


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of the non-null ``value_col`` per group, ordered by ``order_by``.

    Range partitioning spreads skewed groups across tasks. Each partition is summed independently,
    then offset by the group's totals from preceding partitions.
    """
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_keys = [*keys, "_range"]
    cumulative_total = F.sum("_total").over(Window.partitionBy(*keys).orderBy("_range"))
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(F.sum(value_col).alias("_total"))
        .select(*partition_keys, (cumulative_total - F.col("_total")).alias("_carried"))
    )
    local_sums_df = partitioned_df.withColumn(
        output_col,
        F.sum(value_col).over(Window.partitionBy(*partition_keys).orderBy(order_by)),
    )
    return join_lookup(local_sums_df, offsets_df, partition_keys).select(
        *df.columns, (F.col(output_col) + F.col("_carried")).alias(output_col)
    )
