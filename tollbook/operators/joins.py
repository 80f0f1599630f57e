"""Null-safe, skew-tolerant joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# With a few integers per row, this limits the broadcast hash table to a few hundred megabytes.
MAX_BROADCAST_IDS = 4_000_000


def broadcast_if_small(ids: DataFrame) -> DataFrame:
    """Add a broadcast hint to materialised ids if the row count allows; larger inputs use a shuffle join.

    Spark's auto-broadcast threshold is far lower, but the other side of the join can be terabytes of raw text.
    """
    return F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with a few rows per key, using null-safe equality as ``groupBy`` does.

    Use this instead of a window to attach a group's aggregate to its rows. A window sends the whole
    group to one task; here adaptive query execution broadcasts the lookup if it is small at runtime,
    and otherwise splits skewed partitions. Skew join handling requires both sides to come directly
    from a shuffle, which the null-safe join keys ensure even when the lookup has just been
    aggregated by the same columns.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )
