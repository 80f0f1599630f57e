"""Deduplicate feeds that contain multiple copies or versions of a record."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollbook.operators.ranking import top_per_group


def deduplicate_events(events: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and ``columns`` once per event, assuming rows with the same id are exact duplicates.

    Only the selected columns are shuffled, and duplicates are dropped map-side before the shuffle.
    """
    return events.select("id", *columns).distinct()


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``. Nulls sort before any value."""
    return top_per_group(
        df, keys, [F.desc(name) for name in order_by], 1, "_rank"
    ).drop("_rank")


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``."""
    return top_per_group(df, keys, [F.asc(name) for name in order_by], 1, "_rank").drop(
        "_rank"
    )
