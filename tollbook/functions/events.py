"""Derived event columns and aggregates shared by all jobs."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tollbook.functions.dates import parse_day
from tollbook.functions.text import decode, fold_name
from tollbook.schema import DEATH_COLUMNS

# ``type_of_violence`` codes and their labels.
STATE_BASED, NON_STATE, ONE_SIDED = 1, 2, 3
VIOLENCE_LABELS = {
    STATE_BASED: "state-based",
    NON_STATE: "non-state",
    ONE_SIDED: "one-sided",
}


def or_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def violence() -> Column:
    """Return ``violence``: the label for the ``type_of_violence`` code."""
    return decode(F.col("type_of_violence"), VIOLENCE_LABELS).alias("violence")


def deaths() -> Column:
    """Return ``deaths``: the event's total fatalities, treating null counts as 0."""
    return reduce(operator.add, map(or_zero, DEATH_COLUMNS)).alias("deaths")


def start_day() -> Column:
    """Return ``day``: the event's start date, or null if it cannot be parsed."""
    return parse_day("date_start").alias("day")


def end_day() -> Column:
    """Return ``last_day``: the event's end date, or its start date if the end is unparseable or earlier."""
    return F.greatest(parse_day("date_start"), parse_day("date_end")).alias("last_day")


def actor_name(side: Column | str) -> Column:
    """Return the normalised name of a side's armed actor, or null for an empty side or civilians."""
    name = fold_name(side)
    return F.when(~name.isin("", "civilians"), name)


def event_and_death_totals() -> list[Column]:
    """Return the ``events`` count and ``deaths`` sum aggregates. Requires a ``deaths`` column."""
    return [F.count("*").alias("events"), F.sum("deaths").alias("deaths")]


def sums(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the same name."""
    return [F.sum(column).alias(column) for column in columns]
