"""Date expressions that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_day(text: Column | str) -> Column:
    """Parse the ``yyyy-MM-dd`` prefix of a timestamp string, returning null if it is not a valid date."""
    has_date_prefix = F.rlike(text, F.lit(r"\A(?!0000)\d{4}-\d\d-\d\d"))
    return F.when(has_date_prefix, F.substring(text, 1, 10).try_cast("date"))


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date, "month")


def week_start(date: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(date, "week")


def month_number(date: Column | str) -> Column:
    """Return a consecutive month index, for computing differences in calendar months."""
    return F.year(date) * 12 + F.month(date) - 1
