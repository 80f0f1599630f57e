"""Expressions for normalising names and mapping codes to labels."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def fold_name(name: Column | str) -> Column:
    """Lowercase and trim a name, and collapse repeated spaces. Accents are preserved."""
    name = F.trim(name)
    return F.lower(
        F.when(name.contains("  "), F.regexp_replace(name, " +", " ")).otherwise(name)
    )


def decode(code: Column, labels: Mapping[object, str]) -> Column:
    """Map a code to its label. Unmapped codes are cast to string, and null stays null."""
    return F.coalesce(
        *[F.when(code == key, label) for key, label in labels.items()],
        code.cast("string")
    )
