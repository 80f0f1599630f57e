"""Handle schema drift by conforming feeds to a common schema, using only projections and no shuffles."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, StructField, StructType

from tollbook.functions.conversion import convert, quote_identifier


def _positions(names: Sequence[str]) -> dict[str, int]:
    """Map each lowercased name to the position of its first occurrence."""
    positions: dict[str, int] = {}
    for position, name in enumerate(names):
        positions.setdefault(name.lower(), position)
    return positions


def require_columns(df: DataFrame, names: Iterable[str], description: str) -> None:
    """Raise a ``ValueError`` listing every required column that is missing from ``df``, if any."""
    existing_columns = _positions(df.columns)
    missing_columns = [name for name in names if name.lower() not in existing_columns]
    if missing_columns:
        raise ValueError(
            f"{description} lacks the columns {', '.join(missing_columns)}"
        )


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` to exactly the column names, casing, order and types of ``schema``.

    Names are matched case-insensitively, and the first match is used. Missing columns and
    values that cannot be converted become null.
    """
    positions = _positions(df.columns)
    select_exprs = []
    for field in schema:
        position = positions.get(field.name.lower())
        if position is None:
            cast_expr = convert("NULL", NullType(), field.dataType)
        else:
            cast_expr = convert(
                f"_{position}", df.schema[position].dataType, field.dataType
            )
        select_exprs.append(f"{cast_expr} AS {quote_identifier(field.name)}")
    # Reference columns by position to disambiguate names that differ only in case.
    return df.toDF(*[f"_{position}" for position in range(len(df.columns))]).selectExpr(
        *select_exprs
    )


def cast_shared_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Apply the casing and types of ``schema`` to matching columns, leaving the others unchanged."""
    target_fields = {field.name.lower(): field for field in schema}
    return conform(
        df,
        StructType(
            [target_fields.get(field.name.lower(), field) for field in df.schema]
        ),
    )


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Append each column of ``schema`` that is missing from ``df`` as a typed null."""
    existing_columns = _positions(df.columns)
    missing_fields = [
        field for field in schema if field.name.lower() not in existing_columns
    ]
    return df.select(
        "*",
        *[
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in missing_fields
        ],
    )


def align_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema``, using its order and casing but preserving the source types."""
    require_columns(df, schema.names, "the feed")
    positions = _positions(df.columns)
    fields = [
        StructField(name, df.schema[positions[name.lower()]].dataType)
        for name in schema.names
    ]
    return conform(df, StructType(fields))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns by name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def union_feeds(reference_df: DataFrame, *other_dfs: DataFrame) -> DataFrame:
    """Conform all feeds to the schema of ``reference_df`` and union them, keeping duplicates."""
    return union_all(
        [reference_df, *[conform(df, reference_df.schema) for df in other_dfs]]
    )
