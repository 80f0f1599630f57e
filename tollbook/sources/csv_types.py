"""Inferring the column types of CSV files from all their values."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tollbook.functions.conversion import DECIMAL_NUMBER
from tollbook.schema import BOOLEAN, DOUBLE, LONG, STRING
from tollbook.sources.csv_text import field_value, split_records

# One bit for each kind of value, so that the kinds seen in a column can be merged with ``bit_or``.
_MISSING = 1
_INTEGER = 2
_DECIMAL = 4
_TRUTH = 8
_TEXT = 16
_TYPES = {"bigint": LONG, "double": DOUBLE, "boolean": BOOLEAN, "string": STRING}


def _kind(value: Column) -> Column:
    text = F.trim(value)
    return (
        F.when(value.isNull(), _MISSING)
        .when(
            text.rlike(r"\A[+-]?+\d++\z") & text.try_cast("long").isNotNull(), _INTEGER
        )
        .when(text.rlike(rf"\A{DECIMAL_NUMBER}\z"), _DECIMAL)
        .when(text.rlike(r"\A(?i:true|false)\z"), _TRUTH)
        .otherwise(_TEXT)
    )


def _narrowest_type(kinds: Column) -> Column:
    def only(allowed: int) -> Column:
        return kinds.bitwiseOR(allowed) == allowed

    return (
        F.when(only(_INTEGER), "bigint")
        .when(only(_MISSING | _INTEGER | _DECIMAL), "double")
        .when(only(_MISSING | _TRUTH), "boolean")
        .otherwise("string")
    )


def _sound_records(files: DataFrame) -> DataFrame:
    return split_records(files.select("file_id", "content")).filter(~F.col("malformed"))


def _value_kinds(records: DataFrame) -> DataFrame:
    cells = records.select("*", F.posexplode("header").alias("index", "column_name"))
    return cells.withColumns(
        {"position": F.col("index") + 1, "kind": _kind(field_value(F.col("index")))}
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """For each file and header position, the number of ``missing`` values and the ``inferred_type``.

    As in dataframe libraries without nullable integers, whole numbers with a gap are doubles.
    """
    return (
        _value_kinds(_sound_records(files))
        .groupBy("file_id", "position", "column_name")
        .agg(
            F.count_if(F.col("kind") == _MISSING).alias("missing"),
            _narrowest_type(F.bit_or("kind")).alias("inferred_type"),
        )
    )


def infer_schema(files: DataFrame) -> StructType:
    """One schema that fits all files."""
    return schema_for_records(_sound_records(files))


def schema_for_records(records: DataFrame) -> StructType:
    """One schema that fits all rows of a ``header`` and ``fields``. Only one row per column name is collected."""
    columns = (
        _value_kinds(records)
        .groupBy("column_name", "position")
        .agg(F.bit_or("kind").alias("kind"))
        .groupBy(F.lower("column_name"))
        .agg(
            F.min("position").alias("position"),
            F.max("column_name").alias("name"),
            _narrowest_type(F.bit_or("kind")).alias("type"),
        )
        .select("position", "name", "type")
    )
    return StructType(
        [StructField(name, _TYPES[kind]) for _, name, kind in sorted(columns.collect())]
    )
