"""Read CSV files of any size with Spark's native reader, using each file's own header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollbook.files import listing_in_bulk
from tollbook.schema import STRING, build_schema
from tollbook.sources.csv_text import (
    parse_header,
    is_malformed,
    split_fields,
    cast_fields,
)
from tollbook.sources.csv_types import infer_schema_from_records
from tollbook.workspace import stage


def _read_headers(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Return the ``file_path`` and ``header`` of each file that has a header."""
    with listing_in_bulk(spark):
        lines = spark.read.text(patterns).filter(
            "_metadata.file_block_start = 0 AND value != ''"
        )
    first_lines = (
        lines.select(
            "_metadata.file_path",
            "value",
            F.monotonically_increasing_id().alias("position"),
        )
        .groupBy("file_path")
        .agg(F.min_by("value", "position").alias("line"))
    )
    return first_lines.select("file_path", parse_header(F.col("line")).alias("header"))


def _scan_records(
    spark: SparkSession, patterns: list[str], max_columns: int
) -> DataFrame:
    """Read each raw ``record`` from files of up to ``max_columns`` columns; null if it has exactly one field more.

    Spark's reader finds record boundaries but cannot distinguish a short record from one with extra empty
    fields. Using a schema that no valid record matches exposes the raw text in the corrupt record column.
    """
    scan_schema = build_schema(
        **{f"_{position}": STRING for position in range(max_columns + 1)},
        _record=STRING,
    )
    # Splitting on LF preserves CRLF inside quotes. The CR left over from a blank line is treated as a comment.
    csv_options = {
        "header": True,
        "multiLine": True,
        "escape": '"',
        "lineSep": "\n",
        "comment": "\r",
    }
    with listing_in_bulk(spark):
        df = spark.read.options(**csv_options).csv(
            patterns, scan_schema, columnNameOfCorruptRecord="_record"
        )
    record = F.btrim("_record", F.lit("\r\n")).alias("record")
    # Select _0 because Spark rejects scans that reference only the corrupt record column.
    return df.select("_0", "_metadata.file_name", "_metadata.file_path", record)


def read_csv(
    spark: SparkSession,
    *patterns: str,
    schema: StructType | None = None,
    skip_malformed: bool = False,
) -> DataFrame:
    """Read CSV files into one DataFrame, using ``schema`` or inferring one from the values.

    Uses one scan for headers and one for records, regardless of the number of files or distinct headers, and
    never loads a whole file into memory. A malformed record fails the job unless ``skip_malformed`` is set.
    """
    headers = stage(_read_headers(spark, list(patterns)))
    (max_columns,) = headers.agg(F.max(F.size("header"))).first()
    if max_columns is None:
        raise ValueError(f"no file with a header matches {', '.join(patterns)}")
    raw_df = stage(_scan_records(spark, list(patterns), max_columns)).join(
        headers, "file_path"
    )
    is_valid = ~F.coalesce(is_malformed(F.col("record"), F.col("header")), F.lit(True))
    error_message = F.format_string(
        "a record of %s has more fields than its header, or an open quote", "file_name"
    )
    valid_df = raw_df.filter(
        is_valid if skip_malformed else F.assert_true(is_valid, error_message).isNull()
    )
    records = valid_df.select("header", split_fields(F.col("record")).alias("fields"))
    return cast_fields(records, schema or infer_schema_from_records(records))
