"""Read feeds as Parquet file streams with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollbook.files import exists, is_directory
from tollbook.operators.conform import conform
from tollbook.schema import CANDIDATE_SCHEMA, DRIFTED_CANDIDATE_SCHEMA, REVISION_SCHEMA
from tollbook.sources import tables


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int = 1000
) -> DataFrame:
    """Stream Parquet files from a path or glob pattern, reading at most ``max_files`` per micro-batch."""
    if exists(spark, path) and not is_directory(spark, path):
        # The file source rejects a single file path, but accepts a glob that matches only that file.
        parent_dir, _, file_name = path.rpartition("/")
        path = f"{parent_dir}/{{{file_name}}}"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", max_files)
        .parquet(path)
    )


def read_candidate_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream provisional events from ``data_dir``, conformed to ``CANDIDATE_SCHEMA``."""
    raw_candidates = read_stream(
        spark, tables.location(data_dir, tables.CANDIDATES), DRIFTED_CANDIDATE_SCHEMA
    )
    return conform(raw_candidates, CANDIDATE_SCHEMA)


def read_revision_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream revisions from ``data_dir``."""
    return read_stream(
        spark, tables.location(data_dir, tables.REVISIONS), REVISION_SCHEMA
    )
