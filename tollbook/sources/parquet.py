"""Read a feed from Parquet files, with support for schema drift between files."""

import re
from collections.abc import Collection, Iterator
from urllib.parse import unquote

import pandas as pd
from pyarrow.parquet import read_schema
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollbook.files import resolve_arrow_path, is_directory, glob_paths
from tollbook.operators.conform import conform, union_all
from tollbook.sinks.lake import is_lake, read_lake


def read_feed(
    spark: SparkSession, path: str, required_columns: Collection[str] | None = None
) -> DataFrame:
    """Read events from a landing lake, or from files with a common schema at a path or glob pattern.

    Each dataset version contains the full history, so only a lake's latest version is read.
    Passing ``required_columns`` greatly speeds up reading a lake with many batches, but other columns may be omitted.
    """
    if not is_lake(spark, path):
        return spark.read.parquet(path)
    events = read_lake(
        spark, path, required_columns and {*required_columns, "api_version"}
    )
    if len(glob_paths(spark, f"{path}/api_version=*")) < 2:
        return events
    versions = [
        version
        for (version,) in events.select("api_version").dropna().distinct().collect()
    ]
    latest_version = max(
        versions,
        key=lambda version: list(map(int, re.findall("[0-9]+", version))),
        default=None,
    )
    return events.where(F.col("api_version") == latest_version)


def _group_batches_by_schema(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def read_schema_signature(uri: str) -> str:
        file_system, path = resolve_arrow_path(uri)
        schema = read_schema(path, filesystem=file_system)
        return repr([(field.name, str(field.type)) for field in schema])

    for batch in batches:
        groups = batch["uri"].groupby(batch["uri"].map(read_schema_signature)).agg(list)
        yield pd.DataFrame({"layout": groups.index, "uris": groups.to_numpy()})


def _group_files_by_schema(spark: SparkSession, pattern: str) -> list[list[str]]:
    """Group matching paths by schema. Executors read the footers; only the grouped paths reach the driver."""
    files = (
        spark.read.format("binaryFile")
        .load(pattern)
        .selectExpr("_metadata.file_path AS uri")
    )
    paths_by_schema: dict[str, list[str]] = {}
    for signature, uris in files.mapInPandas(
        _group_batches_by_schema, "layout string, uris array<string>"
    ).collect():
        paths_by_schema.setdefault(signature, []).extend(map(unquote, uris))
    return sorted(map(sorted, paths_by_schema.values()))


def read_feed_with_schema_drift(
    spark: SparkSession, pattern: str, schema: StructType
) -> DataFrame:
    """Read all matching files and conform their columns, names and types to ``schema``.

    A plain scan fails when a column changes type between files, and drops columns missing from the
    first file. This runs one scan per distinct file schema, regardless of the number of files.
    """
    options = {"basePath": pattern} if is_directory(spark, pattern) else {}
    scans = [
        spark.read.options(**options).parquet(*paths)
        for paths in _group_files_by_schema(spark, pattern)
    ]
    if not scans:
        raise ValueError(f"no files match {pattern}")
    return union_all(conform(scan, schema) for scan in scans)
