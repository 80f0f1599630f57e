"""Path helpers built on the Hadoop FileSystem API, so they work with any URI that Spark can read."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


def qualified(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of ``location``, so that task code uses the same file system as Spark."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark URI to a PyArrow file system and path for use in Python workers."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path)


def is_directory(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is a directory rather than a file or glob pattern."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.exists(path) and fs.getFileStatus(path).isDirectory()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    if not (statuses := fs.globStatus(path)):
        return []
    # Join the paths in the JVM to fetch them in one Py4J call instead of several per path.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    return spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


@contextmanager
def listing_in_bulk(spark: SparkSession) -> Iterator[None]:
    """Cap file listing at two tasks per core, instead of one per directory, for scans created in this context."""
    original_parallelism = spark.conf.get(_LISTING_PARALLELISM_KEY)
    spark.conf.set(
        _LISTING_PARALLELISM_KEY,
        min(int(original_parallelism), 2 * spark.sparkContext.defaultParallelism),
    )
    try:
        yield
    finally:
        spark.conf.set(_LISTING_PARALLELISM_KEY, original_parallelism)


def get_partition_dir_name(spark: SparkSession, column: str, value: str | None) -> str:
    """Return the directory name that Spark uses for a partition column value."""
    return spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString(
        column, value
    )


def reject_wildcards(location: str) -> None:
    """Raise if an output path contains a wildcard, which writes treat literally but reads expand."""
    if re.search(r"[*?\[\]{}]", location):
        raise ValueError(f"an output path must not hold a wildcard: {location}")


def check_safe_to_overwrite(spark: SparkSession, folder: str) -> None:
    """Raise unless ``folder`` is new, empty or previous Spark output, to prevent data loss from a mistyped path."""
    reject_wildcards(folder)
    if not exists(spark, folder):
        return
    entries = (
        glob_paths(spark, f"{folder}/*") if is_directory(spark, folder) else [folder]
    )
    for entry in entries:
        if not re.match(r"part-|[_.]|\w+=", entry.rpartition("/")[2]):
            raise ValueError(
                f"refusing to replace {folder}, as Spark did not write {entry}"
            )
