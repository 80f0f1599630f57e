"""A Parquet table with versioned commits, so an interrupted job cannot corrupt it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollbook.files import exists, glob_paths, reject_wildcards
from tollbook.operators.joins import join_lookup
from tollbook.operators.versions import get_latest_records
from tollbook.schema import LONG, build_schema

_SNAPSHOT, _CHANGES = "snapshot", "changes"
_COMMIT_OPTIONS = {
    "partitionOverwriteMode": "static",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
}


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame the optimizer knows is empty, so joins and unions with it are optimized away."""
    return (
        spark.range(1)
        .select([F.lit(None).cast(f.dataType).alias(f.name) for f in schema])
        .limit(0)
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table made up of the latest snapshot under ``root`` and the changes committed after it.

    Each commit has its own directory and becomes visible only once Spark writes its ``_SUCCESS``
    marker. Concurrent readers are supported, but only one writer may run at a time.

    ``combine`` merges rows from multiple commits, for example by deduplicating to the latest row
    per key or by summing; without it, rows accumulate. Every ``fold_after`` commits the changes
    are compacted into a snapshot, which bounds the read cost. Commits older than the two latest
    snapshots are never read again and may be expired. Without a ``schema`` the table accepts
    any columns and cannot be read before its first commit.

    With ``bucket_by``, commits are hash-partitioned on those columns, and a lookup reads only the
    buckets that contain its keys.
    """

    spark: SparkSession
    root: str
    schema: StructType | None = None
    combine: Callable[[DataFrame], DataFrame] | None = None
    fold_after: int = 16
    bucket_by: Sequence[str] = ()
    buckets: int = 32

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return max((commit_version for commit_version, _ in self._commits()), default=0)

    def read(
        self, version: int | None = None, only: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version``, defaulting to the latest.

        ``only`` contains the keys to look up. Other rows are filtered out before commits are merged.
        """
        commits = self._live_commits(version)
        paths = [self._folder(*commit) for commit in commits]
        if only is not None and self.bucket_by:
            bucket_ids = [
                bucket_id
                for (bucket_id,) in only.select(self._bucket()).distinct().collect()
            ]
            bucket_paths = (
                f"{path}/part={bucket_id}" for path in paths for bucket_id in bucket_ids
            )
            paths = [
                bucket_path
                for bucket_path in bucket_paths
                if exists(self.spark, bucket_path)
            ]
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"nothing has been committed under {self.root}")
            return empty_frame(self.spark, self.schema)
        df = self.spark.read.load(
            paths, "parquet", self.schema, recursiveFileLookup=True
        )
        if only is not None:
            df = join_lookup(df, only, only.columns, "left_semi")
        if self.combine and len(commits) > 1:
            return self.combine(df).select(df.columns)
        return df

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as a full snapshot. It may be derived from the table itself."""
        self._write(df, version or self.version() + 1, _SNAPSHOT)

    def append(self, changes: DataFrame, version: int) -> None:
        """Commit ``changes``, whose rows must already be combined, as ``version``.

        Retries are idempotent: repeating a commit overwrites it instead of duplicating its rows.
        """
        self._write(changes, version, _CHANGES)
        if self.combine and len(self._live_commits(version)) > self.fold_after:
            self.fold(version)

    def fold(
        self, version: int, transform: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> None:
        """Compact the table as of ``version`` into one snapshot, applying ``transform`` before writing."""
        if len(self._live_commits(version)) > 1:
            self._write(transform(self.read(version)), version, _SNAPSHOT)

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*self.bucket_by), F.lit(self.buckets))

    def _folder(self, version: int, commit_type: str) -> str:
        return f"{self.root}/{version:010d}-{commit_type}"

    def _write(self, df: DataFrame, version: int, commit_type: str) -> None:
        reject_wildcards(self.root)
        columns = self.schema.names if self.schema else df.columns
        writer = df.select(columns).write
        if self.bucket_by:
            bucketed_df = df.select(*columns, self._bucket().alias("part")).hint(
                "rebalance", "part"
            )
            writer = bucketed_df.write.partitionBy("part")
        writer.mode("overwrite").options(**_COMMIT_OPTIONS).parquet(
            self._folder(version, commit_type)
        )

    def _commits(self) -> list[tuple[int, str]]:
        markers = glob_paths(
            self.spark, f"{self.root}/*-{{{_SNAPSHOT},{_CHANGES}}}/_SUCCESS"
        )
        name_parts = (marker.split("/")[-2].split("-") for marker in markers)
        commits = [(int(version), commit_type) for version, commit_type in name_parts]
        return sorted(commits, key=lambda commit: (commit[0], commit[1] == _SNAPSHOT))

    def _live_commits(self, version: int | None) -> list[tuple[int, str]]:
        live_commits: list[tuple[int, str]] = []
        for commit_version, commit_type in self._commits():
            if version is not None and commit_version > version:
                break
            if commit_type == _SNAPSHOT:
                live_commits.clear()
            live_commits.append((commit_version, commit_type))
        return live_commits


class UpsertTable:
    """A :class:`VersionedTable` that keeps the most recently committed row for each key."""

    def __init__(
        self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str]
    ) -> None:
        self._table = VersionedTable(
            spark,
            root,
            build_schema(schema, version=LONG),
            lambda df: get_latest_records(df, keys, ["version"]),
        )

    def version(self) -> int:
        """Return the latest committed version, or 0 if there is none."""
        return self._table.version()

    def upsert(self, df: DataFrame, version: int) -> None:
        """Commit new and updated rows as ``version`` without rewriting unchanged rows."""
        self._table.append(df.withColumn("version", F.lit(version).cast(LONG)), version)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally restricted to the keys in ``only``."""
        return self._table.read(only=only).drop("version")
