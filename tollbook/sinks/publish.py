"""Publish results to Parquet directories and tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.files import check_safe_to_overwrite, reject_wildcards
from tollbook.workspace import new_scratch_path, generate_unique_name

CATALOG_FORMATS = ("parquet", "orc", "csv", "json", "delta", "iceberg")


def write_parquet(
    df: DataFrame,
    folder: str,
    mode: str = "overwrite",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write ``df`` to ``folder``, overwriting all its contents by default, and return the stored rows."""
    check_safe_to_overwrite(df.sparkSession, folder)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(df.columns)


def write_single_file(
    df: DataFrame, folder: str, order_by: Sequence[Column], mode: str = "overwrite"
) -> DataFrame:
    """Write an aggregate as one sorted Parquet file and return the stored rows.

    Rows are sorted in parallel and assigned increasing IDs, so the single write task only has to
    sort integers. With ``coalesce(1)`` that task would do the entire sort.
    """
    indexed_df = df.orderBy(*order_by).withColumn(
        "_place", F.monotonically_increasing_id()
    )
    return write_parquet(
        indexed_df.repartition(1).sortWithinPartitions("_place").drop("_place"),
        folder,
        mode,
    )


@dataclass(frozen=True)
class Table:
    """A target table for published results.

    Catalog formats are registered in the session catalog and stored at ``options["path"]`` if given.
    Any other format identifies a warehouse connector, which receives the name as its ``table`` option.
    """

    name: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        reject_wildcards(self.options.get("path", ""))

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str) -> "Table":
        """Return a catalog table unique to this run, located in the shared scratch directory."""
        return cls(
            generate_unique_name(purpose),
            options={"path": new_scratch_path(spark, purpose)},
        )

    @property
    def in_catalog(self) -> bool:
        """Whether the table uses the session catalog rather than a connector."""
        return self.format in CATALOG_FORMATS

    def write(self, df: DataFrame, mode: str = "overwrite") -> None:
        """Write ``df`` to the table using the given Spark save mode."""
        writer = df.write.format(self.format).mode(mode)
        if not self.in_catalog:
            writer.options(**self.options).save(table=self.name)
            return
        options = {**self._default_path(df.sparkSession), **self.options}
        if "path" in options:
            check_safe_to_overwrite(df.sparkSession, options["path"])
        writer.options(**options).saveAsTable(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table as a DataFrame."""
        if self.in_catalog:
            return spark.table(self.name)
        return (
            spark.read.format(self.format).options(**self.options).load(table=self.name)
        )

    def _default_path(self, spark: SparkSession) -> dict[str, str]:
        """Return a default ``path`` option for tables in an in-memory catalog.

        That catalog loses its metadata on restart and then needs an explicit path to overwrite existing files.
        """
        is_persistent = spark.conf.get("spark.sql.catalogImplementation") != "in-memory"
        if is_persistent or "." in self.name or "path" in self.options:
            return {}
        return {
            "path": f"{spark.catalog.getDatabase(spark.catalog.currentDatabase()).locationUri}/{self.name}"
        }
