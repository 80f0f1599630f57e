"""Read and write plain Parquet datasets partitioned by batch, which other tools can read directly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tollbook.files import reject_wildcards
from tollbook.sinks.publish import write_parquet


def land_batches(df: DataFrame, folder: str) -> None:
    """Overwrite the ``batch`` partitions present in ``df``, leaving other partitions unchanged."""
    reject_wildcards(folder)
    # Rebalance so that a small batch is written as one file and a large one is split across tasks.
    writer = df.hint("rebalance", "batch").write.mode("overwrite")
    writer.option("partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(
        folder
    )


def land_batch(df: DataFrame, folder: str, batch: str) -> None:
    """Overwrite one batch partition with ``df``. Unlike :func:`land_batches`, empty input clears the partition."""
    if not batch or set(batch) & set("/=%:"):
        raise ValueError(f"{batch!r} cannot name a batch")
    write_parquet(df.drop("batch"), f"{folder}/batch={batch}")


def read_batches(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read all batches in ``folder``. Declaring ``batch`` in the schema keeps values like ``7`` as strings."""
    return spark.read.schema(schema).parquet(folder).select(schema.names)
