"""Shared storage for intermediate results that must survive executor loss."""

import gc
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach, as named in ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tollbook-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def generate_unique_name(prefix: str) -> str:
    """Generate a directory or table name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory for a job with no configured location."""
    return f"{get_shared_dir(spark).rstrip('/')}/{generate_unique_name(prefix)}"


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory, truncating its lineage."""
    get_shared_dir(frame.sparkSession)
    return frame.checkpoint()


def stage(frame: DataFrame, compression: str | None = None) -> DataFrame:
    """Materialize ``frame`` like :func:`checkpoint`, but as Parquet to enable column pruning and size statistics."""
    staging_dir = new_scratch_path(frame.sparkSession, "stage")
    frame.write.parquet(staging_dir, compression=compression)
    return frame.sparkSession.read.schema(frame.schema).parquet(staging_dir)


def release_shuffle_files(spark: SparkSession) -> None:
    """Trigger GC, since Spark frees shuffle files of materialized steps only once their plans are garbage-collected."""
    gc.collect()
    spark._jvm.System.gc()
