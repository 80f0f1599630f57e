"""Spark session setup for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These take effect only when the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression dominates the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These feeds compress well, so scale up size estimates to avoid broadcasting large tables.
    "spark.sql.sources.fileCompressionFactor": "5",
    # Avoid falling back to sort-based aggregation for sketches over a few hundred region-year groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    # The JVM does not JIT-compile methods above this size, so fall back from whole-stage codegen for them.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Use RocksDB because streaming state is kept per event id and outgrows the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Each raw feed row holds an entire page or file, so the default 4,096-row batch would take gigabytes.
RAW_FEED_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "32"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    settings = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("tollbook").config(map=settings)
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for key, value in RECOMMENDED_SETTINGS.items():
        if key not in settings and not spark_conf.contains(key):
            spark.conf.set(key, value)
    return spark
