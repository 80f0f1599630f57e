"""Conform and union the two landed feeds into one event table, exposing each step for inspection."""

from pyspark.sql import DataFrame, SparkSession

from tollbook.functions.events import violence
from tollbook.operators.conform import (
    align_columns,
    cast_shared_columns,
    conform,
    add_missing_columns,
)
from tollbook.schema import EVENT_COLUMNS
from tollbook.sinks.batches import land_batches, read_batches
from tollbook.sinks.publish import write_parquet
from tollbook.sources import tables
from tollbook.workspace import new_scratch_path


def scan_historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows from the historical feed's Parquet files."""
    return tables.historical(spark, data_dir)


def cast_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate feed with the columns shared by both feeds cast to the historical types."""
    return cast_shared_columns(
        tables.read_raw_candidates(spark, data_dir),
        tables.historical(spark, data_dir).schema,
    )


def fill_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate feed with any missing historical columns added as nulls."""
    return add_missing_columns(
        tables.read_raw_candidates(spark, data_dir),
        tables.historical(spark, data_dir).schema,
    )


def align_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select exactly the historical columns, in order, from the candidate feed without casting them."""
    return align_columns(
        fill_candidates(spark, data_dir), tables.historical(spark, data_dir).schema
    )


def conform_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the candidate feed to the historical feed's runtime schema."""
    return conform(
        tables.read_raw_candidates(spark, data_dir),
        tables.historical(spark, data_dir).schema,
    )


def unite_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the historical and conformed candidate feeds. Events are not deduplicated across releases."""
    return tables.events(spark, data_dir)


def project_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the event columns from the union of both feeds."""
    return unite_feeds(spark, data_dir).select(*EVENT_COLUMNS)


def label_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event columns of both feeds with a text label for the type of violence."""
    return project_events(spark, data_dir).select("*", violence())


def unified_events(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write both feeds as one event table partitioned by year, and return the written rows."""
    # Rebalancing writes a small year as one file and splits a large year across several tasks.
    rebalanced = label_events(spark, data_dir).hint("rebalance", "year")
    return write_parquet(
        rebalanced, folder or new_scratch_path(spark, "events"), partition_by=["year"]
    )


def land_candidates(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land the typed candidate feed as one replaceable batch per release, and return the lake's rows."""
    folder = folder or new_scratch_path(spark, "candidates")
    candidates = tables.candidates(spark, data_dir)
    land_batches(candidates, folder)
    return read_batches(spark, folder, candidates.schema)
