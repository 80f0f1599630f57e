"""Readers for the five feeds in a data directory, each a Parquet file or directory named ``<name>.parquet``.

The historical and candidate feeds may also be lakes written to those paths by the ingest jobs.
"""

from pyspark.sql import DataFrame, SparkSession

from tollbook.operators.conform import conform, require_columns, union_feeds
from tollbook.schema import (
    CANDIDATE_SCHEMA,
    DOWNLOAD_SCHEMA,
    EVENT_COLUMNS,
    RESPONSE_SCHEMA,
    REVISION_SCHEMA,
)
from tollbook.sinks.lake import is_lake
from tollbook.sources.parquet import read_feed

HISTORICAL = "historical_events"
CANDIDATES = "candidate_events"
REVISIONS = "revised_events"
RESPONSES = "api_responses"
DOWNLOADS = "release_files"

# Columns that trace each lake row back to its source download.
_LINEAGE_COLUMNS = (
    "api_version",
    "pull_id",
    "page",
    "response_id",
    "folder",
    "file_name",
    "file_id",
    "record_number",
    "batch_name",
)


def location(data_dir: str, table: str) -> str:
    """Return the path of a feed in ``data_dir``."""
    return f"{data_dir}/{table}.parquet"


def _events(spark: SparkSession, path: str, *excluded_columns: str) -> DataFrame:
    events = read_feed(spark, path)
    return (
        events.drop(*_LINEAGE_COLUMNS, *excluded_columns)
        if is_lake(spark, path)
        else events
    )


def historical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the finalized events. Their stored schema is the source of truth for all other feeds."""
    return _events(spark, location(data_dir, HISTORICAL), "landed_at")


def read_raw_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the provisional events without casting their stored types."""
    return _events(spark, location(data_dir, CANDIDATES))


def candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the provisional events conformed to ``CANDIDATE_SCHEMA``, including release and landing time."""
    return conform(read_raw_candidates(spark, data_dir), CANDIDATE_SCHEMA)


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corrections, additions and withdrawals from later dataset versions."""
    return spark.read.schema(REVISION_SCHEMA).parquet(location(data_dir, REVISIONS))


def responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the response log of the paginated API."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(location(data_dir, RESPONSES))


def downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of downloaded CSV releases."""
    return spark.read.schema(DOWNLOAD_SCHEMA).parquet(location(data_dir, DOWNLOADS))


def unite(historical_feed: DataFrame, candidate_feed: DataFrame) -> DataFrame:
    """Union both feeds using the historical schema, which must contain all event columns."""
    require_columns(historical_feed, EVENT_COLUMNS, "the historical feed")
    return union_feeds(historical_feed, candidate_feed)


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all historical and provisional rows in ``data_dir``, including duplicates."""
    return unite(historical(spark, data_dir), read_raw_candidates(spark, data_dir))
