"""Continuously ingest API pages and release files into ``<root>/lake``, using the batch ingest lake format.

A lake accepts a page or file only if it is newer than the stored copy. Late-arriving older copies
and micro-batches replayed after a restart are therefore no-ops.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.events import sums
from tollbook.plans.ingest.pages import PageLake
from tollbook.plans.ingest.releases import ReleaseLake
from tollbook.schema import DOWNLOAD_SCHEMA, HISTORICAL_VERSION, RESPONSE_SCHEMA
from tollbook.sources import tables
from tollbook.sources.streams import read_stream
from tollbook.streaming.job import StreamJob
from tollbook.workspace import new_scratch_path


class PageLanding(StreamJob):
    """Ingest a stream of API responses for one dataset version as typed events, quarantining invalid ones."""

    def __init__(
        self, spark: SparkSession, root: str, api_version: str = HISTORICAL_VERSION
    ) -> None:
        super().__init__(spark, root)
        self.api_version = api_version
        self.lake = PageLake(spark, f"{root}/lake")

    def prepare(self, responses: DataFrame) -> DataFrame:
        return responses.filter(F.col("api_version") == self.api_version)

    def commit(self, batch: DataFrame, version: int) -> None:
        self.lake.land_responses(batch)

    def read(self) -> DataFrame:
        return self.lake.scan()


class ReleaseLanding(StreamJob):
    """Ingest a stream of CSV files regardless of file name, quarantining malformed records."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.lake = ReleaseLake(spark, f"{root}/lake")

    def prepare(self, downloads: DataFrame) -> DataFrame:
        return downloads

    def commit(self, batch: DataFrame, version: int) -> None:
        self.lake.land_files(batch)

    def read(self) -> DataFrame:
        return self.lake.scan()


def stream_page_landing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the available responses and aggregate the lake's events by pull and year."""
    responses = read_stream(
        spark, tables.location(data_dir, tables.RESPONSES), RESPONSE_SCHEMA
    )
    events = PageLanding(spark, root or new_scratch_path(spark, "pages")).catch_up(
        responses
    )
    return events.groupBy("pull_id", "year").agg(
        F.count("*").alias("events"), *sums("deaths_civilians")
    )


def stream_release_landing(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the available downloads and aggregate the lake's events by file name and country."""
    downloads = read_stream(
        spark, tables.location(data_dir, tables.DOWNLOADS), DOWNLOAD_SCHEMA
    )
    events = ReleaseLanding(
        spark, root or new_scratch_path(spark, "releases")
    ).catch_up(downloads)
    return events.groupBy("file_name", "country").agg(
        F.count("*").alias("events"), *sums("deaths_a")
    )
