"""End-to-end pipeline that ingests raw pages and releases into the lake and publishes the report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.files import exists
from tollbook.plans.ingest.pages import PageLake
from tollbook.plans.ingest.releases import CURRENT_RELEASES, ReleaseLake, Releases
from tollbook.plans.reports.fatalities import publish_report, sum_fatalities
from tollbook.schema import EVENT_COLUMNS, HISTORICAL_VERSION, STRING, build_schema
from tollbook.sinks.publish import Table
from tollbook.sinks.versioned import VersionedTable
from tollbook.sources import tables
from tollbook.sources.releases import release_batches
from tollbook.workspace import new_scratch_path


def ingest_and_report(
    responses: DataFrame,
    downloads: DataFrame,
    root: str,
    table: Table,
    api_version: str = HISTORICAL_VERSION,
    releases: Releases = CURRENT_RELEASES,
) -> DataFrame:
    """Ingest both feeds under ``root``, publish the report to ``root/report`` and ``table``, and return it.

    The report covers only the given version and releases, even if the lakes contain other data.
    The job is safe to rerun after an interruption or new downloads. Ingestion skips data already
    recorded in the ledgers, and publishing is skipped if the existing report reflects the same ledger state.
    """
    spark = responses.sparkSession
    page_lake = PageLake(spark, f"{root}/historical")
    release_lake = ReleaseLake(spark, f"{root}/candidates")
    page_lake.ingest(responses, api_version)
    release_lake.ingest_releases(downloads, releases)

    report_path = f"{root}/report"
    publish_state = VersionedTable(
        spark, f"{root}/published", build_schema(edition=STRING)
    )
    batches = sorted(
        label
        for year in releases
        for label in release_batches(year, releases[year]).values()
    )
    fingerprint = f"version {api_version} at {page_lake.edition()}, {batches} at {release_lake.edition()}, to {table.name}"
    outputs_exist = exists(spark, report_path) and (
        not table.in_catalog or spark.catalog.tableExists(table.name)
    )
    if (
        outputs_exist
        and not publish_state.read().filter(F.col("edition") == fingerprint).isEmpty()
    ):
        return spark.read.parquet(report_path)

    events = tables.unite(
        page_lake.scan(*EVENT_COLUMNS, shelves=[api_version]),
        release_lake.scan(*EVENT_COLUMNS, shelves=batches),
    )
    report = publish_report(
        sum_fatalities(events), report_path, table, single_file=False
    )
    publish_state.replace(
        spark.range(1, numPartitions=1).select(F.lit(fingerprint).alias("edition"))
    )
    return report


def raw_feeds_to_report(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    table: Table | None = None,
) -> DataFrame:
    """Ingest the raw responses and downloads in ``data_dir``, then publish and return the report."""
    return ingest_and_report(
        tables.responses(spark, data_dir),
        tables.downloads(spark, data_dir),
        root or new_scratch_path(spark, "lake"),
        table or Table.fresh(spark, "fatalities"),
    )
