"""Event and death totals by year, region and conflict, computed from the data lakes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.events import deaths, sums
from tollbook.plans.ingest.pages import PageLake
from tollbook.plans.ingest.releases import CURRENT_RELEASES, ReleaseLake
from tollbook.plans.revisions.rereleases import (
    PRECEDENCE_ORDER,
    deduplicate_feeds,
    read_typed_feeds,
)
from tollbook.schema import DEATH_COLUMNS, HISTORICAL_VERSION
from tollbook.sources import tables
from tollbook.workspace import new_scratch_path, stage

REPORT_DIMENSIONS = ("year", "region", "conflict_name")


def aggregate_by_dimensions(
    spark: SparkSession, historical_path: str, candidate_path: str
) -> DataFrame:
    """Aggregate by each report dimension, naming it in ``question`` and leaving the other two null.

    ``records`` and ``recorded_deaths`` cover all ingested rows; ``events`` and ``deaths`` are deduplicated.
    """
    required_columns = ("id", *REPORT_DIMENSIONS, *DEATH_COLUMNS, *PRECEDENCE_ORDER)
    # The rows are used three times, so stage them to scan the lakes' many files only once.
    historical, candidates = map(
        stage,
        read_typed_feeds(spark, historical_path, candidate_path, required_columns),
    )
    records = historical.unionByName(candidates, allowMissingColumns=True)
    record_measures = records.select(
        *REPORT_DIMENSIONS, F.lit(1).alias("records"), deaths().alias("recorded_deaths")
    )
    event_measures = deduplicate_feeds(historical, candidates).select(
        *REPORT_DIMENSIONS, F.lit(1).alias("events"), deaths()
    )
    measures = ["records", "recorded_deaths", "events", "deaths"]
    dimension_name = F.coalesce(
        *[F.when(F.grouping(name) == 0, name) for name in REPORT_DIMENSIONS]
    )
    return (
        record_measures.unionByName(event_measures, allowMissingColumns=True)
        .fillna(0, measures)
        .groupingSets([[name] for name in REPORT_DIMENSIONS], *REPORT_DIMENSIONS)
        .agg(dimension_name.alias("question"), *sums(*measures))
        .select("question", *REPORT_DIMENSIONS, *measures)
    )


def lake_answers(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest the pages and all releases into the data directory ``root``, and aggregate by each dimension."""
    root = root or new_scratch_path(spark, "lakes")
    page_lake = PageLake(spark, tables.location(root, tables.HISTORICAL))
    release_lake = ReleaseLake(spark, tables.location(root, tables.CANDIDATES))
    page_lake.ingest(tables.responses(spark, data_dir), HISTORICAL_VERSION)
    for releases in (CURRENT_RELEASES, {22: range(1, 13)}):
        release_lake.ingest_releases(tables.downloads(spark, data_dir), releases)
    return aggregate_by_dimensions(spark, page_lake.root, release_lake.root)
