"""Deduplicate, upsert and compare candidate events that appear in multiple releases."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tollbook.functions.events import deaths, or_zero
from tollbook.operators.conform import cast_shared_columns, add_missing_columns
from tollbook.operators.versions import get_latest_records
from tollbook.plans.reports.fatalities import count_fatalities
from tollbook.schema import (
    CANDIDATE_SCHEMA,
    RELEASE_ORDER,
    REPORTED_COLUMNS,
    STRING,
    TIMESTAMP,
    select_fields,
    build_schema,
)
from tollbook.sinks.versioned import VersionedTable
from tollbook.sources import tables
from tollbook.sources.parquet import read_feed
from tollbook.sources.releases import full_year_batch, monthly_batches
from tollbook.workspace import new_scratch_path

_DOWNLOAD_POSITION_COLUMNS = ("response_id", "file_id", "record_number")

# Sort columns that determine which record to keep when a feed has duplicates of an event.
PRECEDENCE_ORDER = ("landed_at", *_DOWNLOAD_POSITION_COLUMNS, "batch")


def deduplicate_feeds(historical: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return each event's latest historical record, falling back to its latest candidate record.

    Lake rows with the same ``landed_at`` are ordered by download and position within the download.
    Rows with a null id are treated as distinct events.
    """
    flagged_historical = historical.withColumn("settled", F.lit(True))
    combined = flagged_historical.unionByName(candidates, allowMissingColumns=True)
    order_columns = [
        name for name in ("settled", *PRECEDENCE_ORDER) if name in combined.columns
    ]
    latest_records = get_latest_records(
        combined.filter(F.isnotnull("id")), ["id"], order_columns
    )
    return latest_records.unionByName(combined.filter(F.isnull("id"))).select(
        historical.columns
    )


def read_typed_feeds(
    spark: SparkSession,
    historical_path: str,
    candidates_path: str,
    columns: Collection[str] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read both feeds with :func:`read_feed`, conforming candidates to their schema without dropping columns."""
    candidates = add_missing_columns(
        cast_shared_columns(
            read_feed(spark, candidates_path, columns), CANDIDATE_SCHEMA
        ),
        CANDIDATE_SCHEMA,
    )
    return read_feed(spark, historical_path, columns), candidates


class CandidateTable:
    """A versioned table holding the latest state of each candidate event.

    Merges are idempotent and order-independent. Each merge commits a new snapshot,
    so the previous snapshot stays readable until the merge completes.
    """

    _STATE = (*RELEASE_ORDER, "code_status", *REPORTED_COLUMNS)

    def __init__(self, spark: SparkSession, root: str) -> None:
        state_schema = select_fields(CANDIDATE_SCHEMA, "id", *self._STATE)
        schema = build_schema(
            state_schema, first_landed_at=TIMESTAMP, batches=ArrayType(STRING)
        )
        self._table = VersionedTable(spark, root, schema)

    def merge(self, candidates: DataFrame) -> None:
        """Upsert typed candidate rows, keeping each event's latest record in full, including nulls."""
        updates = candidates.select(
            "id",
            *self._STATE,
            F.col("landed_at").alias("first_landed_at"),
            F.array("batch").alias("batches")
        )
        merged = (
            self._table.read()
            .unionByName(updates)
            .groupBy("id")
            .agg(
                F.max(F.struct(*self._STATE)).alias("newest"),
                F.min("first_landed_at").alias("first_landed_at"),
                F.array_distinct(F.flatten(F.collect_set("batches"))).alias("batches"),
            )
        )
        self._table.replace(merged.select("*", "newest.*"))

    def read(self) -> DataFrame:
        """Return each event's latest state, first landing time and number of ``releases``."""
        release_count = F.size("batches").cast("long").alias("releases")
        return self._table.read().select(
            "id",
            "batch",
            "landed_at",
            "first_landed_at",
            release_count,
            "code_status",
            *REPORTED_COLUMNS
        )


def compare_releases(candidates: DataFrame) -> DataFrame:
    """For each pair of overlapping releases, count shared events, changed events and shared deaths in each.

    Events with identical releases and death counts are aggregated first, so release pairs are generated
    once per distinct history rather than once per event. A history has at most one entry per release.
    """
    histories = (
        candidates.groupBy("id")
        .agg(F.sort_array(F.collect_set(F.struct("batch", deaths()))).alias("history"))
        .filter(F.size("history") > 1)
        .groupBy("history")
        .count()
    )
    count = F.col("count")
    return (
        histories.select("*", F.posexplode("history").alias("index", "a"))
        .select(
            "a",
            count,
            F.explode(F.slice("history", F.col("index") + 2, F.size("history"))).alias(
                "b"
            ),
        )
        .groupBy(F.col("a.batch").alias("batch_a"), F.col("b.batch").alias("batch_b"))
        .agg(
            F.sum(count).alias("shared_events"),
            or_zero(F.sum(F.when(F.col("a.deaths") != F.col("b.deaths"), count))).alias(
                "changed_events"
            ),
            F.sum(count * F.col("a.deaths")).alias("deaths_in_a"),
            F.sum(count * F.col("b.deaths")).alias("deaths_in_b"),
        )
    )


def compare_with_full_year(candidates: DataFrame, year: int) -> DataFrame:
    """Return events that differ between the full-year and monthly releases of a two-digit ``year``."""

    def get_latest_values(condition: Column) -> Column:
        values = F.struct(deaths(), *REPORTED_COLUMNS)
        return F.max_by(
            F.when(condition, values), F.when(condition, F.struct(*RELEASE_ORDER))
        )

    is_monthly = F.col("batch").isin(monthly_batches(year))
    is_full_year = F.col("batch") == full_year_batch(year)
    monthly = F.col("monthly")
    full_year = F.col("full")
    difference = (
        F.when(full_year.isNull(), "only_monthly")
        .when(monthly.isNull(), "only_full")
        .when(~monthly.eqNullSafe(full_year), "changed")
    )
    return (
        candidates.filter(is_monthly | is_full_year)
        .groupBy("id")
        .agg(
            get_latest_values(is_monthly).alias("monthly"),
            get_latest_values(is_full_year).alias("full"),
        )
        .select(
            "id",
            difference.alias("difference"),
            monthly["deaths"].alias("deaths_monthly"),
            full_year["deaths"].alias("deaths_full"),
        )
        .filter(F.col("difference").isNotNull())
    )


def candidate_upsert(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the monthly and then the full-year releases into the table at ``root``, and return it."""
    candidates = tables.candidates(spark, data_dir)
    is_full_year = F.col("batch").endswith("_full")
    table = CandidateTable(spark, root or new_scratch_path(spark, "candidates"))
    table.merge(candidates.filter(~is_full_year))
    table.merge(candidates.filter(is_full_year))
    return table.read()


def deduplicated_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fatalities report with events deduplicated across releases and feeds."""
    paths = (
        tables.location(data_dir, feed)
        for feed in (tables.HISTORICAL, tables.CANDIDATES)
    )
    return count_fatalities(deduplicate_feeds(*read_typed_feeds(spark, *paths)))


def release_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report pairs of releases that share events and the deaths that loading both would double-count."""
    return compare_releases(tables.candidates(spark, data_dir))


def monthly_versus_full_year(
    spark: SparkSession, data_dir: str, year: int = 22
) -> DataFrame:
    """Report events added, removed or changed by the full-year release."""
    return compare_with_full_year(tables.candidates(spark, data_dir), year)
