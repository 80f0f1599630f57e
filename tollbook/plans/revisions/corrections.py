"""Jobs that apply and audit the event corrections, additions and withdrawals in later dataset versions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tollbook.functions.events import deaths, or_zero
from tollbook.operators.conform import conform
from tollbook.operators.versions import get_latest_records
from tollbook.schema import (
    DEATH_COLUMNS,
    HISTORICAL_VERSION,
    RECORD_SCHEMA,
    RELEASE_ORDER,
    REVISION_ORDER,
    REVISION_SCHEMA,
)
from tollbook.sinks.publish import write_parquet
from tollbook.sinks.versioned import VersionedTable
from tollbook.sources import tables
from tollbook.workspace import new_scratch_path

# A change in any of these columns creates a new row in an event's version history.
TRACKED_COLUMNS = ("type_of_violence", *DEATH_COLUMNS)


def to_initial_revisions(
    historical: DataFrame, api_version: str = HISTORICAL_VERSION
) -> DataFrame:
    """Convert historical rows to the revision schema. Their null ``revised_at`` sorts before all actual revisions."""
    labelled = historical.withColumns(
        {"api_version": F.lit(api_version), "withdrawn": F.lit(False)}
    )
    return conform(labelled, REVISION_SCHEMA)


class EventTable:
    """A versioned table holding the latest revision of each event.

    Withdrawals are kept as tombstones, so merges are idempotent and order-independent. Each merge
    commits a new snapshot, and the previous one stays readable until the merge has finished.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._table = VersionedTable(spark, root, REVISION_SCHEMA)

    def merge(self, revisions: DataFrame) -> None:
        """Upsert revisions, including withdrawals. Convert historical rows with :func:`to_initial_revisions` first."""
        self._table.replace(
            get_latest_records(
                self._table.read().unionByName(revisions), ["id"], REVISION_ORDER
            )
        )

    def read(self) -> DataFrame:
        """Return the events that are not withdrawn, each with its source ``api_version``."""
        return (
            self._table.read()
            .filter(~F.col("withdrawn"))
            .select(*RECORD_SCHEMA.names, "api_version")
        )


def build_version_history(historical: DataFrame, revisions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each event's tracked columns and withdrawal status.

    Rows are deduplicated first, so the window functions process one row per event and dataset version.
    """
    tracked_values = [
        F.when(~F.col("withdrawn"), F.col(name)).alias(name) for name in TRACKED_COLUMNS
    ]
    versions = (
        to_initial_revisions(historical)
        .unionByName(revisions)
        .select(
            "id",
            "api_version",
            F.col("revised_at").alias("valid_from"),
            "withdrawn",
            *tracked_values,
        )
        .distinct()
    )
    version_window = Window.partitionBy("id").orderBy("valid_from", "api_version")
    state = F.struct("withdrawn", *TRACKED_COLUMNS)
    changes = versions.withColumn(
        "same", state.eqNullSafe(F.lag(state).over(version_window))
    ).filter(~F.col("same"))
    return changes.select(
        "id",
        F.row_number().over(version_window).alias("seq"),
        "api_version",
        "valid_from",
        F.lead("valid_from").over(version_window).alias("valid_to"),
        "withdrawn",
        *TRACKED_COLUMNS,
    )


def restate_totals(historical: DataFrame, revisions: DataFrame) -> DataFrame:
    """Return before and after totals for the country-years whose event or death counts the revisions change."""
    state = F.when(~F.col("withdrawn"), F.struct("country", "year", deaths()))
    event_states = (
        to_initial_revisions(historical)
        .unionByName(revisions)
        .select("id", *REVISION_ORDER, state.alias("coding"))
        .groupBy("id")
        .agg(
            F.first(
                F.when(F.isnull("revised_at"), F.col("coding")), ignorenulls=True
            ).alias("before"),
            F.max_by("coding", F.struct(*REVISION_ORDER)).alias("after"),
        )
    )
    sides = ("before", "after")

    def is_side(side: str) -> Column:
        return F.col("side") == side

    return (
        event_states.unpivot([], list(sides), "side", "coding")
        .filter(F.col("coding").isNotNull())
        .select("side", "coding.*")
        .groupBy("country", "year")
        .agg(
            *[F.count_if(is_side(side)).alias(f"events_{side}") for side in sides],
            *[
                or_zero(F.sum(F.when(is_side(side), F.col("deaths")))).alias(
                    f"deaths_{side}"
                )
                for side in sides
            ],
        )
        .filter("events_before != events_after OR deaths_before != deaths_after")
    )


def get_final_outcomes(revisions: DataFrame) -> DataFrame:
    """Return ``confirmed`` (not withdrawn) and ``deaths_final`` from the latest revision of each ``id``."""
    records = revisions.select("id", *REVISION_ORDER, "withdrawn", deaths())
    return get_latest_records(records, ["id"], REVISION_ORDER).select(
        "id",
        (~F.col("withdrawn")).alias("confirmed"),
        F.col("deaths").alias("deaths_final"),
    )


def count_confirmations(candidates: DataFrame, revisions: DataFrame) -> DataFrame:
    """Count review outcomes per region and coding status, with provisional and final deaths of confirmed events."""
    records = candidates.select("id", *RELEASE_ORDER, "region", "code_status", deaths())
    is_confirmed = F.col("confirmed")
    return (
        get_latest_records(records, ["id"], RELEASE_ORDER)
        .join(get_final_outcomes(revisions), "id", "left")
        .groupBy("region", "code_status")
        .agg(
            F.count_if(is_confirmed).alias("confirmed"),
            F.count_if(~is_confirmed).alias("rejected"),
            F.count_if(is_confirmed.isNull()).alias("unreviewed"),
            or_zero(F.sum(F.when(is_confirmed, F.col("deaths")))).alias(
                "deaths_provisional"
            ),
            or_zero(F.sum(F.when(is_confirmed, F.col("deaths_final")))).alias(
                "deaths_final"
            ),
        )
    )


def revision_merge(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge the historical events and all revisions into the table at ``root``, and return the current events."""
    initial_revisions = to_initial_revisions(tables.historical(spark, data_dir))
    table = EventTable(spark, root or new_scratch_path(spark, "events"))
    table.merge(initial_revisions.unionByName(tables.revisions(spark, data_dir)))
    return table.read()


def event_version_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the version history of every event to ``folder``, and return it."""
    history = build_version_history(
        tables.historical(spark, data_dir), tables.revisions(spark, data_dir)
    )
    return write_parquet(history, folder or new_scratch_path(spark, "history"))


def report_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the country-year totals changed by later dataset versions."""
    return restate_totals(
        tables.historical(spark, data_dir), tables.revisions(spark, data_dir)
    )


def candidate_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many candidate events were later confirmed and how their death counts changed."""
    return count_confirmations(
        tables.candidates(spark, data_dir), tables.revisions(spark, data_dir)
    )
