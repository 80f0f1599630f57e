"""Streaming aggregations over provisional events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tollbook.functions.dates import week_start
from tollbook.functions.events import deaths, start_day
from tollbook.plans.reports.fatalities import (
    COUNTED_REPORT_SCHEMA,
    REPORT_KEYS,
    merge_reports,
    count_fatalities,
)
from tollbook.schema import RELEASE_ORDER, STRING, build_schema
from tollbook.sinks.versioned import UpsertTable, VersionedTable
from tollbook.sources import tables
from tollbook.sources.streams import read_candidate_stream
from tollbook.streaming.chosen_rows import compute_signed_deltas, totals_table
from tollbook.streaming.job import StreamJob
from tollbook.workspace import new_scratch_path


class LiveReport(StreamJob):
    """Maintain the fatalities report over static historical data and a stream of typed provisional rows.

    The report is stored as two subtotals. The historical subtotal is computed once, on the first run.
    Spark's state store holds the streaming subtotal, and each micro-batch upserts the changed rows.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._history = VersionedTable(
            spark, f"{root}/report/history", COUNTED_REPORT_SCHEMA
        )
        self._streamed = UpsertTable(
            spark, f"{root}/report/streamed", COUNTED_REPORT_SCHEMA, REPORT_KEYS
        )

    def prepare(self, candidates: DataFrame, historical: DataFrame) -> DataFrame:
        if not self._history.version():
            self._history.replace(count_fatalities(historical))
        return count_fatalities(candidates)

    def commit(self, batch: DataFrame, version: int) -> None:
        self._streamed.upsert(batch, version)

    def read(self) -> DataFrame:
        return merge_reports(
            self._history.read().unionByName(self._streamed.read())
        ).drop("events")


class WeeklyTotals(StreamJob):
    """Aggregate events and deaths by country and week, using the latest release of each event."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self._totals = totals_table(
            spark, f"{root}/totals", build_schema(country=STRING, week_start=DateType())
        )

    def prepare(self, candidates: DataFrame) -> DataFrame:
        week = week_start(start_day()).alias("week_start")
        events = candidates.select("id", *RELEASE_ORDER, "country", week, deaths())
        return compute_signed_deltas(events, ["country", "week_start"], F.array_max)

    def commit(self, batch: DataFrame, version: int) -> None:
        self._totals.append(self._totals.combine(batch), version)

    def read(self) -> DataFrame:
        # Filter out null dates only on read, since an undated row may supersede an earlier, dated row.
        return self._totals.read().filter(F.col("week_start").isNotNull())


def stream_fatalities_report(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update and return the live fatalities report at ``root``."""
    job = LiveReport(spark, root or new_scratch_path(spark, "report"))
    return job.catch_up(
        read_candidate_stream(spark, data_dir), tables.historical(spark, data_dir)
    )


def stream_weekly_country_deaths(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update and return the weekly totals at ``root``."""
    return WeeklyTotals(spark, root or new_scratch_path(spark, "weeks")).catch_up(
        read_candidate_stream(spark, data_dir)
    )
