"""Update the report incrementally as releases are added or removed, without rescanning historical events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.operators.joins import join_lookup
from tollbook.plans.reports.fatalities import (
    COUNTED_REPORT_SCHEMA,
    merge_reports,
    count_fatalities,
)
from tollbook.schema import STRING, build_schema
from tollbook.sinks.versioned import VersionedTable
from tollbook.sources import tables
from tollbook.sources.releases import full_year_batch, monthly_batches
from tollbook.workspace import new_scratch_path


class IncrementalReport:
    """A report stored under ``root`` and computed from historical and per-release subtotals.

    Replacing or deleting a subtotal is idempotent, unlike incrementing or decrementing the totals.
    It also lets a sum revert to null when its last non-null value is removed.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._history = VersionedTable(spark, f"{root}/history", COUNTED_REPORT_SCHEMA)
        self._releases = VersionedTable(
            spark, f"{root}/releases", build_schema(COUNTED_REPORT_SCHEMA, batch=STRING)
        )
        self._report = VersionedTable(spark, f"{root}/report", COUNTED_REPORT_SCHEMA)

    def build(self, historical: DataFrame, candidates: DataFrame) -> None:
        """Run a full refresh from the historical events and the given typed candidate releases."""
        self._history.replace(count_fatalities(historical))
        self._store(count_fatalities(candidates, "batch"))

    def add(self, candidates: DataFrame) -> None:
        """Upsert complete releases, replacing any existing subtotals for the same batches."""
        new_subtotals = count_fatalities(candidates, "batch")
        other_subtotals = join_lookup(
            self._releases.read(),
            candidates.select("batch").distinct(),
            ["batch"],
            "left_anti",
        )
        self._store(other_subtotals.unionByName(new_subtotals))

    def withdraw(self, batches: Sequence[str]) -> None:
        """Remove the given releases from the report."""
        self._store(self._releases.read().filter(~F.col("batch").isin(list(batches))))

    def read(self) -> DataFrame:
        """Read the latest snapshot of the report."""
        return self._report.read()

    def _store(self, subtotals: DataFrame) -> None:
        self._releases.replace(subtotals)
        partial_reports = self._history.read().unionByName(
            self._releases.read().drop("batch")
        )
        self._report.replace(merge_reports(partial_reports))


def incremental_report_refresh(
    spark: SparkSession, data_dir: str, year: int = 22, root: str | None = None
) -> DataFrame:
    """Build the report without the full-year release for ``year``, then replace its monthly releases with it."""
    candidates = tables.candidates(spark, data_dir)
    is_full_year = F.col("batch") == full_year_batch(year)
    report = IncrementalReport(spark, root or new_scratch_path(spark, "report"))
    report.build(tables.historical(spark, data_dir), candidates.filter(~is_full_year))
    report.add(candidates.filter(is_full_year))
    report.withdraw(monthly_batches(year))
    return report.read()
