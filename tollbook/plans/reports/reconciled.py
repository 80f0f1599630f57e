"""The fatalities report built from the highest-precedence record of each event."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.functions.text import fold_name
from tollbook.operators.joins import join_lookup
from tollbook.operators.ranking import mode_per_group
from tollbook.operators.versions import get_latest_records
from tollbook.plans.reports.fatalities import merge_reports, count_fatalities
from tollbook.plans.revisions.corrections import to_initial_revisions
from tollbook.schema import RELEASE_ORDER, REVISION_ORDER
from tollbook.sources import tables
from tollbook.workspace import stage


def reconcile_report(
    historical: DataFrame, candidates: DataFrame, revisions: DataFrame
) -> DataFrame:
    """Build the report with events deduplicated, revisions applied and names in their most frequent spelling.

    Revisions take precedence over historical rows, which take precedence over all releases. Names are
    standardised after aggregation, weighted by event count, so the events are shuffled only once.
    """
    records = (
        to_initial_revisions(historical)
        .unionByName(revisions)
        .unionByName(candidates, allowMissingColumns=True)
    )
    current_events = get_latest_records(
        records, ["id"], [*REVISION_ORDER, *RELEASE_ORDER]
    ).filter("withdrawn IS NOT TRUE")
    report = standardised = stage(count_fatalities(current_events))
    for name in ("country", "conflict_name"):
        spellings = (
            report.groupBy(name)
            .agg(F.sum("events").alias("count"))
            .withColumn("folded", fold_name(name))
        )
        canonical_names = mode_per_group(spellings, ["folded"], [name])
        standardised = join_lookup(
            standardised.withColumn("folded", fold_name(name)),
            canonical_names,
            ["folded"],
        )
        standardised = standardised.withColumn(name, F.col(f"usual_{name}"))
    return merge_reports(standardised)


def reconciled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fatalities report after resolving duplicates, corrections, withdrawals and spelling variants."""
    return reconcile_report(
        tables.historical(spark, data_dir),
        tables.candidates(spark, data_dir),
        tables.revisions(spark, data_dir),
    )
