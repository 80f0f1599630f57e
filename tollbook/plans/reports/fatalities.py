"""The fatalities report: deaths by country, year, conflict and type of violence."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tollbook.files import check_safe_to_overwrite
from tollbook.functions.events import sums, violence
from tollbook.operators.conform import require_columns, union_all
from tollbook.operators.ranking import number_rows
from tollbook.schema import EVENT_COLUMNS, LONG, RECORD_SCHEMA, STRING, build_schema
from tollbook.sinks.lake import is_lake
from tollbook.sinks.publish import Table, write_parquet, write_single_file
from tollbook.sources import tables
from tollbook.sources.parquet import read_feed_with_schema_drift, read_feed
from tollbook.workspace import new_scratch_path, stage

REPORT_KEYS = ("country", "year", "conflict_name", "violence")
REPORT_MEASURES = ("deaths_unknown", "deaths_civilians", "deaths_a", "deaths_b")
COUNTED_REPORT_SCHEMA = build_schema(
    country=STRING,
    year=LONG,
    conflict_name=STRING,
    violence=STRING,
    events=LONG,
    **dict.fromkeys(REPORT_MEASURES, LONG),
)


class TotalsMismatchError(RuntimeError):
    """Raised when a published report's totals do not match its source events."""


def count_fatalities(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Count events and sum deaths, grouped by the report keys and ``extra_keys``.

    Null keys form their own groups, and a sum is null if all of its input values are null.
    """
    # Codes map one-to-one to labels, so shuffle the compact code and decode it after aggregating.
    return (
        events.groupBy(
            *extra_keys, "country", "year", "conflict_name", "type_of_violence"
        )
        .agg(F.count("*").alias("events"), *sums(*REPORT_MEASURES))
        .withColumn("violence", violence())
        .select(*extra_keys, *REPORT_KEYS, "events", *REPORT_MEASURES)
    )


def sum_fatalities(events: DataFrame) -> DataFrame:
    """Sum deaths by the report keys. The result is unsorted."""
    return count_fatalities(events).drop("events")


def merge_reports(partial_reports: DataFrame) -> DataFrame:
    """Aggregate partial reports over disjoint sets of events into a single report."""
    return partial_reports.groupBy(*REPORT_KEYS).agg(*sums("events", *REPORT_MEASURES))


def report_order() -> list[Column]:
    """Return the report's sort order: year descending, then the other keys ascending, with nulls last."""
    return [
        F.desc_nulls_last("year"),
        *[F.asc_nulls_last(key) for key in REPORT_KEYS if key != "year"],
    ]


def publish_report(
    report: DataFrame,
    folder: str,
    table: Table,
    replace_table: bool = True,
    single_file: bool = True,
) -> DataFrame:
    """Publish a report as sorted Parquet in ``folder`` and as ``table``, and return the folder's rows.

    The report is computed once for both sinks. If ``replace_table`` is false, an existing table
    raises an error and neither sink is modified. Set ``single_file=False`` for a report too large
    for one task to write; the output is then sorted when read in filename order.
    """
    check_safe_to_overwrite(report.sparkSession, folder)
    # A Parquet table can be read back losslessly and cheaply; for other formats, stage the report first.
    is_parquet = table.format == "parquet"
    report = report if is_parquet else stage(report)
    table.write(report, "overwrite" if replace_table else "errorifexists")
    materialised_report = table.read(report.sparkSession) if is_parquet else report
    if single_file:
        return write_single_file(materialised_report, folder, report_order())
    return write_parquet(materialised_report.orderBy(report_order()), folder)


def verify_totals(events: DataFrame, **published_reports: DataFrame) -> None:
    """Raise ``TotalsMismatchError`` if any published report's death totals differ from those of ``events``."""
    sources = {"events": events, **published_reports}
    combined = union_all(
        df.select(F.lit(name).alias("source"), *REPORT_MEASURES)
        for name, df in sources.items()
    )
    totals = {
        row[0]: row[1:]
        for row in combined.groupBy("source").agg(*sums(*REPORT_MEASURES)).collect()
    }
    for name in published_reports:
        if totals.get(name) != totals.get("events"):
            raise TotalsMismatchError(
                f"{REPORT_MEASURES} total {totals.get(name)} in the {name}, "
                f"but {totals.get('events')} in the events"
            )


def read_events(
    spark: SparkSession,
    historical_path: str,
    candidate_path: str,
    drifted: bool = False,
) -> DataFrame:
    """Read and union both feeds. Set ``drifted`` to handle schema drift between the files of a feed."""

    def read(path: str) -> DataFrame:
        if drifted and not is_lake(spark, path):
            return read_feed_with_schema_drift(spark, path, RECORD_SCHEMA)
        return read_feed(spark, path)

    if drifted:
        require_columns(
            read_feed(spark, historical_path), EVENT_COLUMNS, "the historical feed"
        )
    return tables.unite(read(historical_path), read(candidate_path))


def run_report(
    spark: SparkSession,
    historical_path: str,
    candidate_path: str,
    folder: str,
    table: Table | str,
) -> DataFrame:
    """Read both feeds from paths or glob patterns, publish their report and return it."""
    events = read_events(spark, historical_path, candidate_path)
    return publish_report(
        sum_fatalities(events),
        folder,
        Table(table) if isinstance(table, str) else table,
    )


def fatalities_report(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    table: Table | None = None,
) -> DataFrame:
    """Publish the report for ``data_dir`` to a Parquet folder and a table, and return it."""
    return run_report(
        spark,
        tables.location(data_dir, tables.HISTORICAL),
        tables.location(data_dir, tables.CANDIDATES),
        folder or new_scratch_path(spark, "report"),
        table or Table.fresh(spark, "fatalities"),
    )


def ordered_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report in its published sort order without writing it."""
    return sum_fatalities(tables.events(spark, data_dir)).orderBy(report_order())


def report_to_folder(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Publish the report only as a Parquet file, and return the file's rows."""
    report = sum_fatalities(tables.events(spark, data_dir))
    return write_single_file(
        report, folder or new_scratch_path(spark, "report"), report_order()
    )


def report_to_table(
    spark: SparkSession, data_dir: str, table: Table | None = None
) -> DataFrame:
    """Publish the report only as a table, and return the table's rows."""
    table = table or Table.fresh(spark, "fatalities")
    table.write(sum_fatalities(tables.events(spark, data_dir)))
    return table.read(spark)


def ordered_report_export(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    files: int | None = None,
) -> DataFrame:
    """Export the report with row numbers to multiple files, globally sorted when read in filename order."""
    files = files or max(2, spark.sparkContext.defaultParallelism)
    report = sum_fatalities(tables.events(spark, data_dir))
    numbered_report = number_rows(report, report_order(), partitions=files).select(
        "position", *report.columns
    )
    return write_parquet(numbered_report, folder or new_scratch_path(spark, "export"))


def report_republish(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    table: Table | None = None,
) -> DataFrame:
    """Publish the historical report, overwrite it using both feeds, and return yearly totals per sink."""
    folder = folder or new_scratch_path(spark, "report")
    table = table or Table.fresh(spark, "fatalities")
    events = tables.events(spark, data_dir)
    publish_report(
        sum_fatalities(tables.historical(spark, data_dir)),
        folder,
        table,
        single_file=False,
    )
    published_report = publish_report(
        sum_fatalities(events), folder, table, single_file=False
    )
    sinks = {"folder": published_report, "table": table.read(spark)}
    verify_totals(events, **sinks)
    return (
        union_all(df.withColumn("sink", F.lit(name)) for name, df in sinks.items())
        .groupBy("sink", "year")
        .agg(F.count("*").alias("report_rows"), *sums(*REPORT_MEASURES))
    )
