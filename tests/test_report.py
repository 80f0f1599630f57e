"""Test the fatalities report, from aggregating a small sample dataset to publishing the output."""

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.support import (
    assert_matches_sql,
    get_file_mtimes,
    collect_sorted_rows,
    write_parquet_rows,
)
from tollbook.definitions import load_job_sql
from tollbook.plans.ingest.conformance import unified_events
from tollbook.plans.reports import from_raw
from tollbook.plans.reports.fatalities import (
    TotalsMismatchError,
    count_fatalities,
    ordered_report,
    ordered_report_export,
    publish_report,
    read_events,
    run_report,
    sum_fatalities,
    verify_totals,
)
from tollbook.plans.reports.incremental import IncrementalReport
from tollbook.schema import (
    DOUBLE,
    LONG,
    RECORD_SCHEMA,
    REPORTED_COLUMNS,
    STRING,
    build_schema,
)
from tollbook.sinks.publish import Table
from tollbook.sources import tables

HISTORICAL_ROWS = [
    ("Northia", 2020, "Gov - Rebels", 1, 2, 3, 0, 1),
    ("Northia", 2020, "Gov - Rebels", 1, 1, None, 4, 0),
    ("Southia", 2021, "Clan A - Clan B", 2, 0, 5, 1, None),
    ("Southia", 2021, "Militia", 4, 0, 0, 2, 0),
]
CANDIDATE_SCHEMA = build_schema(
    Country=STRING,
    year=STRING,
    conflict_name=STRING,
    type_of_violence=LONG,
    deaths_a=DOUBLE,
    deaths_b=LONG,
    deaths_civilians=LONG,
    code_status=STRING,
)
CANDIDATE_ROWS = [
    ("Northia", "2022", "Gov - Civilians", 3, 2.7, 0, 6, "Clear"),
    ("Northia", "2022", "Gov - Civilians", 3, 2.7, 0, 6, "Clear"),
    ("Southia", "unknown", "Militia", None, 1.0, 1, 0, "Check"),
]
EXPECTED_REPORT = [
    ("Northia", 2022, "Gov - Civilians", "one-sided", None, 12, 4, 0),
    ("Southia", 2021, "Clan A - Clan B", "non-state", None, 1, 0, 5),
    ("Southia", 2021, "Militia", "4", 0, 2, 0, 0),
    ("Northia", 2020, "Gov - Rebels", "state-based", 1, 4, 3, 3),
    ("Southia", None, "Militia", None, None, 0, 1, 1),
]


@pytest.fixture
def feeds(tmp_path):
    for i, row in enumerate(HISTORICAL_ROWS):
        write_parquet_rows(
            tmp_path / "old" / f"{i}" / "page.parquet",
            [dict(zip(REPORTED_COLUMNS, row))],
            RECORD_SCHEMA,
        )
    candidates = [dict(zip(CANDIDATE_SCHEMA.names, row)) for row in CANDIDATE_ROWS]
    write_parquet_rows(
        tmp_path / "new" / "release.parquet", candidates, CANDIDATE_SCHEMA
    )
    return f"{tmp_path}/old/*/", f"{tmp_path}/new"


def test_report_writes_single_sorted_file_and_table_idempotently(
    spark, feeds, tmp_path
):
    for _ in range(2):
        run_report(spark, *feeds, str(tmp_path / "report"), "hand_sized_report")
    (file,) = (tmp_path / "report").glob("*.parquet")
    assert [
        tuple(row.values()) for row in pq.read_table(file).to_pylist()
    ] == EXPECTED_REPORT
    assert set(spark.table("hand_sized_report").collect()) == set(EXPECTED_REPORT)
    assert spark.table("hand_sized_report").count() == len(EXPECTED_REPORT)


def test_overwrites_orphaned_table_directory(spark, feeds, tmp_path):
    spark.range(9).write.parquet(
        f"{spark.conf.get('spark.sql.warehouse.dir')}/forgotten"
    )
    run_report(spark, *feeds, str(tmp_path / "report"), "forgotten")
    assert set(spark.table("forgotten").collect()) == set(EXPECTED_REPORT)


def test_report_handles_schema_drift_between_files(spark, feeds, tmp_path):
    drifted_schema = build_schema(
        RECORD_SCHEMA, type_of_violence=DOUBLE, deaths_b=DOUBLE
    )
    write_parquet_rows(
        tmp_path / "old" / "3" / "page.parquet",
        [dict(zip(REPORTED_COLUMNS, HISTORICAL_ROWS[3]))],
        drifted_schema,
    )
    assert set(
        sum_fatalities(read_events(spark, *feeds, drifted=True)).collect()
    ) == set(EXPECTED_REPORT)


def test_rejects_historical_feed_with_missing_columns(spark, feeds):
    with pytest.raises(ValueError, match="lacks the columns active_year, side_a"):
        read_events(spark, *reversed(feeds))


def test_existing_table_error_leaves_output_unchanged(spark, feeds, tmp_path):
    report_df = sum_fatalities(read_events(spark, *feeds))
    folder = str(tmp_path / "out" / "report")
    table = Table("kept", options={"path": str(tmp_path / "out" / "table")})
    publish_report(report_df, folder, table, replace_table=False)
    mtimes_before = get_file_mtimes(tmp_path / "out")
    with pytest.raises(AnalysisException, match="already exists"):
        publish_report(
            report_df.filter("year = 2020"), folder, table, replace_table=False
        )
    assert get_file_mtimes(tmp_path / "out") == mtimes_before


def test_rejects_wildcard_output_path_before_writing(spark, feeds, tmp_path):
    with pytest.raises(ValueError, match="wildcard"):
        run_report(spark, *feeds, f"{tmp_path}/report/*/", "never_written")
    assert not spark.catalog.tableExists("never_written")


def test_does_not_overwrite_directory_with_unrelated_files(spark, feeds, tmp_path):
    mtimes_before = get_file_mtimes(tmp_path)
    with pytest.raises(ValueError, match="refusing to replace"):
        run_report(spark, *feeds, str(tmp_path), "never_written")
    with pytest.raises(ValueError, match="refusing to replace"):
        run_report(
            spark,
            *feeds,
            str(tmp_path / "report"),
            Table("never_written", options={"path": str(tmp_path)}),
        )
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_connector_format_bypasses_catalog(spark, feeds, tmp_path):
    run_report(
        spark,
        *feeds,
        str(tmp_path / "report"),
        Table("warehouse_report", format="noop"),
    )
    assert not spark.catalog.tableExists("warehouse_report")


def test_verify_totals_fails_when_output_is_missing_rows(spark, feeds):
    events_df = read_events(spark, *feeds)
    report_df = sum_fatalities(events_df)
    with pytest.raises(TotalsMismatchError, match="in the table"):
        verify_totals(
            events_df, folder=report_df, table=report_df.filter("year > 2020")
        )


def test_export_preserves_row_order_across_files_after_rerun(
    spark, awkward_folder, tmp_path
):
    ordered_report_export(spark, awkward_folder, str(tmp_path), files=7)
    row_count = ordered_report_export(
        spark, awkward_folder, str(tmp_path), files=4
    ).count()
    files = sorted(tmp_path.glob("*.parquet"))
    assert len(files) == 4
    assert [
        n for file in files for n in pq.read_table(file)["position"].to_pylist()
    ] == list(range(1, row_count + 1))


def test_event_table_is_partitioned_by_year(spark, awkward_folder, tmp_path):
    events_df = unified_events(spark, awkward_folder, str(tmp_path))
    assert (
        pq.read_table(tmp_path / "year=2020").num_rows
        == events_df.filter("year = 2020").count()
        > 0
    )


def test_adding_and_withdrawing_releases_is_idempotent(spark, awkward_folder, tmp_path):
    historical_df = tables.historical(spark, awkward_folder)
    candidates_df = tables.candidates(spark, awkward_folder)
    IncrementalReport(spark, str(tmp_path)).build(
        historical_df, candidates_df.filter(F.col("batch") == "22_1")
    )
    report = IncrementalReport(spark, str(tmp_path))
    full_year_df = candidates_df.filter(F.col("batch") == "22_full")
    for _ in range(2):
        report.add(full_year_df)
        report.withdraw(["22_1"])
    assert collect_sorted_rows(report.read()) == collect_sorted_rows(
        count_fatalities(tables.unite(historical_df, full_year_df))
    )


def test_pipeline_resumes_without_rerunning_completed_stages(
    spark, awkward_folder, tmp_path, monkeypatch
):
    def fail_publish(*args, **kwargs):
        raise OSError("stopped")

    table = Table.fresh(spark, "resumed")
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(from_raw, "publish_report", fail_publish)
        from_raw.raw_feeds_to_report(spark, awkward_folder, str(tmp_path), table)
    mtimes_after_ingest = get_file_mtimes(tmp_path)

    from_raw.raw_feeds_to_report(spark, awkward_folder, str(tmp_path), table)
    mtimes_after_publish = get_file_mtimes(tmp_path)
    assert mtimes_after_ingest.items() < mtimes_after_publish.items()

    report_df = from_raw.raw_feeds_to_report(
        spark, awkward_folder, str(tmp_path), table
    )
    assert get_file_mtimes(tmp_path) == mtimes_after_publish
    assert_matches_sql(report_df, load_job_sql("raw_feeds_to_report"), awkward_folder)


def test_report_excludes_unrequested_versions_and_releases(
    spark, awkward_folder, tmp_path
):
    raw_dfs = tables.responses(spark, awkward_folder), tables.downloads(
        spark, awkward_folder
    )
    table = Table.fresh(spark, "one_version")
    assert not from_raw.ingest_and_report(
        *raw_dfs, str(tmp_path), table, "21.1", {22: range(1, 13)}
    ).isEmpty()
    report_df = from_raw.ingest_and_report(*raw_dfs, str(tmp_path), table)
    assert_matches_sql(report_df, load_job_sql("raw_feeds_to_report"), awkward_folder)


def test_report_is_sorted_by_year_descending_with_nulls_last(spark, awkward_folder):
    years = [row.year for row in ordered_report(spark, awkward_folder).collect()]
    assert None in years and years == sorted(
        years, key=lambda year: (year is None, -(year or 0))
    )
