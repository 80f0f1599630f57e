"""Lakes and downloads with many small files must not need a job, task or scan per file. All inputs are synthetic."""

import uuid
from collections.abc import Callable
from itertools import permutations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameReader

from tests.support import assert_matches_sql, make_df, collect_sorted_rows
from tests.test_ingest import make_download
from tollbook.definitions import load_job_sql
from tollbook.plans.ingest import releases, repair
from tollbook.plans.reports import answers, from_raw
from tollbook.schema import DOWNLOAD_SCHEMA
from tollbook.sinks import folders
from tollbook.sinks.lake import Lake
from tollbook.sources.csv_files import read_csv
from tollbook.streaming import landing


def count_tasks_per_job(spark, action: Callable[[], object]) -> list[int]:
    """Return the number of tasks in the final stage of each Spark job triggered by ``action``."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    final_stage_ids = (
        max(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    )
    return [tracker.getStageInfo(stage_id).numTasks for stage_id in final_stage_ids]


def make_duplicate_downloads(spark, hour: int, content: str, num_folders: int):
    """Build a download log with the same file in each of ``num_folders`` folders."""
    rows = [
        make_download(hour, 1, content, f"desk {i}") | {"file_id": 1000 * hour + i}
        for i in range(num_folders)
    ]
    return make_df(spark, rows, DOWNLOAD_SCHEMA)


def refuse(*arguments, **options):
    raise AssertionError("this way is too slow for many batches")


@pytest.fixture
def assert_right_without_a_listing(spark, awkward_folder, monkeypatch):
    """Return a function that checks a job against its reference SQL and fails if it eagerly lists a whole lake."""
    monkeypatch.setattr(Lake, "events", refuse)
    return lambda job: assert_matches_sql(
        job(spark, awkward_folder), load_job_sql(job.__name__), awkward_folder
    )


def test_batches_are_written_listed_and_cleared_in_bulk(spark, tmp_path, monkeypatch):
    lake = releases.ReleaseLake(spark, str(tmp_path))
    lake.land_files(make_duplicate_downloads(spark, 1, "id\n1", 40))
    landed_files = set(tmp_path.glob("batch=*/*/*"))
    assert (
        len(landed_files) == 40
        and collect_sorted_rows(lake.events(), "id") == [(1,)] * 40
    )
    assert sum(count_tasks_per_job(spark, lake.events)) < 10
    monkeypatch.setattr(Lake, "_empty", refuse)
    lake.land_files(make_duplicate_downloads(spark, 2, "id\n", 39))
    assert set(tmp_path.glob("batch=*/*/*")) == landed_files
    assert (
        collect_sorted_rows(lake.events(), "folder")
        == collect_sorted_rows(lake.scan("folder"))
        == [("desk 39",)]
    )


def test_lake_on_spark_only_file_system_supports_write_clear_and_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        folders, "qualified", lambda spark, location: f"viewfs://store{location}"
    )
    lake = releases.ReleaseLake(spark, str(tmp_path))
    lake.land_files(make_duplicate_downloads(spark, 1, "id\n1", 3))
    lake.land_files(make_duplicate_downloads(spark, 2, "id\n", 1))
    assert collect_sorted_rows(lake.scan("folder", "batch")) == [
        ("desk 1", "23_1"),
        ("desk 2", "23_1"),
    ]
    monkeypatch.undo()
    lake.land_files(make_duplicate_downloads(spark, 3, "id\n3", 2))
    assert (
        collect_sorted_rows(lake.scan("id"))
        == collect_sorted_rows(lake.events(), "id")
        == [(1,), (3,), (3,)]
    )


def test_csv_files_with_many_different_headers_share_one_scan(
    spark, tmp_path, monkeypatch
):
    values = {"a": "1", "b": "2", "c": "3", "d": "4"}
    for header in permutations(values):
        (tmp_path / f"{''.join(header)}.csv").write_text(
            f"{','.join(header)}\n{','.join(map(values.get, header))}\n"
        )
    (tmp_path / "narrow.csv").write_text("b\n5\n6,\n7,,,\n8,,,,\n9,,,,,\n")
    (tmp_path / "blank.csv").write_text("\n\n")
    calls, real_csv = [], DataFrameReader.csv
    monkeypatch.setattr(
        DataFrameReader,
        "csv",
        lambda *args, **options: calls.append(1) or real_csv(*args, **options),
    )
    df = read_csv(spark, str(tmp_path), skip_malformed=True)
    assert (
        collect_sorted_rows(df, *values)
        == [(1, 2, 3, 4)] * 24 + [(None, 5, None, None)]
        and len(calls) == 1
    )


def test_check_lake_detects_corruption_without_eager_listing(
    spark, tmp_path, monkeypatch
):
    lake = releases.ReleaseLake(spark, str(tmp_path))
    downloads = make_duplicate_downloads(spark, 1, "id\n1", 5)
    lake.land_files(downloads)
    corrupt_file, wrong_type_file, wrong_value_file, empty_file, _ = sorted(
        tmp_path.glob("batch=*/*/*.parquet")
    )
    # Simulate four kinds of file corruption.
    corrupt_file.write_bytes(b"PAR1" + bytes(40) + corrupt_file.read_bytes()[44:])
    pq.write_table(
        pq.ParquetFile(wrong_type_file).read().set_column(0, "id", [["1"]]),
        wrong_type_file,
    )
    pq.write_table(
        pq.ParquetFile(wrong_value_file).read().set_column(0, "id", [[2]]),
        wrong_value_file,
    )
    empty_file.write_bytes(b"")
    monkeypatch.setattr(Lake, "events", refuse)
    findings = [
        finding
        for _, finding in collect_sorted_rows(
            repair.check_lake(lake, downloads), "folder", "finding"
        )
    ]
    assert findings == ["unreadable", "unreadable", "wrong_values", "missing", "sound"]
    with pytest.raises(Exception, match="cannot read .*desk-[01]"):
        lake.scan().collect()


def test_raw_feeds_to_report_avoids_eager_listing(assert_right_without_a_listing):
    assert_right_without_a_listing(from_raw.raw_feeds_to_report)


def test_lake_answers_does_not_rescan_lakes_per_measure(spark, awkward_folder):
    result = answers.lake_answers(spark, awkward_folder)
    assert not any("batch_name=" in file for file in result.inputFiles())
    assert_matches_sql(result, load_job_sql("lake_answers"), awkward_folder)


def test_compaction_avoids_eager_listing(spark, tmp_path, monkeypatch):
    lake = releases.ReleaseLake(spark, str(tmp_path))
    lake.land_files(make_duplicate_downloads(spark, 1, "id,latitude\n1,2.5\n2,", 5))
    expected = collect_sorted_rows(lake.events().drop("batch_name"))
    monkeypatch.setattr(Lake, "events", refuse)
    lake.compact(100)
    assert (
        collect_sorted_rows(lake.scan().drop("batch_name")) == expected
        and len(list(tmp_path.glob("batch=*/*/*.parquet"))) == 1
    )


def test_download_releases_avoids_eager_listing(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text("deaths_a,source_headline\n2,abc\n3,\n4,a,b\n")
    monkeypatch.setattr(Lake, "events", refuse)
    urls = spark.createDataFrame([((tmp_path / "a.csv").as_uri(),)], "address string")
    assert collect_sorted_rows(
        releases.download_releases(urls, f"{tmp_path}/lake").drop("folder")
    ) == [("a.csv", 2, 1, 5, 3)]


def test_stream_page_landing_avoids_eager_listing(assert_right_without_a_listing):
    assert_right_without_a_listing(landing.stream_page_landing)


def test_stream_release_landing_avoids_eager_listing(assert_right_without_a_listing):
    assert_right_without_a_listing(landing.stream_release_landing)
