"""Streaming jobs must match the batch result regardless of arrival order, restarts and failures."""

import shutil
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import write_edge_case_feeds
from tests.support import (
    assert_matches_sql,
    at,
    collect_sorted_rows,
    write_parquet_rows,
)
from tollbook.definitions import load_job_sql
from tollbook.operators.conform import conform
from tollbook.schema import CANDIDATE_SCHEMA, DRIFTED_CANDIDATE_SCHEMA
from tollbook.sinks.versioned import VersionedTable
from tollbook.sources import tables
from tollbook.sources.streams import read_stream
from tollbook.streaming import alerts, landing, revisions, totals

STREAMED_FEEDS = (
    tables.CANDIDATES,
    tables.REVISIONS,
    tables.RESPONSES,
    tables.DOWNLOADS,
)
STREAMS = {
    landing.stream_page_landing: landing.PageLanding,
    landing.stream_release_landing: landing.ReleaseLanding,
    totals.stream_fatalities_report: totals.LiveReport,
    totals.stream_weekly_country_deaths: totals.WeeklyTotals,
    alerts.stream_threshold_alerts: alerts.ThresholdAlerts,
    alerts.stream_new_fronts: alerts.NewFronts,
    revisions.stream_revision_state: revisions.RevisionState,
    revisions.stream_review_matches: revisions.ReviewMatches,
}


def copy_feed_parts(source_dir: str, target_dir: Path, *parts: int) -> None:
    historical_name = f"{tables.HISTORICAL}.parquet"
    shutil.copytree(
        Path(source_dir, historical_name),
        target_dir / historical_name,
        dirs_exist_ok=True,
    )
    for feed in STREAMED_FEEDS:
        (target_dir / f"{feed}.parquet").mkdir(exist_ok=True)
        for part in parts:
            shutil.copy(
                Path(source_dir, f"{feed}.parquet", f"part-{part}.parquet"),
                target_dir / f"{feed}.parquet",
            )


def inject_failure_after(method):
    def call_then_fail(*args, **kwargs):
        method(*args, **kwargs)
        raise OSError("lost the cluster")

    return call_then_fail


@pytest.mark.parametrize(
    "job", [totals.stream_weekly_country_deaths, alerts.stream_threshold_alerts]
)
def test_micro_batch_recovers_from_failure_between_table_writes(
    spark, awkward_folder, tmp_path, monkeypatch, job
):
    input_dir = tmp_path / "inbox"
    root = str(tmp_path / "job")
    copy_feed_parts(awkward_folder, input_dir, 0)
    job(spark, str(input_dir), root)

    copy_feed_parts(awkward_folder, input_dir, 1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the cluster"
    ):
        patch.setattr(
            VersionedTable, "append", inject_failure_after(VersionedTable.append)
        )
        job(spark, str(input_dir), root)

    assert_matches_sql(
        job(spark, str(input_dir), root), load_job_sql(job.__name__), awkward_folder
    )


def test_totals_are_correct_after_snapshot_compaction(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    root = tmp_path / "job"
    write_edge_case_feeds(input_dir, seed=11, files=19)
    stream = read_stream(
        spark,
        tables.location(str(input_dir), tables.CANDIDATES),
        DRIFTED_CANDIDATE_SCHEMA,
        max_files=1,
    )
    weekly_totals = totals.WeeklyTotals(spark, str(root)).catch_up(
        conform(stream, CANDIDATE_SCHEMA)
    )
    assert any(root.glob("totals/*-snapshot"))
    assert_matches_sql(
        weekly_totals, load_job_sql("stream_weekly_country_deaths"), str(input_dir)
    )


def test_landing_streams_leave_no_staging_files_in_shared_dir(
    spark, awkward_folder, tmp_path
):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.glob("stage_*"))
    for job in (landing.stream_page_landing, landing.stream_release_landing):
        job(spark, awkward_folder, str(tmp_path / job.__name__))
    assert set(shared_dir.glob("stage_*")) == paths_before


def test_late_arriving_first_report_retracts_alert(spark, tmp_path):
    event = {"id": 1, "conflict_name": "Feud", "year": 2022}
    job = alerts.ThresholdAlerts(spark, str(tmp_path / "job"))

    def ingest_event(file_name: str, **overrides) -> list[tuple]:
        write_parquet_rows(
            tmp_path / "inbox" / file_name, [event | overrides], CANDIDATE_SCHEMA
        )
        return collect_sorted_rows(
            job.catch_up(read_stream(spark, str(tmp_path / "inbox"), CANDIDATE_SCHEMA))
        )

    assert ingest_event(
        "second.parquet", batch="22_2", landed_at=at(2), deaths_a=30
    ) == [("Feud", 2022, 25, at(2), 30)]
    assert (
        ingest_event(
            "first.parquet", batch="22_1", landed_at=at(1), deaths_a=30, year=None
        )
        == []
    )
