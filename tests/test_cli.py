"""End-to-end CLI tests using a small synthetic data source."""

import inspect
import json
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import get_data_dir
from tollbook import cli


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda *args: spark)


def run(command: str) -> None:
    cli.main(command.split())


def test_ingests_urls_and_files_and_publishes_report(spark, tmp_path):
    event = {"country": "Northia", "year": 2021, "type_of_violence": 1, "deaths_a": 1}
    for name, n_records in {"1-0": 1, "2-0": 2, "2-1": 1}.items():
        (tmp_path / f"{name}.json").write_text(
            json.dumps({"TotalCount": 3, "Result": [event] * n_records})
        )
    (tmp_path / "events_v22_01_22_12.csv").write_text(
        "Country,year,deaths_a\nNorthia,2022,4\n"
    )
    (tmp_path / "events_v23_0_1.csv").write_text(
        "deaths_a,year,country\n5.0,2023,Northia\n"
    )

    historical_lake = tmp_path / "old"
    candidate_lake = tmp_path / "new"
    base_url = tmp_path.as_uri()
    for _ in range(2):
        run(
            f"ingest-pages --lake {historical_lake} --page-size 2 --url {base_url}/{{page_size}}-{{page}}.json"
        )
    run(f"ingest-releases --lake {candidate_lake} --year 22 --url {base_url}")
    run(
        f"ingest-releases --lake {candidate_lake} --year 23 --months 1 --files {tmp_path}"
    )
    run(
        f"report --historical {historical_lake} --candidates {candidate_lake} --output {tmp_path}/out --table from_cli --verify --many-files"
    )

    assert spark.table("from_cli").select("year", "violence", "deaths_a").orderBy(
        "year"
    ).collect() == [
        (2021, "state-based", 3),
        (2022, None, 4),
        (2023, None, 5),
    ]


def test_reingesting_with_larger_page_size_replaces_previous_load(spark, tmp_path):
    for page_size in (1, 10, 50):
        for page in range(100 // page_size):
            records = [
                {"id": event_id}
                for event_id in range(page * page_size, (page + 1) * page_size)
            ]
            (tmp_path / f"{page_size}-{page}.json").write_text(
                json.dumps({"TotalCount": 100, "Result": records})
            )
    url_template = tmp_path.as_uri() + "/{page_size}-{page}.json"
    for page_size in (10, 50):
        run(
            f"ingest-pages --lake {tmp_path}/lake --page-size {page_size} --url {url_template}"
        )
        assert sorted(pq.read_table(tmp_path / "lake")["id"].to_pylist()) == list(
            range(100)
        )
    run(f"compact --lake {tmp_path}/lake")
    assert [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("lake/*=*/*/*.parquet")
    ] == [100]


def test_lists_jobs_and_runs_job_by_name(tmp_path, capsys):
    run("jobs")
    assert "events_per_year" in capsys.readouterr().out
    run(
        f"run event_validation {get_data_dir('sf0.001')} --location root={tmp_path}/sorted --output {tmp_path}/out"
    )
    assert (
        pq.read_table(tmp_path / "out").num_rows
        == pq.read_table(tmp_path / "sorted/status=quarantine").num_rows
    )
    feed_paths = (
        f"{get_data_dir('sf0.001')}/{name}_events.parquet"
        for name in ("historical", "candidate")
    )
    assert pq.read_table(tmp_path / "sorted").num_rows == sum(
        pq.read_table(path).num_rows for path in feed_paths
    )
