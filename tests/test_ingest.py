"""Test page and release ingestion: overwrite, resume and quarantine. All inputs are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from tests.support import (
    at,
    get_data_dir,
    get_file_mtimes,
    make_df,
    collect_sorted_rows,
)
from tollbook.operators.conform import conform
from tollbook.plans.ingest.releases import (
    ReleaseLake,
    inferred_records,
    release_records,
)
from tollbook.plans.ingest.repair import check_lake, repair_lake
from tollbook.plans.reports.dashboard import events_per_year, worst_hit_regions
from tollbook.plans.revisions.rereleases import deduplicated_report
from tollbook.schema import DOWNLOAD_SCHEMA, RELEASE_RECORD_SCHEMA


def make_response(
    response_id: int, page: int, ids: list[int], total: int = 4, **overrides
) -> dict:
    body = json.dumps(
        {"TotalCount": total, "Result": [{"id": event_id} for event_id in ids]}
    )
    base = {
        "response_id": response_id,
        "pull_id": 1,
        "api_version": "22.1",
        "page": page,
        "page_size": 2,
        "attempt": 1,
    }
    return (
        base
        | {"fetched_at": at(response_id), "http_status": 200, "body": body}
        | overrides
    )


def make_download(file_id: int, month: int, content: str, folder: str = "desk") -> dict:
    file_name = f"events_v23_0_{month}.csv"
    return {
        "file_id": file_id,
        "folder": folder,
        "file_name": file_name,
        "fetched_at": at(file_id),
        "content": content,
    }


def stop(*args, **kwargs):
    raise OSError("stopped")


def test_repair_reingests_only_invalid_batches(spark, tmp_path):
    lake = ReleaseLake(spark, str(tmp_path))
    downloads_df = make_df(
        spark,
        [
            make_download(month, month, f"id,deaths_b\n{month},2")
            for month in (1, 2, 3, 4)
        ],
        DOWNLOAD_SCHEMA,
    )
    lake.land_files(downloads_df.filter("file_id < 4"))
    truncated_file, duplicated_file, _ = sorted(tmp_path.glob("batch=*/*/*.parquet"))
    truncated_file.write_bytes(truncated_file.read_bytes()[:100])
    duplicated_file.with_name("part-copy.parquet").write_bytes(
        duplicated_file.read_bytes()
    )
    valid_batch_mtimes = get_file_mtimes(tmp_path / "batch=23_3")
    actual = [
        row[2:] for row in sorted(repair_lake(str(tmp_path), downloads_df).collect())
    ]
    assert actual == [
        (finding, 1, 2) for finding in ("unreadable", "wrong_count", "sound", "missing")
    ]
    assert get_file_mtimes(tmp_path / "batch=23_3") == valid_batch_mtimes
    assert (
        collect_sorted_rows(check_lake(lake, downloads_df), "finding")
        == [("sound",)] * 4
    )


def test_ingest_overwrites_release_per_folder_and_allows_empty_replacement(
    spark, tmp_path
):
    lake = ReleaseLake(spark, str(tmp_path))
    downloads = [
        make_download(1, 1, "id\n1\n2,x"),
        make_download(2, 1, "id\n3", "other"),
        make_download(3, 2, "id\n4"),
    ]
    lake.ingest(
        make_df(spark, [*downloads, make_download(4, 3, "id\n5")], DOWNLOAD_SCHEMA),
        23,
        [1, 2],
    )
    assert collect_sorted_rows(lake.events(), "batch", "id") == [
        ("23_1", 1),
        ("23_1", 3),
        ("23_2", 4),
    ]
    assert sorted(path.parent.name for path in tmp_path.glob("*/batch_name=*")) == [
        "batch=23_1"
    ] * 2 + ["batch=23_2"]

    corrected_df = make_df(
        spark,
        [*downloads, make_download(5, 1, "ID\n6"), make_download(6, 2, "id\n")],
        DOWNLOAD_SCHEMA,
    )
    lake.ingest(corrected_df, 23, [1, 2])
    assert collect_sorted_rows(lake.events(), "batch", "id") == [
        ("23_1", 3),
        ("23_1", 6),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/*/*/*.parquet"), "id"
    ) == [(3,), (6,)]
    for _ in range(2):
        assert collect_sorted_rows(lake.quarantine()) == [(1, 2, "2,x")]
        lake.compact(100)

    mtimes_before = get_file_mtimes(tmp_path)
    lake.ingest(corrected_df, 23, [1, 2])
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_schema_inference_preserves_edge_case_records(spark, awkward_folder):
    inferred_df = conform(
        inferred_records(spark, awkward_folder), RELEASE_RECORD_SCHEMA
    )
    assert collect_sorted_rows(inferred_df) == collect_sorted_rows(
        release_records(spark, awkward_folder), *RELEASE_RECORD_SCHEMA.names
    )


def test_inferred_and_explicit_schemas_read_same_records(spark):
    inferred_df, explicit_df = (
        job(spark, get_data_dir("sf0.01"))
        for job in (inferred_records, release_records)
    )
    # A few latitudes use a decimal comma, so the whole column is inferred as a string.
    assert inferred_df.select("id", "latitude").dtypes == [
        ("id", "bigint"),
        ("latitude", "string"),
    ]
    assert collect_sorted_rows(
        conform(inferred_df, RELEASE_RECORD_SCHEMA)
    ) == collect_sorted_rows(explicit_df, *RELEASE_RECORD_SCHEMA.names)
