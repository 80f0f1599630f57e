"""Tests for Parquet directories, versioned tables and the shared workspace."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import at, make_df, collect_sorted_rows, write_parquet_rows
from tollbook.plans.revisions.corrections import EventTable
from tollbook.plans.revisions.rereleases import CandidateTable
from tollbook.schema import (
    CANDIDATE_SCHEMA,
    DOUBLE,
    LONG,
    REVISION_SCHEMA,
    STRING,
    build_schema,
)
from tollbook.sinks.batches import land_batch, land_batches, read_batches
from tollbook.sinks.publish import write_parquet, write_single_file
from tollbook.sinks.versioned import VersionedTable
from tollbook.sources.parquet import read_feed_with_schema_drift
from tollbook.workspace import checkpoint, new_scratch_path, get_shared_dir

BATCH_SCHEMA = build_schema(batch=STRING, id=LONG)
COUNTS_SCHEMA = build_schema(key=STRING, count=LONG)


def test_reads_files_with_different_schemas_as_one_dataframe(spark, tmp_path):
    target_schema = build_schema(country=STRING, deaths=LONG, note=STRING)
    write_parquet_rows(
        tmp_path / "a b" / "1.parquet",
        [{"country": "A", "deaths": 1}],
        build_schema(country=STRING, deaths=LONG),
    )
    drifted_schema = build_schema(note=STRING, deaths=DOUBLE, Country=STRING)
    write_parquet_rows(
        tmp_path / "a b" / "2.parquet",
        [{"Country": "B", "deaths": 2.7, "note": "late"}],
        drifted_schema,
    )
    write_parquet_rows(
        tmp_path / "c" / "3.parquet", [{"deaths": "3"}], build_schema(deaths=STRING)
    )
    df = read_feed_with_schema_drift(spark, f"{tmp_path}/*/*.parquet", target_schema)
    assert collect_sorted_rows(df) == [
        ("A", 1, None),
        ("B", 2, "late"),
        (None, 3, None),
    ]


def test_landing_overwrites_or_clears_only_target_batches(spark, tmp_path):
    output_dir = str(tmp_path)
    land_batches(
        spark.createDataFrame([("7", 1), ("23_1", 2)], BATCH_SCHEMA), output_dir
    )
    land_batches(spark.createDataFrame([("23_1", 3)], BATCH_SCHEMA), output_dir)
    assert collect_sorted_rows(read_batches(spark, output_dir, BATCH_SCHEMA)) == [
        ("23_1", 3),
        ("7", 1),
    ]
    land_batch(spark.createDataFrame([], BATCH_SCHEMA), output_dir, "23_1")
    assert collect_sorted_rows(read_batches(spark, output_dir, BATCH_SCHEMA)) == [
        ("7", 1)
    ]


def test_partitioned_overwrite_removes_stale_partitions(spark, tmp_path, configure):
    configure({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    write_parquet(
        spark.createDataFrame([("a", 1)], BATCH_SCHEMA),
        str(tmp_path),
        partition_by=["id"],
    )
    result = write_parquet(
        spark.createDataFrame([("b", None)], BATCH_SCHEMA),
        str(tmp_path),
        partition_by=["id"],
    )
    assert collect_sorted_rows(result) == [("b", None)]


def test_write_single_file_preserves_sort_order_across_partitions(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "12",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    write_single_file(spark.range(5000).repartition(5), str(tmp_path), [F.desc("id")])
    (file,) = tmp_path.glob("*.parquet")
    assert pq.read_table(file)["id"].to_pylist() == list(reversed(range(5000)))


def test_appends_are_idempotent_and_compacted_into_snapshots(spark, tmp_path):
    def sum_counts(df):
        return df.groupBy("key").agg(F.sum("count").alias("count"))

    table = VersionedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, sum_counts, fold_after=2
    )
    assert table.version() == 0 and table.read().isEmpty()
    for version in (1, 2, 3, 3, 4):
        table.append(spark.createDataFrame([("a", version)], COUNTS_SCHEMA), version)
    assert [path.name for path in tmp_path.glob("*-snapshot")] == [
        "0000000003-snapshot"
    ]
    assert collect_sorted_rows(table.read()) == [("a", 10)]
    assert collect_sorted_rows(table.read(2)) == [("a", 3)]


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, bucket_by=["key"], buckets=8
    )
    table.append(spark.range(100).selectExpr("string(id) AS key", "id AS count"), 1)
    result = table.read(only=spark.createDataFrame([("7",)], "key string"))
    assert collect_sorted_rows(result) == [("7", 7)] and (
        len(result.inputFiles()),
        len(table.read().inputFiles()),
    ) == (1, 8)


def test_candidate_merge_is_order_independent_and_idempotent(spark, tmp_path):
    older = {"id": 1, "batch": "22_2", "landed_at": at(1), "country": "Northia"}
    newer = {"id": 1, "batch": "22_10", "landed_at": at(2), "country": None}
    table = CandidateTable(spark, str(tmp_path))
    for row in (newer, older, older):
        table.merge(make_df(spark, [row, row], CANDIDATE_SCHEMA))
    assert collect_sorted_rows(
        table.read(), "batch", "country", "first_landed_at", "releases"
    ) == [("22_10", None, at(1), 2)]


def test_merge_is_atomic_and_stale_revision_does_not_restore_withdrawn_event(
    spark, tmp_path
):
    def make_revision(event_id: int, hour: int, withdrawn: bool = False) -> dict:
        return {
            "id": event_id,
            "api_version": f"2{hour}.1",
            "revised_at": at(hour),
            "withdrawn": withdrawn,
        }

    table = EventTable(spark, str(tmp_path))
    table.merge(
        make_df(
            spark,
            [make_revision(1, 3), make_revision(2, 4, withdrawn=True)],
            REVISION_SCHEMA,
        )
    )
    late_revisions = make_df(
        spark,
        [make_revision(1, 3), make_revision(2, 3), make_revision(3, 3)],
        REVISION_SCHEMA,
    )
    with pytest.raises(Exception, match="stopped"):
        table.merge(
            late_revisions.withColumn(
                "country", F.raise_error(F.lit("stopped")).cast("string")
            )
        )
    write_parquet_rows(
        tmp_path / "0000000002-snapshot" / "half-written.parquet",
        [make_revision(9, 3)],
        REVISION_SCHEMA,
    )
    assert collect_sorted_rows(table.read(), "id") == [(1,)]
    table.merge(late_revisions)
    assert collect_sorted_rows(table.read(), "id") == [(1,), (3,)]


def test_intermediate_results_use_configured_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert new_scratch_path(spark, "trial").startswith(f"{shared_dir}/trial_")
    assert collect_sorted_rows(checkpoint(spark.range(2))) == [(0,), (1,)]
    assert shared_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize("master", ["yarn", "spark://host:7077", "k8s://https://host"])
def test_cluster_without_shared_dir_raises(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))
