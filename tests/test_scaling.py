"""Test the physical plan properties that determine whether jobs scale on a cluster."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import get_data_dir
from tollbook.catalog import get_all_jobs
from tollbook.operators.joins import join_lookup
from tollbook.operators.ranking import number_rows, running_total
from tollbook.operators.versions import get_latest_records
from tollbook.plans.reports.fatalities import sum_fatalities
from tollbook.schema import REPORTED_COLUMNS
from tollbook.sources import tables


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    return spark.range(30_000, numPartitions=6).select(
        "id", F.expr("if(id % 3 = 0, NULL, id % 1000)").alias("key")
    )


def test_report_prunes_columns_and_shuffles_once(spark, plan_of):
    plan = plan_of(sum_fatalities(tables.events(spark, get_data_dir("sf0.001"))))
    scans = [
        set(re.findall(r"(\w+):", columns))
        for columns in re.findall(r"ReadSchema: struct<(.*)>", plan)
    ]
    assert scans == [set(REPORTED_COLUMNS)] * 2
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1 and "partial_sum" in plan


@pytest.mark.parametrize(
    "name",
    [
        "deduplicated_report",
        "deadliest_events_per_country",
        "conflict_profiles",
        "death_concentration",
        "rolling_country_deaths",
        "conflict_episodes",
        "attacks_after_battles",
        "grid_month_panel",
        "report_restatement",
        "misplaced_events",
    ],
)
def test_jobs_prune_headlines_and_avoid_python_udfs_single_partitions_and_cross_joins(
    spark, plan_of, name
):
    plan = plan_of(get_all_jobs()[name](spark, get_data_dir("sf0.001")))
    assert not re.search(
        "source_headline|SinglePartition|Python|Cartesian|NestedLoop", plan
    )


def test_get_latest_records_deduplicates_before_shuffle(skewed, plan_of):
    nodes = re.findall(
        r"\(\d+\) (WindowGroupLimit|Exchange)",
        plan_of(get_latest_records(skewed, ["key"], ["id"])),
    )
    assert nodes == ["WindowGroupLimit", "Exchange", "WindowGroupLimit"]


def test_join_lookup_uses_skew_join_for_hot_key(skewed, configure, plan_of):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = join_lookup(skewed, skewed.groupBy("key").count(), ["key"])
    assert sum(row["count"] == 10_000 for row in joined_df.collect()) == 10_000
    assert "skew=true" in plan_of(joined_df)


def test_row_numbers_are_consecutive_across_range_partitions(skewed, plan_of):
    numbered_df = number_rows(skewed, [F.desc("id")], partitions=7)
    assert all(row.position == 30_000 - row.id for row in numbered_df.collect())
    assert "SinglePartition" not in plan_of(numbered_df)


def test_running_total_accumulates_across_range_partitions_for_hot_key(
    skewed, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": "16",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    totals_df = running_total(
        skewed.withColumn("value", F.col("id") % 5 - 1), ["key"], "id", "value", "total"
    )
    hot_key_rows = sorted(totals_df.filter("key IS NULL").collect())
    assert [row.total for row in hot_key_rows] == list(
        accumulate(i % 5 - 1 for i in range(0, 30_000, 3))
    )
