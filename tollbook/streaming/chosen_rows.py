"""Deduplicate events for streaming aggregation when their releases can arrive out of order."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tollbook.functions.events import sums
from tollbook.schema import LONG, RELEASE_ORDER, build_schema
from tollbook.sinks.versioned import VersionedTable


def compute_signed_deltas(
    events: DataFrame, group_keys: Sequence[str], select_row: Callable[[Column], Column]
) -> DataFrame:
    """Compute each micro-batch's signed deltas to the per-group ``events`` and ``deaths``, in update mode.

    Spark's state store holds the few releases of each ``id``, tagged with their micro-batch timestamps.
    When an id reappears, the row previously chosen by ``select_row`` is retracted and the new selection is added.
    """
    # In a streaming query this is the micro-batch timestamp, which is stable across replays.
    batch_time = F.current_timestamp()
    release = F.struct(
        F.struct(*dict.fromkeys([*RELEASE_ORDER, *group_keys]), "deaths").alias("row"),
        "arrived",
    )
    releases_by_id = (
        events.withColumn("arrived", batch_time)
        .groupBy("id")
        .agg(F.collect_set(release).alias("seen"))
    )
    previous_rows = F.filter("seen", lambda entry: entry["arrived"] != batch_time)[
        "row"
    ]
    all_rows = F.col("seen.row")
    return (
        releases_by_id.select(
            F.stack(
                F.lit(2),
                F.lit(-1),
                select_row(previous_rows),
                F.lit(1),
                select_row(all_rows),
            ).alias("events", "row")
        )
        .filter(F.isnotnull("row"))
        .select(
            *[f"row.{name}" for name in group_keys],
            "events",
            F.expr("events * row.deaths AS deaths"),
        )
    )


def totals_table(
    spark: SparkSession,
    root: str,
    key_schema: StructType,
    looked_up_by: Sequence[str] = (),
) -> VersionedTable:
    """Return a table of ``events`` and ``deaths`` per group that sums appended :func:`compute_signed_deltas` output."""

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        return (
            deltas.groupBy(key_schema.names)
            .agg(*sums("events", "deaths"))
            .filter("events != 0 OR deaths != 0")
        )

    return VersionedTable(
        spark,
        root,
        build_schema(key_schema, events=LONG, deaths=LONG),
        sum_deltas,
        bucket_by=looked_up_by,
    )
