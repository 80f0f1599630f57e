"""Streaming jobs that process event corrections and withdrawals.

Both jobs keep one state row per event id. It holds the distinct dataset versions and releases
that contain the event, so duplicate rows do not grow the state.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tollbook.schema import (
    BOOLEAN,
    LONG,
    REPORTED_COLUMNS,
    REVISION_ORDER,
    REVISION_SCHEMA,
    STRING,
    select_fields,
    build_schema,
)
from tollbook.sinks.versioned import UpsertTable
from tollbook.sources.streams import read_candidate_stream, read_revision_stream
from tollbook.streaming.job import StreamJob
from tollbook.workspace import new_scratch_path


class RevisionState(StreamJob):
    """Maintain the latest revision of each revised event.

    A withdrawn event is kept as a tombstone so that a late-arriving older revision cannot restore it.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        status_schema = build_schema(
            select_fields(
                REVISION_SCHEMA, "id", "api_version", "revised_at", "withdrawn"
            ),
            versions=LONG,
        )
        schema = build_schema(
            status_schema, select_fields(REVISION_SCHEMA, *REPORTED_COLUMNS)
        )
        self._state = UpsertTable(spark, f"{root}/state", schema, ["id"])

    def prepare(self, revisions: DataFrame) -> DataFrame:
        latest_revisions = revisions.groupBy("id").agg(
            F.max(F.struct(*REVISION_ORDER, "withdrawn", *REPORTED_COLUMNS)).alias(
                "newest"
            ),
            F.size(F.collect_set("api_version")).cast(LONG).alias("versions"),
        )
        return latest_revisions.select("id", "versions", "newest.*")

    def commit(self, batch: DataFrame, version: int) -> None:
        self._state.upsert(batch, version)

    def read(self) -> DataFrame:
        return self._state.read()


class ReviewMatches(StreamJob):
    """Match each release of a provisional event to the revisions that follow within ``window_days``.

    The two streams are unioned and grouped by event id. A stream-stream outer join would require a
    watermark, which drops late rows and delays the output of unmatched ones.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str, window_days: int = 365) -> None:
        super().__init__(spark, root)
        self.within_days = window_days
        match_schema = build_schema(
            api_version=STRING, withdrawn=BOOLEAN, wait_hours=LONG
        )
        schema = build_schema(id=LONG, batch=STRING, matches=ArrayType(match_schema))
        self._matches = UpsertTable(spark, f"{root}/matches", schema, ["id", "batch"])

    def prepare(self, candidates: DataFrame, revisions: DataFrame) -> DataFrame:
        landed_at = F.col("landed_at")
        one_hour = F.expr("INTERVAL 1 HOUR")

        def is_within_window(revision: Column) -> Column:
            window_end = landed_at + F.make_dt_interval(F.lit(self.within_days))
            return revision["revised_at"].between(landed_at, window_end)

        def build_match(revision: Column) -> Column:
            return F.struct(
                revision["api_version"].alias("api_version"),
                revision["withdrawn"].alias("withdrawn"),
                F.call_function(
                    "div", revision["revised_at"] - landed_at, one_hour
                ).alias("wait_hours"),
            )

        release_rows = candidates.select(
            "id", F.struct("batch", "landed_at").alias("release")
        )
        revision_rows = revisions.select(
            "id", F.struct(*REVISION_ORDER, "withdrawn").alias("revision")
        )
        return (
            release_rows.unionByName(revision_rows, allowMissingColumns=True)
            .groupBy("id")
            .agg(
                F.collect_set("release").alias("releases"),
                F.collect_set("revision").alias("revisions"),
            )
            .select("id", "revisions", F.inline("releases"))
            .select(
                "id",
                "batch",
                F.transform(F.filter("revisions", is_within_window), build_match).alias(
                    "matches"
                ),
            )
        )

    def commit(self, batch: DataFrame, version: int) -> None:
        self._matches.upsert(batch, version)

    def read(self) -> DataFrame:
        return self._matches.read().select("id", "batch", F.inline_outer("matches"))


def stream_revision_state(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Upsert the available revisions into the table at ``root`` and return it."""
    return RevisionState(spark, root or new_scratch_path(spark, "state")).catch_up(
        read_revision_stream(spark, data_dir)
    )


def stream_review_matches(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Match each released row to the revisions that followed within a year, retaining unmatched rows."""
    job = ReviewMatches(spark, root or new_scratch_path(spark, "matches"))
    return job.catch_up(
        read_candidate_stream(spark, data_dir), read_revision_stream(spark, data_dir)
    )
