"""Alerts raised from the stream of provisional events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from tollbook.functions.events import deaths
from tollbook.functions.text import fold_name
from tollbook.operators.joins import join_lookup
from tollbook.operators.ranking import running_total
from tollbook.schema import (
    BOOLEAN,
    CANDIDATE_SCHEMA,
    LONG,
    RELEASE_ORDER,
    TIMESTAMP,
    select_fields,
    build_schema,
)
from tollbook.sinks.versioned import UpsertTable, VersionedTable
from tollbook.sources import tables
from tollbook.sources.streams import read_candidate_stream
from tollbook.streaming.chosen_rows import compute_signed_deltas, totals_table
from tollbook.streaming.job import StreamJob
from tollbook.workspace import new_scratch_path

# Minimum annual deaths for fighting to be classified as an armed conflict and as a war, respectively.
THRESHOLDS = (25, 1000)

_CONFLICT_YEAR_KEYS = ["conflict_name", "year"]
_ALERT_STEP_SCHEMA = select_fields(CANDIDATE_SCHEMA, *_CONFLICT_YEAR_KEYS, "landed_at")
_FRONT_KEYS = ["conflict_name", "country"]


class ThresholdAlerts(StreamJob):
    """Track when each conflict's annual deaths, as first reported, reached each threshold.

    Late-arriving rows can shift or retract an alert, so each micro-batch recomputes the alerts
    for the affected conflict-years from their stored deaths per landing time.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, root: str, thresholds: Sequence[int] = THRESHOLDS
    ) -> None:
        super().__init__(spark, root)
        self.thresholds = list(thresholds)
        self._steps = totals_table(
            spark,
            f"{root}/totals",
            _ALERT_STEP_SCHEMA,
            looked_up_by=_CONFLICT_YEAR_KEYS,
        )
        key_schema = build_schema(
            select_fields(CANDIDATE_SCHEMA, *_CONFLICT_YEAR_KEYS),
            threshold=IntegerType(),
        )
        self._alerts = UpsertTable(
            spark,
            f"{root}/alerts",
            build_schema(key_schema, reached_at=TIMESTAMP, deaths=LONG),
            key_schema.names,
        )

    def prepare(self, candidates: DataFrame) -> DataFrame:
        events = candidates.select("id", *RELEASE_ORDER, *_CONFLICT_YEAR_KEYS, deaths())
        return compute_signed_deltas(
            events, _ALERT_STEP_SCHEMA.names, F.array_min
        ).dropna()

    def commit(self, batch: DataFrame, version: int) -> None:
        deltas = self.keep(self._steps.combine(batch), "changes")
        self._steps.append(deltas, version)
        affected_keys = deltas.select(_CONFLICT_YEAR_KEYS).distinct()
        subtotals = self._steps.read(only=affected_keys)
        running_totals = running_total(
            subtotals, _CONFLICT_YEAR_KEYS, "landed_at", "deaths", "total"
        )
        reached_at = F.when(F.col("total") >= F.col("threshold"), F.col("landed_at"))
        # Emit a row per threshold for every affected conflict-year so that stale alerts are cleared.
        alerts = (
            running_totals.unionByName(affected_keys, allowMissingColumns=True)
            .withColumn("threshold", F.explode(F.lit(self.thresholds)))
            .groupBy(*_CONFLICT_YEAR_KEYS, "threshold")
            .agg(
                F.min(reached_at).alias("reached_at"),
                F.min_by("total", reached_at).alias("deaths"),
            )
        )
        self._alerts.upsert(alerts, version)

    def read(self) -> DataFrame:
        return self._alerts.read().filter(F.col("reached_at").isNotNull())


def _normalize_front_keys(events: DataFrame) -> DataFrame:
    normalized = events.withColumns({name: fold_name(name) for name in _FRONT_KEYS})
    return normalized.filter((F.col("conflict_name") != "") & (F.col("country") != ""))


class NewFronts(StreamJob):
    """Detect fronts (conflict-country pairs) that appear in the stream but not in the static historical data.

    Spark's state store tracks the event ids of each new front, and each micro-batch upserts the changed fronts.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        key_schema = select_fields(CANDIDATE_SCHEMA, *_FRONT_KEYS)
        output_schema = build_schema(
            key_schema, first_landed_at=TIMESTAMP, events=LONG, new_conflict=BOOLEAN
        )
        self._known = VersionedTable(spark, f"{root}/known", key_schema)
        self._fronts = UpsertTable(spark, f"{root}/fronts", output_schema, _FRONT_KEYS)

    def prepare(self, candidates: DataFrame, historical: DataFrame) -> DataFrame:
        if not self._known.version():
            self._known.replace(
                _normalize_front_keys(
                    historical.select(_FRONT_KEYS).distinct()
                ).distinct()
            )
        events = _normalize_front_keys(
            candidates.select(*_FRONT_KEYS, "id", "landed_at")
        )
        unmatched = events.join(self._known.read(), _FRONT_KEYS, "left_anti")
        # Deduplicate ids for the event count only, since any row may have an earlier landing time.
        combined = (
            unmatched.select(*_FRONT_KEYS, "id")
            .dropDuplicates()
            .unionByName(unmatched.drop("id"), allowMissingColumns=True)
        )
        return combined.groupBy(_FRONT_KEYS).agg(
            F.min("landed_at").alias("first_landed_at"), F.count("id").alias("events")
        )

    def commit(self, batch: DataFrame, version: int) -> None:
        known_conflicts = self._known.read().groupBy("conflict_name").count()
        joined = join_lookup(
            self.keep(batch, "changed"), known_conflicts, ["conflict_name"], "left"
        )
        self._fronts.upsert(
            joined.withColumn("new_conflict", F.isnull("count")), version
        )

    def read(self) -> DataFrame:
        return self._fronts.read()


def stream_threshold_alerts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return when each conflict's reported annual deaths first reached 25 and 1,000."""
    job = ThresholdAlerts(spark, root or new_scratch_path(spark, "alerts"))
    return job.catch_up(read_candidate_stream(spark, data_dir))


def stream_new_fronts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Return the streamed conflict-country pairs that are absent from the historical feed."""
    job = NewFronts(spark, root or new_scratch_path(spark, "fronts"))
    return job.catch_up(
        read_candidate_stream(spark, data_dir), tables.historical(spark, data_dir)
    )
