"""Data quality checks on the column values of ingested events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, FloatType, IntegralType

from tollbook.functions.conversion import convert, has_fraction, quote_identifier
from tollbook.functions.dates import parse_day
from tollbook.functions.events import VIOLENCE_LABELS, or_zero
from tollbook.functions.geo import has_valid_coordinates
from tollbook.operators.conform import conform, require_columns, union_all
from tollbook.schema import DEATH_COLUMNS, EVENT_COLUMNS, LONG
from tollbook.sinks.publish import write_parquet
from tollbook.sources import tables
from tollbook.workspace import new_scratch_path

FEEDS = ("historical", "candidate")
OUTCOMES = ("was_null", "lost", "truncated", "kept")

# The integer columns that the candidate feed stores as strings or doubles.
DRIFTED_COLUMNS = ("year", "type_of_violence", "deaths_a")


def label_feeds(historical: DataFrame, candidates: DataFrame) -> DataFrame:
    """Union both feeds using the historical schema, with a leading ``feed`` column naming the source."""
    require_columns(historical, EVENT_COLUMNS, "the historical feed")
    feeds = zip(FEEDS, (historical, conform(candidates, historical.schema)))
    return union_all(df.select(F.lit(name).alias("feed"), "*") for name, df in feeds)


def count_conversion_losses(
    candidates: DataFrame, columns: Sequence[str] = DRIFTED_COLUMNS
) -> DataFrame:
    """Count integer cast outcomes per release and column: already null, cast to null, truncated or preserved."""

    def classify_conversion(name: str) -> Column:
        quoted_name = quote_identifier(name)
        source_type = candidates.select(name).schema[0].dataType
        return (
            F.when(F.isnull(name), "was_null")
            .when(F.expr(convert(quoted_name, source_type, LONG)).isNull(), "lost")
            .when(F.expr(has_fraction(quoted_name, source_type)), "truncated")
            .otherwise("kept")
        )

    def count_outcome(outcome: str) -> Column:
        return or_zero(
            F.sum(F.when(F.col("outcome") == outcome, F.col("count")))
        ).alias(outcome)

    return (
        candidates.groupBy(
            "batch", *[classify_conversion(name).alias(name) for name in columns]
        )
        .count()
        .unpivot(["batch", "count"], list(columns), "column_name", "outcome")
        .groupBy("batch", "column_name")
        .agg(*map(count_outcome, OUTCOMES))
    )


def validate_events(events: DataFrame) -> DataFrame:
    """Add a ``faults`` column with the comma-separated names of the checks each event fails."""
    start_date = F.col("_start")
    end_date = F.col("_end")
    checks = {
        "missing_key": F.isnull("country")
        | F.isnull("year")
        | F.isnull("conflict_name"),
        "bad_code": F.isnull("type_of_violence")
        | ~F.col("type_of_violence").isin(*VIOLENCE_LABELS),
        "bad_date": start_date.isNull() | end_date.isNull(),
        "date_order": end_date < start_date,
        "wrong_year": F.col("year") != F.year(start_date),
        "bad_position": ~has_valid_coordinates(),
        "negative_deaths": F.least(*DEATH_COLUMNS) < 0,
    }
    failed_checks = F.concat_ws(
        ",", *[F.when(failed, name) for name, failed in checks.items()]
    )
    parsed_events = events.withColumns(
        {"_start": parse_day("date_start"), "_end": parse_day("date_end")}
    )
    return parsed_events.select(*events.columns, failed_checks.alias("faults"))


def quarantine_invalid_events(events: DataFrame, root: str) -> DataFrame:
    """Write each event to ``root/status=sound`` or ``root/status=quarantine``, and return the latter.

    Both folders come from one pass and one commit, so together they always hold every row.
    """
    status = F.when(F.col("faults") == "", "sound").otherwise("quarantine")
    written_events = write_parquet(
        validate_events(events).withColumn("status", status),
        root,
        partition_by=["status"],
    )
    return written_events.filter(F.col("status") == "quarantine").drop("status")


def _get_storage_type(data_type: DataType) -> str:
    if isinstance(data_type, (BooleanType, IntegralType)):
        return "long"
    return "double" if isinstance(data_type, (FloatType, DoubleType)) else "string"


def profile_columns(
    events: DataFrame,
    feeds: Sequence[str] = FEEDS,
    columns: Sequence[str] = EVENT_COLUMNS,
) -> DataFrame:
    """Compute exact row, null, blank and distinct counts per ``feed`` and column.

    All columns are profiled in a single scan. Each value goes into a string, long or double struct
    field according to its type, so numbers can be compared without casting them to strings.
    """
    storage_types = ("string", "long", "double")

    def to_value_struct(index: int, name: str, data_type: DataType) -> Column:
        values = {
            t: F.col(name) if t == _get_storage_type(data_type) else F.lit(None)
            for t in storage_types
        }
        return F.struct(
            F.lit(index).alias("index"),
            *[v.cast(t).alias(t) for t, v in values.items()]
        )

    fields = events.select(*columns).schema
    structs = F.array(
        *[
            to_value_struct(index, field.name, field.dataType)
            for index, field in enumerate(fields)
        ]
    )
    value_counts = (
        events.select("feed", F.inline(structs))
        .groupBy("feed", "index", *storage_types)
        .count()
    )
    # Include every feed and column pair so that an empty feed is reported with zero counts.
    placeholder_rows = events.sparkSession.range(len(columns), numPartitions=1).select(
        F.explode(F.lit(list(feeds))).alias("feed"),
        F.col("id").cast("int").alias("index"),
    )
    is_null = F.isnull("string") & F.isnull("long") & F.isnull("double")
    return (
        value_counts.unionByName(placeholder_rows, allowMissingColumns=True)
        .groupBy("feed", F.get(F.lit(list(columns)), "index").alias("column_name"))
        .agg(
            or_zero(F.sum("count")).alias("records"),
            or_zero(F.sum(F.when(is_null, F.col("count")))).alias("null_values"),
            or_zero(F.sum(F.when(F.trim("string") == "", F.col("count")))).alias(
                "blank_values"
            ),
            F.count_if(~is_null).alias("distinct_values"),
        )
    )


def _read_labelled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_feeds(
        tables.historical(spark, data_dir), tables.read_raw_candidates(spark, data_dir)
    )


def conversion_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report silent data loss per release from casting the candidate feed to the target schema."""
    return count_conversion_losses(tables.read_raw_candidates(spark, data_dir))


def event_validation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Validate both feeds, quarantine invalid events and return their failed checks."""
    quarantined = quarantine_invalid_events(
        _read_labelled_events(spark, data_dir),
        root or new_scratch_path(spark, "validated"),
    )
    return quarantined.select("feed", "id", "batch", "faults")


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the columns of both feeds for comparison."""
    return profile_columns(_read_labelled_events(spark, data_dir))
